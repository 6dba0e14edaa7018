"""Session settings and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for the skewed, user-keyed workloads of this library:
# adaptive execution re-plans joins at runtime (broadcast when a side turns out
# small, split skewed partitions of a heavy account otherwise).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a folder
    below the SQL warehouse, which is shared storage on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_paysentinel"
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the scratch root, unique to this call."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> bool:
    """Point the SparkContext at the shared checkpoint folder if it has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return True
    sc.setCheckpointDir(scratch_root(spark) + "/checkpoints")
    return True


def ship_by_value(module_name: str) -> None:
    """Serialize a module's Python functions by value when Spark sends them to
    Python workers, so pandas UDFs run even where the package is not installed
    on the executors."""
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where several plans read the same expensive intermediate (the
    de-duplicated transactions of a run): one shuffle and one write instead of
    one per reader, and lineage that survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_columns(df):
    """Write ``df`` to a fresh scratch folder by columns and read it back, in any row order.

    For wide tables that are read several times: columns of repeated values take little
    room, and each reader gets only the columns it names.
    """
    path = new_scratch_path(df.sparkSession, "columns")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
