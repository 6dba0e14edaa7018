"""Idempotent micro-batch sinks on plain parquet folders.

Each micro-batch writes its own folder ``batch=<id>`` (overwritten if the
batch is re-run after a failure), so replays never duplicate output.  The
readers fold the batch folders into one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str, prepare=None):
    """A ``foreachBatch`` function writing each batch to ``path/batch=<id>``."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = prepare(df, batch_id) if prepare is not None else df
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The batch folders under ``path`` (an empty frame when nothing was written).

    With ``before``, only those of earlier batches: a batch that is run again must not
    read the folder that it replaces.
    """
    try:
        rows = spark.read.schema(f"{schema}, batch long").parquet(path)
        return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")
    except Exception as exc:  # no batch folder yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def once_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that repeat a key across batches carry the same values; keep one."""
    return df.dropDuplicates(keys)


def max_per_key(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """The row with the largest ``measure`` per key (counts only grow)."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(measure)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)
