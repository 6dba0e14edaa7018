"""Incremental loading of the inbound feed into a persistent table.

Layout under ``table_dir``::

    data/run=<k>/        loaded rows of run k
    quarantine/run=<k>/  rejected lines of run k
    files/run=<k>/       file names loaded by run k: the commit record

A run is committed once its ``files`` folder is complete; data of a run
without that record (a run stopped part-way) is ignored and overwritten when
the run is repeated, because the next run number is always one past the last
committed run.  A file is therefore loaded whole or not at all, and a file
name that was loaded once is never loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.sources import storage
from paysentinel.sources.feed import feed_ingest

LOADED_SCHEMA = (
    "file_name string, line_no long, user_id string, timestamp timestamp_ntz, merchant_name string, "
    "amount double, load_run long"
)


def committed_runs(spark: SparkSession, table_dir: str) -> list[int]:
    runs = []
    for name in storage.child_names(spark, f"{table_dir}/files"):
        if name.startswith("run=") and storage.committed(spark, f"{table_dir}/files/{name}"):
            runs.append(int(name.split("=", 1)[1]))
    return sorted(runs)


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    runs = committed_runs(spark, table_dir)
    if not runs:
        return spark.createDataFrame([], "file_name string, load_run long")
    paths = [f"{table_dir}/files/run={r}" for r in runs]
    return spark.read.schema("file_name string, load_run long").parquet(*paths)


def load_new_files(spark: SparkSession, lines: DataFrame, table_dir: str) -> int:
    """Load every file of ``lines`` not loaded before; returns this run's number."""
    runs = committed_runs(spark, table_dir)
    run = (runs[-1] + 1) if runs else 1
    done = loaded_files(spark, table_dir).select("file_name")
    fresh = lines.join(done, "file_name", "left_anti")
    loaded, quarantine = feed_ingest(fresh)
    loaded.withColumn("load_run", F.lit(run).cast("long")).write.mode("overwrite").parquet(
        f"{table_dir}/data/run={run}"
    )
    quarantine.write.mode("overwrite").parquet(f"{table_dir}/quarantine/run={run}")
    fresh.select("file_name").distinct().withColumn("load_run", F.lit(run).cast("long")).write.mode(
        "overwrite"
    ).parquet(f"{table_dir}/files/run={run}")
    return run


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table: rows of committed runs only."""
    runs = committed_runs(spark, table_dir)
    if not runs:
        return spark.createDataFrame([], LOADED_SCHEMA)
    paths = [f"{table_dir}/data/run={r}" for r in runs]
    return spark.read.schema(LOADED_SCHEMA).parquet(*paths)
