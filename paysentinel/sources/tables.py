"""Load the monitoring tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
