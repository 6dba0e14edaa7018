"""Streaming ingestion of inbound feed files.

Arriving files hold feed lines (file_name, line_no, line).  Each micro-batch
parses its lines with the batch rules of :mod:`paysentinel.sources.feed`,
skipping file names that an earlier micro-batch already processed, and writes
loaded rows, quarantined lines and the processed file names to its own
``batch=<id>`` folders, so a replayed batch overwrites exactly its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentinel.sources import storage
from paysentinel.sources.feed import feed_ingest

LINE_SCHEMA = "file_name string, line_no long, line string"
LOADED_SCHEMA = (
    "file_name string, line_no long, user_id string, timestamp timestamp_ntz, merchant_name string, amount double"
)


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _earlier_files(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    paths = [
        f"{out_dir}/files/{n}"
        for n in storage.child_names(spark, f"{out_dir}/files")
        if n.startswith("batch=") and int(n.split("=", 1)[1]) < batch_id
        and storage.committed(spark, f"{out_dir}/files/{n}")
    ]
    if not paths:
        return spark.createDataFrame([], "file_name string")
    return spark.read.schema("file_name string").parquet(*paths)


def start_feed_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str):
    spark = lines.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.join(_earlier_files(spark, out_dir, batch_id), "file_name", "left_anti")
        fresh = fresh.cache()
        loaded, quarantine = feed_ingest(fresh)
        loaded.write.mode("overwrite").parquet(f"{out_dir}/data/batch={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        fresh.select("file_name").distinct().write.mode("overwrite").parquet(f"{out_dir}/files/batch={batch_id}")
        fresh.unpersist()

    return (
        lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_feed_output(spark: SparkSession, out_dir: str) -> DataFrame:
    names = [n for n in storage.child_names(spark, f"{out_dir}/data") if n.startswith("batch=")]
    if not names:
        return spark.createDataFrame([], LOADED_SCHEMA)
    return spark.read.schema(LOADED_SCHEMA).parquet(*[f"{out_dir}/data/{n}" for n in names])
