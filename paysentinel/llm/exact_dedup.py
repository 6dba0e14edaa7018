"""Exact deduplication as a stateful stream.

Every text is reduced to a digest.  A Structured Streaming aggregation keeps one
state entry per digest, without expiry, in RocksDB on the executors' disks, backed
by the shared checkpoint folder: how many rows had the digest, and the identifier
and content locator of the row to keep.  Where a digest was met more than once, the
full texts are read again through their locators and compared byte by byte, so two
texts that merely share a digest stay apart.

The state folder can be kept: later deliveries are then compared with everything
seen before, and a restart continues where the last run stopped.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import common
from paysentinel.session import new_scratch_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: What the stream writes for each digest whose state a batch changed.
GROUPS = """digest binary, keep struct<id: {id}, locator: struct<file_path: string, row_index: bigint>>,
    group_size bigint, batch bigint"""


def fold_case(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def located(docs: DataFrame) -> DataFrame:
    """Documents read straight from files, with ``locator``: the file and row of each."""
    return docs.withColumn("locator", F.struct("_metadata.file_path", "_metadata.row_index"))


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    state_dir: str | None = None,
    stored: DataFrame | None = None,
    digest=sha256,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    ``docs`` must hold ``locator`` (see :func:`located`).  Returns a row per row of
    ``docs``: the id, ``locator``, ``digest``, ``keep_id`` (the largest id of the equal
    texts), ``group_size`` and ``kept``.  Null and empty texts are equal; an empty table
    gives no rows; of rows that repeat an id as well, the last one by place is kept.

    ``state_dir`` names a folder with the state of earlier deliveries to go on from.
    ``stored`` must then hold all documents delivered so far, and the rows returned
    are theirs.
    """
    spark = docs.sparkSession
    root = state_dir or new_scratch_path(spark, "exact-dedup")
    arrivals = docs.select(
        F.col(id_col).alias("id"), digest(fold_case(F.col(text_col))).alias("digest"), "locator"
    )
    arrivals.write.mode("append").parquet(f"{root}/arrivals")
    groups = GROUPS.format(id=arrivals.schema["id"].dataType.simpleString())
    # So that there is something to read where no row ever arrives.
    empty = spark.createDataFrame([], groups).drop("batch")
    empty.write.mode("ignore").parquet(f"{root}/groups/batch=-1")
    arrivals = spark.read.schema(arrivals.schema).parquet(f"{root}/arrivals")
    _run_state(spark, arrivals.schema, root, files_per_batch)
    state = (
        spark.read.schema(groups)
        .parquet(f"{root}/groups")
        .groupBy("digest")
        .agg(F.max_by(F.struct("keep", "group_size"), "batch").alias("last"))
        .select("digest", "last.*")
    )
    found = arrivals.join(state, "digest")
    hits = common.shared_copy(found.where("group_size > 1").select("id", "locator", "digest"))
    texts = _texts_at(stored or docs, text_col, hits)
    if not _clashes(texts).isEmpty():
        by_text = texts.groupBy("digest", "content").agg(
            F.max(F.struct("id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size")
        )
        checked = texts.join(by_text, ["digest", "content"]).select(found.columns)
        found = found.where("group_size = 1").unionByName(checked)
    return found.select(
        F.col("id").alias(id_col),
        "locator",
        "digest",
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("locator") == F.col("keep.locator")).alias("kept"),
    )


def _run_state(spark: SparkSession, schema, root: str, files_per_batch: int | None) -> None:
    """Fold the arrivals that the state has not seen into it, and write what changed."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Space is taken as it is needed: with many state partitions most are small.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # All state partitions on an executor share one limit of native memory.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "200")
    source = session.readStream.schema(schema)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    groups = (
        source.parquet(f"{root}/arrivals")
        .groupBy("digest")
        .agg(F.max(F.struct("id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )

    def save(changed: DataFrame, batch: int) -> None:
        # A batch that is run again after a failure replaces its own folder.
        changed.write.mode("overwrite").parquet(f"{root}/groups/batch={batch}")

    query = (
        groups.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(save)
        .start()
    )
    query.awaitTermination()


def _texts_at(docs: DataFrame, text_col: str, hits: DataFrame) -> DataFrame:
    """The full case-folded texts of the hits, read through their locators."""
    content = docs.select("locator", fold_case(F.col(text_col)).alias("content"))
    return content.join(hits, "locator")


def _clashes(texts: DataFrame) -> DataFrame:
    """Digests that stand for more than one text.

    Equal texts are merged before the shuffle, so a text with very many copies
    reaches the comparison once for each task that read it.
    """
    return texts.groupBy("digest", "content").agg(F.count(F.lit(1))).groupBy("digest").count().where("count > 1")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, read straight from files, without the exact copies."""
    rows = docs.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    groups = duplicate_groups(located(docs.select(id_col, text_col)), id_col, text_col)
    kept = groups.where("kept").select(F.col("locator").alias("_place"))
    return rows.join(kept, "_place", "left_semi").select(docs.columns)


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts, for every document."""
    groups = duplicate_groups(located(common.documents(spark, base_dir)))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
