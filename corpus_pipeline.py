"""From raw documents to packed training sequences, in stages.

Each stage reads what the one before it kept and wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentinel.llm import common, curve_packing, exact_dedup, near_duplicates, quality_votes, source_mix
from paysentinel.session import new_scratch_path


def drop_poor_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that the quality rules' joint verdict accepts."""
    return quality_votes.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.keep_one_of_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    return source_mix.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences, similar documents side by side."""
    return curve_packing.pack(docs, curve_packing.vocabulary_file())


STAGES = [
    ("quality rules", drop_poor_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = common.documents(spark, base_dir)
    root = new_scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
