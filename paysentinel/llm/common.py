"""Helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentinel.session import materialize

#: What separates words: the ASCII white space characters.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def hash_fold(id_col: str, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, fixed by its id: the CRC-32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string")) % F.lit(folds)


def row_key(*columns: str) -> Column:
    """A whole number that tells rows apart by all these columns, so ids may be missing or repeated."""
    # Nulls leave a hash as it is, so where they stand counts too.
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def words(text: Column) -> Column:
    """The words of a text as an array; none for null or white space alone."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\u000b\f\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+"))


def shared_copy(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the cluster's shared checkpoint folder."""
    return materialize(df)


def join_facts(rows: DataFrame, facts: DataFrame, key: str, uses: str, total: int) -> DataFrame:
    """Inner join of many rows with one fact row per key, where a few keys may hold most rows.

    ``facts`` says in ``uses`` how many rows have the key, ``total`` how many rows there are.
    Keys that hold over a thousandth of the rows are fewer than a thousand, so their facts
    are broadcast; the others are joined by a shuffle.
    """
    heavy = F.col(uses) * 1000 > total
    few = F.broadcast(facts.where(heavy).drop(uses))
    rest = rows.join(few.select(key), key, "left_anti").join(facts.where(~heavy).drop(uses), key)
    return rows.join(few, key).unionByName(rest)


def first_rows(df: DataFrame, group: str, order: list[Column], count: int, shares: int = 64) -> DataFrame:
    """The first ``count`` rows of each group, numbered from 1 in ``rank``.

    A group is first cut into shares that keep ``count`` rows each, so no task sorts it whole.
    """
    share = F.pmod(F.xxhash64(*df.columns), F.lit(shares))
    within = F.row_number().over(Window.partitionBy(group, "_share").orderBy(*order))
    kept = df.withColumn("_share", share).withColumn("rank", within).where(F.col("rank") <= count)
    over_all = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return kept.drop("_share").withColumn("rank", over_all).where(F.col("rank") <= count)
