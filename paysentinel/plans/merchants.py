"""One name for each merchant, whatever way payments spell it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.plans.catalog import TX_CTE, transactions


def merchant_key(name: Column) -> Column:
    """What all spellings of a merchant share: no payment reference, plain spaces, lower case."""
    bare = F.regexp_replace(name, r"(?s) \*REF .*", "")
    return F.lower(F.btrim(F.regexp_replace(bare, r"\s+", " ")))


def merchant_directory(tx: DataFrame) -> DataFrame:
    """Every spelling with its merchant's usual name and the payments of both.

    The usual name is the spelling with the most payments; on a tie, the smallest.  Payments are
    counted by spelling before anything is grouped by merchant.
    """
    spellings = (
        tx.where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name")
        .agg(F.count(F.lit(1)).alias("spelling_txns"))
        .withColumn("_key", merchant_key(F.col("merchant_name")))
    )
    merchants = spellings.groupBy("_key").agg(
        F.min(F.struct(-F.col("spelling_txns"), F.col("merchant_name").alias("name"))).alias("_usual"),
        F.sum("spelling_txns").alias("merchant_txns"),
    )
    return spellings.join(merchants, "_key").select(
        "merchant_name", F.col("_usual.name").alias("merchant"), "spelling_txns", "merchant_txns"
    )


def merchant_directory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return merchant_directory(transactions(spark, base_dir))


MERCHANT_DIRECTORY_SQL = TX_CTE + r""", s AS (
  SELECT merchant_name, count(*) AS n,
         lower(trim(regexp_replace(regexp_replace(merchant_name, ' \*REF .*', '', 's'), '\s+', ' ', 'g'))) AS k
  FROM tx WHERE merchant_name IS NOT NULL GROUP BY merchant_name)
SELECT merchant_name, first_value(merchant_name) OVER (PARTITION BY k ORDER BY n DESC, merchant_name) AS merchant,
       n AS spelling_txns, (sum(n) OVER (PARTITION BY k))::BIGINT AS merchant_txns
FROM s"""
