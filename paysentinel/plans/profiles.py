"""Stored account profiles, so that new payments are judged without reading old ones.

An account's profile is the number of its payments and a sketch of their amounts, from which the
median follows within a small error.  Each run covers one month of arrivals: it judges the
month's payments by the profiles of the month before, then merges the month into them.

Layout of a profile folder, per month and run::

    2025-03/<run>/alerts/    payments of the month that were flagged
    2025-03/<run>/profiles/  all profiles, the month included

A month counts once its profiles are complete.  Running it again then changes nothing, and
what a stopped run has left behind is never read.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.plans.catalog import table
from paysentinel.session import new_scratch_path
from paysentinel.sources import storage
from paysentinel.sources.payments import clean_amount

#: Size of an account's sketch: exact up to about this many payments, and beyond them a median whose
#: rank is off by some 0.2 % of the payments.
SKETCH_SIZE = 2000

PROFILE_SCHEMA = "user_id string, payments long, amounts binary, median double"
ALERT_SCHEMA = (
    "txn_id long, user_id string, received_at timestamp_ntz, amount double, history_txns long, profile_median double"
)


def _finished(spark: SparkSession, folder: str, month: str) -> str | None:
    """The folder of the run that finished a month, if one has."""
    runs = [f"{folder}/{month}/{run}" for run in storage.child_names(spark, f"{folder}/{month}")]
    return next((run for run in runs if storage.committed(spark, f"{run}/profiles")), None)


def _profiles_before(spark: SparkSession, folder: str, month: str) -> DataFrame:
    earlier = [m for m in storage.child_names(spark, folder) if m < month and _finished(spark, folder, m)]
    if not earlier:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{_finished(spark, folder, max(earlier))}/profiles")


def received_in(payments: DataFrame, month: str) -> DataFrame:
    """The usable payments that arrived in a month (``yyyy-MM``), redelivered copies removed."""
    start = F.to_timestamp_ntz(F.lit(f"{month}-01"), F.lit("yyyy-MM-dd"))
    later = payments.where((F.col("received_at") >= start) & (F.col("received_at") < F.add_months(start, 1).cast("timestamp_ntz")))
    rows = later.select("txn_id", "user_id", "received_at", clean_amount(F.col("amount")).alias("amount"))
    return rows.dropna(subset=["user_id", "amount"]).distinct()


def judge_month(spark: SparkSession, payments: DataFrame, month: str, folder: str, multiplier: float = 3.0) -> None:
    """Flag a month's payments by the stored profiles and bring these up to date.

    ``payments`` needs only that month's arrivals.  Months are run in order; a finished month is
    left as it is.  A payment is flagged above ``multiplier`` times its account's median, if the
    account has at least two earlier payments.
    """
    if _finished(spark, folder, month):
        return
    later = [m for m in storage.child_names(spark, folder) if m > month and _finished(spark, folder, m)]
    if later:
        raise ValueError(f"{month} cannot be added after {min(later)}")
    run = f"{folder}/{month}/{uuid4().hex}"
    new, known = received_in(payments, month), _profiles_before(spark, folder, month)
    medians = known.where("payments >= 2").select("user_id", "payments", "median")
    alerts = new.join(medians, "user_id").where(F.col("amount") > F.lit(multiplier) * F.col("median"))
    alerts.select(
        "txn_id", "user_id", "received_at", "amount",
        F.col("payments").alias("history_txns"), F.col("median").alias("profile_median"),
    ).write.parquet(f"{run}/alerts")
    added = new.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("amounts")
    )
    merged = (
        known.select("user_id", "payments", "amounts")
        .union(added)
        .groupBy("user_id")
        .agg(F.sum("payments").alias("payments"), F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("amounts"))
    )
    merged.withColumn("median", F.kll_sketch_get_quantile_double("amounts", F.lit(0.5))).write.parquet(f"{run}/profiles")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The flagged payments of all finished months."""
    runs = [_finished(spark, folder, month) for month in storage.child_names(spark, folder)]
    paths = [f"{run}/alerts" for run in runs if run]
    return spark.read.schema(ALERT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ALERT_SCHEMA)


def profile_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the payments month by month, as they were received."""
    payments, folder = table(spark, base_dir, "payments"), new_scratch_path(spark, "profiles")
    months = payments.select(F.date_format("received_at", "yyyy-MM").alias("month")).distinct().collect()
    for month in sorted(row["month"] for row in months):
        judge_month(spark, payments, month, folder)
    return read_alerts(spark, folder)
