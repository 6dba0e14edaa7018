"""Rows and amounts that must not get lost."""

import math

from pyspark.sql import functions as F

from paysentinel.operators.aggregates import exact_mean, exact_sum
from paysentinel.sources.payments import normalize_transactions
from paysentinel.streaming.sinks import read_batches


def test_equal_payments_without_ids_all_stay(spark):
    same = [("ada", "Ferry", 7.5)] * 4
    rows = spark.createDataFrame(same, "user_id string, merchant_name string, amount double")
    rows = rows.withColumn("timestamp", F.lit("2025-05-06 10:00:00"))
    assert normalize_transactions(rows).count() == 4
    with_ids = rows.withColumn("txn_id", F.lit(None).cast("long")).union(rows.withColumn("txn_id", F.lit(3)))
    assert normalize_transactions(with_ids).count() == 5


def test_sums_hold_every_amount(spark):
    rows = [("a", 0.1), ("a", 0.2), ("a", math.nan), ("b", math.inf), ("b", 1.0), ("c", 1e300), ("c", 1e300), ("d", None)]
    frame = spark.createDataFrame(rows, "k string, amount double")
    found = {r.k: (r.s, r.m) for r in frame.groupBy("k").agg(exact_sum("amount").alias("s"), exact_mean("amount").alias("m")).collect()}
    assert found == {"a": (0.3, 0.15), "b": (math.inf, math.inf), "c": (2e300, 1e300), "d": (None, None)}


def test_a_repeated_batch_reads_only_earlier_ones(spark, tmp_path):
    for batch in range(3):
        spark.range(1).select(F.lit(batch).alias("n")).write.parquet(f"{tmp_path}/sink/batch={batch}")
    assert [r.n for r in read_batches(spark, f"{tmp_path}/sink", "n int", before=1).collect()] == [0]
    assert read_batches(spark, f"{tmp_path}/sink", "n int").count() == 3
