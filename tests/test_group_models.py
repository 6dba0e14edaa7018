"""Group models that read their group in parts find what one look at the whole group finds."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from paysentinel.operators.group_models import ZScore, score_large_groups
from paysentinel.plans.scoring import score_groups, zscore_model
from paysentinel.schema import TXN_SCHEMA


def keys():
    return [F.col("user_id"), F.to_date("timestamp")]


@pytest.mark.parametrize("part_rows", [10000, 40])
def test_large_group_in_parts_equals_the_whole(spark, part_rows):
    rng = random.Random(8)
    rows = []
    for i in range(4000):  # made-up payments; one account-day holds most of them
        user = rng.choice(["heavy"] * 8 + ["a", "b", "c"])
        at = dt.datetime(2025, 3, 1 if user == "heavy" else rng.randint(1, 28), 12, 0, rng.randint(0, 59))
        rows.append((2**60 + i, user, at, None, rng.choice([None, 5.0, rng.gauss(50, 10), 200.0 if i % 50 == 0 else 1.0])))
    tx = spark.createDataFrame(rows, TXN_SCHEMA).repartition(4)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", part_rows)
    try:
        found = sorted(map(str, score_large_groups(tx, keys(), ZScore, "ZScoreModel", min_group_rows=5).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    whole = score_groups(tx, keys(), zscore_model(), "ZScoreModel").collect()
    assert found == sorted(map(str, whole)) and len(found) > 10


def test_groups_without_findings_and_missing_ids(spark):
    at = dt.datetime(2025, 3, 1)
    rows = [(None, "u", at, None, 1.0)] * 20 + [(None, "u", at, "Shop", 900.0), (1, "v", None, None, None)]
    tx = spark.createDataFrame(rows, TXN_SCHEMA)
    (hit,) = score_large_groups(tx, keys(), ZScore, "m").collect()
    assert (hit["txn_id"], hit["merchant_name"], hit["group_key"]) == (None, "Shop", ["u", "2025-03-01"])
    assert score_large_groups(tx.limit(0), keys(), ZScore, "m").count() == 0


def test_small_groups_share_their_calls(spark):
    """Each group is judged by its own model, though many groups come in one part."""
    at = dt.datetime(2025, 3, 1)
    rows = [(100 * g + i, f"u{g}", at, None, 900.0 + g if i == 7 else 1.0) for g in range(50) for i in range(20)]
    hits = score_large_groups(spark.createDataFrame(rows, TXN_SCHEMA), keys(), ZScore, "m")
    assert "FlatMapGroups" not in hits._jdf.queryExecution().toString()
    assert {(r["user_id"], r["txn_id"]) for r in hits.collect()} == {(f"u{g}", 100 * g + 7) for g in range(50)}
