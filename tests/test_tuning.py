"""Sweeps and calibration against direct detector runs on the sample tables."""

import os

import pytest

from paysentinel.operators import detectors as det
from paysentinel.plans import tuning
from paysentinel.plans.catalog import transactions


@pytest.fixture(scope="module")
def tx(spark, data_root):
    return transactions(spark, os.path.join(data_root, "sf0.01")).cache()


def test_sweep_equals_detector_runs(tx):
    sweep = {(r.detector, r.window_minutes, r.threshold): (r.flagged_groups, r.hit_rows)
             for r in tuning.detector_threshold_sweep(tx).collect()}
    assert len(sweep) == 33
    cases = [
        ("velocity_spike", det.velocity_spike, 30, 30, 4, ["user_id"]),
        ("merchant_repetition", det.merchant_repetition, 6, 360, 4, ["user_id", "merchant_name"]),
        ("merchant_shift", det.merchant_shift, 60, 60, 3, ["user_id"]),
    ]
    for name, fn, window, minutes, k, keys in cases:
        hits = fn(tx, window, k)
        assert sweep[(name, minutes, k)] == (hits.select(*keys).distinct().count(), hits.count())


def test_calibration_hits_are_median_anomaly_counts(tx):
    row = tuning.flag_budget_calibration(tx).first()
    assert row.hits == det.median_anomaly(tx, row.multiplier).count()
    assert row.within_budget == (row.hits <= row.budget)


def test_review_sample_size_and_repeatability(spark, tx):
    from paysentinel.plans.monitoring import detector_hits

    hits = detector_hits(tx)
    a = tuning.review_sample(hits, size=20, seed=3)
    b = tuning.review_sample(hits, size=20, seed=3)
    counts = {r.checker_name: r["count"] for r in a.groupBy("checker_name").count().collect()}
    totals = {r.checker_name: r["count"] for r in hits.groupBy("checker_name").count().collect()}
    assert counts == {k: min(20, v) for k, v in totals.items()}
    key = ["checker_name", "txn_id"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))


def test_few_merchants_are_counted_exactly(spark):
    rows = spark.range(200 * 23).selectExpr("concat('u', id % 200) AS user_id", "concat('shop ', id) AS merchant_name")
    rows = rows.union(spark.sql("SELECT 'none', CAST(NULL AS string)"))
    got = {r.user_id: (r.rows, r.merchants_est) for r in tuning.approx_distinct_merchants(rows).collect()}
    assert got == {"none": (1, 0)} | {f"u{i}": (23, 23) for i in range(200)}
