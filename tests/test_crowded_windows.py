"""Window counts look closely only where enough payments lie close together."""

import datetime as dt

from paysentinel.functions.timecols import MICROS_PER_MINUTE
from paysentinel.operators.windows import bucketed, crowded, keys_exceeding_distinct
from paysentinel.plans.investigation import payment_history
from paysentinel.plans.tuning import detector_threshold_sweep
from paysentinel.schema import TXN_SCHEMA


def frame(spark, rows):
    """Payments made up for the tests: (account, minute of the day, merchant)."""
    day = dt.datetime(2025, 3, 1)
    rows = [(i, user, day + dt.timedelta(minutes=m), merchant, 10.0) for i, (user, m, merchant) in enumerate(rows)]
    return spark.createDataFrame(rows, TXN_SCHEMA).repartition(3)


def test_only_crowded_buckets_are_counted(spark):
    sparse = [("calm", 40 * i, f"shop {i}") for i in range(30)]
    burst = [("busy", 115, "a"), ("busy", 119, "b"), ("busy", 145, "c"), ("busy", 900, "a")]
    loyal = [("loyal", 600 + i, "a") for i in range(9)]
    tx, window = frame(spark, sparse + burst + loyal), 30 * MICROS_PER_MINUTE
    kept = crowded(bucketed(tx.select("user_id", "merchant_name", "timestamp"), ["user_id"], window), ["user_id"], window, 2)
    assert {r.user_id: r["count"] for r in kept.groupBy("user_id").count().collect()} == {"busy": 3, "loyal": 9}
    assert [r.user_id for r in keys_exceeding_distinct(tx, ["user_id"], "merchant_name", window, 2).collect()] == ["busy"]


def test_sweep_counts_rows_without_range_frames(spark):
    tx = frame(spark, [("ann", m, "a") for m in (0, 5, 10, 20, 55)] + [("bo", 100 * i, "b") for i in range(9)])
    sweep = detector_threshold_sweep(tx)
    assert "count(1) windowspecdefinition" not in sweep._jdf.queryExecution().toString()
    found = {(r.window_minutes, r.threshold) for r in sweep.where("detector = 'velocity_spike' and hit_rows = 5").collect()}
    assert found == {(10, 2), (30, 2), (30, 3), (60, 2), (60, 3), (60, 4)}


def test_first_payment_at_a_merchant_counts_once(spark):
    tx = frame(spark, [("ann", 0, "a"), ("ann", 0, "a"), ("ann", 5, None), ("ann", 9, "b"), ("ann", 1500, "a"), ("ann", 1600, "c")])
    history = payment_history(tx)
    assert "Join" in history._jdf.queryExecution().optimizedPlan().toString()
    assert "txn_id#" not in "".join(line for line in history._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in line)
    got = {r.txn_id: (r.prior_merchants, r.prior_at_merchant) for r in history.collect()}
    assert {i: (n or 0, at) for i, (n, at) in got.items()} == {0: (0, 0), 1: (0, 0), 2: (1, 0), 3: (1, 0), 4: (2, 2), 5: (2, 0)}
