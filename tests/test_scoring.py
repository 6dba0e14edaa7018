"""Pluggable scoring against brute-force pandas versions, sketch error
bounds against exact values, and held-out accuracy of the learned score."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from paysentinel.plans import scoring, tuning
from paysentinel.plans.catalog import table, transactions
from tests.fixtures import frame


def test_group_model_matches_pandas(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = scoring.model_scoring_job(spark, base).toPandas()
    tx = transactions(spark, base).toPandas()
    tx = tx[tx.user_id.notna() & tx.timestamp.notna()]
    want = set()
    model = scoring.zscore_model()
    for (user, day), g in tx.groupby([tx.user_id, tx.timestamp.dt.date]):
        if len(g) < 5:
            continue
        g = g.sort_values(["timestamp", "txn_id"]).reset_index(drop=True)
        for positions, _, _ in model(g):
            want |= {int(g.txn_id[p]) for p in positions}
    assert set(got.txn_id.astype(int)) == want


def test_structuring_checker_matches_pandas(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = scoring.custom_checker_job(spark, base).toPandas()
    tx = transactions(spark, base).toPandas()
    near = tx[(tx.amount > 400) & (tx.amount <= 500) & tx.user_id.notna() & tx.timestamp.notna()]
    counts = near.groupby([near.user_id, near.timestamp.dt.date]).txn_id.transform("count")
    assert set(got.txn_id) == set(near.txn_id[counts >= 2])


def test_window_checker_matches_pandas(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = scoring.custom_window_checker_job(spark, base).toPandas()
    tx = transactions(spark, base).toPandas()
    tx = tx[tx.user_id.notna() & tx.timestamp.notna()]
    want = set()
    for _, g in tx.groupby("user_id"):
        ts = g.timestamp.values
        for i, row in enumerate(g.itertuples()):
            inwin = g[(ts >= row.timestamp - np.timedelta64(1, "D")) & (ts <= row.timestamp)]
            if len(inwin) >= 3 and row.amount is not None and row.amount > 2 * inwin.amount.mean():
                want.add(row.txn_id)
    assert set(got.txn_id) == want


def test_sketch_statistics_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    tx = transactions(spark, base)
    exact = tx.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("merchant_name").alias("exact"), F.collect_list("amount").alias("amounts")
    ).toPandas()
    est = tuning.approx_distinct_merchants(tx).toPandas().set_index("user_id")
    errors = [abs(est.merchants_est[u] - e) / max(e, 1) for u, e in zip(exact.user_id, exact.exact)]
    assert np.mean(np.array(errors) <= 0.10) >= 0.99 and max(errors) <= 0.30
    assert all(est.merchants_est[u] == 0 for u, e in zip(exact.user_id, exact.exact) if e == 0)
    q = tuning.approx_amount_quantiles(tx).toPandas().set_index("user_id")
    for user, amounts in zip(exact.user_id, exact.amounts):
        vals = np.sort(np.array([a for a in amounts if a is not None]))
        n = len(vals)
        if n < 100:
            continue
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = np.nonzero(vals == q[col][user])[0] + 1
            assert np.min(np.abs(ranks - p * n)) <= 0.01 * n


def test_spend_jumps_of_a_busy_account_need_no_frame_that_is_added_up_anew(spark):
    rows = [(i, "ann", f"{i % 24:02d}:00:00", "Kiosk", 10.0 if i % 50 else 40.0) for i in range(200)]
    rows += [(900 + i, "bo", f"{10 + i}:00:00", "Kiosk", amount) for i, amount in enumerate([1.0, 1.0, 9.0, float("inf"), 99.0])]
    jumps = spark.sql(scoring.SPEND_JUMP_QUERY, t=frame(spark, rows))
    assert {r["txn_id"] for r in jumps.collect()} == {0, 50, 100, 150, 902}
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", jumps._jdf.queryExecution().toString())
    assert set(frames) == {"unboundedpreceding$()"}
