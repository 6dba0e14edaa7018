"""Window alerts on a stream of payments."""

import datetime as dt
import random

import numpy as np

from paysentinel.streaming import payments_stream as ps
from paysentinel.streaming.payments_stream import _window_counts


def test_window_counts_match_a_plain_count():
    rng = np.random.default_rng(5)
    group, t = rng.integers(0, 7, 400), rng.integers(-50, 50, 400) * 10
    want = [int(((group == g) & (t >= at - 60) & (t <= at)).sum()) for g, at in zip(group, t, strict=True)]
    assert _window_counts(group, t, 60).tolist() == want


def test_many_accounts_share_few_python_calls(spark, tmp_path):
    """Alerts equal a plain count over all files, and state is kept per group of accounts."""
    rng, start = random.Random(8), dt.datetime(2025, 3, 1)
    times = sorted(start + dt.timedelta(seconds=rng.randint(0, 7200)) for _ in range(6000))
    rows = [(i, f"u{rng.randint(0, 2000)}", at, "Kiosk", 1.0, at) for i, at in enumerate(times)]
    for part in range(3):
        chunk = spark.createDataFrame(rows[part * 2000 : (part + 1) * 2000], ps.PAYMENT_SCHEMA).coalesce(1)
        chunk.write.parquet(f"{tmp_path}/in/c{part}")
    alerts = ps.velocity_alert_stream(ps.read_payment_stream(spark, f"{tmp_path}/in/*/*.parquet"), 30, 2)
    query = ps.start_alert_sink(alerts, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    states = [s["numRowsTotal"] for s in query.lastProgress["stateOperators"] if s["operatorName"].startswith("applyInPandas")]
    assert len(states) == 1 and 0 < states[0] <= ps.KEY_GROUPS
    by_user = {}
    for i, user, at, *_ in rows:
        by_user.setdefault(user, []).append((at, i))
    want = {}
    for payments in by_user.values():
        for at, i in payments:
            n = sum(at - dt.timedelta(minutes=30) <= other <= at for other, _ in payments)
            want |= {i: n} if n > 2 else {}
    got = {r["txn_id"]: r["window_count"] for r in ps.read_alert_sink(spark, f"{tmp_path}/out", False).collect()}
    assert got == want and want
