import datetime as dt
import random


from paysentinel.operators import detectors as det
from paysentinel.operators.windows import rolling_count, rolling_distinct_merchants
from tests.fixtures import ALL_DETECTORS, SAMPLE, VELOCITY, frame


def members(df):
    return sorted(r.txn_id for r in df.select("txn_id").collect())


def test_velocity_window_includes_its_first_second(spark):
    assert members(det.velocity_spike(frame(spark, VELOCITY), 10, 3)) == [1, 2, 3, 4, 5]


def test_all_detectors_case(spark):
    tx = frame(spark, ALL_DETECTORS)
    v = det.velocity_spike(tx, 10, 3).collect()
    assert sorted(r.txn_id for r in v) == [1, 2, 3, 4]
    assert v[0].reason == "Velocity spike: >3 txns in 10 min window" and v[0].confidence_score == 0.85
    r = det.merchant_repetition(tx, 24, 2).collect()
    assert sorted(x.txn_id for x in r) == [1, 2, 3]
    assert r[0].reason == "Excessive txns at Kiosk: >2 in 24h window"
    g = det.merchant_shift(tx, 30, 2).collect()
    assert sorted(x.txn_id for x in g) == [5, 6, 7]
    assert g[0].reason == "Rapid geographic shift: >2 merchants in 30 min"
    m = det.median_anomaly(tx, 3.0).collect()
    assert [(x.txn_id, x.reason) for x in m] == [(4, "Transaction exceeds 3.0x user median ($3.00)")]
    n = det.nighttime_high_value(tx, 2, 5, 1000).collect()
    assert [(x.txn_id, x.reason, x.confidence_score) for x in n] == [
        (8, "High-value ($1000+) nighttime txn (2-5 AM)", 0.88)]
    u = det.unusual_merchant(tx, 2.0).collect()
    assert [(x.txn_id, x.reason) for x in u] == [(4, "New merchant with 2.0x avg amount ($25.00)")]


def test_sample_baselines(spark):
    tx = frame(spark, SAMPLE)
    m = det.median_anomaly(tx).collect()
    assert [(x.txn_id, x.reason) for x in m] == [(2, "Transaction exceeds 3.0x user median ($60.00)")]
    u = det.unusual_merchant(tx).collect()
    assert [(x.txn_id, x.reason) for x in u] == [(2, "New merchant with 2.0x avg amount ($188.00)")]


def test_edges(spark):
    # A row exactly one window back counts; ties count; night ends at 05:00:00 exclusive.
    rows = [
        (1, "a", "10:00:00", "m1", 1), (2, "a", "10:10:00", "m2", 1), (3, "a", "10:10:00", "m3", 1),
        (4, "a", "10:10:00", "m1", 1), (5, "b", "02:00:00", None, 1000), (6, "b", "05:00:00", "x", 5000),
        (7, "b", "04:59:59", "x", 999.99), (8, None, "03:00:00", "x", 2000), (9, "a", None, "m9", 3),
    ]
    tx = frame(spark, rows)
    counts = {r.txn_id: r.window_count for r in rolling_count(tx, 10).collect()}
    assert counts[2] == counts[3] == counts[4] == 4 and counts[1] == 1 and 9 not in counts
    assert members(det.velocity_spike(tx, 10, 3)) == [1, 2, 3, 4, 9]
    night = det.nighttime_high_value(tx).collect()
    assert sorted(r.txn_id for r in night) == [5, 8]
    assert [list(r.group_key) for r in night if r.txn_id == 8] == [[None]]
    assert det.nighttime_high_value(tx, 22, 4, 100).count() == 0
    distinct = {r.txn_id: r.window_merchants for r in rolling_distinct_merchants(tx, 30).collect()}
    assert distinct[4] == 3


def test_half_cent_median_rounds_half_even(spark):
    tx = frame(spark, [(1, "u", "10:00:00", "a", 0.12), (2, "u", "10:01:00", "b", 0.13), (3, "u", "10:02:00", "c", 5.0), (4, "u", "10:03:00", "d", 0.0)])
    reasons = {r.reason for r in det.median_anomaly(tx).collect()}
    assert reasons == {"Transaction exceeds 3.0x user median ($0.12)"}


def _brute_window_counts(rows, minutes):
    out = {}
    for i, u, t, m, a in rows:
        if u is None or t is None:
            continue
        out[i] = sum(1 for j, u2, t2, m2, a2 in rows if u2 == u and t2 is not None and t - dt.timedelta(minutes=minutes) <= t2 <= t)
    return out


def test_rolling_count_matches_brute_force_across_partitions(spark):
    rnd = random.Random(5)
    base = dt.datetime(2025, 3, 8, 23, 0, 0)
    rows = []
    for i in range(400):
        u = rnd.choice(["a", "b", "c", None])
        t = None if rnd.random() < 0.03 else base + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600) // 30 * 30)
        rows.append((i, u, t, rnd.choice(["m1", "m2", "m3", None]), 1.0))
    want = _brute_window_counts(rows, 10)
    for parts in (1, 7):
        tx = frame(spark, rows).repartition(parts)
        got = {r.txn_id: r.window_count for r in rolling_count(tx, 10).collect()}
        assert got == want
    flagged = {u for i, u, t, m, a in rows if want.get(i, 0) > 3}
    got_users = {r.user_id for r in det.velocity_spike(frame(spark, rows), 10, 3).collect()}
    assert got_users == flagged


def test_session_time_zone_does_not_matter(spark):
    rows = [(1, "a", dt.datetime(2025, 3, 9, 1, 55), "m", 1.0), (2, "a", dt.datetime(2025, 3, 9, 2, 30), "m", 1.0),
            (3, "a", dt.datetime(2025, 3, 9, 3, 1), "m", 1.0)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = {r.txn_id: r.window_count for r in rolling_count(frame(spark, rows), 60).collect()}
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {r.txn_id: r.window_count for r in rolling_count(frame(spark, rows), 60).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert ny == utc == {1: 1, 2: 2, 3: 2}


def _brute_distinct(rows, minutes):
    out = {}
    for i, u, t, m, a in rows:
        if u is None or t is None:
            continue
        lo = t - dt.timedelta(minutes=minutes)
        out[i] = len({m2 for j, u2, t2, m2, a2 in rows if u2 == u and t2 is not None and m2 is not None and lo <= t2 <= t})
    return out


def test_distinct_merchants_match_brute_force_across_buckets(spark):
    rnd = random.Random(11)
    base = dt.datetime(2025, 3, 8, 22, 0, 0)
    rows = []
    for i in range(600):
        u = rnd.choice(["a", "b", None])
        t = None if rnd.random() < 0.03 else base + dt.timedelta(seconds=rnd.randrange(0, 8 * 3600) // 20 * 20)
        m = rnd.choice(["m1", "m2", "m3", "m4", "M1", " m1", None])
        rows.append((i, u, t, m, 1.0))
    for minutes in (10, 30):
        want = _brute_distinct(rows, minutes)
        for parts in (1, 5):
            got = {r.txn_id: r.window_merchants
                   for r in rolling_distinct_merchants(frame(spark, rows).repartition(parts), minutes).collect()}
            assert got == want
    flagged = {u for i, u, t, m, a in rows if _brute_distinct(rows, 30).get(i, 0) > 2}
    assert {r.user_id for r in det.merchant_shift(frame(spark, rows), 30, 2).collect()} == flagged
    from paysentinel.operators.detectors import standard_detector_hits

    shared = {r.user_id for r in standard_detector_hits(frame(spark, rows)).filter("checker_order = 8").collect()}
    assert shared == flagged


def test_detectors_move_payments_rarely(spark):
    plan = det.standard_detector_hits(frame(spark, ALL_DETECTORS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 8
