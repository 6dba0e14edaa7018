"""Stored profiles against each account's full history, and checkers called from SQL."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest

from paysentinel.operators.sql_checkers import from_sql, register_sql_checkers
from paysentinel.plans import profiles
from paysentinel.plans.own_checkers import run_own_checkers
from tests.fixtures import frame

SCHEMA = "txn_id long, user_id string, received_at timestamp_ntz, amount double"


def made_up_payments():
    rng = random.Random(12)
    rows, users = [], ["heavy"] * 30 + [f"u{i}" for i in range(40)] + [None, ""]
    for i in range(12000):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=rng.randrange(100 * 86400))
        amount = rng.choice([rng.lognormvariate(3, 1), rng.lognormvariate(3, 1), 5.0, None, math.nan, -3.0])
        rows.append((i, rng.choice(users), at, amount))
    return rows + rows[:50]


def test_alerts_follow_from_earlier_months(spark, tmp_path, monkeypatch):
    rows, folder = made_up_payments(), str(tmp_path / "profiles")
    payments = spark.createDataFrame(rows, SCHEMA)
    months = ["2025-01", "2025-02", "2025-03", "2025-04"]
    for month in months[:2]:
        profiles.judge_month(spark, profiles.received_in(payments, month), month, folder)
    # A run that stops before its profiles are complete leaves nothing behind.
    payments.limit(5).write.parquet(f"{folder}/2025-03/stopped/alerts")
    for month in months:
        profiles.judge_month(spark, profiles.received_in(payments, month), month, folder)
    found = {r["txn_id"]: r for r in profiles.read_alerts(spark, folder).collect()}
    known = {r for r in rows if r[1] is not None and r[3] is not None and not math.isnan(r[3])}
    history = defaultdict(list)
    for month in months:
        new = [r for r in known if f"{r[2]:%Y-%m}" == month]
        for txn_id, user_id, _, amount in new:
            amounts, n = history[user_id], len(history[user_id])
            low, high = (amounts[max(1, math.floor(0.49 * n)) - 1], amounts[min(n, math.ceil(0.51 * n)) - 1]) if n > 1 else (0, 0)
            if txn_id in found:
                assert n > 1 and amount > 3 * low
                assert found[txn_id]["history_txns"] == n and low <= found[txn_id]["profile_median"] <= high
            else:
                assert n < 2 or amount <= 3 * high
        for _, user_id, _, amount in new:
            history[user_id].append(amount)
        for amounts in history.values():
            amounts.sort()
    assert len(history["heavy"]) > profiles.SKETCH_SIZE and found
    with pytest.raises(ValueError, match="after 2025-01"):
        profiles.judge_month(spark, payments, "2024-12", folder)


def test_sql_checker_settings_ties_and_names(spark):
    register_sql_checkers(spark)
    tx = frame(spark, [
        (1, "a", "10:00:00", None, 5.0), (2, "a", "10:00:00", "Shop", 600.0), (3, "a", "11:00:00", "Shop", 600.0),
        (4, "b", "11:00:00", "Shop", 600.0), (5, "a", "12:30:00", "Shop", 900.0), (6, None, "12:00:00", "Shop", 900.0),
        (7, "a", "11:00:00", "Shop", 7.0), (8, "a", None, "Shop", 900.0),
    ])
    tx.createOrReplaceTempView("some_payments")
    found = spark.sql("SELECT txn_id, test_txns, hour(last_test) FROM card_testing(TABLE(some_payments))").collect()
    assert sorted(map(tuple, found)) == [(3, 1, 10), (5, 1, 10)]
    found = spark.sql(
        "SELECT txn_id, test_txns FROM card_testing(TABLE(some_payments), test_amounts => array(5, 7.0), large => 700, hours => 2)"
    ).collect()
    assert sorted(map(tuple, found)) == [(5, 1)]


def test_sql_checker_in_a_list_of_checkers(spark):
    tx = frame(spark, [(1, "a", "10:00:00", "S", 5.0), (2, "a", "10:05:00", "S", 600.0), (3, "b", "10:05:00", "S", 600.0)])
    hits, summary = run_own_checkers(tx, {"tests": from_sql("card_testing"), "large": from_sql("card_testing", "large => 1000")})
    assert [(r["checker_name"], r["group_key"], r["txn_id"]) for r in hits.collect()] == [("CardTestingChecker", ["a"], 2)]
    assert {r["checker"]: r["hits"] for r in summary.collect()} == {"tests": 1, "large": 0}


def test_each_account_alone_gives_its_own_rows(spark, data_root):
    from paysentinel.plans.catalog import transactions
    from paysentinel.plans.scoring import card_testing_job

    base = os.path.join(data_root, "odd")
    all_rows = {tuple(map(str, r)) for r in card_testing_job(spark, base).collect()}
    user = sorted(all_rows)[0][7]
    register_sql_checkers(spark)
    own = spark.sql("SELECT * FROM card_testing(TABLE({t}))", t=transactions(spark, base).where(f"user_id = '{user}'")).collect()
    assert {tuple(map(str, r)) for r in own} == {r for r in all_rows if r[7] == user}
