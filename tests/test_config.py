"""Configuration rows with malformed parameters are rejected with a reason, and the others run."""

import pytest

from paysentinel.plans.monitoring import configured_checker_hits
from tests.fixtures import frame

ROWS = "checker_order int, checker_name string, kind string, params string, reason string, confidence double, enabled boolean"
BAD = {
    "text against a number": ("predicate", '{"field": "amount", "op": ">", "value": "abc"}', "does not suit amount"),
    "number against text": ("predicate", '{"not": {"field": "merchant_name", "op": "==", "value": 5}}', "does not suit merchant_name"),
    "no time": ("predicate", '{"and": [{"field": "timestamp", "op": ">", "value": "soon"}]}', "does not suit timestamp"),
    "misspelt": ("velocity", '{"time_window_minutes": 10, "treshold": 1}', "unknown parameter treshold"),
    "missing": ("median_anomaly", "{}", "parameter multiplier is missing"),
    "text for a number": ("unusual_merchant", '{"multiplier": "2"}', "must be a number"),
}


@pytest.mark.parametrize("case", BAD)
def test_malformed_rows_are_rejected(spark, case):
    kind, params, problem = BAD[case]
    rows = [
        (1, "bad", kind, params, "r", 0.5, True),
        (2, "good", "predicate", '{"field": "amount", "op": ">", "value": 10}', "r", 0.5, True),
    ]
    tx = frame(spark, [(1, "a", "10:00:00", "Shop", 20.0), (2, "a", "10:01:00", "Shop", 5.0)])
    hits, rejected = configured_checker_hits(tx, spark.createDataFrame(rows, ROWS))
    assert [(r["checker_name"], r["txn_id"]) for r in hits.collect()] == [("good", 1)]
    [row] = rejected.collect()
    assert row["checker_name"] == "bad" and problem in row["problem"]
