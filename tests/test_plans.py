"""Plan shapes that matter at scale."""

import re

from paysentinel.operators.rules import default_rules, fused_rule_hits
from paysentinel.operators.windows import rolling_count
from tests.fixtures import SAMPLE, frame


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fused_rules_need_no_shuffle(spark):
    plan = plan_text(fused_rule_hits(frame(spark, SAMPLE), default_rules()))
    assert "Exchange" not in plan


def test_rolling_window_is_keyed_by_account_and_time_bucket(spark):
    plan = plan_text(rolling_count(frame(spark, SAMPLE), 10))
    assert "_bucket" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_rules_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "tx.parquet")
    frame(spark, SAMPLE).write.parquet(path)
    plan = plan_text(fused_rule_hits(spark.read.parquet(path), default_rules()))
    assert "PushedFilters: [Or(" in plan


def test_medians_count_equal_amounts_before_an_account_meets(spark):
    from paysentinel.operators.aggregates import user_median

    tx = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 4.0), ("a", 9.0), ("a", None), ("b", 3.0)], "user_id string, amount double")
    assert [tuple(r) for r in user_median(tx).collect()] == [("a", 2.5, 4)]
    plan = user_median(tx)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id#\d+, amount#\d+|hashpartitioning\(user_id#\d+, knownfloatingpointnormalized", plan)
