import pytest
from pyspark.sql import functions as F

from paysentinel.functions.predicates import PredicateError, all_of, any_of, field, from_spec, negate
from paysentinel.operators.aggregates import having, user_mean
from paysentinel.operators.filters import filter_field, filter_tree
from paysentinel.operators.joins import above_user_baseline
from paysentinel.operators.rules import default_rules, fused_rule_hits, predicate_rule, rule_hits
from tests.fixtures import SAMPLE, TREES, CLEAN, frame


def ids(df):
    return sorted(r.txn_id for r in df.select("txn_id").collect())


def test_predicate_trees(spark):
    tx = frame(spark, TREES)
    assert ids(tx.filter(field("amount", ">", 500))) == [2, 3]
    assert ids(tx.filter(all_of(field("amount", ">", 500), field("merchant_name", "contains", "Casino")))) == [3]
    assert ids(tx.filter(any_of(field("amount", ">", 1000), field("merchant_name", "contains", "Casino")))) == [1, 3]
    tree = all_of(
        any_of(field("amount", ">", 1000), field("merchant_name", "contains", "Tool")),
        negate(field("user_id", "==", "ida")),
    )
    assert ids(tx.filter(tree)) == [3]


def test_empty_and_or_and_double_negation(spark):
    tx = frame(spark, TREES)
    assert ids(filter_tree(tx, {"and": []})) == [1, 2, 3, 4]
    assert ids(filter_tree(tx, {"or": []})) == []
    p = {"field": "amount", "op": ">", "value": 600}
    assert ids(filter_tree(tx, {"not": {"not": p}})) == ids(filter_tree(tx, p))


def test_unknown_comparator_is_rejected():
    with pytest.raises(PredicateError):
        from_spec({"field": "amount", "op": "=>", "value": 100})


def test_contains_is_literal_and_nulls_never_match(spark):
    # Made-up merchant names with SQL pattern characters.
    tx = frame(
        spark,
        [
            (1, "u", "10:00:00", "100% Juice", 1.0),
            (2, "u", "10:00:00", "1000 Juice", 1.0),
            (3, "u", "10:00:00", "Joe's Diner", 1.0),
            (4, "u", "10:00:00", "a_b", 1.0),
            (5, "u", "10:00:00", "axb", 1.0),
            (6, None, "10:00:00", None, None),
        ],
    )
    assert ids(filter_field(tx, "merchant_name", "contains", "100%")) == [1]
    assert ids(filter_field(tx, "merchant_name", "contains", "Joe's")) == [3]
    assert ids(filter_field(tx, "merchant_name", "contains", "a_b")) == [4]
    assert ids(filter_field(tx, "merchant_name", "!=", "axb")) == [1, 2, 3, 4]
    assert ids(filter_field(tx, "amount", "contains", "1.0")) == [1, 2, 3, 4, 5]


def test_timestamp_comparison_is_by_time(spark):
    import datetime as dt

    tx = frame(
        spark,
        [(1, "u", dt.datetime(2025, 1, 31, 23, 59, 59), "m", 1.0), (2, "u", dt.datetime(2025, 1, 31, 23, 59, 59, 500000), "m", 1.0)],
    )
    assert ids(filter_field(tx, "timestamp", "<=", "2025-01-31 23:59:59")) == [1]


def test_default_rules_on_sample(spark):
    tx = frame(spark, SAMPLE)
    hits = fused_rule_hits(tx, default_rules()).collect()
    got = sorted((h.checker_order, h.txn_id) for h in hits)
    assert got == [(1, 5), (1, 6), (2, 4), (3, 4), (3, 6), (4, 6), (5, 2)]


def test_fused_rules_equal_separate_rules(spark):
    tx = frame(spark, SAMPLE + [(11, "gus", "01:00:00", "Crypto Casino", 10.0), (12, None, None, None, None)])
    fused = {(h.checker_name, h.txn_id, h.reason, h.confidence_score) for h in fused_rule_hits(tx, default_rules()).collect()}
    separate = set()
    for rule in default_rules():
        separate |= {(h.checker_name, h.txn_id, h.reason, h.confidence_score) for h in rule_hits(tx, rule).collect()}
    assert fused == separate


def test_no_flags_on_clean_rows(spark):
    assert fused_rule_hits(frame(spark, CLEAN), default_rules()).count() == 0


def test_predicate_rule_defaults(spark):
    hits = predicate_rule(frame(spark, SAMPLE), "Big", field("amount", ">", 1000), "big").collect()
    assert [(h.txn_id, h.confidence_score, list(h.group_key)) for h in hits] == [(6, 0.8, [])]


def test_aggregate_conditions(spark):
    tx = frame(spark, SAMPLE)
    counts = {r.user_id: (r.n, round(r.total, 2)) for r in having(
        tx, ["user_id"], F.count(F.lit(1)), ">", 1, "n", extra={"total": F.sum("amount")}).collect()}
    assert counts == {"ada": (3, 564.0), "ben": (2, 1010.0), "cleo": (2, 1020.01)}
    assert sorted(r.user_id for r in having(tx, ["user_id"], F.sum("amount"), ">", 200, "s").collect()) == [
        "ada", "ben", "cleo"]
    assert sorted(r.user_id for r in having(tx, ["user_id"], "COUNT(DISTINCT merchant_name)", ">=", 2, "d").collect()) == [
        "ada", "ben"]
    nested = having(tx, ["user_id"], F.count(F.lit(1)), ">", 1, "n", where="amount > 15").collect()
    assert [(r.user_id, r.n) for r in sorted(nested)] == [("ada", 2), ("cleo", 2)]
    summary = tx.agg(F.count(F.lit(1)).alias("n"), F.round(F.sum("amount"), 2).alias("s")).first()
    assert (summary.n, summary.s) == (9, 2801.51)


def test_above_user_mean(spark):
    rows = above_user_baseline(frame(spark, SAMPLE), 2.0).collect()
    assert [(r.txn_id, round(r.user_mean, 2)) for r in rows] == [(2, 188.0)]
    means = {r.user_id: r.n_amounts for r in user_mean(frame(spark, SAMPLE)).collect()}
    assert means["ada"] == 3
