"""Row rules: a named predicate whose matches all form one flag.

The five default rules are evaluated together in one pass: a single scan, a
filter on the OR of the rules (pushed to the Parquet reader), and an explode
of the rules each row matches.  No shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.predicates import any_of, from_spec, matches
from paysentinel.operators.hits import as_hits, empty_key
from paysentinel.schema import TXN_COLUMNS

DEFAULT_CONFIDENCE = 0.8


@dataclass(frozen=True)
class Rule:
    checker_order: int
    name: str
    condition: Column
    reason: str
    confidence: float = DEFAULT_CONFIDENCE


# The default rule set, in run order: (order, name, predicate tree, reason, confidence).
DEFAULT_RULE_SPECS = [
    (1, "HighValueChecker", {"field": "amount", "op": ">", "value": 500},
     "High value transaction (>$500)", 0.75),
    (2, "RoundAmountTestChecker",
     {"or": [{"field": "amount", "op": "==", "value": 1.0},
             {"field": "amount", "op": "==", "value": 5.0},
             {"field": "amount", "op": "==", "value": 10.0}]},
     "Round test amount detected ($1, $5, or $10)", 0.65),
    (3, "CryptoMerchantChecker",
     {"or": [{"field": "merchant_name", "op": "contains", "value": "Bitcoin"},
             {"field": "merchant_name", "op": "contains", "value": "Crypto"},
             {"field": "merchant_name", "op": "contains", "value": "Casino"}]},
     "High-risk merchant category detected", 0.70),
    (4, "VeryHighValueChecker", {"field": "amount", "op": ">", "value": 1000},
     "Very high value transaction (>$1000)", 0.85),
    (5, "HighRiskComboChecker",
     {"and": [{"field": "amount", "op": ">", "value": 200},
              {"or": [{"field": "merchant_name", "op": "contains", "value": "Electronics"},
                      {"field": "merchant_name", "op": "contains", "value": "Best Buy"},
                      {"field": "merchant_name", "op": "contains", "value": "Apple"}]}]},
     "High-value electronics purchase (common fraud target)", 0.72),
]


def default_rules() -> list[Rule]:
    return [Rule(o, n, from_spec(s), r, c) for o, n, s, r, c in DEFAULT_RULE_SPECS]


def default_rule(name: str) -> Rule:
    for rule in default_rules():
        if rule.name == name:
            return rule
    raise KeyError(name)


def predicate_rule(
    tx: DataFrame,
    name: str,
    predicate: Column | dict,
    reason: str,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """All rows matching ``predicate`` as hits of one flag (empty group key)."""
    cond = predicate if isinstance(predicate, Column) else from_spec(predicate)
    return as_hits(tx.filter(cond), name, empty_key(), reason, confidence)


def rule_hits(tx: DataFrame, rule: Rule) -> DataFrame:
    return predicate_rule(tx, rule.name, rule.condition, rule.reason, rule.confidence)


def fused_rule_hits(
    tx: DataFrame, rules: list[Rule], carry: list[str] | None = None, filter_first: bool = True
) -> DataFrame:
    """Hits of several rules from one scan, one row per (rule, matching row).

    Rows matching no rule are dropped by a filter on the OR of all rules, which
    Catalyst can push into the scan; each survivor is exploded into the rules
    it matches.  ``carry`` names extra input columns kept after the hit columns.
    ``filter_first=False`` skips that filter when the caller has already
    applied a pushable one (rows matching no rule explode to nothing anyway).
    """
    carry = list(carry or [])
    if not rules:
        return tx.sparkSession.createDataFrame([], _run_hit_schema(tx, carry))
    tagged = F.array_compact(
        F.array(
            *[
                F.when(
                    matches(r.condition),
                    F.struct(
                        F.lit(r.checker_order).cast("int").alias("checker_order"),
                        F.lit(r.name).alias("checker_name"),
                        F.lit(r.reason).alias("reason"),
                        F.lit(float(r.confidence)).alias("confidence_score"),
                    ),
                )
                for r in rules
            ]
        )
    )
    source = tx.filter(any_of(*[r.condition for r in rules])) if filter_first else tx
    exploded = source.select(
        *TXN_COLUMNS, *carry, F.explode(tagged).alias("_rule")
    )
    return exploded.select(
        F.col("_rule.checker_order").alias("checker_order"),
        F.col("_rule.checker_name").alias("checker_name"),
        empty_key().alias("group_key"),
        F.col("_rule.reason").alias("reason"),
        F.col("_rule.confidence_score").alias("confidence_score"),
        *TXN_COLUMNS,
        *carry,
    )


def _run_hit_schema(tx: DataFrame, carry: list[str]):
    from pyspark.sql import types as T

    fields = [
        T.StructField("checker_order", T.IntegerType()),
        T.StructField("checker_name", T.StringType()),
        T.StructField("group_key", T.ArrayType(T.StringType())),
        T.StructField("reason", T.StringType()),
        T.StructField("confidence_score", T.DoubleType()),
    ]
    fields += [tx.schema[c] for c in TXN_COLUMNS + carry]
    return T.StructType(fields)

