"""A monitoring run: rules and detectors over the transactions, as hits.

Row checkers (predicates and SQL conditions) are fused into one pass over
the data; detectors each add one user-keyed plan.  The clean-transaction
de-duplication is shared by all of them (Spark reuses the identical exchange).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.operators import detectors as det
from paysentinel.operators.hits import union_hits, with_order
from paysentinel.functions.predicates import any_of
from paysentinel.operators.rules import Rule, fused_rule_hits
from paysentinel.plans.catalog import TX_CTE, rowwise, table, transactions
from paysentinel.plans.config import (
    ROW_KINDS,
    detector_for,
    detector_settings,
    load_specs,
    rejected_rows,
)
from paysentinel.schema import RUN_HIT_COLUMNS
from paysentinel.session import materialize, new_scratch_path


def configured_default_rules(config: DataFrame, probe: DataFrame) -> list[Rule]:
    """The five default rules as configured in rows 1 to 5 of ``checker_config``."""
    specs = load_specs(config.filter(F.col("checker_order").between(1, 5)), probe)
    bad = [s for s in specs if not s.valid or s.kind not in ROW_KINDS]
    if bad:
        raise ValueError(f"default rules are misconfigured: {[(s.checker_name, s.problems) for s in bad]}")
    return [Rule(s.checker_order, s.checker_name, s.condition, s.reason, s.confidence) for s in specs]


def default_rule_hits(
    tx: DataFrame, config: DataFrame, rules: list[Rule] | None = None, filter_first: bool = True
) -> DataFrame:
    """The five default rules, as configured in rows 1 to 5 of ``checker_config``."""
    chosen = rules if rules is not None else configured_default_rules(config, tx)
    return fused_rule_hits(tx, chosen, filter_first=filter_first)


def detector_hits(tx: DataFrame) -> DataFrame:
    """All six detectors at their standard settings, checker_order 6 to 11."""
    return det.standard_detector_hits(tx)


def run_hits(tx: DataFrame, config: DataFrame) -> DataFrame:
    """Hits of the standard run: default rules together with the detectors."""
    return default_rule_hits(tx, config).select(*RUN_HIT_COLUMNS).unionByName(detector_hits(tx))


def run_hits_from_payments(payments: DataFrame, config: DataFrame, tx: DataFrame | None = None) -> DataFrame:
    """The standard run straight from raw payments.

    Row-local checkers (rules, night-time) see the projected rows and drop
    redelivered copies after matching; the others read the de-duplicated
    transactions ``tx``, materialized once and shared by all of them.
    """
    from paysentinel.sources.payments import drop_redelivered, normalize_transactions, projected_transactions

    if tx is None:
        tx = materialize(normalize_transactions(payments))
    rules = configured_default_rules(config, tx)
    raw = projected_transactions(payments.filter(any_of(*[r.condition for r in rules])))
    rule_hits = default_rule_hits(raw, config, rules, filter_first=False).select(*RUN_HIT_COLUMNS)
    rule_hits = drop_redelivered(rule_hits)
    return rule_hits.unionByName(det.standard_detector_hits(tx))


def configured_checker_hits(tx: DataFrame, config: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run every enabled, valid, non-model checker of ``config``.

    Returns ``(hits, rejected)``; ``rejected`` lists the configuration rows
    that failed validation, with the problem found.
    """
    specs = load_specs(config, tx)
    spark = tx.sparkSession
    runnable = [s for s in specs if s.valid and s.enabled]
    rules = [
        Rule(s.checker_order, s.checker_name, s.condition, s.reason, float(s.confidence))
        for s in runnable
        if s.kind in ROW_KINDS
    ]
    parts = [fused_rule_hits(tx, rules)] if rules else []
    for s in runnable:
        if s.kind in ROW_KINDS or s.kind == "model":
            continue
        fn = detector_for(s)
        hits = fn(tx, **detector_settings(s), name=s.checker_name, confidence=float(s.confidence))
        parts.append(with_order(hits, s.checker_order))
    if not parts:
        hits = spark.createDataFrame([], fused_rule_hits(tx, []).schema)
    else:
        hits = union_hits(parts)
    return hits, rejected_rows(spark, specs)


# ---------------------------------------------------------------- jobs
def default_rule_hits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    config = table(spark, base_dir, "checker_config")
    rules = configured_default_rules(config, transactions(spark, base_dir))
    return rowwise(
        spark,
        base_dir,
        lambda tx: default_rule_hits(tx, config, rules, filter_first=False),
        any_of(*[r.condition for r in rules]),
    )


def detector_hits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return detector_hits(materialize(transactions(spark, base_dir)))


def run_hits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_hits_from_payments(table(spark, base_dir, "payments"), table(spark, base_dir, "checker_config"))


def configured_checker_hits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits of the enabled checkers; rejected configuration rows are stored with their problem."""
    tx = materialize(transactions(spark, base_dir))
    hits, rejected = configured_checker_hits(tx, table(spark, base_dir, "checker_config"))
    out = new_scratch_path(spark, "rejected-checkers")
    rejected.write.parquet(out)
    logging.getLogger(__name__).info("rejected checkers are in %s", out)
    return hits


def configured_checker_rejections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rejected = configured_checker_hits(
        transactions(spark, base_dir), table(spark, base_dir, "checker_config")
    )
    return rejected


# Reference SQL of the detectors at their standard settings (DuckDB).
_HIT = 'txn_id, user_id, "timestamp", merchant_name, amount'

VELOCITY_SPIKE_SQL = TX_CTE + f""", w AS (SELECT user_id, count(*) OVER (PARTITION BY user_id ORDER BY "timestamp"
  RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS c FROM tx
  WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT 'VelocityChecker' AS checker_name, [user_id] AS group_key,
  'Velocity spike: >3 txns in 10 min window' AS reason, 0.85::DOUBLE AS confidence_score, {_HIT}
FROM tx WHERE user_id IN (SELECT user_id FROM w WHERE c > 3)"""

MERCHANT_REPETITION_SQL = TX_CTE + f""", w AS (SELECT user_id, merchant_name, count(*) OVER (
  PARTITION BY user_id, merchant_name ORDER BY "timestamp"
  RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS c FROM tx
  WHERE user_id IS NOT NULL AND merchant_name IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT 'MerchantRepetitionChecker' AS checker_name, [user_id, merchant_name] AS group_key,
  'Excessive txns at ' || merchant_name || ': >5 in 24h window' AS reason, 0.85::DOUBLE AS confidence_score, {_HIT}
FROM tx WHERE EXISTS (SELECT 1 FROM w WHERE w.user_id = tx.user_id AND w.merchant_name = tx.merchant_name
  AND w.c > 5)"""

MERCHANT_SHIFT_SQL = TX_CTE + f""", w AS (SELECT a.txn_id, a.user_id, count(DISTINCT b.merchant_name) AS c
  FROM tx a JOIN tx b ON a.user_id = b.user_id
   AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 30 MINUTE AND a."timestamp"
  GROUP BY a.txn_id, a.user_id)
SELECT 'GeographicShiftChecker' AS checker_name, [user_id] AS group_key,
  'Rapid geographic shift: >2 merchants in 30 min' AS reason, 0.85::DOUBLE AS confidence_score, {_HIT}
FROM tx WHERE user_id IN (SELECT user_id FROM w WHERE c > 2)"""

MEDIAN_ANOMALY_SQL = TX_CTE + f""", s AS (SELECT user_id, median(amount) AS med FROM tx
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2)
SELECT 'HighValueAnomalyChecker' AS checker_name, [user_id] AS group_key,
  printf('Transaction exceeds 3.0x user median ($%.2f)', med) AS reason, 0.85::DOUBLE AS confidence_score, {_HIT}
FROM tx JOIN s USING (user_id) WHERE amount > 3.0 * med"""

NIGHTTIME_HIGH_VALUE_SQL = TX_CTE + f"""SELECT 'NighttimeChecker' AS checker_name, [user_id] AS group_key,
  'High-value ($1000.0+) nighttime txn (2-5 AM)' AS reason, 0.88::DOUBLE AS confidence_score, {_HIT}
FROM tx WHERE hour("timestamp") >= 2 AND hour("timestamp") < 5 AND amount >= 1000.0"""

UNUSUAL_MERCHANT_SQL = TX_CTE + f""", m AS (SELECT user_id, avg(amount::DECIMAL(38,6))::DOUBLE AS mean FROM tx GROUP BY user_id),
o AS (SELECT user_id, merchant_name FROM tx WHERE user_id IS NOT NULL AND merchant_name IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) = 1)
SELECT 'UnusualMerchantChecker' AS checker_name, [user_id] AS group_key,
  printf('New merchant with 2.0x avg amount ($%.2f)', mean) AS reason, 0.82::DOUBLE AS confidence_score, {_HIT}
FROM tx JOIN o USING (user_id, merchant_name) JOIN m USING (user_id) WHERE amount > 2.0 * mean"""

_RULES_SQL = [
    (1, "HighValueChecker", "High value transaction (>$500)", 0.75, "amount > 500"),
    (2, "RoundAmountTestChecker", "Round test amount detected ($1, $5, or $10)", 0.65,
     "amount IN (1.0, 5.0, 10.0)"),
    (3, "CryptoMerchantChecker", "High-risk merchant category detected", 0.70,
     "contains(merchant_name, 'Bitcoin') OR contains(merchant_name, 'Crypto') OR contains(merchant_name, 'Casino')"),
    (4, "VeryHighValueChecker", "Very high value transaction (>$1000)", 0.85, "amount > 1000"),
    (5, "HighRiskComboChecker", "High-value electronics purchase (common fraud target)", 0.72,
     "amount > 200 AND (contains(merchant_name, 'Electronics') OR contains(merchant_name, 'Best Buy') "
     "OR contains(merchant_name, 'Apple'))"),
]

DEFAULT_RULE_HITS_SQL = TX_CTE + "\nUNION ALL\n".join(
    f"""SELECT {o}::INT AS checker_order, '{n}' AS checker_name, []::VARCHAR[] AS group_key, '{r}' AS reason,
  {c}::DOUBLE AS confidence_score, {_HIT} FROM tx WHERE {w}"""
    for o, n, r, c, w in _RULES_SQL
)


def _body(sql: str) -> str:
    return sql[len(TX_CTE):]


DETECTOR_HITS_SQL = TX_CTE.rstrip() + ", " + ", ".join(
    f"d{i} AS (" + (
        "WITH " + _body(s)[2:] if _body(s).startswith(", ") else _body(s)
    ) + ")"
    for i, s in enumerate(
        [VELOCITY_SPIKE_SQL, MERCHANT_REPETITION_SQL, MERCHANT_SHIFT_SQL, MEDIAN_ANOMALY_SQL,
         NIGHTTIME_HIGH_VALUE_SQL, UNUSUAL_MERCHANT_SQL]
    )
) + "\n" + "\nUNION ALL\n".join(f"SELECT {6 + i}::INT AS checker_order, * FROM d{i}" for i in range(6))


def velocity_spike_job(spark, base_dir):
    return det.velocity_spike(transactions(spark, base_dir))


def merchant_repetition_job(spark, base_dir):
    return det.merchant_repetition(transactions(spark, base_dir))


def merchant_shift_job(spark, base_dir):
    return det.merchant_shift(transactions(spark, base_dir))


def median_anomaly_job(spark, base_dir):
    return det.median_anomaly(transactions(spark, base_dir))


def nighttime_high_value_job(spark, base_dir):
    # Raw-column pre-filter (hours 2 to 5, amount from 1000) that Parquet can use.
    return rowwise(spark, base_dir, det.nighttime_high_value, F.col("amount") >= F.lit(1000.0))


def unusual_merchant_job(spark, base_dir):
    return det.unusual_merchant(transactions(spark, base_dir))

# The configured run over the checker table as shipped: rules 1-5, detectors
# 6-11, and the enabled extra row checkers (14-17, 22; 20 matches nothing).
_EXTRA_RULES_SQL = [
    (14, "RefundOrZero", "Zero or negative amount", 0.50, "amount <= 0"),
    (15, "NotHouseAccountLarge", "Large or casino spend outside the house account", 0.60,
     "NOT (user_id = 'user_999000001') AND (amount >= 2500 OR contains(merchant_name, 'Casino'))"),
    (16, "PercentLiteral", "Literal percent sign in merchant", 0.10, "contains(merchant_name, '100%')"),
    (17, "QuotedName", "Apostrophe match", 0.10, "contains(merchant_name, 'Joe''s')"),
    (22, "SqlNightCasino", "Casino spend after midnight", 0.80,
     'hour("timestamp") BETWEEN 0 AND 4 AND merchant_name LIKE \'%Casino%\''),
]

CONFIGURED_CHECKER_HITS_SQL = (
    "SELECT * FROM (" + DEFAULT_RULE_HITS_SQL + ")\nUNION ALL SELECT * FROM ("
    + TX_CTE + "\nUNION ALL\n".join(
        f"""SELECT {o}::INT AS checker_order, '{n}' AS checker_name, []::VARCHAR[] AS group_key, '{r}' AS reason,
  {c}::DOUBLE AS confidence_score, {_HIT} FROM tx WHERE {w}"""
        for o, n, r, c, w in _EXTRA_RULES_SQL
    )
    + ")\nUNION ALL SELECT * FROM (" + DETECTOR_HITS_SQL + ")"
)
