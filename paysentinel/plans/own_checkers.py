"""A monitoring run over the user's own list of checkers.

A checker is any function from transactions to hits, so rules, detectors, group models
and self-written checkers mix freely.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.operators.detectors import nighttime_high_value
from paysentinel.operators.flags import number_flags
from paysentinel.operators.hits import union_hits, with_order
from paysentinel.operators.rules import default_rule, rule_hits
from paysentinel.plans.catalog import TX_CTE, transactions
from paysentinel.plans.monitoring import NIGHTTIME_HIGH_VALUE_SQL
from paysentinel.plans.scoring import structuring_hits
from paysentinel.schema import HIT_COLUMNS
from paysentinel.session import materialize, new_scratch_path

Checker = Callable[[DataFrame], DataFrame]


def run_own_checkers(tx: DataFrame, checkers: dict[str, Checker]) -> tuple[DataFrame, DataFrame]:
    """Run named checkers in their order; returns ``(hits, summary)``.

    ``hits`` carry ``flag_no``, ``checker_order`` and the flag's ``transaction_count``.
    ``summary`` has the number of flags and hits of every checker, also of those without any.
    """
    if not checkers:
        raise ValueError("a run needs at least one checker")
    parts = [with_order(find(tx), place) for place, find in enumerate(checkers.values(), 1)]
    hits = materialize(union_hits(parts))
    flags = number_flags(hits)
    key = ["checker_order", "checker_name", "group_key"]
    numbered = hits.join(flags, key).select(
        "flag_no", *key, "reason", "confidence_score", "transaction_count", *HIT_COLUMNS[4:]
    )
    listed = tx.sparkSession.createDataFrame(list(enumerate(checkers, 1)), "checker_order int, checker string")
    found = flags.groupBy("checker_order").agg(
        F.count(F.lit(1)).alias("flags"), F.sum("transaction_count").alias("hits")
    )
    return numbered, listed.join(found, "checker_order", "left").fillna(0, ["flags", "hits"])


def own_checkers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Very large payments, structuring and large night payments in one run; the summary is stored."""
    checkers = {
        "very high value": lambda tx: rule_hits(tx, default_rule("VeryHighValueChecker")),
        "structuring": lambda tx: structuring_hits(tx, limit=200.0, margin=50.0, min_count=3),
        "night payments": nighttime_high_value,
    }
    hits, summary = run_own_checkers(materialize(transactions(spark, base_dir)), checkers)
    out = new_scratch_path(spark, "checker-summary")
    summary.write.parquet(out)
    logging.getLogger(__name__).info("the summary per checker is in %s", out)
    return hits


# Reference SQL (DuckDB) of the run and of the checkers that others do not state.
_HIT = 'txn_id, user_id, "timestamp", merchant_name, amount'

STRUCTURING_SQL = TX_CTE + f""", near AS (SELECT *, count(*) OVER (PARTITION BY user_id, "timestamp"::DATE) AS n
  FROM tx WHERE amount > 150 AND amount <= 200 AND user_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT 'StructuringChecker' AS checker_name, [user_id, strftime("timestamp", '%Y-%m-%d')] AS group_key,
  'Structuring: ' || n || ' payments just under $200 in one day' AS reason, 0.8::DOUBLE AS confidence_score, {_HIT}
FROM near WHERE n >= 3"""

AMOUNT_ZSCORE_SQL = TX_CTE + f""", known AS (SELECT * FROM tx
  WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND amount IS NOT NULL),
usable AS (SELECT user_id, "timestamp"::DATE AS day, avg(amount) AS mean, stddev_samp(amount) AS deviation
  FROM known GROUP BY 1, 2 HAVING min(amount) < max(amount) AND NOT bool_or(isinf(amount)))
SELECT 'AmountZScoreModel' AS checker_name, [user_id, strftime(day, '%Y-%m-%d')] AS group_key,
  'Amount stands out from the day' AS reason, 0.7::DOUBLE AS confidence_score,
  (amount - mean) / deviation AS score, {_HIT}
FROM (SELECT *, "timestamp"::DATE AS day FROM known) JOIN usable USING (user_id, day)
WHERE (amount - mean) / deviation > 2"""

OWN_CHECKERS_SQL = f"""WITH hits AS (
  SELECT 1 AS checker_order, * FROM ({TX_CTE} SELECT 'VeryHighValueChecker' AS checker_name, []::VARCHAR[] AS group_key,
    'Very high value transaction (>$1000)' AS reason, 0.85::DOUBLE AS confidence_score, {_HIT} FROM tx WHERE amount > 1000)
  UNION ALL SELECT 2, * FROM ({STRUCTURING_SQL})
  UNION ALL SELECT 3, * FROM ({NIGHTTIME_HIGH_VALUE_SQL})),
flags AS (SELECT checker_order, group_key, count(*) AS transaction_count, row_number() OVER (ORDER BY checker_order,
    list_transform(group_key, lambda x: {{'known': x IS NOT NULL, 'v': x}})) AS flag_no
  FROM hits GROUP BY 1, 2)
SELECT flag_no, h.checker_order, checker_name, h.group_key, reason, confidence_score, transaction_count, {_HIT}
FROM hits h JOIN flags f ON h.checker_order = f.checker_order AND h.group_key IS NOT DISTINCT FROM f.group_key"""

CARD_TESTING_SQL = TX_CTE + """, known AS (SELECT * FROM tx WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND amount IS NOT NULL)
SELECT 'CardTestingChecker' AS checker_name, [p.user_id] AS group_key,
       'Large payment after small test payments' AS reason, 0.85 AS confidence_score,
       count(*) AS test_txns, max(t."timestamp") AS last_test, p.*
FROM known p JOIN known t ON t.user_id = p.user_id AND t.amount IN (1, 5, 10)
  AND t."timestamp" < p."timestamp" AND t."timestamp" >= p."timestamp" - INTERVAL 24 HOUR
WHERE p.amount > 500
GROUP BY p.txn_id, p.user_id, p."timestamp", p.merchant_name, p.amount"""
