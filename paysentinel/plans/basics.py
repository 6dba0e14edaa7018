"""Jobs over the clean transactions: projections, filters, predicate trees,
rules, aggregates, joins, windows and report scalars.

Each ``*_job(spark, base_dir)`` runs one operator with its standard settings
over the ``payments`` table; the ``*_SQL`` constants state the same result in
DuckDB SQL over the raw tables and serve as test oracles.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentinel.functions.predicates import any_of, field, from_spec
from paysentinel.functions.text import money_text, timestamp_text
from paysentinel.functions.timecols import epoch_micros, hour_of_day
from paysentinel.operators import aggregates as agg
from paysentinel.operators.filters import filter_field, filter_sql, filter_tree
from paysentinel.operators.joins import above_user_baseline, expand_to_history, one_off_with_baseline
from paysentinel.operators.rules import default_rule, predicate_rule, rule_hits
from paysentinel.operators.windows import rolling_count, rolling_distinct_merchants, rolling_pair_count
from paysentinel.plans.catalog import TX_CTE, rowwise, table, transactions

TX_SELECT = 'SELECT txn_id, user_id, "timestamp", merchant_name, amount FROM tx'


# ---------------------------------------------------------------- projection
def normalize_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions(spark, base_dir)


NORMALIZE_TRANSACTIONS_SQL = TX_CTE + TX_SELECT


def table_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.table_summary(table(spark, base_dir, "payments"))


TABLE_SUMMARY_SQL = TX_CTE + """
SELECT (SELECT count(*) FROM payments) AS stored_rows, count(*) AS transactions,
       sum(amount::DECIMAL(38,6))::DOUBLE AS total_amount, count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM tx
"""


# ------------------------------------------------------------------- filters
def filter_gt_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: filter_field(tx, "amount", ">", 500), field("amount", ">", 500))


def filter_lt_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: filter_field(tx, "amount", "<", 1.0), field("amount", "<", 1.0))


def filter_ge_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: filter_field(tx, "amount", ">=", 1000), field("amount", ">=", 1000))


def filter_le_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: filter_field(tx, "timestamp", "<=", "2025-01-31 23:59:59"), field("timestamp", "<=", "2025-01-31 23:59:59"))


def filter_eq_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: filter_field(tx, "amount", "==", 10.0), field("amount", "==", 10.0))


def filter_ne_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: filter_field(tx, "merchant_name", "!=", "Starlight Coffee"), field("merchant_name", "!=", "Starlight Coffee"))


def filter_contains_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: filter_field(tx, "merchant_name", "contains", "Casino"), field("merchant_name", "contains", "Casino"))


FILTER_GT_SQL = TX_CTE + TX_SELECT + " WHERE amount > 500"
FILTER_LT_SQL = TX_CTE + TX_SELECT + " WHERE amount < 1.0"
FILTER_GE_SQL = TX_CTE + TX_SELECT + " WHERE amount >= 1000"
FILTER_LE_SQL = TX_CTE + TX_SELECT + " WHERE \"timestamp\" <= TIMESTAMP '2025-01-31 23:59:59'"
FILTER_EQ_SQL = TX_CTE + TX_SELECT + " WHERE amount = 10.0"
FILTER_NE_SQL = TX_CTE + TX_SELECT + " WHERE merchant_name <> 'Starlight Coffee'"
FILTER_CONTAINS_SQL = TX_CTE + TX_SELECT + " WHERE contains(merchant_name, 'Casino')"


# ----------------------------------------------------------- predicate trees
PREDICATE_AND_TREE = {
    "and": [
        {"field": "amount", "op": ">", "value": 500},
        {"field": "merchant_name", "op": "contains", "value": "Electronics"},
        {"and": [{"field": "timestamp", "op": ">=", "value": "2025-03-01 00:00:00"}]},
    ]
}
PREDICATE_OR_TREE = {
    "or": [
        {"field": "amount", "op": ">", "value": 1000},
        {"field": "merchant_name", "op": "contains", "value": "Bitcoin"},
        {"or": [{"field": "amount", "op": "==", "value": 1.0}]},
    ]
}
PREDICATE_NOT_TREE = {
    "and": [
        {"or": [
            {"field": "amount", "op": ">", "value": 1000},
            {"field": "merchant_name", "op": "contains", "value": "Casino"},
        ]},
        {"not": {"field": "user_id", "op": "==", "value": "user_999000001"}},
    ]
}


def predicate_and_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: filter_tree(tx, PREDICATE_AND_TREE), from_spec(PREDICATE_AND_TREE))


def predicate_or_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: filter_tree(tx, PREDICATE_OR_TREE), from_spec(PREDICATE_OR_TREE))


def predicate_not_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: filter_tree(tx, PREDICATE_NOT_TREE), from_spec(PREDICATE_NOT_TREE))


PREDICATE_AND_SQL = TX_CTE + TX_SELECT + """ WHERE amount > 500
  AND contains(merchant_name, 'Electronics') AND "timestamp" >= TIMESTAMP '2025-03-01 00:00:00'"""
PREDICATE_OR_SQL = TX_CTE + TX_SELECT + """ WHERE amount > 1000
  OR contains(merchant_name, 'Bitcoin') OR amount = 1.0"""
PREDICATE_NOT_SQL = TX_CTE + TX_SELECT + """ WHERE (amount > 1000 OR contains(merchant_name, 'Casino'))
  AND NOT (user_id = 'user_999000001')"""


def filter_sql_condition_job(spark, base_dir):
    """The SQL condition stored for the ``SqlNightCasino`` checker."""
    config = table(spark, base_dir, "checker_config")
    row = config.filter(F.col("checker_name") == "SqlNightCasino").select("params").first()
    condition = json.loads(row["params"])["condition"]
    return rowwise(spark, base_dir, lambda tx: filter_sql(tx, condition), F.expr(condition))


FILTER_SQL_CONDITION_SQL = TX_CTE + TX_SELECT + """ WHERE hour("timestamp") BETWEEN 0 AND 4
  AND merchant_name LIKE '%Casino%'"""


# --------------------------------------------------------------------- rules
def predicate_rule_job(spark, base_dir):
    cond = any_of(field("amount", ">=", 2500), field("merchant_name", "contains", "Casino"))
    return rowwise(spark, base_dir, lambda tx: predicate_rule(tx, "LargeOrCasino", cond, "Large or casino spend"), cond)


PREDICATE_RULE_SQL = TX_CTE + """SELECT 'LargeOrCasino' AS checker_name, []::VARCHAR[] AS group_key,
  'Large or casino spend' AS reason, 0.8::DOUBLE AS confidence_score,
  txn_id, user_id, "timestamp", merchant_name, amount
FROM tx WHERE amount >= 2500 OR contains(merchant_name, 'Casino')"""


def rule_high_value_job(spark, base_dir):
    rule = default_rule("HighValueChecker")
    return rowwise(spark, base_dir, lambda tx: rule_hits(tx, rule), rule.condition)


def rule_round_amount_job(spark, base_dir):
    rule = default_rule("RoundAmountTestChecker")
    return rowwise(spark, base_dir, lambda tx: rule_hits(tx, rule), rule.condition)


def rule_risky_merchant_job(spark, base_dir):
    rule = default_rule("CryptoMerchantChecker")
    return rowwise(spark, base_dir, lambda tx: rule_hits(tx, rule), rule.condition)


def rule_very_high_value_job(spark, base_dir):
    rule = default_rule("VeryHighValueChecker")
    return rowwise(spark, base_dir, lambda tx: rule_hits(tx, rule), rule.condition)


def rule_electronics_combo_job(spark, base_dir):
    rule = default_rule("HighRiskComboChecker")
    return rowwise(spark, base_dir, lambda tx: rule_hits(tx, rule), rule.condition)


def _rule_sql(name, reason, conf, where):
    return TX_CTE + f"""SELECT '{name}' AS checker_name, []::VARCHAR[] AS group_key,
  '{reason}' AS reason, {conf}::DOUBLE AS confidence_score,
  txn_id, user_id, "timestamp", merchant_name, amount FROM tx WHERE {where}"""


RULE_HIGH_VALUE_SQL = _rule_sql("HighValueChecker", "High value transaction (>$500)", 0.75, "amount > 500")
RULE_ROUND_AMOUNT_SQL = _rule_sql(
    "RoundAmountTestChecker", "Round test amount detected ($1, $5, or $10)", 0.65, "amount IN (1.0, 5.0, 10.0)"
)
RULE_RISKY_MERCHANT_SQL = _rule_sql(
    "CryptoMerchantChecker", "High-risk merchant category detected", 0.70,
    "contains(merchant_name, 'Bitcoin') OR contains(merchant_name, 'Crypto') OR contains(merchant_name, 'Casino')",
)
RULE_VERY_HIGH_VALUE_SQL = _rule_sql(
    "VeryHighValueChecker", "Very high value transaction (>$1000)", 0.85, "amount > 1000"
)
RULE_ELECTRONICS_COMBO_SQL = _rule_sql(
    "HighRiskComboChecker", "High-value electronics purchase (common fraud target)", 0.72,
    "amount > 200 AND (contains(merchant_name, 'Electronics') OR contains(merchant_name, 'Best Buy') "
    "OR contains(merchant_name, 'Apple'))",
)


# ---------------------------------------------------------------- aggregates
def having_count_job(spark, base_dir):
    return agg.having(transactions(spark, base_dir), ["user_id"], F.count(F.lit(1)), ">", 100, "txn_count")


def having_sum_job(spark, base_dir):
    return agg.having(transactions(spark, base_dir), ["user_id"], agg.exact_sum("amount"), ">", 10000, "total_amount")


def having_distinct_job(spark, base_dir):
    return agg.having(
        transactions(spark, base_dir), ["user_id"], F.count_distinct("merchant_name"), ">=", 40,
        "distinct_merchants",
    )


def where_having_job(spark, base_dir):
    return agg.having(
        transactions(spark, base_dir), ["user_id"], F.count(F.lit(1)), ">", 5, "txn_count",
        where=F.col("amount") > 200,
        extra={"total_amount": agg.exact_sum("amount"), "max_amount": F.max("amount")},
    )


HAVING_COUNT_SQL = TX_CTE + "SELECT user_id, count(*) AS txn_count FROM tx GROUP BY user_id HAVING count(*) > 100"
HAVING_SUM_SQL = TX_CTE + "SELECT user_id, sum(amount::DECIMAL(38,6))::DOUBLE AS total_amount FROM tx GROUP BY user_id HAVING sum(amount::DECIMAL(38,6)) > 10000"
HAVING_DISTINCT_SQL = TX_CTE + """SELECT user_id, count(DISTINCT merchant_name) AS distinct_merchants
FROM tx GROUP BY user_id HAVING count(DISTINCT merchant_name) >= 40"""
WHERE_HAVING_SQL = TX_CTE + """SELECT user_id, count(*) AS txn_count, sum(amount::DECIMAL(38,6))::DOUBLE AS total_amount,
  max(amount) AS max_amount FROM tx WHERE amount > 200 GROUP BY user_id HAVING count(*) > 5"""


def user_mean_job(spark, base_dir):
    return agg.user_mean(transactions(spark, base_dir))


def user_median_job(spark, base_dir):
    return agg.user_median(transactions(spark, base_dir))


def one_off_merchants_job(spark, base_dir):
    return agg.one_off_merchants(transactions(spark, base_dir))


USER_MEAN_SQL = TX_CTE + """SELECT user_id, avg(amount::DECIMAL(38,6))::DOUBLE AS mean_amount, count(amount) AS n_amounts
FROM tx WHERE user_id IS NOT NULL GROUP BY user_id"""
USER_MEDIAN_SQL = TX_CTE + """SELECT user_id, median(amount) AS median_amount, count(amount) AS n_amounts
FROM tx WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2"""
ONE_OFF_MERCHANTS_SQL = TX_CTE + """SELECT user_id, merchant_name, min(txn_id) AS txn_id FROM tx
WHERE user_id IS NOT NULL AND merchant_name IS NOT NULL
GROUP BY user_id, merchant_name HAVING count(*) = 1"""


# --------------------------------------------------------------------- joins
def flagged_user_history_job(spark, base_dir):
    tx = transactions(spark, base_dir)
    keys = tx.filter((F.col("amount") > 1000) & F.col("user_id").isNotNull()).select("user_id").distinct()
    return expand_to_history(tx, keys, ["user_id"])


def flagged_pair_history_job(spark, base_dir):
    tx = transactions(spark, base_dir)
    pair = ["user_id", "merchant_name"]
    keys = (
        tx.filter((F.col("amount") > 1000) & F.col("user_id").isNotNull() & F.col("merchant_name").isNotNull())
        .select(*pair)
        .distinct()
    )
    return expand_to_history(tx, keys, pair)


def above_user_baseline_job(spark, base_dir):
    return above_user_baseline(transactions(spark, base_dir), 2.0)


def one_off_with_baseline_job(spark, base_dir):
    return one_off_with_baseline(transactions(spark, base_dir), 2.0)


FLAGGED_USER_HISTORY_SQL = TX_CTE + TX_SELECT + """ WHERE user_id IN
  (SELECT user_id FROM tx WHERE amount > 1000 AND user_id IS NOT NULL)"""
FLAGGED_PAIR_HISTORY_SQL = TX_CTE + TX_SELECT + """ WHERE EXISTS (SELECT 1 FROM tx f
  WHERE f.amount > 1000 AND f.user_id = tx.user_id AND f.merchant_name = tx.merchant_name)"""
ABOVE_USER_BASELINE_SQL = TX_CTE + """, m AS (SELECT user_id, avg(amount::DECIMAL(38,6))::DOUBLE AS user_mean FROM tx GROUP BY user_id)
SELECT tx.txn_id, tx.user_id, tx."timestamp", tx.merchant_name, tx.amount, m.user_mean
FROM tx JOIN m USING (user_id) WHERE tx.amount > 2 * m.user_mean"""
ONE_OFF_WITH_BASELINE_SQL = TX_CTE + """, m AS (SELECT user_id, avg(amount::DECIMAL(38,6))::DOUBLE AS user_mean FROM tx GROUP BY user_id),
o AS (SELECT user_id, merchant_name FROM tx WHERE user_id IS NOT NULL AND merchant_name IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) = 1)
SELECT tx.txn_id, tx.user_id, tx."timestamp", tx.merchant_name, tx.amount, m.user_mean
FROM tx JOIN o USING (user_id, merchant_name) JOIN m USING (user_id) WHERE tx.amount > 2 * m.user_mean"""


# ------------------------------------------------------------------- windows
def rolling_count_job(spark, base_dir):
    return rolling_count(transactions(spark, base_dir), 10)


def rolling_pair_count_job(spark, base_dir):
    return rolling_pair_count(transactions(spark, base_dir), 24)


def rolling_distinct_merchants_job(spark, base_dir):
    return rolling_distinct_merchants(transactions(spark, base_dir), 30)


ROLLING_COUNT_SQL = TX_CTE + """SELECT txn_id, user_id, "timestamp", count(*) OVER (PARTITION BY user_id
  ORDER BY "timestamp" RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS window_count
FROM tx WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL"""
ROLLING_PAIR_COUNT_SQL = TX_CTE + """SELECT txn_id, user_id, merchant_name, "timestamp",
  count(*) OVER (PARTITION BY user_id, merchant_name ORDER BY "timestamp"
  RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS window_count
FROM tx WHERE user_id IS NOT NULL AND merchant_name IS NOT NULL AND "timestamp" IS NOT NULL"""
ROLLING_DISTINCT_MERCHANTS_SQL = TX_CTE + """SELECT a.txn_id, a.user_id, a."timestamp",
  count(DISTINCT b.merchant_name) AS window_merchants
FROM tx a JOIN tx b ON a.user_id = b.user_id
  AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 30 MINUTE AND a."timestamp"
WHERE a.user_id IS NOT NULL AND a."timestamp" IS NOT NULL
GROUP BY a.txn_id, a.user_id, a."timestamp\""""


def distinct_flagged_keys_job(spark, base_dir):
    counts = rolling_count(transactions(spark, base_dir), 10)
    return (
        counts.groupBy("user_id")
        .agg(F.max("window_count").alias("max_window_count"))
        .filter(F.col("max_window_count") > 3)
    )


DISTINCT_FLAGGED_KEYS_SQL = "SELECT user_id, max(window_count) AS max_window_count FROM (" + ROLLING_COUNT_SQL + """)
GROUP BY user_id HAVING max(window_count) > 3"""


def user_timeline(tx: DataFrame) -> DataFrame:
    """Each account's transactions numbered in time order, with the gap to the previous one.

    Numbering is split by (account, day) so that a heavy account is spread
    over many tasks: rows are numbered inside their day, and each day is
    offset by the row count of the account's earlier days (a small table of
    one row per account-day).  The gap of a day's first row uses the latest
    time of the previous day that has rows.  Rows without a time come first.
    """
    base = tx.filter(F.col("user_id").isNotNull()).withColumn(
        "_day", F.coalesce(F.unix_date(F.to_date("timestamp")), F.lit(-(2**31)))
    )
    days = base.groupBy("user_id", "_day").agg(F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_last"))
    w_days = Window.partitionBy("user_id").orderBy("_day")
    days = days.select(
        "user_id",
        "_day",
        F.coalesce(F.sum("_n").over(w_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(w_days).alias("_prev_last"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("timestamp", "merchant_name", "amount", "txn_id")]
    w = Window.partitionBy("user_id", "_day").orderBy(*order)
    numbered = base.select(
        "txn_id",
        "user_id",
        "_day",
        "timestamp",
        F.row_number().over(w).alias("_r"),
        F.lag("timestamp").over(w).alias("_prev"),
    )
    joined = numbered.join(days, ["user_id", "_day"])
    prev = F.when(F.col("_r") == 1, F.col("_prev_last")).otherwise(F.col("_prev"))
    gap = (epoch_micros("timestamp") - epoch_micros(prev)) / F.lit(1_000_000.0)
    return joined.select(
        "txn_id",
        "user_id",
        (F.col("_offset") + F.col("_r")).cast("long").alias("seq"),
        "timestamp",
        gap.cast("double").alias("prev_gap_seconds"),
    )


def user_timeline_job(spark, base_dir):
    return user_timeline(transactions(spark, base_dir))


USER_TIMELINE_SQL = TX_CTE + """SELECT txn_id, user_id,
  row_number() OVER w AS seq, "timestamp",
  epoch_us("timestamp" - lag("timestamp") OVER w) / 1e6 AS prev_gap_seconds
FROM tx WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp" NULLS FIRST, merchant_name NULLS FIRST,
             amount NULLS FIRST, txn_id NULLS FIRST)"""


# -------------------------------------------------------------- report text
def hour_of_day_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: tx.select("txn_id", hour_of_day("timestamp").alias("hour")))


def timestamp_text_job(spark, base_dir):
    return rowwise(spark, base_dir, lambda tx: tx.select("txn_id", timestamp_text("timestamp").alias("time_text")))


def reason_text_job(spark, base_dir):
    med = agg.user_median(transactions(spark, base_dir)).filter(F.col("median_amount").isNotNull())
    return med.select(
        "user_id",
        F.concat(F.lit("Transaction exceeds 3.0x user median ($"), money_text("median_amount"), F.lit(")")).alias(
            "reason"
        ),
    )


HOUR_OF_DAY_SQL = TX_CTE + 'SELECT txn_id, hour("timestamp")::INT AS hour FROM tx'
TIMESTAMP_TEXT_SQL = TX_CTE + """SELECT txn_id, CASE WHEN microsecond("timestamp") % 1000000 = 0
  THEN strftime("timestamp", '%Y-%m-%d %H:%M:%S') ELSE strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f') END AS time_text
FROM tx"""
REASON_TEXT_SQL = "SELECT user_id, printf('Transaction exceeds 3.0x user median ($%.2f)', median_amount) AS reason FROM (" + USER_MEDIAN_SQL + ") WHERE median_amount IS NOT NULL"


# ------------------------------------------------------------------ ad hoc SQL
def sql_query(spark: SparkSession, query: str, args: list | None = None, **views: DataFrame) -> DataFrame:
    """Run Spark SQL with positional ``?`` parameters over named DataFrames.

    ``views`` bind names used in the query (``{name}`` references) to
    DataFrames without registering global temp views.
    """
    return spark.sql(query, args=args, **views)


def sql_query_job(spark, base_dir):
    """Daily spend of accounts above a positional amount threshold."""
    tx = transactions(spark, base_dir)
    return sql_query(
        spark,
        "SELECT user_id, to_date(timestamp) AS day, count(*) AS txns, sum(amount) AS total "
        "FROM {tx} WHERE amount > ? AND user_id IS NOT NULL GROUP BY user_id, to_date(timestamp)",
        [250.0],
        tx=tx,
    )


SQL_QUERY_SQL = TX_CTE + """SELECT user_id, "timestamp"::DATE AS day, count(*) AS txns, sum(amount) AS total
FROM tx WHERE amount > 250.0 AND user_id IS NOT NULL GROUP BY user_id, "timestamp"::DATE"""
