"""Pluggable scoring: user checkers, user window queries, group models and a
learned fraud classifier."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from paysentinel.functions.text import money_text
from paysentinel.operators.group_models import ZScore, score_large_groups
from paysentinel.operators.hits import as_hits
from paysentinel.operators.sql_checkers import register_sql_checkers
from paysentinel.plans.catalog import transactions
from paysentinel.schema import TXN_COLUMNS
from paysentinel.session import materialize, ship_by_value

ship_by_value(__name__)


# ------------------------------------------------------------ custom checker
def run_custom_checker(
    tx: DataFrame,
    checker: Callable[..., DataFrame],
    name: str,
    settings: dict | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Run a user checker ``checker(tx, history=..., **settings) -> rows`` as hits.

    The checker returns transaction rows plus optional ``reason``,
    ``confidence_score`` and ``group_key`` columns; missing ones default to the
    checker name, 0.8 and an empty key.  The result is checked for the
    transaction columns before it joins the run.
    """
    rows = checker(tx, history=history, **(settings or {}))
    missing = [c for c in TXN_COLUMNS if c not in rows.columns]
    if missing:
        raise ValueError(f"checker {name!r} returned rows without {missing}")
    reason = F.col("reason") if "reason" in rows.columns else F.lit(name)
    conf = F.col("confidence_score") if "confidence_score" in rows.columns else F.lit(0.8)
    key = F.col("group_key") if "group_key" in rows.columns else F.array().cast("array<string>")
    return as_hits(rows, name, key, reason, conf)


def structuring_checker(tx: DataFrame, history: DataFrame | None = None, limit: float = 200.0,
                        margin: float = 50.0, min_count: int = 3) -> DataFrame:
    """Example user checker: several payments of an account just under a limit on one day.

    An amount is near the limit from above ``limit - margin`` up to the limit itself.
    ``history`` (earlier payments of the same shape) is added to the counts
    when given.
    """
    near = (F.col("amount") > F.lit(float(limit - margin))) & (F.col("amount") <= F.lit(float(limit)))
    near = near & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    cand = tx.filter(near)
    pool = cand if history is None else cand.unionByName(history.filter(near).select(*TXN_COLUMNS))
    per_day = pool.groupBy("user_id", F.to_date("timestamp").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    hit_days = per_day.filter(F.col("_n") >= min_count)
    rows = cand.withColumn("_day", F.to_date("timestamp")).join(hit_days, ["user_id", "_day"], "inner")
    return rows.select(
        *TXN_COLUMNS,
        F.array("user_id", F.col("_day").cast("string")).alias("group_key"),
        F.format_string(f"Structuring: %d payments just under ${limit:g} in one day", "_n").alias("reason"),
        F.lit(0.8).alias("confidence_score"),
    )


def structuring_hits(tx: DataFrame, **settings) -> DataFrame:
    """The structuring checker as a function from transactions to hits."""
    return run_custom_checker(tx, structuring_checker, "StructuringChecker", settings)


def structuring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with three or more payments of 150 to 200 on one day."""
    return structuring_hits(transactions(spark, base_dir), limit=200.0, margin=50.0, min_count=3)


def custom_checker_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return structuring_hits(transactions(spark, base_dir), limit=500.0, margin=100.0, min_count=2)


# ----------------------------------------------------- custom window checker
def run_window_checker(
    tx: DataFrame,
    window_query: str,
    group_by: list[str],
    reason: Callable[[], Column],
    name: str,
    confidence: float = 0.85,
) -> DataFrame:
    """A user window query over ``{t}``, grouped by ``group_by``, with a group reason.

    ``window_query`` is Spark SQL returning transaction rows; ``reason()``
    builds an aggregate Column evaluated over each whole group (e.g. its size
    or total), which is attached to every member.
    """
    # Stored, since the rows are read for the groups' reasons and again as their members.
    rows = materialize(tx.sparkSession.sql(window_query, t=tx))
    reasons = rows.groupBy(*group_by).agg(reason().alias("_reason"))
    members = rows.join(reasons, group_by, "inner")
    return as_hits(members.select(*TXN_COLUMNS, "_reason"), name, F.array(*group_by), F.col("_reason"), confidence)


# Payments above twice the account's trailing one-day average, as a window query.  Each account is
# cut into spans of four days, so that a busy one is the work of many tasks; a span's last day is
# also given to the next span, whose windows reach back to it.  An average is what came up to now
# without what came before the window: growing sums, which add up no payment anew.  They are
# decimals, so that the difference is exact.
SPEND_JUMP_QUERY = """
WITH spans AS (
  SELECT *, floor(unix_date(to_date(timestamp)) / 4) + later AS span, try_cast(amount AS decimal(38, 6)) AS money
  FROM {t} LATERAL VIEW explode(if(pmod(unix_date(to_date(timestamp)), 4) = 3, array(0, 1), array(0))) AS later
  WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
sums AS (
  SELECT *,
         count(*) OVER now - count(*) OVER gone AS day_n,
         count(money) OVER now - count(money) OVER gone AS paid_n,
         coalesce(sum(money) OVER now, 0) - coalesce(sum(money) OVER gone, 0) AS paid,
         count_if(amount = double('inf')) OVER now - count_if(amount = double('inf')) OVER gone AS endless,
         count_if(amount = double('-inf')) OVER now - count_if(amount = double('-inf')) OVER gone AS bottomless
  FROM spans
  WINDOW now AS (PARTITION BY user_id, span ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         gone AS (PARTITION BY user_id, span ORDER BY timestamp
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '1 00:00:00.000001' DAY TO SECOND PRECEDING))
SELECT txn_id, user_id, timestamp, merchant_name, amount FROM sums
WHERE later = 0 AND day_n >= 3 AND endless = 0
  AND (amount > 2 * try_divide(double(paid), paid_n) OR bottomless > 0 AND amount > double('-inf'))
"""


def custom_window_checker_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_window_checker(
        transactions(spark, base_dir),
        SPEND_JUMP_QUERY,
        ["user_id"],
        lambda: F.concat(
            F.count(F.lit(1)).cast("string"), F.lit(" spend jumps totalling $"), money_text(F.sum("amount"))
        ),
        "SpendJumpChecker",
    )


# --------------------------------------------------------------- group models
def score_groups(
    tx: DataFrame,
    keys: list[Column],
    model: Callable[[pd.DataFrame], list[tuple[list[int], str, float]]],
    name: str,
    min_group_rows: int = 1,
) -> DataFrame:
    """Apply a group model with ``applyInPandas``; each prediction becomes hits.

    ``model`` receives one group's rows (sorted by time) and returns
    ``(row positions, reason, confidence)`` predictions.  Empty groups and
    empty predictions give nothing.  Keys should bound group size (for
    example account and day); for groups beyond a task's memory see
    :func:`~paysentinel.operators.group_models.score_large_groups`.  Groups smaller than ``min_group_rows`` are
    dropped before any Python runs; the group count is a window on the same
    hash partitioning the model's grouping uses, so it adds no shuffle.
    """
    key_names = [f"_k{i}" for i in range(len(keys))]
    keyed = tx.select(*TXN_COLUMNS, *[k.cast("string").alias(n) for k, n in zip(keys, key_names)])
    schema = ", ".join(
        [f"{n} string" for n in key_names]
        + ["reason string", "confidence_score double", "txn_id long", "user_id string",
           "timestamp timestamp_ntz", "merchant_name string", "amount double"]
    )

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["timestamp", "txn_id"], na_position="first").reset_index(drop=True)
        out = []
        for positions, reason, confidence in model(pdf):
            for p in positions:
                if 0 <= p < len(pdf):
                    r = pdf.iloc[p]
                    out.append([r[n] for n in key_names] + [reason, float(confidence)] + [r[c] for c in TXN_COLUMNS])
        return pd.DataFrame(out, columns=key_names + ["reason", "confidence_score"] + TXN_COLUMNS)

    if min_group_rows > 1:
        size = F.count(F.lit(1)).over(Window.partitionBy(*key_names))
        keyed = keyed.withColumn("_size", size).filter(F.col("_size") >= min_group_rows).drop("_size")
    scored = keyed.groupBy(*key_names).applyInPandas(apply, schema)
    return as_hits(scored, name, F.array(*key_names), F.col("reason"), F.col("confidence_score"))


def zscore_model(threshold: float = 3.0, min_rows: int = 5):
    """Example group model: payments whose amount z-score in the group exceeds ``threshold``."""

    def model(pdf: pd.DataFrame):
        amounts = pdf["amount"].astype(float)
        valid = amounts.dropna()
        if len(valid) < min_rows or valid.std(ddof=0) == 0:
            return []
        z = (amounts - valid.mean()) / valid.std(ddof=0)
        picked = [int(i) for i in z.index[z > threshold]]
        return [(picked, f"amount z-score above {threshold:g} within the group", 0.7)] if picked else []

    return model


def model_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = transactions(spark, base_dir).filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return score_large_groups(
        tx, [F.col("user_id"), F.to_date("timestamp")], ZScore, "ZScoreModel", min_group_rows=5
    )


def score_payments(tx: DataFrame, model: Callable[[WindowSpec], Column]) -> DataFrame:
    """The payments of each account and day with the ``score`` that ``model`` gives them.

    ``model`` receives the group of payments as a window and returns a Column over it, null for
    no score, so that scoring stays in Spark's own operators.  For models that need
    a pandas frame see :func:`score_groups`.
    """
    known = tx.dropna(subset=["user_id", "timestamp"]).filter(F.col("amount").isNotNull())
    group = Window.partitionBy("user_id", F.to_date("timestamp"))
    return known.select(*TXN_COLUMNS, model(group).alias("score")).filter(F.col("score").isNotNull())


def amount_zscore(group: WindowSpec) -> Column:
    """How many sample standard deviations each amount lies above the group's mean."""
    amount = F.col("amount")
    low, high = F.min(amount).over(group), F.max(amount).over(group)
    usable = (low < high) & (low > F.lit(float("-inf"))) & (high < F.lit(float("inf")))
    return F.when(usable, (amount - F.avg(amount).over(group)) / F.stddev_samp(amount).over(group))


def amount_zscore_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose amount stands out from the account's day."""
    rows = score_payments(transactions(spark, base_dir), amount_zscore).filter(F.col("score") > 2)
    return rows.select(
        F.lit("AmountZScoreModel").alias("checker_name"),
        F.array("user_id", F.to_date("timestamp").cast("string")).alias("group_key"),
        F.lit("Amount stands out from the day").alias("reason"),
        F.lit(0.7).alias("confidence_score"),
        "score",
        *TXN_COLUMNS,
    )


def card_testing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large payments after test payments, found by one SQL statement."""
    register_sql_checkers(spark)
    return spark.sql(
        "SELECT * FROM card_testing(TABLE({payments}), test_amounts => array(1, 5, 10), large => 500, hours => 24)",
        payments=transactions(spark, base_dir),
    )
