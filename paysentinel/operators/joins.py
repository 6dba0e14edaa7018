"""Joins of transactions with summaries of themselves.

Summaries are keyed by account, so they are at most one row per account.  For them no
broadcast is forced: adaptive execution turns the join into a broadcast when
the summary proves small at runtime and otherwise splits the heavy account's
partition (skew join) instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.operators.aggregates import one_off_rows, user_mean
from paysentinel.schema import TXN_COLUMNS
from paysentinel.session import materialize

#: Up to so many keys go to every task, so that the transactions stay where they are.
FEW_KEYS = 1_000_000


def expand_to_history(tx: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """All transactions of the given keys, once each (a semi join).

    The keys are found first, since their number decides whether the transactions must move.
    """
    found = materialize(keys_df.select(*keys))
    found = F.broadcast(found) if found.count() <= FEW_KEYS else found
    return tx.join(found, keys, "left_semi").select(*tx.columns)


def above_user_baseline(tx: DataFrame, multiplier: float = 2.0) -> DataFrame:
    """Rows above ``multiplier`` times the account mean, with the mean attached."""
    means = user_mean(tx).select("user_id", F.col("mean_amount").alias("user_mean"))
    return (
        tx.join(means, "user_id", "inner")
        .filter(F.col("amount") > F.lit(float(multiplier)) * F.col("user_mean"))
        .select(*TXN_COLUMNS, "user_mean")
    )


def one_off_with_baseline(tx: DataFrame, multiplier: float = 2.0) -> DataFrame:
    """Rows of one-off (account, merchant) pairs above ``multiplier`` x account mean."""
    means = user_mean(tx).select("user_id", F.col("mean_amount").alias("user_mean"))
    return (
        one_off_rows(tx)
        .join(means, "user_id", "inner")
        .filter(F.col("amount") > F.lit(float(multiplier)) * F.col("user_mean"))
        .select(*TXN_COLUMNS, "user_mean")
    )
