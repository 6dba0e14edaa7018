"""Per-account and table-level aggregates.

All of them are hash aggregates with map-side partial aggregation, so a heavy
account is pre-combined in every task before the shuffle.  The exact median
keeps one (value, count) entry per distinct amount, not one per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.predicates import COMPARATORS, PredicateError

# Money is summed as a decimal: exact for amounts of up to six decimals and
# independent of how rows are split across partitions, so means that land on
# a half cent print the same on every run.  A group with an amount that the decimal
# cannot hold (infinite, very large or finer than that) is summed as doubles.
MONEY_DECIMAL = "decimal(38,6)"


def _fits(c: Column) -> Column:
    """Whether every amount of a group is null or survives the decimal unchanged."""
    held = F.coalesce(c.try_cast(MONEY_DECIMAL).cast("double") == c, F.lit(False))
    return F.bool_and(held | F.isnan(c) | c.isNull())


def exact_sum(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    exact = F.sum(c.try_cast(MONEY_DECIMAL)).cast("double")
    return F.when(F.coalesce(_fits(c), F.lit(False)), exact).otherwise(F.sum(F.nanvl(c, F.lit(None))))


def exact_mean(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    exact = F.avg(c.try_cast(MONEY_DECIMAL)).cast("double")
    return F.when(F.coalesce(_fits(c), F.lit(False)), exact).otherwise(F.avg(F.nanvl(c, F.lit(None))))


_OPS = {
    ">": lambda c, t: c > t,
    "<": lambda c, t: c < t,
    ">=": lambda c, t: c >= t,
    "<=": lambda c, t: c <= t,
    "==": lambda c, t: c == t,
    "!=": lambda c, t: c != t,
}


def having(
    tx: DataFrame,
    group_by: list[str],
    aggregate: Column | str,
    op: str,
    threshold,
    alias: str = "value",
    where: Column | str | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Groups whose aggregate passes ``op threshold``.

    ``aggregate`` is a Column or SQL aggregate text such as
    ``"COUNT(DISTINCT merchant_name)"``.  ``where`` filters rows first.  Nulls
    in the group keys form their own group, as in SQL.
    """
    if op not in _OPS:
        raise PredicateError(f"unknown comparator {op!r}; expected one of {COMPARATORS[:-1]}")
    if where is not None:
        tx = tx.filter(F.expr(where) if isinstance(where, str) else where)
    agg = F.expr(aggregate) if isinstance(aggregate, str) else aggregate
    measures = [agg.alias(alias)] + [c.alias(n) for n, c in (extra or {}).items()]
    return tx.groupBy(*group_by).agg(*measures).filter(_OPS[op](F.col(alias), F.lit(threshold)))


def table_summary(payments: DataFrame) -> DataFrame:
    """Stored rows, distinct transactions, total amount and null amounts.

    One aggregate per ``txn_id`` (copies are identical) followed by a global
    aggregate, so the copies are counted and removed in the same pass.
    """
    amount = F.when(F.isnan("amount"), None).otherwise(F.col("amount"))
    per_txn = payments.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first(amount).alias("amount")
    )
    return per_txn.agg(
        F.sum("_copies").cast("long").alias("stored_rows"),
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("amount").alias("total_amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("null_amounts"),
    )


def user_mean(tx: DataFrame) -> DataFrame:
    return (
        tx.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(exact_mean("amount").alias("mean_amount"), F.count("amount").alias("n_amounts"))
    )


def user_median(tx: DataFrame, min_rows: int = 2) -> DataFrame:
    """Exact median (mean of the two middle values for an even count).

    Equal amounts of an account are counted first, spread by amount, so that a
    heavy account's rows never meet in one task.
    """
    return (
        tx.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "amount")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("user_id")
        .agg(
            F.sum("_n").alias("_rows"),
            F.percentile("amount", F.lit(0.5), F.col("_n")).alias("median_amount"),
            F.coalesce(F.sum(F.when(F.col("amount").isNotNull(), F.col("_n"))), F.lit(0)).alias("n_amounts"),
        )
        .filter(F.col("_rows") >= min_rows)
        .select("user_id", "median_amount", "n_amounts")
    )


def one_off_merchants(tx: DataFrame) -> DataFrame:
    """(account, merchant) pairs with exactly one transaction, carrying its id.

    The single row comes straight out of the aggregate, so no join back to the
    transactions is needed.
    """
    return (
        tx.filter(F.col("user_id").isNotNull() & F.col("merchant_name").isNotNull())
        .groupBy("user_id", "merchant_name")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("txn_id").alias("txn_id"))
        .filter(F.col("_n") == 1)
        .select("user_id", "merchant_name", "txn_id")
    )


def one_off_rows(tx: DataFrame) -> DataFrame:
    """Full transaction rows of the one-off (account, merchant) pairs.

    Each kept group has a single row, so its fields come straight out of the
    aggregate.  They are taken as separate fixed-width ``first`` values (id,
    time, amount), which keeps the aggregate a hash aggregate with map-side
    combining rather than a sort-based one.
    """
    return (
        tx.filter(F.col("user_id").isNotNull() & F.col("merchant_name").isNotNull())
        .groupBy("user_id", "merchant_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.first("txn_id").alias("txn_id"),
            F.first("timestamp").alias("timestamp"),
            F.first("amount").alias("amount"),
        )
        .filter(F.col("_n") == 1)
        .select("txn_id", "user_id", "timestamp", "merchant_name", "amount")
    )
