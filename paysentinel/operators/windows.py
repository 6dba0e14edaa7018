"""Trailing time-range windows per account (or account and merchant).

Every frame is ``[t - W, t]``: closed at both ends, ties included.

Skew: one account may hold a large share of all rows, and a window keyed by
account alone would put all of it in one task.  Rows are therefore keyed by
(account, time bucket).  A bucket is ``bucket_factor`` window lengths wide,
and a row that lies within one window length of its bucket's end is copied
into the next bucket as context, so every frame ending in a bucket is
complete inside it.  Only about ``1 / bucket_factor`` of the rows are copied.

Counting uses two growing frames (all rows up to ``t`` minus all rows before
``t - W``), which Spark evaluates incrementally, instead of a sliding frame
that is re-aggregated at every row; distinct counts use merged presence
intervals and a running sum (see :func:`trailing_distinct`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentinel.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_micros

DEFAULT_BUCKET_FACTOR = 4


def with_time_buckets(
    df: DataFrame, window_us: int, bucket_factor: int = DEFAULT_BUCKET_FACTOR
) -> DataFrame:
    """Add ``_m`` (epoch micros), ``_bucket`` and ``_ctx`` (context copy) columns.

    Rows with a null timestamp are dropped: they belong to no frame.
    """
    bucket_us = max(int(window_us), 1) * max(int(bucket_factor), 1)
    m = epoch_micros("timestamp")
    own = F.floor(F.col("_m") / F.lit(bucket_us)).cast("long")
    next_too = (F.col("_m") - F.col("_b0") * F.lit(bucket_us)) >= F.lit(bucket_us - int(window_us))
    return (
        df.filter(F.col("timestamp").isNotNull())
        .withColumn("_m", m)
        .withColumn("_b0", own)
        .withColumn(
            "_bucket",
            F.explode(F.when(next_too, F.array("_b0", F.col("_b0") + 1)).otherwise(F.array("_b0"))),
        )
        .withColumn("_ctx", F.col("_bucket") != F.col("_b0"))
        .drop("_b0")
    )


def _not_null(df: DataFrame, keys: list[str]) -> DataFrame:
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    return df


def trailing_count(tx: DataFrame, keys: list[str], window_us: int, out: str = "window_count") -> DataFrame:
    """Per row with non-null keys and timestamp: rows of the same keys in ``[t - W, t]``."""
    base = _not_null(tx, keys)
    b = with_time_buckets(base, window_us)
    w = Window.partitionBy(*keys, "_bucket").orderBy("_m")
    upto_now = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, 0))
    before_start = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, -(int(window_us) + 1)))
    return (
        b.withColumn(out, (upto_now - before_start).cast("long"))
        .filter(~F.col("_ctx"))
        .drop("_m", "_bucket", "_ctx")
    )


def trailing_distinct(
    tx: DataFrame, keys: list[str], value: str, window_us: int, out: str
) -> DataFrame:
    """Per row: distinct non-null ``value`` among rows of the same keys in ``[t - W, t]``.

    A value is present in the window ending at t exactly when t lies in
    ``[s, s + W]`` for one of its occurrences s.  Per value, those intervals
    are merged (one ``lag`` and one aggregate) and clipped to the time bucket,
    so each value contributes at most one interval covering any t.  The
    distinct count is then the number of intervals covering t: a running sum
    over interval starts (+1) and ends (-1) in time order, read at each row.
    Linear after sorting, however dense the window.
    """
    return _trailing_distinct(bucketed(tx, keys, window_us), keys, value, window_us, out)


def bucketed(tx: DataFrame, keys: list[str], window_us: int) -> DataFrame:
    """Rows with non-null keys in time buckets, each (keys, bucket) in one task.

    Windows and aggregates keyed by a superset of (keys, bucket) need no further exchange.
    """
    return with_time_buckets(_not_null(tx, keys), int(window_us)).repartition(*keys, "_bucket")


def crowded(rows: DataFrame, keys: list[str], window_us: int, threshold: int) -> DataFrame:
    """The :func:`bucketed` rows of those buckets where some window holds more than ``threshold`` rows.

    Fewer rows can't hold more than ``threshold`` distinct values, so most buckets of ordinary
    accounts need no distinct count.
    """
    k = int(threshold)
    if k <= 0:
        return rows
    bucket = Window.partitionBy(*keys, "_bucket")
    return (
        rows.withColumn("_gap", F.col("_m") - F.lag("_m", k).over(bucket.orderBy("_m")))
        .withColumn("_least", F.min("_gap").over(bucket))
        .filter(F.col("_least") <= F.lit(int(window_us)))
        .drop("_gap", "_least")
    )


def _trailing_distinct(rows: DataFrame, keys: list[str], value: str, window_us: int, out: str) -> DataFrame:
    """:func:`trailing_distinct` of :func:`bucketed` rows."""
    window_us = int(window_us)
    bucket_us = max(window_us, 1) * DEFAULT_BUCKET_FACTOR
    part = [*keys, "_bucket"]
    # A row begins its value's interval if the value's last row is too far back, and ends it
    # if the next one is too far ahead.  So each row knows its own events.
    of_value = Window.partitionBy(*part, value).orderBy("_m")
    begins = F.coalesce(F.col("_m") - F.lag("_m").over(of_value) > F.lit(window_us), F.lit(True))
    ends = F.coalesce(F.lead("_m").over(of_value) - F.col("_m") > F.lit(window_us), F.lit(True))
    lo = F.col("_bucket") * F.lit(bucket_us)
    hi = (F.col("_bucket") + 1) * F.lit(bucket_us) - 1

    def event(t: Column, kind: int, delta: int) -> Column:
        return F.struct(t.alias("t"), F.lit(kind).alias("kind"), F.lit(delta).alias("delta"))

    known = F.col(value).isNotNull()
    events = F.array_compact(
        F.array(
            F.when(known & F.col("_begins"), event(F.greatest("_m", lo), 0, 1)),
            F.when(known & F.col("_ends"), event(F.least(F.col("_m") + F.lit(window_us), hi) + 1, 0, -1)),
            F.when(~F.col("_ctx"), event(F.col("_m"), 1, 0)),
        )
    )
    marked = rows.withColumn("_begins", begins).withColumn("_ends", ends).withColumn("_e", F.explode(events))
    w = Window.partitionBy(*part).orderBy("_e.t", "_e.kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        marked.withColumn(out, F.sum("_e.delta").over(w).cast("long"))
        .filter(F.col("_e.kind") == 1)
        .drop("_m", "_bucket", "_ctx", "_begins", "_ends", "_e")
    )


def rolling_count(tx: DataFrame, window_minutes: int = 10) -> DataFrame:
    """The account's transactions in the trailing window ending at each row."""
    return trailing_count(
        tx.select("txn_id", "user_id", "timestamp"), ["user_id"], window_minutes * MICROS_PER_MINUTE
    ).select("txn_id", "user_id", "timestamp", "window_count")


def rolling_pair_count(tx: DataFrame, window_hours: int = 24) -> DataFrame:
    """The (account, merchant) transactions in the trailing window ending at each row."""
    return trailing_count(
        tx.select("txn_id", "user_id", "merchant_name", "timestamp"),
        ["user_id", "merchant_name"],
        window_hours * MICROS_PER_HOUR,
    ).select("txn_id", "user_id", "merchant_name", "timestamp", "window_count")


def rolling_distinct_merchants(tx: DataFrame, window_minutes: int = 30) -> DataFrame:
    """Distinct merchants the account paid in the trailing window ending at each row."""
    return trailing_distinct(
        tx.select("txn_id", "user_id", "merchant_name", "timestamp"),
        ["user_id"],
        "merchant_name",
        window_minutes * MICROS_PER_MINUTE,
        "window_merchants",
    ).select("txn_id", "user_id", "timestamp", "window_merchants")


def keys_exceeding_count(tx: DataFrame, keys: list[str], window_us: int, threshold: int) -> DataFrame:
    """Distinct keys having some trailing window with more than ``threshold`` rows.

    Some window ``[t - W, t]`` holds more than k rows exactly when, in time
    order, some row lies at most W after the row k places before it.  That is
    one ``lag`` per row: linear, with no frame to re-aggregate.
    """
    k = int(threshold)
    base = _not_null(tx.select(*keys, "timestamp"), keys)
    if k <= 0:
        return base.filter(F.col("timestamp").isNotNull()).select(*keys).distinct()
    b = with_time_buckets(base, window_us)
    w = Window.partitionBy(*keys, "_bucket").orderBy("_m")
    gap = F.col("_m") - F.lag("_m", k).over(w)
    return b.withColumn("_gap", gap).filter(F.col("_gap") <= F.lit(int(window_us))).select(*keys).distinct()


def keys_exceeding_distinct(
    tx: DataFrame, keys: list[str], value: str, window_us: int, threshold: int
) -> DataFrame:
    """Distinct keys having some trailing window with more than ``threshold`` distinct values."""
    rows = crowded(bucketed(tx.select(*keys, value, "timestamp"), keys, window_us), keys, window_us, threshold)
    counted = _trailing_distinct(rows, keys, value, window_us, "_distinct")
    return counted.filter(F.col("_distinct") > int(threshold)).select(*keys).distinct()


def before_each(
    rows: DataFrame,
    keys: list[str],
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    opens_day: dict[str, str] | None = None,
) -> DataFrame:
    """Add sums and maxima over all rows of the same keys with a strictly smaller timestamp.

    ``opens_day`` maps a new column to a column that decides among equal times: it tells whether the
    row is the first of its keys on its day.
    Sums are 0 and maxima null where there is no such row, or a key is null.  Windows run within one day of
    a key; earlier days come in as one total a day, so a busy account is the work of many tasks.
    Rows with a null timestamp have nothing before them.
    """
    measures = {name: (F.sum, col) for name, col in (sums or {}).items()}
    measures |= {name: (F.max, col) for name, col in (maxima or {}).items()}
    dated = rows.withColumn("_at", epoch_micros("timestamp")).withColumn("_day", F.to_date("timestamp"))
    same_day = Window.partitionBy(*keys, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        _not_null(dated, [*keys, "_day"])
        .groupBy(*keys, "_day")
        .agg(*[fold(col).alias(f"_all_{name}") for name, (fold, col) in measures.items()])
        .select(*keys, "_day", *[fold(f"_all_{name}").over(earlier_days).alias(f"_days_{name}") for name, (fold, _) in measures.items()])
    )
    joined = dated.select("*", *[fold(col).over(same_day).alias(f"_today_{name}") for name, (fold, col) in measures.items()])
    for name, tie in (opens_day or {}).items():
        joined = joined.withColumn(name, F.row_number().over(Window.partitionBy(*keys, "_day").orderBy("_at", tie)) == 1)
    joined = joined.join(totals.withColumn("_known", F.lit(True)), [*keys, "_day"], "left")

    def both(name: str, fold) -> Column:
        days, today = F.col(f"_days_{name}"), F.when(F.col("_known"), F.col(f"_today_{name}"))
        if fold is F.max:
            return F.greatest(days, today).alias(name)
        return (F.coalesce(days, F.lit(0)) + F.coalesce(today, F.lit(0))).alias(name)

    return joined.select(*rows.columns, *(opens_day or {}), *[both(name, fold) for name, (fold, _) in measures.items()])
