"""The six behavioural detectors.

Each returns hits (see :mod:`paysentinel.schema`).  Parameters default to the
standard settings; reasons embed the parameters as they were written.

Plans:

* velocity / merchant repetition: a ``lag`` over (key, time bucket) finds the
  flagged keys; a semi join expands them to their whole history.
* merchant shift: a distinct count over a range frame per (account, bucket).
* median anomaly / unusual merchant: partial aggregates per account joined
  back to the rows (adaptive execution handles the heavy account).
* nighttime: a plain filter, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.text import money_text, number_as_written
from paysentinel.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE, hour_of_day
from paysentinel.operators.aggregates import one_off_rows, user_mean, user_median
from paysentinel.operators.hits import as_hits
from paysentinel.operators.joins import expand_to_history
from paysentinel.operators.windows import keys_exceeding_count, keys_exceeding_distinct
from paysentinel.schema import TXN_COLUMNS

# Detector names and confidences, as reported with each flag.
VELOCITY = ("VelocityChecker", 0.85)
MERCHANT_REPETITION = ("MerchantRepetitionChecker", 0.85)
MERCHANT_SHIFT = ("GeographicShiftChecker", 0.85)
MEDIAN_ANOMALY = ("HighValueAnomalyChecker", 0.85)
NIGHTTIME = ("NighttimeChecker", 0.88)
UNUSUAL_MERCHANT = ("UnusualMerchantChecker", 0.82)


def velocity_spike(
    tx: DataFrame,
    time_window_minutes=10,
    threshold=3,
    name: str = VELOCITY[0],
    confidence: float = VELOCITY[1],
) -> DataFrame:
    """Accounts with more than ``threshold`` payments in some trailing window; whole history."""
    flagged = keys_exceeding_count(tx, ["user_id"], int(time_window_minutes * MICROS_PER_MINUTE), threshold)
    reason = (
        f"Velocity spike: >{number_as_written(threshold)} txns in "
        f"{number_as_written(time_window_minutes)} min window"
    )
    rows = expand_to_history(tx, flagged, ["user_id"])
    return as_hits(rows, name, F.array("user_id"), reason, confidence)


def merchant_repetition(
    tx: DataFrame,
    time_window_hours=24,
    threshold=5,
    name: str = MERCHANT_REPETITION[0],
    confidence: float = MERCHANT_REPETITION[1],
) -> DataFrame:
    """(account, merchant) pairs with more than ``threshold`` payments in some window."""
    keys = ["user_id", "merchant_name"]
    flagged = keys_exceeding_count(tx, keys, int(time_window_hours * MICROS_PER_HOUR), threshold)
    rows = expand_to_history(tx, flagged, keys)
    reason = F.concat(
        F.lit("Excessive txns at "),
        F.col("merchant_name"),
        F.lit(f": >{number_as_written(threshold)} in {number_as_written(time_window_hours)}h window"),
    )
    return as_hits(rows, name, F.array("user_id", "merchant_name"), reason, confidence)


def merchant_shift(
    tx: DataFrame,
    time_window_minutes=30,
    threshold=2,
    name: str = MERCHANT_SHIFT[0],
    confidence: float = MERCHANT_SHIFT[1],
) -> DataFrame:
    """Accounts paying more than ``threshold`` distinct merchants in some window; whole history."""
    flagged = keys_exceeding_distinct(
        tx, ["user_id"], "merchant_name", int(time_window_minutes * MICROS_PER_MINUTE), threshold
    )
    rows = expand_to_history(tx, flagged, ["user_id"])
    reason = (
        f"Rapid geographic shift: >{number_as_written(threshold)} merchants in "
        f"{number_as_written(time_window_minutes)} min"
    )
    return as_hits(rows, name, F.array("user_id"), reason, confidence)


def median_anomaly(
    tx: DataFrame,
    multiplier=3.0,
    name: str = MEDIAN_ANOMALY[0],
    confidence: float = MEDIAN_ANOMALY[1],
) -> DataFrame:
    """Rows above ``multiplier`` x the account's exact median (accounts with 2+ rows)."""
    stats = user_median(tx).select("user_id", F.col("median_amount").alias("_median"))
    rows = tx.join(stats, "user_id", "inner").filter(
        F.col("amount") > F.lit(float(multiplier)) * F.col("_median")
    )
    reason = F.concat(
        F.lit(f"Transaction exceeds {number_as_written(multiplier)}x user median ($"),
        money_text("_median"),
        F.lit(")"),
    )
    return as_hits(rows, name, F.array("user_id"), reason, confidence)


def nighttime_high_value(
    tx: DataFrame,
    start_hour=2,
    end_hour=5,
    min_amount=1000.0,
    name: str = NIGHTTIME[0],
    confidence: float = NIGHTTIME[1],
) -> DataFrame:
    """Payments of at least ``min_amount`` with ``start_hour <= hour < end_hour``.

    Hours do not wrap past midnight: ``start_hour >= end_hour`` matches nothing.
    """
    h = hour_of_day("timestamp")
    rows = tx.filter(
        (h >= F.lit(start_hour))
        & (h < F.lit(end_hour))
        & (F.col("amount") >= F.lit(float(min_amount)))
    )
    reason = (
        f"High-value (${number_as_written(min_amount)}+) nighttime txn "
        f"({number_as_written(start_hour)}-{number_as_written(end_hour)} AM)"
    )
    return as_hits(rows, name, F.array("user_id"), reason, confidence)


def unusual_merchant(
    tx: DataFrame,
    multiplier=2.0,
    name: str = UNUSUAL_MERCHANT[0],
    confidence: float = UNUSUAL_MERCHANT[1],
) -> DataFrame:
    """One-off (account, merchant) payments above ``multiplier`` x the account mean."""
    means = user_mean(tx).select("user_id", F.col("mean_amount").alias("_mean"))
    rows = (
        one_off_rows(tx)
        .join(means, "user_id", "inner")
        .filter(F.col("amount") > F.lit(float(multiplier)) * F.col("_mean"))
    )
    reason = F.concat(
        F.lit(f"New merchant with {number_as_written(multiplier)}x avg amount ($"),
        money_text("_mean"),
        F.lit(")"),
    )
    return as_hits(rows.select(*TXN_COLUMNS, "_mean"), name, F.array("user_id"), reason, confidence)


# Standard detector run: (checker_order, detector, settings), in run order.
DEFAULT_DETECTORS = [
    (6, velocity_spike, {"time_window_minutes": 10, "threshold": 3}),
    (7, merchant_repetition, {"time_window_hours": 24, "threshold": 5}),
    (8, merchant_shift, {"time_window_minutes": 30, "threshold": 2}),
    (9, median_anomaly, {"multiplier": 3.0}),
    (10, nighttime_high_value, {"start_hour": 2, "end_hour": 5, "min_amount": 1000.0}),
    (11, unusual_merchant, {"multiplier": 2.0}),
]

DETECTOR_KINDS = {
    "velocity": velocity_spike,
    "merchant_repetition": merchant_repetition,
    "merchant_shift": merchant_shift,
    "median_anomaly": median_anomaly,
    "nighttime": nighttime_high_value,
    "unusual_merchant": unusual_merchant,
}


def standard_detector_hits(tx: DataFrame) -> DataFrame:
    """All six detectors at their standard settings, sharing work (checker_order 6-11).

    * Velocity (10 min, > 3) and merchant shift (30 min, > 2) read the same
      rows by (account, 2-hour bucket).
    * What is known of an account (flagged or not, exact median) meets its
      transactions in a single join.
    Results equal the union of the individual detectors.
    """
    from pyspark.sql import Window

    from paysentinel.functions.timecols import MICROS_PER_MINUTE as MIN
    from paysentinel.operators.hits import union_hits, with_order
    from paysentinel.operators.windows import _trailing_distinct, bucketed, crowded

    vel_w, vel_k, shift_w, shift_k = 10 * MIN, 3, 30 * MIN, 2
    rows = bucketed(tx.select("user_id", "merchant_name", "timestamp"), ["user_id"], shift_w)
    gap = F.col("_m") - F.lag("_m", vel_k).over(Window.partitionBy("user_id", "_bucket").orderBy("_m"))
    # A burst that ends in a context copy is complete in the copy's own bucket.
    rows = rows.withColumn("_vel", F.coalesce(gap <= F.lit(vel_w), F.lit(False)))
    # Four rows within 10 minutes are also three within 30, so no velocity spike is lost here.
    rows = crowded(rows, ["user_id"], shift_w, shift_k)
    flagged = (
        _trailing_distinct(rows, ["user_id"], "merchant_name", shift_w, "_d")
        .groupBy("user_id")
        .agg(F.max("_vel").alias("_vel"), F.max(F.col("_d") > shift_k).alias("_shift"))
        .filter(F.col("_vel") | F.col("_shift"))
    )
    medians = user_median(tx).select("user_id", F.col("median_amount").alias("_median"))
    means = user_mean(tx).select("user_id", F.col("mean_amount").alias("_mean"))

    def found(order: int, detector: tuple[str, float], reason: Column) -> Column:
        name, confidence = detector
        return F.struct(F.lit(order).alias("o"), F.lit(name).alias("n"), reason.alias("r"), F.lit(confidence).alias("c"))

    which = F.array_compact(
        F.array(
            F.when(F.col("_vel"), found(6, VELOCITY, F.lit("Velocity spike: >3 txns in 10 min window"))),
            F.when(F.col("_shift"), found(8, MERCHANT_SHIFT, F.lit("Rapid geographic shift: >2 merchants in 30 min"))),
            F.when(
                F.col("amount") > F.lit(3.0) * F.col("_median"),
                found(9, MEDIAN_ANOMALY, F.concat(F.lit("Transaction exceeds 3.0x user median ($"), money_text("_median"), F.lit(")"))),
            ),
        )
    )
    # Flagged accounts have several transactions, and so a row among the medians.
    known = medians.join(flagged, "user_id", "left")
    account_hits = tx.join(known, "user_id").select(*TXN_COLUMNS, F.explode(which).alias("_k"))
    account_hits = as_hits(
        account_hits, F.col("_k.n"), F.array("user_id"), F.col("_k.r"), F.col("_k.c"), checker_order=F.col("_k.o")
    )
    unusual_rows = one_off_rows(tx).join(means, "user_id").filter(F.col("amount") > F.lit(2.0) * F.col("_mean"))
    unusual_hits = as_hits(
        unusual_rows, UNUSUAL_MERCHANT[0], F.array("user_id"),
        F.concat(F.lit("New merchant with 2.0x avg amount ($"), money_text("_mean"), F.lit(")")),
        UNUSUAL_MERCHANT[1], checker_order=11,
    )
    parts = [
        account_hits,
        with_order(merchant_repetition(tx), 7),
        with_order(nighttime_high_value(tx), 10),
        unusual_hits,
    ]
    return union_hits(parts)
