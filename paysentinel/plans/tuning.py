"""Choosing settings and sampling: threshold sweeps, budget calibration,
review samples and approximate per-account statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentinel.functions.timecols import MICROS_PER_MINUTE
from paysentinel.operators.aggregates import user_median
from paysentinel.operators.windows import _trailing_distinct, bucketed, crowded, with_time_buckets
from paysentinel.plans.catalog import table, transactions
from paysentinel.plans.monitoring import run_hits_from_payments
from paysentinel.session import materialize

# Sweep grid: detector key -> (window lengths in minutes, thresholds).
SWEEP_GRID = {
    "velocity_spike": ([10, 30, 60], [2, 3, 4, 5]),
    "merchant_repetition": ([60, 360, 1440], [3, 4, 5, 6]),
    "merchant_shift": ([10, 30, 60], [2, 3, 4]),
}


def _exceeded(
    tx: DataFrame, keys: list[str], windows_min: list[int], thresholds: list[int], distinct: str | None
) -> DataFrame:
    """Per key: its row count and, as ``_c<window>_<threshold>``, whether some trailing count exceeds the threshold.

    Some window holds more than k rows exactly when a row lies at most its length after the row
    k places before it, so one least distance per threshold answers every window length.
    Distinct counts use the interval method of :func:`trailing_distinct`, one pass per length,
    where there are enough rows to exceed the least threshold.
    """
    rows = tx.dropna(subset=keys)
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    if distinct:
        for wm in windows_min:
            us = wm * MICROS_PER_MINUTE
            dense = crowded(bucketed(rows.select(*keys, distinct, "timestamp"), keys, us), keys, us, min(thresholds))
            peaks = _trailing_distinct(dense, keys, distinct, us, "_c").groupBy(*keys).agg(F.max("_c").alias("_peak"))
            out = out.join(peaks.select(*keys, *[(F.col("_peak") > t).alias(f"_c{wm}_{t}") for t in thresholds]), keys, "left")
        return out
    longest = max(windows_min) * MICROS_PER_MINUTE
    w = Window.partitionBy(*keys, "_bucket").orderBy("_m")
    spans = with_time_buckets(rows.select(*keys, "timestamp"), longest).select(
        *keys, *[(F.col("_m") - F.lag("_m", t).over(w)).alias(f"_span{t}") for t in thresholds]
    )
    least = (
        spans.filter(F.col(f"_span{min(thresholds)}") <= longest)
        .groupBy(*keys)
        .agg(*[F.min(f"_span{t}").alias(f"_span{t}") for t in thresholds])
    )
    flags = [(F.col(f"_span{t}") <= wm * MICROS_PER_MINUTE).alias(f"_c{wm}_{t}") for wm in windows_min for t in thresholds]
    return out.join(least.select(*keys, *flags), keys, "left")


def detector_threshold_sweep(tx: DataFrame) -> DataFrame:
    """Flagged groups and hit rows of the window detectors over a settings grid."""
    parts = []
    specs = [
        ("velocity_spike", ["user_id"], None),
        ("merchant_repetition", ["user_id", "merchant_name"], None),
        ("merchant_shift", ["user_id"], "merchant_name"),
    ]
    for name, keys, distinct in specs:
        windows, thresholds = SWEEP_GRID[name]
        stats = _exceeded(tx, keys, windows, thresholds, distinct)
        settings = F.array(
            *[
                F.struct(F.lit(wm).alias("w"), F.lit(t).alias("t"), F.col(f"_c{wm}_{t}").alias("exceeded"))
                for wm in windows
                for t in thresholds
            ]
        )
        exploded = stats.select("_rows", F.explode(settings).alias("s"))
        flagged = F.coalesce(F.col("s.exceeded"), F.lit(False))
        parts.append(
            exploded.groupBy(F.col("s.w").alias("window_minutes"), F.col("s.t").alias("threshold")).agg(
                F.count(F.when(flagged, 1)).alias("flagged_groups"),
                F.coalesce(F.sum(F.when(flagged, F.col("_rows"))), F.lit(0)).cast("long").alias("hit_rows"),
            ).select(
                F.lit(name).alias("detector"),
                F.col("window_minutes").cast("int"),
                F.col("threshold").cast("int"),
                "flagged_groups",
                "hit_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Every setting appears, even when no key exists at all.
    grid = tx.sparkSession.createDataFrame(
        [(n, w, t) for n, (ws, ts) in SWEEP_GRID.items() for w in ws for t in ts],
        "detector string, window_minutes int, threshold int",
    )
    return grid.join(out, ["detector", "window_minutes", "threshold"], "left").select(
        "detector",
        "window_minutes",
        "threshold",
        F.coalesce("flagged_groups", F.lit(0)).cast("long").alias("flagged_groups"),
        F.coalesce("hit_rows", F.lit(0)).cast("long").alias("hit_rows"),
    )


def detector_threshold_sweep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return detector_threshold_sweep(materialize(transactions(spark, base_dir)))


CALIBRATION_GRID = [1.0 + 0.5 * i for i in range(99)]  # 1.0, 1.5, ..., 50.0


def flag_budget_calibration(tx: DataFrame, budget_share: float = 0.01, grid=CALIBRATION_GRID) -> DataFrame:
    """Smallest median-anomaly multiplier whose hits fit ``budget_share`` of payments.

    Each row's hit condition ``amount > m * median`` is monotone in m, so the
    multipliers that hit a row form a prefix (positive median) or a suffix
    (negative median) of the grid; counting those per row and summing the
    small histogram gives every candidate's hits in one pass.
    """
    n = len(grid)
    stats = user_median(tx).select("user_id", F.col("median_amount").alias("_median"))
    rows = tx.join(stats, "user_id").filter(F.col("amount").isNotNull() & F.col("_median").isNotNull())
    cands = F.array(*[F.lit(float(m)) for m in grid])
    hit_count = F.size(F.filter(cands, lambda m: F.col("amount") > m * F.col("_median")))
    kinds = rows.select(
        F.when(F.col("_median") >= 0, F.lit("prefix")).otherwise(F.lit("suffix")).alias("_kind"),
        hit_count.alias("_k"),
    ).groupBy("_kind", "_k").agg(F.count(F.lit(1)).alias("_n"))
    idx = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_i")
    per_cand = kinds.select("_kind", "_k", "_n", idx).select(
        "_i",
        F.when(
            ((F.col("_kind") == "prefix") & (F.col("_i") < F.col("_k")))
            | ((F.col("_kind") == "suffix") & (F.col("_i") >= F.lit(n) - F.col("_k"))),
            F.col("_n"),
        ).otherwise(0).alias("_hits"),
    ).groupBy("_i").agg(F.sum("_hits").alias("hits"))
    budget = tx.agg(F.floor(F.count_distinct("txn_id") * F.lit(budget_share)).cast("long").alias("budget"))
    grid_df = tx.sparkSession.createDataFrame([(i, float(m)) for i, m in enumerate(grid)], "_i int, multiplier double")
    table_ = grid_df.join(per_cand, "_i", "left").withColumn("hits", F.coalesce("hits", F.lit(0)).cast("long"))
    table_ = table_.withColumn("_one", F.lit(1)).join(budget.withColumn("_one", F.lit(1)), "_one")
    fits = table_.withColumn("within_budget", F.col("hits") <= F.col("budget"))
    best = fits.agg(
        F.min(F.when(F.col("within_budget"), F.col("_i"))).alias("_best"), F.max("_i").alias("_last")
    )
    chosen = fits.join(best, F.col("_i") == F.coalesce(F.col("_best"), F.col("_last")))
    return chosen.select("multiplier", "hits", "budget", "within_budget")


def flag_budget_calibration_job(spark, base_dir):
    return flag_budget_calibration(transactions(spark, base_dir))


def review_sample(hits: DataFrame, size: int = 200, seed: int = 7, salt_buckets: int = 64) -> DataFrame:
    """Up to ``size`` hits per checker, uniformly at random without replacement.

    Each hit gets a seeded hash key; the sample is the ``size`` smallest keys
    of its checker.  Top-k is taken in two stages (per checker and salt bucket,
    then per checker over at most ``salt_buckets * size`` survivors), so no
    task ever holds a whole checker's hits.
    """
    key = F.xxhash64(F.lit(seed), "checker_name", F.col("group_key").cast("string"), "txn_id")
    keyed = hits.withColumn("_u", key).withColumn("_salt", F.pmod(F.col("_u"), F.lit(salt_buckets)))
    order = [F.col("_u"), F.col("txn_id").asc_nulls_first(), F.col("group_key").cast("string")]
    first = keyed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("checker_name", "_salt").orderBy(*order))
    ).filter(F.col("_r") <= size)
    second = first.withColumn("_r", F.row_number().over(Window.partitionBy("checker_name").orderBy(*order))).filter(
        F.col("_r") <= size
    )
    return second.drop("_u", "_salt", "_r")


def review_sample_job(spark, base_dir):
    return review_sample(
        run_hits_from_payments(table(spark, base_dir, "payments"), table(spark, base_dir, "checker_config"))
    )


# ------------------------------------------------------ approximate statistics
def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per account median, 90th and 99th percentile from a mergeable quantile sketch."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        tx.filter(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_amounts"), q.alias("_q"))
        .select("user_id", "n_amounts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_amount_quantiles_job(spark, base_dir):
    return approx_amount_quantiles(transactions(spark, base_dir))


def approx_distinct_merchants(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per account row count and HyperLogLog estimate of distinct merchants.

    The sketches of accounts with few merchants stay small, so millions of accounts need little memory.
    """
    log_registers = math.ceil(2 * math.log2(1.04 / rsd))
    return (
        tx.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("merchant_name", log_registers)).alias("merchants_est"),
        )
    )


def approx_distinct_merchants_job(spark, base_dir):
    return approx_distinct_merchants(transactions(spark, base_dir))


def approx_median_anomaly(tx: DataFrame, multiplier: float = 3.0, accuracy: int = 10000) -> DataFrame:
    """Median anomaly with a sketch median: bounded rank error, bounded memory per account."""
    stats = (
        tx.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.percentile_approx("amount", 0.5, accuracy).alias("user_median"))
        .filter(F.col("_rows") >= 2)
        .select("user_id", "user_median")
    )
    return (
        tx.join(stats, "user_id")
        .filter(F.col("amount") > F.lit(float(multiplier)) * F.col("user_median"))
        .select("txn_id", "user_id", "amount", "user_median")
    )


def approx_median_anomaly_job(spark, base_dir):
    return approx_median_anomaly(transactions(spark, base_dir))
