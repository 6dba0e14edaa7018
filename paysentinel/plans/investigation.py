"""What analysts ask after a run: leaks, gaps, cases and each payment's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_micros
from paysentinel.operators import detectors as det
from paysentinel.operators.aggregates import exact_sum
from paysentinel.operators.hits import union_hits
from paysentinel.operators.linking import smallest_linked
from paysentinel.operators.windows import before_each, trailing_distinct
from paysentinel.plans.analytics import REPORT_LABEL_RESOLUTION_SQL, report_label_resolution
from paysentinel.plans.catalog import TX_CTE, table, transactions
from paysentinel.plans.monitoring import (
    DEFAULT_RULE_HITS_SQL,
    DETECTOR_HITS_SQL,
    MEDIAN_ANOMALY_SQL,
    NIGHTTIME_HIGH_VALUE_SQL,
    UNUSUAL_MERCHANT_SQL,
    default_rule_hits,
    run_hits_from_payments,
)
from paysentinel.schema import HIT_COLUMNS, TXN_COLUMNS
from paysentinel.session import materialize


def common_purchase_points(tx: DataFrame, labels: DataFrame, days: int = 30) -> DataFrame:
    """Merchants that defrauded accounts paid in the ``days`` before their first fraud.

    Per merchant: those accounts, all accounts that ever paid it, and the share.
    """
    frauds = labels.filter("label = 1").select("txn_id")
    first = (
        tx.join(frauds, "txn_id", "left_semi")
        .filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("_fraud"))
    )
    paid = tx.filter(F.col("user_id").isNotNull() & F.col("merchant_name").isNotNull())
    before = (F.col("timestamp") < F.col("_fraud")) & (F.col("timestamp") >= F.col("_fraud") - F.make_dt_interval(F.lit(days)))
    pairs = (
        paid.join(first, "user_id", "left")
        .groupBy("merchant_name", "user_id")
        .agg(F.max(F.coalesce(before, F.lit(False)).cast("int")).alias("_exposed"))
    )
    return (
        pairs.groupBy("merchant_name")
        .agg(F.sum("_exposed").alias("exposed_accounts"), F.count(F.lit(1)).alias("accounts"))
        .filter("exposed_accounts > 0")
        .withColumn("exposed_share", F.col("exposed_accounts") / F.col("accounts"))
    )


def missed_frauds(tx: DataFrame, labels: DataFrame, hits: DataFrame) -> DataFrame:
    """Confirmed frauds that are in no hit, with their number of reports."""
    frauds = labels.filter("label = 1").select("txn_id", "reports")
    return tx.join(frauds, "txn_id").join(hits.select("txn_id"), "txn_id", "left_anti").select(*TXN_COLUMNS, "reports")


def run_starts(rows: DataFrame, key: str, gap_hours: int) -> DataFrame:
    """Add ``run_start``: when the run began in which each row of the key follows the last within ``gap_hours``."""
    timed = rows.withColumn("_m", epoch_micros("timestamp"))
    linked = before_each(timed, [key], maxima={"_last": F.col("_m")})
    opens = F.coalesce(F.col("_m") - F.col("_last") > gap_hours * MICROS_PER_HOUR, F.lit(True))
    placed = before_each(linked.withColumn("_opened", F.when(opens, F.col("timestamp"))), [key], maxima={"_open": F.col("_opened")})
    return placed.select(*rows.columns, F.coalesce("_opened", "_open").alias("run_start"))


def review_cases(hits: DataFrame, gap_hours: int = 24) -> DataFrame:
    """An account's flagged payments, in one case while each follows the last within ``gap_hours``."""
    flagged = (
        hits.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("txn_id", "user_id", "timestamp", "amount")
        .agg(F.collect_set("checker_name").alias("_names"), F.max("confidence_score").alias("_confidence"))
    )
    return (
        run_starts(flagged, "user_id", gap_hours).groupBy("user_id", F.col("run_start").alias("case_start"))
        .agg(
            F.max("timestamp").alias("case_end"),
            F.count(F.lit(1)).alias("flagged_txns"),
            exact_sum("amount").alias("total_amount"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("_names")))).alias("checkers"),
            F.max("_confidence").alias("max_confidence"),
        )
    )


def fraud_campaigns(tx: DataFrame, labels: DataFrame, gap_hours: int = 12) -> DataFrame:
    """Confirmed frauds in campaigns: linked by account or merchant within ``gap_hours``, over any number of steps.

    Frauds of one account or merchant that follow each other within the gap are linked anyway,
    so each such run is one group, however many pairs it holds.  Frauds without a time are left out.
    """
    known = labels.filter("label = 1").select("txn_id")
    frauds = materialize(tx.join(known, "txn_id", "left_semi").filter(F.col("timestamp").isNotNull()).drop("amount"))
    runs = [
        run_starts(frauds.filter(F.col(key).isNotNull()), key, gap_hours).select(
            "txn_id", F.struct(F.lit(key).alias("kind"), F.col(key).alias("value"), "run_start").alias("run")
        )
        for key in ("user_id", "merchant_name")
    ]
    linked = smallest_linked(runs[0].union(runs[1]), "txn_id", "run")
    placed = frauds.join(linked, "txn_id", "left").withColumn("campaign_id", F.coalesce("smallest", "txn_id"))
    campaigns = placed.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("campaign_txns"),
        F.count_distinct("user_id").alias("campaign_accounts"),
        F.min("timestamp").alias("campaign_start"),
        F.max("timestamp").alias("campaign_end"),
    )
    return placed.select("campaign_id", "txn_id").join(campaigns, "campaign_id").select("txn_id", *campaigns.columns)


def payment_history(tx: DataFrame) -> DataFrame:
    """What the account's strictly earlier payments showed at each payment."""
    known = tx.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    one = F.lit(1).cast("long")
    at_merchant = before_each(
        known, ["user_id", "merchant_name"], sums={"prior_at_merchant": one}, opens_day={"_opens": "txn_id"}
    )
    # The first payment at each merchant; of several at that instant, the one of smallest id.
    first = F.col("merchant_name").isNotNull() & F.col("_opens") & (F.col("prior_at_merchant") == 0)
    # Stored, since the account's totals and its single payments both read it.
    at_merchant = materialize(
        at_merchant.select("txn_id", "user_id", "timestamp", "amount", "prior_at_merchant", F.when(first, one).alias("_new"))
    )
    amount = F.col("amount")
    features = before_each(
        at_merchant,
        ["user_id"],
        sums={"prior_txns": one, "_total": amount, "_amounts": F.when(amount.isNotNull(), one), "prior_merchants": F.col("_new")},
        maxima={"prior_max": amount, "_last": epoch_micros("timestamp")},
    )
    return features.select(
        "txn_id",
        "prior_txns",
        F.when(F.col("_amounts") > 0, F.col("_total") / F.col("_amounts")).alias("prior_mean"),
        "prior_max",
        "prior_merchants",
        "prior_at_merchant",
        ((epoch_micros("timestamp") - F.col("_last")) / F.lit(1_000_000.0)).alias("seconds_since_last"),
    )


def merchant_shift_peaks(tx: DataFrame, window_minutes: int = 30, threshold: int = 2) -> DataFrame:
    """Why each account is flagged for merchant shift: its busiest window, and its payments without a merchant."""
    slim = tx.filter(F.col("user_id").isNotNull()).select("user_id", "merchant_name", "timestamp")
    counted = trailing_distinct(slim, ["user_id"], "merchant_name", window_minutes * MICROS_PER_MINUTE, "_n")
    peaks = (
        counted.filter(F.col("_n") > threshold)
        .groupBy("user_id")
        .agg(F.min(F.struct((-F.col("_n")).alias("n"), "timestamp")).alias("_peak"))
    )
    history = slim.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("history_rows"), F.count_if(F.col("merchant_name").isNull()).alias("null_merchant_rows")
    )
    return history.join(peaks, "user_id").select(
        "user_id", "history_rows", "null_merchant_rows",
        (-F.col("_peak.n")).alias("peak_merchants"), F.col("_peak.timestamp").alias("peak_time"),
    )


# ---------------------------------------------------------------- jobs
def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_label_resolution(table(spark, base_dir, "payments"), table(spark, base_dir, "fraud_reports"))


def common_purchase_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return common_purchase_points(materialize(transactions(spark, base_dir)), _labels(spark, base_dir))


def missed_frauds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = materialize(transactions(spark, base_dir))
    hits = run_hits_from_payments(table(spark, base_dir, "payments"), table(spark, base_dir, "checker_config"), tx)
    return missed_frauds(tx, _labels(spark, base_dir), hits)


def review_cases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases from the checkers that name single payments; window detectors return whole histories."""
    tx = materialize(transactions(spark, base_dir))
    found = [default_rule_hits(tx, table(spark, base_dir, "checker_config"))]
    found += [find(tx) for find in (det.median_anomaly, det.nighttime_high_value, det.unusual_merchant)]
    return review_cases(materialize(union_hits(found, with_run_order=False)))


def fraud_campaigns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud_campaigns(transactions(spark, base_dir), _labels(spark, base_dir))


def payment_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_history(materialize(transactions(spark, base_dir)))


def merchant_shift_peaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return merchant_shift_peaks(materialize(transactions(spark, base_dir)))


# Reference SQL (DuckDB).
COMMON_PURCHASE_POINTS_SQL = TX_CTE + f""", labels AS ({REPORT_LABEL_RESOLUTION_SQL}),
f AS (SELECT user_id, min("timestamp") AS fraud FROM tx JOIN labels USING (txn_id)
  WHERE label = 1 AND user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1)
SELECT merchant_name, count(DISTINCT f.user_id) AS exposed_accounts, any_value(a.accounts) AS accounts,
  count(DISTINCT f.user_id) / any_value(a.accounts) AS exposed_share
FROM tx JOIN f ON tx.user_id = f.user_id AND "timestamp" >= fraud - INTERVAL 30 DAY AND "timestamp" < fraud
JOIN (SELECT merchant_name, count(DISTINCT user_id) AS accounts FROM tx GROUP BY 1) a USING (merchant_name)
GROUP BY merchant_name"""

MISSED_FRAUDS_SQL = TX_CTE + f""", labels AS ({REPORT_LABEL_RESOLUTION_SQL})
SELECT tx.*, reports FROM tx JOIN labels USING (txn_id) WHERE label = 1
  AND txn_id NOT IN (SELECT txn_id FROM ({DEFAULT_RULE_HITS_SQL}) WHERE txn_id IS NOT NULL)
  AND txn_id NOT IN (SELECT txn_id FROM ({DETECTOR_HITS_SQL}) WHERE txn_id IS NOT NULL)"""

FRAUD_CAMPAIGNS_SQL = "WITH RECURSIVE" + TX_CTE.strip().removeprefix("WITH") + f""", labels AS ({REPORT_LABEL_RESOLUTION_SQL}),
f AS (SELECT tx.* FROM tx JOIN labels USING (txn_id) WHERE label = 1 AND "timestamp" IS NOT NULL),
links AS (SELECT a.txn_id AS a, b.txn_id AS b FROM f a JOIN f b ON (a.user_id = b.user_id OR a.merchant_name = b.merchant_name)
  AND a."timestamp" BETWEEN b."timestamp" - INTERVAL 12 HOUR AND b."timestamp" + INTERVAL 12 HOUR),
reached AS (SELECT txn_id AS a, txn_id AS b FROM f UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
c AS (SELECT a AS txn_id, min(b) AS campaign_id FROM reached GROUP BY 1),
g AS (SELECT campaign_id, count(*) AS campaign_txns, count(DISTINCT user_id) AS campaign_accounts,
  min("timestamp") AS campaign_start, max("timestamp") AS campaign_end FROM c JOIN f USING (txn_id) GROUP BY 1)
SELECT txn_id, g.* FROM c JOIN g USING (campaign_id)"""

_CASE_HITS = "\nUNION ALL ".join(
    f"SELECT {', '.join(HIT_COLUMNS)} FROM ({sql})"
    for sql in (DEFAULT_RULE_HITS_SQL, MEDIAN_ANOMALY_SQL, NIGHTTIME_HIGH_VALUE_SQL, UNUSUAL_MERCHANT_SQL)
)
REVIEW_CASES_SQL = f"""WITH hits AS (SELECT * FROM ({_CASE_HITS}) WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
t AS (SELECT DISTINCT txn_id, user_id, "timestamp", amount FROM hits),
g AS (SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", txn_id)
  > INTERVAL 24 HOUR, true)::INT AS opens FROM t),
c AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY "timestamp", txn_id) AS n FROM g),
s AS (SELECT user_id, n, min("timestamp") AS case_start, max("timestamp") AS case_end, count(*) AS flagged_txns,
  sum(amount::DECIMAL(38,6))::DOUBLE AS total_amount FROM c GROUP BY 1, 2),
k AS (SELECT c.user_id, c.n, list_sort(list(DISTINCT checker_name)) AS checkers, max(confidence_score) AS max_confidence
  FROM c JOIN hits USING (txn_id) GROUP BY 1, 2)
SELECT user_id, case_start, case_end, flagged_txns, total_amount, checkers, max_confidence FROM s JOIN k USING (user_id, n)"""

PAYMENT_HISTORY_SQL = TX_CTE + """SELECT a.txn_id, count(b.txn_id) AS prior_txns, avg(b.amount) AS prior_mean,
  max(b.amount) AS prior_max, count(DISTINCT b.merchant_name) AS prior_merchants,
  count(*) FILTER (WHERE b.merchant_name = a.merchant_name) AS prior_at_merchant,
  epoch_us(any_value(a."timestamp") - max(b."timestamp")) / 1e6 AS seconds_since_last
FROM tx a LEFT JOIN tx b ON a.user_id = b.user_id AND b."timestamp" < a."timestamp"
WHERE a.user_id IS NOT NULL AND a."timestamp" IS NOT NULL GROUP BY a.txn_id"""

MERCHANT_SHIFT_PEAKS_SQL = TX_CTE + """, w AS (SELECT a.txn_id, a.user_id, any_value(a."timestamp") AS moment,
    count(DISTINCT b.merchant_name) AS n
  FROM tx a JOIN tx b ON a.user_id = b.user_id
   AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 30 MINUTE AND a."timestamp"
  GROUP BY a.txn_id, a.user_id),
p AS (SELECT user_id, max(n) AS peak_merchants FROM w GROUP BY 1 HAVING max(n) > 2)
SELECT user_id, (SELECT count(*) FROM tx WHERE tx.user_id = p.user_id) AS history_rows,
  (SELECT count(*) FROM tx WHERE tx.user_id = p.user_id AND merchant_name IS NULL) AS null_merchant_rows,
  peak_merchants, (SELECT min(moment) FROM w WHERE w.user_id = p.user_id AND n = peak_merchants) AS peak_time
FROM p"""
