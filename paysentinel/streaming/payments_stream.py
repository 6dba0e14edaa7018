"""Streaming monitoring of payments as they arrive.

Payments stream in arrival (``received_at``) order.  Redelivered copies keep
the original's values, including ``received_at``, so they arrive together and
a one-hour de-duplication state on ``txn_id`` removes them.  Watermarks need a
zoned timestamp, so ``received_at`` is also carried as a session-zone
timestamp ``_arrival`` used only for state expiry.

* Row rules and the night-time detector are stateless per row.
* Velocity and merchant repetition alerts keep only the rows that a later
  accepted row could still see: rows more than one hour late are ignored, so
  state older than (latest arrival - 1 hour - window) is dropped.  Many keys
  share one state, so that Python is called per group of keys, not per key.
* Hourly spend is aggregated per micro-batch and folded at read time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paysentinel.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_micros
from paysentinel.operators.aggregates import MONEY_DECIMAL
from paysentinel.operators.detectors import nighttime_high_value
from paysentinel.operators.rules import Rule, fused_rule_hits
from paysentinel.schema import TXN_COLUMNS
from paysentinel.session import ship_by_value
from paysentinel.sources.payments import clean_amount
from paysentinel.streaming.sinks import batch_writer, max_per_key, once_per_key, read_batches

ship_by_value(__name__)

PAYMENT_SCHEMA = (
    "txn_id long, user_id string, timestamp timestamp_ntz, merchant_name string, amount double, "
    "received_at timestamp_ntz"
)
LATENESS_US = MICROS_PER_HOUR
DEDUP_DELAY = "1 hour"
#: Groups of keys that share their state in the window alerts.  A stored checkpoint depends on it.
KEY_GROUPS = 256


def read_payment_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of payments dropped into ``source_dir``, as a stream."""
    return (
        spark.readStream.schema(PAYMENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _deduplicated(stream: DataFrame) -> DataFrame:
    return (
        stream.withColumn("_arrival", F.col("received_at").cast("timestamp"))
        .withWatermark("_arrival", DEDUP_DELAY)
        .dropDuplicatesWithinWatermark(["txn_id"])
        .withColumn("amount", clean_amount(F.col("amount")))
    )


def _accepted(stream: DataFrame) -> DataFrame:
    """Non-null account and time, arriving at most one hour after the payment."""
    late_us = epoch_micros("received_at") - epoch_micros("timestamp")
    return _deduplicated(stream).filter(
        F.col("user_id").isNotNull() & F.col("timestamp").isNotNull() & (late_us <= F.lit(LATENESS_US))
    )


# ------------------------------------------------------------ stateless hits
def rule_hit_stream(stream: DataFrame, rules: list[Rule]) -> DataFrame:
    return fused_rule_hits(_deduplicated(stream).select(*TXN_COLUMNS), rules)


def nighttime_hit_stream(stream: DataFrame, **settings) -> DataFrame:
    return nighttime_high_value(_deduplicated(stream).select(*TXN_COLUMNS), **settings)


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def start_hits_sink(hits: DataFrame, sink_dir: str, checkpoint_dir: str, keys: list[str]):
    """Start the stream into an idempotent sink; returns the StreamingQuery.

    Each batch first drops hits whose key an earlier batch already holds, so
    the sink holds every hit once even across restarts.
    """
    spark = hits.sparkSession
    schema = hits.schema

    def prepare(df: DataFrame, batch_id: int) -> DataFrame:
        earlier = read_batches(spark, sink_dir, ddl(schema), before=batch_id)
        return df.dropDuplicates(keys).join(earlier.select(*keys), keys, "left_anti")

    return (
        hits.writeStream.foreachBatch(batch_writer(sink_dir, prepare))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_hits_sink(spark: SparkSession, sink_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    return once_per_key(read_batches(spark, sink_dir, ddl(schema)), keys)


# ------------------------------------------------------ stateful window alerts
def _window_counts(group: np.ndarray, t: np.ndarray, window_us: int) -> np.ndarray:
    """Per row, the rows of its group with a time in ``[t - window_us, t]``."""
    times = np.unique(t)
    # A row's place among all (group, time) pairs, and that of its window's begin.
    first = group * (len(times) + 1)
    at, begin = first + np.searchsorted(times, t), first + np.searchsorted(times, t - window_us)
    ordered = np.sort(at)
    return np.searchsorted(ordered, at, side="right") - np.searchsorted(ordered, begin)


def _alert_state_fn(keys: list[str], window_us: int, threshold: int):
    horizon_us = LATENESS_US + window_us
    kept = [*keys, "txn_id", "_m", "_emitted"]

    def fn(_, pdfs, state: GroupState):
        rows = pd.concat([pdf[[*keys, "txn_id", "_m", "_r"]] for pdf in pdfs], ignore_index=True)
        seen = int(rows["_r"].max())
        rows = rows.assign(_emitted=0)[kept]
        if state.exists:
            *columns, seen_before = state.get
            seen = max(seen, int(seen_before))
            rows = pd.concat([pd.DataFrame(dict(zip(kept, map(list, columns), strict=True))), rows], ignore_index=True)
        rows = rows.drop_duplicates("txn_id").astype({"txn_id": "int64", "_m": "int64", "_emitted": "int64"})
        counts = _window_counts(rows.groupby(keys, sort=False).ngroup().to_numpy(), rows["_m"].to_numpy(), window_us)
        fire = (counts > threshold) & (counts > rows["_emitted"].to_numpy())
        rows["_emitted"] = np.maximum(rows["_emitted"].to_numpy(), counts)
        recent = rows[rows["_m"] >= seen - horizon_us]
        state.update((*[recent[c].tolist() for c in kept], seen))
        if fire.any():
            yield rows[fire].rename(columns={"_emitted": "window_count"})[["txn_id", *keys, "_m", "window_count"]]

    return fn


def window_alert_stream(stream: DataFrame, keys: list[str], window_us: int, threshold: int) -> DataFrame:
    """Alerts for accepted rows whose trailing window count exceeds ``threshold``.

    Emits a row again when later arrivals raise its count; the sink keeps the
    largest count per payment.
    """
    acc = _accepted(stream).dropna(subset=keys)
    prepared = acc.select(
        *keys,
        "txn_id",
        epoch_micros("timestamp").alias("_m"),
        epoch_micros("received_at").alias("_r"),
        F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).alias("_group"),
    )
    strings = [T.StructField(k, T.StringType()) for k in keys]
    out_fields = [T.StructField("txn_id", T.LongType()), *strings]
    out_fields += [T.StructField("_m", T.LongType()), T.StructField("window_count", T.LongType())]
    state_fields = [T.StructField(k, T.ArrayType(T.StringType())) for k in keys]
    state_fields += [T.StructField(k, T.ArrayType(T.LongType())) for k in ("txn_id", "_m", "_emitted")]
    alerts = prepared.groupBy("_group").applyInPandasWithState(
        _alert_state_fn(keys, int(window_us), threshold),
        T.StructType(out_fields),
        T.StructType([*state_fields, T.StructField("seen", T.LongType())]),
        "append",
        GroupStateTimeout.NoTimeout,
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ts = F.timestamp_add("MICROSECOND", F.col("_m"), epoch)
    return alerts.select("txn_id", *keys, ts.alias("timestamp"), "window_count")


def velocity_alert_stream(stream: DataFrame, window_minutes: int = 10, threshold: int = 3) -> DataFrame:
    return window_alert_stream(stream, ["user_id"], window_minutes * MICROS_PER_MINUTE, threshold)


def merchant_repetition_alert_stream(stream: DataFrame, window_hours: int = 24, threshold: int = 5) -> DataFrame:
    return window_alert_stream(stream, ["user_id", "merchant_name"], window_hours * MICROS_PER_HOUR, threshold)


def start_alert_sink(alerts: DataFrame, sink_dir: str, checkpoint_dir: str):
    return (
        alerts.writeStream.foreachBatch(batch_writer(sink_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_alert_sink(spark: SparkSession, sink_dir: str, with_merchant: bool) -> DataFrame:
    cols = "txn_id long, user_id string, " + ("merchant_name string, " if with_merchant else "")
    raw = read_batches(spark, sink_dir, cols + "timestamp timestamp_ntz, window_count long")
    return max_per_key(raw, ["txn_id"], "window_count")


# ------------------------------------------------------------- hourly spend
def hourly_spend_stream(stream: DataFrame) -> DataFrame:
    """Accepted rows keyed by (account, hour) with their amounts, per micro-batch."""
    return _accepted(stream).select(
        "user_id",
        F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("window_start"),
        "amount",
    )


def _fold_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.groupBy("user_id", "window_start").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("amount").try_cast(MONEY_DECIMAL)).alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def start_spend_sink(spend: DataFrame, sink_dir: str, checkpoint_dir: str):
    return (
        spend.writeStream.foreachBatch(batch_writer(sink_dir, _fold_batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_spend_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    raw = read_batches(
        spark,
        sink_dir,
        f"user_id string, window_start timestamp_ntz, payments long, total_amount {MONEY_DECIMAL}, max_amount double",
    )
    return raw.groupBy("user_id", "window_start").agg(
        F.sum("payments").cast("long").alias("payments"),
        F.sum("total_amount").cast("double").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
    )
