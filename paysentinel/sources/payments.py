"""The clean transaction form every checker reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.schema import TXN_COLUMNS


def clean_amount(col: F.Column) -> F.Column:
    """NaN becomes null so that no comparison can match it."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col.cast("double"))


def project_transactions(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Pick the five transaction columns by name and coerce their types.

    ``mapping`` maps transaction column -> source column for feeds whose names
    differ.  No rows are removed and text keeps its exact spelling.
    """
    mapping = mapping or {}
    src = {c: mapping.get(c, c) for c in TXN_COLUMNS}
    if src["txn_id"] in raw.columns:
        txn = F.col(src["txn_id"]).cast("long")
    else:
        txn = F.lit(None).cast("long")
    return raw.select(
        txn.alias("txn_id"),
        F.col(src["user_id"]).cast("string").alias("user_id"),
        F.col(src["timestamp"]).cast("timestamp_ntz").alias("timestamp"),
        F.col(src["merchant_name"]).cast("string").alias("merchant_name"),
        clean_amount(F.col(src["amount"])).alias("amount"),
    )


def drop_redelivered(rows: DataFrame) -> DataFrame:
    """One of each set of identical rows with a ``txn_id``; rows without one all stay.

    Sources without payment ids can hold the same payment twice for good reason.
    """
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    times = F.when(F.col("txn_id").isNull(), F.col("_n")).otherwise(1)
    return counted.select(*columns, F.explode(F.array_repeat(F.lit(1), times)).alias("_copy")).drop("_copy")


def normalize_transactions(payments: DataFrame) -> DataFrame:
    """One row per distinct ``txn_id`` of the raw payment feed.

    Redelivered records repeat a ``txn_id`` with identical values, so keeping
    any one of them is exact.  Double submissions carry new ids and stay, and so do
    all rows of a source without ids.  The de-duplication is a hash aggregate keyed on
    the whole row (copies are identical), with map-side combining.

    Row-local work (filters, rules) commutes with this step; see
    :func:`projected_transactions` for applying it after such work instead.
    """
    rows = project_transactions(payments)
    return drop_redelivered(rows) if "txn_id" in payments.columns else rows


def projected_transactions(payments: DataFrame) -> DataFrame:
    """The five clean columns without removing redelivered copies.

    For row-local operators: filter first, then de-duplicate only the
    survivors (``distinct()``), which shuffles a fraction of the table.
    """
    return project_transactions(payments)


NORMALIZE_TRANSACTIONS_SQL = """
SELECT DISTINCT txn_id, user_id, "timestamp", merchant_name,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
FROM payments
"""


def transactions_from_rows(spark, rows) -> DataFrame:
    """A transactions table from literal rows ``(txn_id, user_id, timestamp, merchant_name, amount)``."""
    from paysentinel.schema import TXN_SCHEMA

    return project_transactions(spark.createDataFrame(rows, TXN_SCHEMA))
