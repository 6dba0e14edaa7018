"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentinel.session import tune
from paysentinel.sources.payments import drop_redelivered, normalize_transactions, projected_transactions
from paysentinel.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    tune(spark)
    return read_table(spark, base_dir, name)


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean transactions of ``payments``."""
    return normalize_transactions(table(spark, base_dir, "payments"))


def rowwise(spark: SparkSession, base_dir: str, fn, prefilter=None) -> DataFrame:
    """Apply a row-local operator before removing redelivered copies.

    Copies are identical, so filtering first and de-duplicating the survivors
    gives the same rows while shuffling only what matched.

    ``prefilter`` is the operator's condition evaluated on the raw columns,
    where Parquet can use it (the cleaned amount is an expression, which the
    reader cannot filter on).  On raw columns a NaN amount can only make a
    condition pass, never fail, so the pre-filter keeps every row the exact
    condition keeps; the exact condition still runs afterwards.
    """
    payments = table(spark, base_dir, "payments")
    if prefilter is not None:
        payments = payments.filter(prefilter)
    found = fn(projected_transactions(payments))
    return drop_redelivered(found) if "txn_id" in found.columns else found.distinct()


# DuckDB text of the clean transactions, the common start of the reference SQL
# used in tests.
TX_CTE = """WITH tx AS (
  SELECT DISTINCT txn_id, user_id, "timestamp", merchant_name,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
  FROM payments)
"""
