"""Packaging checker output as hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentinel.schema import HIT_COLUMNS, RUN_HIT_COLUMNS, TXN_COLUMNS

def empty_key():
    """An empty group key (rules put all their matches in one flag)."""
    return F.array().cast("array<string>")


def as_hits(
    rows: DataFrame,
    checker_name: str | Column,
    group_key: Column,
    reason: str | Column,
    confidence: float | Column,
    checker_order: int | Column | None = None,
) -> DataFrame:
    """Attach checker columns to matching transaction rows."""
    name = F.lit(checker_name) if isinstance(checker_name, str) else checker_name
    why = F.lit(reason) if isinstance(reason, str) else reason
    conf = F.lit(float(confidence)) if isinstance(confidence, (int, float)) else confidence
    cols = [
        name.cast("string").alias("checker_name"),
        group_key.cast("array<string>").alias("group_key"),
        why.cast("string").alias("reason"),
        conf.cast("double").alias("confidence_score"),
    ] + [F.col(c) for c in TXN_COLUMNS]
    if checker_order is not None:
        order = F.lit(checker_order) if isinstance(checker_order, int) else checker_order
        cols = [order.cast("int").alias("checker_order")] + cols
    return rows.select(*cols)


def with_order(hits: DataFrame, checker_order: int) -> DataFrame:
    """Prefix plain hits with a checker run order."""
    return hits.select(F.lit(checker_order).cast("int").alias("checker_order"), *HIT_COLUMNS)


def union_hits(parts: list[DataFrame], with_run_order: bool = True) -> DataFrame:
    cols = RUN_HIT_COLUMNS if with_run_order else HIT_COLUMNS
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out
