"""Row filters over transactions: single comparisons, trees and SQL text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.predicates import field, from_spec


def filter_field(tx: DataFrame, name: str, op: str, value) -> DataFrame:
    """Rows where ``name op value`` is true; null compares as unknown."""
    return tx.filter(field(name, op, value))


def filter_tree(tx: DataFrame, tree: dict | Column) -> DataFrame:
    """Rows where a predicate tree (JSON form or Column) is true."""
    cond = tree if isinstance(tree, Column) else from_spec(tree)
    return tx.filter(cond)


def filter_sql(tx: DataFrame, condition: str) -> DataFrame:
    """Rows where a SQL boolean expression is true (Spark SQL dialect)."""
    return tx.filter(F.expr(condition))
