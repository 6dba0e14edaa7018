"""How many accounts with a known fraud pattern each checker catches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pattern_recall(known: DataFrame, hits: DataFrame, config: DataFrame, patterns: list[str]) -> DataFrame:
    """Accounts with each pattern, and those caught by each rule and detector.

    ``known`` labels the payments of the patterns: ``txn_id, user_id, pattern``.  An account is
    caught if a checker names at least one of them.  Every pattern appears with every
    checker of the standard run, zeros included; ``recall`` is null without accounts.
    """
    accounts = known.groupBy("pattern").agg(F.count_distinct("user_id").alias("accounts"))
    caught = (
        hits.select("checker_order", "txn_id")
        .join(known.select("txn_id", "pattern", "user_id"), "txn_id")
        .groupBy("pattern", "checker_order")
        .agg(F.count_distinct("user_id").alias("caught"))
    )
    grid = config.where(F.col("checker_order").between(1, 11)).select(
        "checker_order", "checker_name", F.explode(F.array(*map(F.lit, patterns))).alias("pattern")
    )
    return (
        grid.join(accounts, "pattern", "left")
        .join(caught, ["pattern", "checker_order"], "left")
        .fillna(0, ["accounts", "caught"])
        .select(
            "pattern", "checker_order", "checker_name", "accounts", "caught",
            F.when(F.col("accounts") > 0, F.col("caught") / F.col("accounts")).alias("recall"),
        )
    )
