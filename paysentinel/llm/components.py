"""Connected components of a large graph, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.llm.common import shared_copy


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it is connected to.

    ``edges`` has the columns ``a`` and ``b``, whole numbers; direction, order and
    repeats do not matter.  Returns ``node, component``.  In each round every node
    points its larger neighbours at its smallest one, then its smaller ones too, which
    halves long chains; a round's edges never outnumber the first ones.
    """
    links = shared_copy(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = shared_copy(smaller.union(low).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
