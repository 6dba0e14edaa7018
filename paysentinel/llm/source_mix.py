"""Mixing sources to target weights by systematic sampling.

Each source gets a target share of the words.  Every document then has an expected
number of copies; the running sum of these within its source, shifted by one random
offset, crosses an integer once for each copy that the mix takes.  The documents of a
source are summed in order of size, so long and short ones are taken in proportion.
Of several random offsets, each source uses the one whose words come nearest its
target, which matters where a few long documents make up much of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentinel.llm import common
from paysentinel.operators.ordering import global_prefix_sum

#: One copy, in the whole units that running sums are kept in; whole numbers add up
#: to the same sum in any order.
COPY = 1 << 24

#: Random offsets to choose from.
OFFSETS = 16


def word_count(text: Column) -> Column:
    return F.size(common.words(text)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeat: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code point order, null last, get the ``weights`` in turn.  Together
    they share the size of the whole collection; a source gives at most ``max_repeat``
    times its size, and what it cannot give goes to the others by weight.
    The table has one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(max_repeat))
    ranked = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    ranked = ranked.withColumn("limit", limit)
    # Sources reach their limit in order of limit / weight.  Before each one, "level" is
    # the share per weight of it and all later ones; the first that fits fixes the level.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = ranked.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(later),
    ).withColumn("full", F.col("limit") / F.col("weight") < F.col("level"))
    fits = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * fits).alias("target"),
    )


def copies_to_take(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeat: float = 3,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns a row per document: the id, ``source, size, source_size, target, copies``.
    Sizes are counts of words; null texts have none.  A source without words has target
    0 and gives nothing.  The same rows and seed always give the same copies.
    """
    sizes = common.shared_copy(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
        )
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, max_repeat)
    targets = common.shared_copy(targets.withColumn("step", F.floor(rate * COPY)))
    known = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("id"), F.col("id")]
    summed = global_prefix_sum(known, order, "step", "before")
    # Where each source's own sum begins.
    starts = summed.groupBy("source").agg(F.min("before").alias("start"))
    joined = summed.join(starts, summed["source"].eqNullSafe(starts["source"])).drop(starts["source"])
    joined = joined.withColumn("low", F.col("before") - F.col("start"))

    def copies(offset: Column) -> Column:
        return F.shiftright(F.col("low") + F.col("step") + offset, 24) - F.shiftright(F.col("low") + offset, 24)

    draws = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.coalesce("source", F.lit(""))), F.lit(COPY)) for k in range(OFFSETS)]
    miss = [F.abs(F.sum(copies(u) * F.col("size")) - F.first("target")) for u in draws]
    tried = joined.groupBy("source").agg(*[m.alias(f"miss{k}") for k, m in enumerate(miss)])
    nearest = F.array_min(F.array(*[F.struct(F.col(f"miss{k}").alias("miss"), u.alias("offset")) for k, u in enumerate(draws)]))
    chosen = tried.select(F.col("source").alias("of"), nearest["offset"].alias("offset"))
    taken = joined.join(chosen, F.col("source").eqNullSafe(F.col("of")))
    return taken.select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", copies(F.col("offset")).alias("copies")
    )


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The mixed collection: each document's row once per copy taken, with its columns.

    Rows that share id, source and text are taken equally often; ids may be missing or repeated.
    """
    rows = docs.withColumn("_row", common.row_key(id_col, source_col, text_col))
    copies = copies_to_take(rows, id_col="_row", text_col=text_col, source_col=source_col, **options)
    times = copies.groupBy("_row").agg(F.min("copies").cast("int").alias("_copies")).where("_copies > 0")
    taken = rows.join(times, "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def mix_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a 5 : 2 : 1 mix of the sources takes from every document."""
    copies = copies_to_take(common.documents(spark, base_dir))
    return copies.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
