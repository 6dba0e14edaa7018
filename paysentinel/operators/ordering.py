"""Global numbering without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
:func:`global_index` instead range-partitions the rows on the order keys,
numbers them inside each partition, and adds the row count of all earlier
partitions.  Only one row per partition is combined on the driver side of
the plan (a broadcast of at most ``num_partitions`` rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_index(
    df: DataFrame, order: list[Column], name: str = "seq", start: int = 1, num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in the total order ``order``.

    ``order`` must be a total order (ties would be numbered arbitrarily).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    # The plan is read twice (counts and rows); checkpointing pins one
    # partitioning so both readings agree even if a task is re-run elsewhere.
    ranged = ranged.checkpoint(eager=True) if _has_checkpoint_dir(spark) else ranged.cache()
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def _has_checkpoint_dir(spark) -> bool:
    from paysentinel.session import ensure_checkpoint_dir

    return ensure_checkpoint_dir(spark)


def global_prefix_sum(df: DataFrame, order: list[Column], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows before this one in ``order``.

    Same scheme as :func:`global_index`: range partitions, a running sum
    inside each partition, and the totals of earlier partitions.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True) if _has_checkpoint_dir(spark) else ranged.cache()
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(w), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_n"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )
