"""Following links between items through the groups they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.session import materialize


def smallest_linked(members: DataFrame, item: str, group: str) -> DataFrame:
    """Each item with ``smallest``, the smallest item it is linked to by shared groups, over any number of steps.

    ``members`` has a row per item and group it belongs to.  A round passes the smallest label
    through every group and then takes over the label's own label, which shortens long chains.
    Groups are only ever reduced to their minimum, so large ones are combined before the shuffle.
    """
    members = materialize(members.select(item, group))
    labels, before = members.select(item, F.col(item).alias("smallest")).distinct(), None
    while True:
        lowest = members.join(labels, item).groupBy(group).agg(F.min("smallest").alias("smallest"))
        passed = materialize(members.join(lowest, group).groupBy(item).agg(F.min("smallest").alias("smallest")))
        onward = passed.select(F.col(item).alias("smallest"), F.col("smallest").alias("_next"))
        labels = materialize(
            passed.join(onward, "smallest", "left").select(item, F.coalesce("_next", "smallest").alias("smallest"))
        )
        # Labels only ever fall, so an equal total means that none has changed.
        total = labels.agg(F.sum(F.col("smallest").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
