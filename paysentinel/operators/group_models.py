"""Models that judge a group of payments as a whole, whatever the group's size.

A model sees its group twice, part by part: first to learn what is usual in it, then to judge
each payment.  Only one part and the model's own state are in memory, so an account's busiest
day needs no more memory than its quietest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentinel.operators.hits import as_hits
from paysentinel.schema import TXN_COLUMNS
from paysentinel.session import ship_by_value

ship_by_value(__name__)

#: A judged payment: its position in the part, the reason and the confidence.
Finding = tuple[int, str, float]


class GroupModel(Protocol):
    """What a model must do; a new one is made for each group."""

    def learn(self, rows: pd.DataFrame) -> None:
        """Take in the next part of the group, in order of time."""

    def judge(self, rows: pd.DataFrame) -> list[Finding]:
        """Name the suspicious payments of a part, once all parts have been learned."""


class ZScore:
    """Amounts more than ``threshold`` standard deviations above the group's mean."""

    def __init__(self, threshold: float = 3.0, min_rows: int = 5):
        self.threshold, self.min_rows = threshold, min_rows
        self.n, self.mean, self.squares = 0, 0.0, 0.0

    def learn(self, rows: pd.DataFrame) -> None:
        amounts = rows["amount"].to_numpy()
        amounts = amounts[~np.isnan(amounts)]
        if len(amounts):
            # Two groups' means and squared distances from them, joined without their rows.
            n, mean = self.n + len(amounts), amounts.mean()
            apart = mean - self.mean
            self.squares += ((amounts - mean) ** 2).sum() + apart**2 * self.n * len(amounts) / n
            self.mean += apart * len(amounts) / n
            self.n = n

    def judge(self, rows: pd.DataFrame) -> list[Finding]:
        if self.n < self.min_rows or not self.squares > 0:
            return []
        scores = (rows["amount"].to_numpy() - self.mean) / (self.squares / self.n) ** 0.5
        reason = f"amount z-score above {self.threshold:g} within the group"
        return [(place, reason, 0.7) for place in np.flatnonzero(scores > self.threshold)]


def score_large_groups(
    tx: DataFrame, keys: list[Column], model: Callable[[], GroupModel], name: str, min_group_rows: int = 1
) -> DataFrame:
    """Hits of a group model over the groups that ``keys`` form.

    Each group's rows reach one task twice, in order of time, in parts of
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows.  Groups below ``min_group_rows`` are
    dropped before any Python runs.
    """
    groups = [f"_k{i}" for i in range(len(keys))]
    keyed = tx.select(*TXN_COLUMNS, *[k.cast("string").alias(n) for k, n in zip(keys, groups, strict=True)])
    if min_group_rows > 1:
        size = F.count(F.lit(1)).over(Window.partitionBy(*groups))
        keyed = keyed.withColumn("_size", size).where(F.col("_size") >= min_group_rows).drop("_size")
    # Ids travel as text: pandas has no whole numbers that may be missing.
    order = ["_again", "timestamp", "txn_id"]
    twice = (
        keyed.withColumn("txn_id", F.col("txn_id").cast("string"))
        .withColumn("_again", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("_opens", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)) == 1)
        .sortWithinPartitions(*groups, *order)
    )

    columns = [*TXN_COLUMNS, *groups]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Many small groups come in one part, and a large one in several."""
        own = model()
        for part in parts:
            opens, again = part["_opens"].to_numpy(), part["_again"].to_numpy()
            cuts = np.flatnonzero(opens[1:] | (again[1:] != again[:-1])) + 1
            named = []
            for start, end in pairwise([0, *cuts.tolist(), len(part)]):
                if start == end:
                    continue
                if opens[start]:
                    own = model()
                rows = part.iloc[start:end]
                if again[start]:
                    named += [(start + place, reason, float(confidence)) for place, reason, confidence in own.judge(rows)]
                else:
                    own.learn(rows)
            if named:
                places, reasons, confidences = map(list, zip(*named, strict=True))
                yield part.iloc[places][columns].assign(reason=reasons, confidence=confidences)

    schema = ", ".join(
        ["txn_id string, user_id string, timestamp timestamp_ntz, merchant_name string, amount double"]
        + [f"{n} string" for n in groups]
        + ["reason string, confidence double"]
    )
    found = twice.mapInPandas(run, schema).withColumn("txn_id", F.col("txn_id").cast("long"))
    return as_hits(found, name, F.array(*groups), F.col("reason"), F.col("confidence"))
