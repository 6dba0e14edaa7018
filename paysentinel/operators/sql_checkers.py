"""Checkers that SQL can call by name on any table of payments.

A checker is a Python table function.  It declares how its input is partitioned and ordered,
so a caller only names a table and settings::

    SELECT * FROM card_testing(TABLE(payments), large => 1000D)

Spark deals the accounts out over the cluster; one account's payments reach the function one by
one in order of time, so it keeps no more than the settings ask for.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn

from paysentinel.schema import HIT_COLUMNS, TXN_SCHEMA
from paysentinel.session import ship_by_value

ship_by_value(__name__)

_HIT = [
    T.StructField("checker_name", T.StringType()),
    T.StructField("group_key", T.ArrayType(T.StringType())),
    T.StructField("reason", T.StringType()),
    T.StructField("confidence_score", T.DoubleType()),
]


class CardTesting:
    """Large payments that follow small test payments on the same account.

    Criminals try a stolen card with a tiny amount before they use it.  Settings: ``test_amounts``,
    ``large`` (payments above it are judged) and ``hours`` (how long a test payment counts).
    """

    @staticmethod
    def analyze(
        payments: AnalyzeArgument, test_amounts: AnalyzeArgument = None, large: AnalyzeArgument = None, hours: AnalyzeArgument = None
    ) -> AnalyzeResult:
        found = [T.StructField("test_txns", T.LongType()), T.StructField("last_test", T.TimestampNTZType())]
        return AnalyzeResult(
            schema=T.StructType([*_HIT, *found, *TXN_SCHEMA]),
            partitionBy=[PartitioningColumn("user_id")],
            orderBy=[OrderingColumn("timestamp")],
        )

    def __init__(self) -> None:
        self.tests: deque[datetime] = deque()

    def eval(self, payments: Row, test_amounts: list = (1, 5, 10), large: float = 500, hours: float = 24) -> Iterator[tuple]:
        at, amount = payments["timestamp"], payments["amount"]
        if payments["user_id"] is None or at is None or amount is None:
            return
        while self.tests and self.tests[0] < at - timedelta(hours=float(hours)):
            self.tests.popleft()
        if amount > large:
            same_time = 0  # test payments of the same moment do not come before this one
            while same_time < len(self.tests) and self.tests[-1 - same_time] == at:
                same_time += 1
            count = len(self.tests) - same_time
            if count:
                yield (
                    "CardTestingChecker", [payments["user_id"]], "Large payment after small test payments", 0.85,
                    count, self.tests[count - 1], *[payments[c] for c in TXN_SCHEMA.names],
                )
        if amount in [float(a) for a in test_amounts]:
            self.tests.append(at)


#: The checkers by their SQL names.
SQL_CHECKERS = {"card_testing": CardTesting}


def register_sql_checkers(spark: SparkSession) -> None:
    """Make all checkers callable in this session's SQL."""
    for name, checker in SQL_CHECKERS.items():
        spark.udtf.register(name, udtf(checker))


def from_sql(name: str, settings: str = "") -> Callable[[DataFrame], DataFrame]:
    """An SQL checker for a list of checkers: a function from transactions to hits.

    ``settings`` are further arguments of the call, such as ``large => 1000D``.
    """
    arguments = f", {settings}" if settings else ""

    def find(tx: DataFrame) -> DataFrame:
        register_sql_checkers(tx.sparkSession)
        return tx.sparkSession.sql(f"SELECT * FROM {name}(TABLE({{tx}}){arguments})", tx=tx).select(HIT_COLUMNS)

    return find
