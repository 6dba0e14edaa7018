"""Column layouts shared by every checker."""

from pyspark.sql import types as T

# The clean transaction form every checker reads.
TXN_COLUMNS = ["txn_id", "user_id", "timestamp", "merchant_name", "amount"]

TXN_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# One member of one flag.
HIT_COLUMNS = ["checker_name", "group_key", "reason", "confidence_score"] + TXN_COLUMNS

# Hits of a run over several checkers carry the checker's run order first.
RUN_HIT_COLUMNS = ["checker_order"] + HIT_COLUMNS
