import datetime as dt

from pyspark.sql import functions as F
from paysentinel.operators.ordering import global_index

EXPECTED_SAMPLE_REPORT = """Fraud Detection Results
================================================================================

Total fraud patterns detected: 5

Pattern #1
  Checker: HighValueChecker
  Reason: High value transaction (>$500)
  Confidence: 0.75
  Transactions (2):
    - ben | 2025-05-06 21:45:00 | Piano Workshop | $1000.00
    - cleo | 2025-05-06 03:15:00 | Night Casino | $1000.01

Pattern #2
  Checker: RoundAmountTestChecker
  Reason: Round test amount detected ($1, $5, or $10)
  Confidence: 0.65
  Transactions (1):
    - ben | 2025-05-06 09:10:00 | Crypto Corner | $10.00

Pattern #3
  Checker: CryptoMerchantChecker
  Reason: High-risk merchant category detected
  Confidence: 0.70
  Transactions (2):
    - ben | 2025-05-06 09:10:00 | Crypto Corner | $10.00
    - cleo | 2025-05-06 03:15:00 | Night Casino | $1000.01

Pattern #4
  Checker: VeryHighValueChecker
  Reason: Very high value transaction (>$1000)
  Confidence: 0.85
  Transactions (1):
    - cleo | 2025-05-06 03:15:00 | Night Casino | $1000.01

Pattern #5
  Checker: HighRiskComboChecker
  Reason: High-value electronics purchase (common fraud target)
  Confidence: 0.72
  Transactions (1):
    - ada | 2025-05-06 12:30:00 | Electronics Hub | $500.00
"""


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    out = global_index(df, [F.col("k")], "n", num_partitions=5).collect()
    assert sorted((r.k, r.n) for r in out) == [(k, k + 1) for k in range(1000)]


def test_global_prefix_sum(spark):
    from paysentinel.operators.ordering import global_prefix_sum

    df = spark.range(0, 500).withColumn("w", (F.col("id") % 7).cast("long"))
    got = {r.id: r.before for r in global_prefix_sum(df, [F.col("id")], "w", "before").collect()}
    running, want = 0, {}
    for i in range(500):
        want[i] = running
        running += i % 7
    assert got == want
