import datetime as dt
import math
import random
import re
import struct

from paysentinel.functions.text import plain_decimal_text


def test_every_finite_amount_reads_back_as_itself(spark):
    rng = random.Random(9)
    values = [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(3000)]
    values = [v for v in values if math.isfinite(v)] + [0.0, -0.0, 1e7, 123456789.0, 1e-3, 9.999e-4, 5e-324, 1.7976931348623157e308, 100.0, 1.5e10]
    df = spark.createDataFrame([(v,) for v in values], "amount double").select("amount", plain_decimal_text("amount").alias("text"))
    for value, text in df.collect():
        assert re.fullmatch(r"-?\d+\.\d+", text) and float(text) == value, text
    assert df.where("not (cast(text as double) <=> amount)").count() == 0
