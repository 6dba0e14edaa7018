"""Any CSV file with a header as a named table, its column types found from the values.

A column gets the first of these types that fits every filled field: boolean, bigint, double,
timestamp_ntz, string.  All columns are judged in one aggregate over the whole file, not from a
sample, so no later row can fail to fit.  Numbers with needless leading zeros, like ``007``,
are identifiers and stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.session import materialize
from paysentinel.sources.csv_records import read_records, split_csv
from paysentinel.sources.feed import TIMESTAMP_TEXT

_WHOLE = r"-?(0|[1-9]\d*)"


def _fits(kind: str, text: Column) -> Column:
    """Whether a text is a value of the type as CSV files write it."""
    value = text.try_cast(kind)
    if kind == "boolean":
        return text.isin("true", "false")
    if kind == "bigint":
        return text.rlike(rf"\A{_WHOLE}\z") & value.isNotNull()
    if kind == "double":
        return text.rlike(rf"\A{_WHOLE}(\.\d+)?([eE][+-]?\d+)?\z") & (F.abs(value) < float("inf"))
    return text.rlike(TIMESTAMP_TEXT) & value.isNotNull()


#: The types tried, in this order, before a column is text.
TYPES = ["boolean", "bigint", "double", "timestamp_ntz"]


def column_names(header: list[str]) -> list[str]:
    """Usable names: trimmed, none empty, and none repeated in any case."""
    names: list[str] = []
    for place, text in enumerate(header, 1):
        name = base = text.strip() or f"column_{place}"
        repeats = 1
        while name.lower() in {n.lower() for n in names}:
            repeats += 1
            name = f"{base}_{repeats}"
        names.append(name)
    return names


def infer_types(fields: DataFrame, width: int) -> list[str]:
    """The type of each of the ``width`` entries of the text arrays in column ``fields``."""
    at = [F.get("fields", F.lit(i)) for i in range(width)]
    fits = fields.agg(
        *[F.max(text.isNotNull()).alias(f"filled_{i}") for i, text in enumerate(at)],
        *[F.bool_and(text.isNull() | _fits(kind, text)).alias(f"{kind}_{i}") for i, text in enumerate(at) for kind in TYPES],
    ).first()
    return [
        next((kind for kind in TYPES if fits[f"filled_{i}"] and fits[f"{kind}_{i}"]), "string") for i in range(width)
    ]


def load_csv_table(spark: SparkSession, path: str, name: str) -> int:
    """Load a CSV file, or a folder's files of one layout, as table ``name``; returns its rows.

    Text is kept exactly, line breaks included, and empty fields load as null.  An existing
    table is refused, and so is a file whose records do not all have the header's fields.
    """
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} exists")
    records = read_records(spark, path)
    header = records.where("line_no = 1").select(split_csv(F.col("record")).alias("fields")).distinct().take(2)
    if len(header) != 1:
        raise ValueError(f"{path} has {'several headers' if header else 'no header'}")
    names = column_names(header[0]["fields"])
    rows = records.where("line_no > 1")
    if len(names) > 1:  # an empty line is a null in a table of one column, and nothing elsewhere
        rows = rows.where("record != ''")
    blank_as_null = F.transform(split_csv(F.col("record")), lambda x: F.when(x != "", x))
    fields = materialize(rows.select("line_no", blank_as_null.alias("fields")))
    wrong = fields.where(F.size("fields") != len(names)).agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first")).first()
    if wrong["n"]:
        raise ValueError(f"{wrong['n']} records of {path} do not have {len(names)} fields, the first at line {wrong['first']}")
    types = infer_types(fields, len(names))
    columns = [F.get("fields", F.lit(i)).cast(t).alias(n) for i, (n, t) in enumerate(zip(names, types, strict=True))]
    fields.select(*columns).write.format("parquet").saveAsTable(name)
    return spark.table(name).count()


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """What a table holds: a row per column with its type, filled values and characters of text.

    ``text_chars`` is null for columns that are not text.
    """
    table = spark.table(name)
    kinds = dict(table.dtypes)
    facts = []
    for place, column in enumerate(table.columns, 1):
        value = F.col(f"`{column.replace('`', '``')}`")
        chars = F.coalesce(F.sum(F.length(value)), F.lit(0)) if kinds[column] == "string" else F.lit(None)
        facts.append(
            F.struct(
                F.lit(place).alias("column_no"),
                F.lit(column).alias("column_name"),
                F.lit(kinds[column]).alias("column_type"),
                F.count(F.lit(1)).alias("row_count"),
                F.count(value).alias("filled"),
                chars.cast("long").alias("text_chars"),
            )
        )
    return table.agg(F.array(*facts).alias("facts")).select(F.lit(name).alias("table_name"), F.inline("facts"))
