"""CSV files as records: line breaks in fields, several blocks, inferred types, reports."""

import csv
import io
import random

import pytest

from paysentinel.sources import  csv_tables

# Fields made up to be awkward: commas, quotes, line breaks, blanks and other scripts.
FIELDS = ["", "a", " padded ", "x,y", 'say "hi"', "two\nlines", '"\n"', "\r\n", "é日本", "007", "a\n\n\nb", ",", '"']


def made_up_rows(seed, n, width):
    rng = random.Random(seed)
    return [[rng.choice(FIELDS) for _ in range(width)] for _ in range(n)]


def write(path, rows, end="\n"):
    text = io.StringIO()
    csv.writer(text, lineterminator=end).writerows(rows)
    path.write_text(text.getvalue(), newline="")
    return str(path)


def test_columns_get_the_first_type_that_fits(spark, tmp_path):
    columns = {
        "flag": ["true", "false", ""],
        "whole": ["1", "-20", "9223372036854775807"],
        "large": ["1", "9223372036854775808", ""],
        "real": ["1", "2.5", "1e-3"],
        "id": ["7", "007", "8"],
        "at": ["2025-01-02 03:04:05", "", "2025-01-02 03:04:05.000001"],
        "no_time": ["2025-02-30 00:00:00", "", ""],
        "none": ["", "", ""],
        "text": ["a\nb", "NaN", "True"],
        "Text": ["x", "", "é"],
        "": ["1", "2", "3"],
    }
    path = write(tmp_path / "any.csv", [list(columns), *map(list, zip(*columns.values(), strict=True))])
    assert csv_tables.load_csv_table(spark, path, "csv_any") == 3
    try:
        facts = {r["column_no"]: r for r in csv_tables.describe_table(spark, "csv_any").collect()}
        kinds = [facts[i]["column_type"] for i in range(1, 12)]
        assert kinds == [
            "boolean", "bigint", "double", "double", "string", "timestamp_ntz", "string", "string", "string", "string", "bigint",
        ]
        assert [facts[i]["column_name"] for i in (9, 10, 11)] == ["text", "Text_2", "column_11"]
        assert [facts[i]["text_chars"] for i in (1, 5, 8, 9)] == [None, 5, 0, 10]
        assert [facts[i]["filled"] for i in (1, 8, 9)] == [2, 0, 3]
        assert spark.sql("SELECT text FROM csv_any WHERE whole = 1").first()[0] == "a\nb"
        with pytest.raises(ValueError, match="exists"):
            csv_tables.load_csv_table(spark, path, "csv_any")
    finally:
        spark.sql("DROP TABLE csv_any")


def test_files_that_are_no_table_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="2 fields, the first at line 3"):
        csv_tables.load_csv_table(spark, write(tmp_path / "short.csv", [["a", "b"], ["1", "2"], ["1"]]), "csv_short")
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="no header"):
        csv_tables.load_csv_table(spark, str(tmp_path / "empty.csv"), "csv_empty")
