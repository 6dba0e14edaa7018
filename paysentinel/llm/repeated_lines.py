"""Removing passages of lines that repeat earlier ones, within and across documents.

A unit is the shortest run of lines with at least ``UNIT`` words that begins, or that ends,
at a line.  The units within a passage of that many words cover all its lines, so a line is
part of a repeated passage exactly if one of its units has an earlier copy anywhere.

Units are not all compared.  Winnowing keeps the smallest line hash of each as its
fingerprint.  Copies of a unit choose the same line, so only units whose fingerprint stands in
several places can have one.  There the match is extended both ways, to the whole unit, and
the units that match run on into longer passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentinel.llm import common

#: Words from which on a passage counts as repeated.
UNIT = 50


def hashed_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row per line that has a word: ``id, p`` (its number among these), ``at`` (among all lines), ``hash, n_words``."""
    line = lambda x, i: F.struct(i.alias("at"), F.btrim(x, F.lit(" \t\u000b\f\r")).alias("line"))
    lines = F.filter(F.transform(F.split(text_col, "\n"), line), lambda s: s["line"] != "")
    return (
        docs.select(F.col(id_col).alias("id"), F.posexplode(lines).alias("p", "s"))
        .select("id", "p", "s.at", F.xxhash64("s.line").alias("hash"), F.size(common.words(F.col("s.line"))).alias("n_words"))
        .dropDuplicates(["id", "p"])
    )


def units(lines: DataFrame) -> DataFrame:
    """The units of all documents.

    ``id, p`` (the line where one begins), ``lines`` (their numbers among all lines), ``unit``, their hash,
    ``mark``, the smallest hash of a line in it, and ``mark_p``, the first line that has it.
    """
    in_order = Window.partitionBy("id").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.withColumn("before", F.coalesce(F.sum("n_words").over(in_order), F.lit(0)))
    placed = placed.withColumn("after", F.col("before") + F.col("n_words"))
    begun = Window.partitionBy("id").orderBy("before").rangeBetween(0, UNIT - 1)
    ended = Window.partitionBy("id").orderBy("after").rangeBetween(1 - UNIT, 0)
    run = lambda window: F.when(
        F.sum("n_words").over(window) >= UNIT,
        F.struct(
            F.min("p").over(window).alias("p"),
            F.collect_list("at").over(window).alias("lines"),
            F.xxhash64(F.collect_list("hash").over(window)).alias("unit"),
            F.min(F.struct("hash", "p")).over(window).alias("mark"),
        ),
    )
    both = placed.select("id", run(begun).alias("begun"), run(ended).alias("ended"))
    found = both.select("id", F.inline(F.array_compact(F.array_distinct(F.array("begun", "ended")))))
    return found.select("id", "p", "lines", "unit", F.col("mark.hash").alias("mark"), F.col("mark.p").alias("mark_p"))


def in_several_places(rows: DataFrame, key: str, place: Column) -> DataFrame:
    """The values of ``key`` found in more than one place, each with its ``first``."""
    return rows.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to remove: the id and ``at``, the line's number from 0.

    Documents count as earlier by smaller id.  White space around lines and lines without
    words do not matter.
    """
    found = common.shared_copy(units(hashed_lines(docs, id_col, text_col)))
    marks = in_several_places(found, "mark", F.struct("id", "mark_p"))
    matched = common.shared_copy(found.join(marks, "mark", "left_semi").select("id", "p", "lines", "unit"))
    place = F.struct("id", "p")
    repeats = matched.join(in_several_places(matched, "unit", place), "unit").where(place != F.col("first"))
    return repeats.select(F.col("id").alias(id_col), F.explode("lines").alias("at")).distinct()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated passages.

    Returns all rows and columns, with ``text`` as it is afterwards and ``removed_lines``, the
    numbers of the lines taken out; a column of that name is replaced.  Null texts stay null.
    Rows that share an id are documents of their own, unless their texts are equal too: then
    they are copies of one document and treated alike.  A missing id counts as the largest.
    """
    rows = docs.withColumn("_place", F.struct(F.isnull(id_col), id_col, common.row_key(id_col, text_col)))
    removed = repeated_lines(rows, "_place", text_col).groupBy("_place").agg(F.sort_array(F.collect_set("at")).alias("_removed"))
    lines, count = F.split(text_col, "\n"), F.size("_removed")
    # What stays are the runs of lines between those taken out.
    begin = lambda k: F.when(k == 0, 0).otherwise(F.get("_removed", k - 1) + 1)
    end = lambda k: F.when(k == count, F.size(lines)).otherwise(F.get("_removed", k))
    between = F.filter(F.sequence(F.lit(0), count), lambda k: end(k) > begin(k))
    left = F.flatten(F.transform(between, lambda k: F.slice(lines, begin(k) + 1, end(k) - begin(k))))
    text = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    return rows.join(removed, "_place", "left").select(
        *[text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "removed_lines"],
        F.coalesce("_removed", F.array().cast("array<int>")).alias("removed_lines"),
    )


def repeated_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    return remove_repeats(common.documents(spark, base_dir)).select("doc_id", "removed_lines", "text")
