"""Near duplicates: a join of documents on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands, as many and as long as the wanted recall asks
for, and documents that share a band hash become candidates.  Candidates are linked to
one document of each band's bucket only, which is enough to know which documents may be
similar to which: all true pairs that share a band lie within one connected group.  In
each such group the full n-gram sets are compared, large groups in blocks, and every
pair at or above the threshold counts as a link.  Pairs are counted where they are
compared and never written out.

Texts of the same words in the same order are compared once and stand for all copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import common
from paysentinel.llm.components import connected_components
from paysentinel.llm.hashed_words import in_parts, mixed, shingles, word_hashes

#: Texts that are compared with each other in one step.
BLOCK = 256


def bands_for(threshold: float, recall: float, rows: int = 8) -> int:
    """Bands of ``rows`` hashes so that a pair at the threshold shares one with the wanted chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _signatures(n_words: int, bands: int, rows: int):
    rng = np.random.default_rng(41)
    factors = rng.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)
    place = rng.integers(0, 2**63, (2, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def part_signatures(ids: pd.Series, texts: list[bytes]) -> pd.DataFrame:
        words, first = word_hashes(texts)
        sets, begin = shingles(words, first, n_words)
        filled = np.flatnonzero(np.diff(first))
        if not len(filled):
            return pd.DataFrame({"id": ids[:0], "hash1": [], "hash2": [], "bands": []})
        low, starts = (sets >> np.uint64(32)).astype(np.uint32), begin[:-1][filled]
        minima = np.empty((len(filled), bands * rows), np.uint32)
        for k, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
            minima[:, k] = np.minimum.reduceat(low * factor + shift, starts)
        keys = np.zeros((len(filled), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
        for k in range(rows):
            keys = mixed(keys * np.uint64(31) + minima[:, k::rows])
        # The order of the words counts here: a text's own number for each place.
        at = np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
        whole = np.add.reduceat(mixed(words + (at + np.uint64(1)) * place), first[:-1][filled], axis=1)
        return pd.DataFrame(
            {
                "id": ids.iloc[filled].to_numpy(),
                "hash1": whole[0].view(np.int64),
                "hash2": whole[1].view(np.int64),
                "bands": list(keys.view(np.int64)),
            }
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, part in in_parts(batch["text"]):
                yield part_signatures(batch["id"].iloc[first : first + len(part)], part)

    return run


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common_to_some = times > 1
    column = np.cumsum(common_to_some) - 1
    keep = common_to_some[place]
    owner, column, width = owner[keep], column[place[keep]], int(common_to_some.sum())
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, width, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), min(4096, width - low)), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        shared += held @ held.T
    return shared


def _verify(n_words: int, threshold: float):
    """Compare the full n-gram sets of each group's texts; a row per text with its links."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        sets = []
        for _, part in in_parts(rows["text"]):
            grams, begin = shingles(*word_hashes(part), n_words)
            sets += [np.unique(grams[a:b]) for a, b in zip(begin, begin[1:], strict=False)]
        size = np.array([len(s) for s in sets])
        shared = _shared_counts(sets)
        linked = shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-6
        block = rows["block"].to_numpy()
        if rows["low"].iat[0] != rows["high"].iat[0]:  # pairs within a block are met elsewhere
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        ids = rows["id"].to_numpy()
        links = linked @ rows["copies"].to_numpy()
        # The smallest text linked, or the text itself; step by step down to one for all connected.
        np.fill_diagonal(linked, True)
        root = ids.copy()
        while True:
            nearest = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1)
            if (nearest == root).all():
                break
            root = nearest
        return pd.DataFrame({"id": ids, "links": links, "root": root})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch])
            key = batch[["component", "low", "high"]].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            found = [compare(batch.iloc[a:b]) for a, b in zip([0, *cuts[:-1]], cuts, strict=False)] if len(cuts) else []
            rest = batch.iloc[cuts[-1] if len(cuts) else 0 :]
            if found:
                yield pd.concat(found)
        if rest is not None and len(rest):
            yield compare(rest)

    return run


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Find every document's near duplicates.

    Returns a row per document: the id, ``class_id`` (the smallest id that the document
    is connected to by links), ``class_size`` and ``links`` (how many other documents have a
    Jaccard similarity of at least ``threshold``, copies included).  Ids are whole numbers.
    Texts without words, null ones among them, are similar to nothing; a text of fewer
    than ``n_words`` words is one n-gram; rows that repeat an id count as one document.  ``recall`` is the chance that a pair just at the
    threshold is found.  The work within a group of different texts that are all alike
    grows with the square of its size, spread over blocks of texts.
    """
    rows = 8
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = dict(texts.dtypes)["id"]
    signed = common.shared_copy(
        texts.mapInPandas(
            _signatures(n_words, bands_for(threshold, recall, rows), rows),
            f"id {kind}, hash1 long, hash2 long, bands array<long>",
        ).dropDuplicates(["id"])
    )
    same = signed.groupBy("hash1", "hash2").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    same = common.shared_copy(same)
    member = signed.select("id", "hash1", "hash2").join(same, ["hash1", "hash2"]).select("id", "rep", "copies")
    reps = signed.join(same.select(F.col("rep").alias("id"), "copies"), "id")
    banded = common.shared_copy(reps.select(F.col("id"), F.explode("bands").alias("band")))
    buckets = banded.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = banded.join(buckets, "band").select(F.col("id").alias("a"), "b").where("a != b")
    groups = common.shared_copy(connected_components(near))
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = (
        groups.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("node").alias("id"), "component", "block",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
    )
    to_compare = texts.join(placed.join(same.select(F.col("rep").alias("id"), "copies"), "id"), "id")
    compared = common.shared_copy(
        to_compare.repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high", "id")
        .select("component", "low", "high", "block", "id", "copies", "text")
        .mapInPandas(_verify(n_words, threshold), f"id {kind}, links long, root {kind}")
    )
    classes = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        member.join(links.withColumnRenamed("id", "rep"), "rep", "left")
        .join(classes.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            "id",
            F.coalesce("component", "rep").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    sized = known.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    known = known.join(sized, "class_id")
    return (
        docs.select(F.col(id_col).alias("id"))
        .join(known, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each class of near duplicates, the one of smallest id.

    Ids may be missing or repeated; a missing one counts as the largest.
    """
    rows = docs.withColumn("_row", common.row_key(id_col, text_col))
    found = similar_documents(rows, "_row", text_col).select("_row", "class_id")
    placed = rows.select("_row", F.struct(F.isnull(id_col), id_col, "_row").alias("place")).join(found, "_row")
    kept = placed.groupBy("class_id").agg(F.min("place")["_row"].alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and how many it is similar to."""
    return similar_documents(common.documents(spark, base_dir))
