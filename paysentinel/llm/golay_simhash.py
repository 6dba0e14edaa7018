"""Near duplicates by SimHash fingerprints, found through the binary Golay code.

A text's fingerprint has 64 bits, each the majority vote of its word shingles' hashes, so
similar texts have fingerprints that differ in few bits.  A fingerprint is cut into three
segments of up to 23 bits.  The Golay code has 4,096 codewords of 23 bits, and every
segment lies within three bits of exactly one of them.  A segment is filed under that
codeword and, if it lies between codewords, under some further ones, so that two segments
that differ in one bit always share a codeword.

Two fingerprints that differ in up to three bits then meet under one key at least: either
one segment is the same in both and another differs in at most one bit, or each segment
differs in exactly one.  Fingerprints that share a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import common
from paysentinel.llm.components import connected_components
from paysentinel.llm.hashed_words import in_parts

#: Fingerprints link when they differ in this many bits or fewer; the keys are made for it.
MAX_DISTANCE = 3
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Fingerprints of one key that are compared in one step.
BLOCK = 4096


def _code_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits for each 12-bit message; per syndrome the error patterns, and how many there are.

    The first pattern leads to the nearest codeword.  Where that one is three bits away, five
    more lead to the codewords four bits away.
    """
    checks = np.zeros(4096, np.uint32)
    for message in range(1, 4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << (bit - 11)
        checks[message] = rest
    patterns, found = np.zeros((2048, 6), np.uint32), np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            syndrome = checks[pattern >> 11] ^ (pattern & 2047)
            patterns[syndrome, found[syndrome]] = pattern
            found[syndrome] += 1
    return checks, patterns, found


CHECKS, PATTERNS, FOUND = _code_tables()


def near_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to six codewords for each 23-bit segment, as numbers, and which of the six count.

    Two segments that lie one bit apart but nearest to different codewords both have the
    other's among their six; it is enough that the larger of the two counts for both.
    """
    syndrome = CHECKS[segments >> 11] ^ (segments & np.uint32(2047))
    codes = (segments[:, None] ^ PATTERNS[syndrome]) >> 11
    counts = (np.arange(6) < FOUND[syndrome][:, None]) & (codes > codes[:, :1])
    counts[:, 0] = True
    return codes.astype(np.int64), counts


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint: the fingerprint's place, and the key."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.uint32) for at, width in SEGMENTS]
    codes, counts = zip(*[near_codewords(p) for p in parts], strict=True)
    place, keys = [], []
    for kind, (same, near) in enumerate(permutations(range(3), 2)):
        row, which = np.nonzero(counts[near])
        place.append(row)
        keys.append(kind << 36 | parts[same][row].astype(np.int64) << 12 | codes[near][row, which])
    row, a, b, c = np.nonzero(counts[0][:, :, None, None] & counts[1][:, None, :, None] & counts[2][:, None, None, :])
    place.append(row)
    keys.append(6 << 36 | codes[0][row, a] << 24 | codes[1][row, b] << 12 | codes[2][row, c])
    return np.concatenate(place), np.concatenate(keys)


def fingerprints(texts: list[bytes], n_words: int = 3, seed: int = 42) -> np.ndarray:
    """The fingerprint of each text; zero for a text without words."""
    digest, hashes, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.lower().split()
        runs = zip(*[words[k:] for k in range(n_words)], strict=False) if len(words) > n_words else [words][: len(words)]
        before = len(hashes)
        hashes += [digest(b" ".join(run), seed) for run in runs]
        sizes.append(len(hashes) - before)
    sizes, hashes = np.array(sizes), np.array(hashes, np.uint64)
    prints = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return prints
    # Each bit becomes a byte; a sum of up to 255 rows fits in it, so eight bytes are added at once.
    ends = np.cumsum(sizes[filled])
    runs = [np.arange(end - size, end, 255) for end, size in zip(ends, sizes[filled], strict=True)]
    cuts, owner = np.append(np.concatenate(runs), len(hashes)), np.cumsum([0] + [len(r) for r in runs[:-1]])
    sums = np.zeros((len(cuts) - 1, 64), np.uint8)
    for a in range(0, len(sums), 1024):
        b = min(a + 1024, len(sums))
        bits = np.unpackbits(hashes[cuts[a] : cuts[b]].view(np.uint8)).view(np.uint64).reshape(-1, 8)
        sums[a:b] = np.add.reduceat(bits, cuts[a:b] - cuts[a], axis=0).view(np.uint8)
    votes = np.add.reduceat(sums.astype(np.int64), owner, axis=0)
    prints[filled] = np.packbits(2 * votes > sizes[filled][:, None], axis=1).view(np.uint64)[:, 0]
    return prints


def _fingerprint_column(n_words: int):
    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        parts = [fingerprints(part, n_words) for _, part in in_parts(texts)]
        return pd.Series(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return column


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        for a in range(0, len(prints), 4096):
            place, keys = bucket_keys(prints[a : a + 4096].view(np.uint64))
            yield pd.DataFrame({"key": keys, "fingerprint": prints[a : a + 4096][place]})


def _connect(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint one that it is connected to by links, the same for all connected.

    What has been reached drops out, so a group of much alike fingerprints takes few steps.
    """
    root, left = prints.copy(), np.arange(len(prints))
    while len(left):
        start, left = left[0], left[1:]
        edge = np.array([start])
        while len(edge):
            some, edge = edge[:256], edge[256:]
            near = (np.bitwise_count(prints[some, None] ^ prints[left]) <= MAX_DISTANCE).any(axis=0)
            root[left[near]] = prints[start]
            edge, left = np.concatenate([edge, left[near]]), left[~near]
    return root


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Connect the fingerprints of each group; groups arrive one after the other."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch])
        group = batch[["key", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
        last = cuts[-1] if len(cuts) else 0
        yield from _connected_groups(batch.iloc[:last], cuts[:-1])
        rest = batch.iloc[last:]
    if rest is not None:
        yield from _connected_groups(rest, [])


def _connected_groups(rows: pd.DataFrame, cuts) -> Iterator[pd.DataFrame]:
    if len(rows):
        prints = rows["fingerprint"].to_numpy()
        roots = [_connect(part.view(np.uint64)) for part in np.split(prints, cuts)]
        yield pd.DataFrame({"a": prints, "b": np.concatenate(roots).view(np.int64)})


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct fingerprints within :data:`MAX_DISTANCE` bits.

    Two fingerprints under a key are compared where they are counted.  More are gathered; a
    key with very many is dealt out in blocks, each pair of blocks a task's work of its own.
    """
    keyed = prints.select("fingerprint").mapInPandas(_keyed, "key long, fingerprint long")
    shared = common.shared_copy(
        keyed.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where("n > 1 and (n > 2 or bit_count(a ^ b) <= %d)" % MAX_DISTANCE)
    )
    crowded = shared.where("n > 2").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    groups = (
        keyed.join(crowded, "key")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "fingerprint")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "fingerprint")
    )
    return shared.where("n = 2").select("a", "b").union(groups.mapInPandas(_compare, "a long, b long").where("a != b"))


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 3) -> DataFrame:
    """Every document with its fingerprint and the group of documents it is connected to.

    Returns a row per row of ``docs``: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links of up to three differing bits lead to.  A
    text of fewer than ``n_words`` words is one shingle.  Texts without words, null ones
    among them, have the fingerprint zero and link like any other.  Rows may repeat an id
    or lack one; a missing id is nobody's ``component_id`` unless the whole group lacks ids.
    """
    signed = common.shared_copy(
        docs.select(F.col(id_col).alias("id"), _fingerprint_column(n_words)(F.col(text_col).cast("binary")).alias("fingerprint"))
    )
    same = common.shared_copy(signed.groupBy("fingerprint").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("docs")))
    groups = connected_components(fingerprint_links(same)).withColumnRenamed("node", "fingerprint")
    placed = common.shared_copy(
        same.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    )
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"), F.count(F.lit(1)).alias("prints"))
    totals = placed.agg(F.count(F.lit(1)).alias("prints"), F.coalesce(F.sum("docs"), F.lit(0)).alias("docs")).first()
    named = common.join_facts(placed, lowest, "component", "prints", totals["prints"])
    named = common.shared_copy(named.select("fingerprint", "component_id", "docs"))
    return common.join_facts(signed, named, "fingerprint", "docs", totals["docs"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_fingerprints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return similar_fingerprints(common.documents(spark, base_dir))
