"""Phrases whose words occur together more often than their parts would suggest.

Phrases of two to four words are counted by fingerprint, not as text.  Prefix polynomials
give the fingerprint of every run of words in a text at once: the polynomial of a run is
the difference of two prefixes.  Tasks send fingerprints with their counts and one document
each occurs in; only phrases that turn out frequent are looked up there and become text.

A phrase can be frequent only if all its parts are.  So words are counted first, then pairs of
frequent words, then longer runs of frequent pairs.  Which words and pairs are frequent is
kept in a bitmap of bounded size; where it errs, more phrases are counted, never fewer.

Different phrases with the same fingerprint are noticed by a second, independent one, and are
then counted again as text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import common
from paysentinel.llm.hashed_words import in_parts, mixed

MAX_WORDS = 4
#: Largest bitmap of frequent fingerprints, in bits; each worker holds one.
BITMAP_BITS = 1 << 28
#: Bits of the bitmap that one task fills.
_CHUNK = 1 << 18

#: What ends a piece of text, and what separates the words in it.
_BREAK, _SPACE = np.zeros((2, 256), bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_SPACE[list(b" \t")] = True
_GAP = _BREAK | _SPACE

_rng = np.random.default_rng(7)
_BYTES = _rng.integers(1, 2**64, (2, 256), dtype=np.uint64)
_BYTES[:, _GAP] = 0
_BASES = [int(b) * 2 + 1 for b in _rng.integers(2**40, 2**62, 4)]


class Polynomial:
    """Hashes of slices of a row of numbers, modulo 2 ** 64, from prefix sums."""

    def __init__(self, base: int):
        self.base, self.powers, self.inverse = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def slices(self, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of ``values[begin:end]`` for each two places; equal wherever the values are."""
        if len(self.powers) <= len(values):
            steps = np.full((2, len(values) + 1), [[self.base], [pow(self.base, -1, 2**64)]], np.uint64)
            steps[:, 0] = 1
            self.powers, self.inverse = np.multiply.accumulate(steps, axis=1)
        prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=prefix[1:])
        return mixed((prefix[end] - prefix[begin]) * self.inverse[begin])


class Words:
    """The words of some texts, with fingerprints for every run of them."""

    _of_bytes = [Polynomial(b) for b in _BASES[:2]]
    _of_words = [Polynomial(b) for b in _BASES[2:]]

    def __init__(self, texts: list[bytes], seeds: np.ndarray, mask: int):
        self.data = (b"\n" + b"\n".join(texts) + b"\n").lower()
        codes = np.frombuffer(self.data, np.uint8)
        gap = _GAP[codes]
        self.begin = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        self.end = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        self.piece = np.cumsum(_BREAK[codes], dtype=np.int32)[self.begin]
        first = np.cumsum([1] + [len(t) + 1 for t in texts])
        self.doc = np.searchsorted(first, self.begin, side="right") - 1
        self.seed = seeds[self.doc]
        self.mask = np.uint64(mask)
        self.hashes = [p.slices(b[codes], self.begin, self.end) for p, b in zip(self._of_bytes, _BYTES, strict=True)]

    def runs(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words within one piece begin."""
        ahead = self.piece[size - 1 :]
        return np.flatnonzero(self.piece[: len(ahead)] == ahead)

    def fingerprints(self, at: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """The fingerprint of each run, which differs between languages, or a second one of 31 bits."""
        found = mixed(self._of_words[which].slices(self.hashes[which], at, at + size) + self.seed[at])
        return (found >> np.uint64(33)).astype(np.int64) if which else found & self.mask

    def text(self, at: int, size: int) -> str:
        return b" ".join(self.data[self.begin[i] : self.end[i]] for i in range(at, at + size)).decode()


Filter = Callable[[np.ndarray], np.ndarray]


def _parts(batches: Iterator[pd.DataFrame], mask: int) -> Iterator[tuple[pd.DataFrame, Words]]:
    for batch in batches:
        for first, texts in in_parts(batch["text"], 2 << 20):
            rows = batch.iloc[first : first + len(texts)]
            yield rows, Words(texts, rows["seed"].to_numpy().view(np.uint64), mask)


def _candidates(words: Words, size: int, part: int, frequent: Filter | None) -> np.ndarray:
    """Runs of ``size`` words in which every run of ``part`` words is frequent."""
    at = words.runs(size)
    if frequent is None:
        return at
    good = np.zeros(len(words.begin), bool)
    parts = words.runs(part)
    good[parts[frequent(words.fingerprints(parts, part))]] = True
    return at[np.all([good[at + k] for k in range(size - part + 1)], axis=0)]


def _count_runs(sizes: tuple[int, ...], part: int, frequent: Filter | None, mask: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words in _parts(batches, mask):
            docs = rows["doc"].to_numpy()
            if sizes == (1,):  # the empty phrase occurs at every word; its count is the number of words
                lengths = np.bincount(words.doc, minlength=len(docs))
                yield pd.DataFrame({"print": rows["seed"], "other": 0, "times": lengths, "doc": docs})
            for size in sizes:
                at = _candidates(words, size, part, frequent)
                prints = words.fingerprints(at, size)
                order = np.argsort(prints)
                prints, other, doc = prints[order], words.fingerprints(at[order], size, 1), docs[words.doc[at[order]]]
                cuts = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (other[1:] != other[:-1]))[: len(at)])
                yield pd.DataFrame(
                    {
                        "print": prints[cuts].view(np.int64),
                        "other": other[cuts],
                        "times": np.diff(np.append(cuts, len(at))),
                        "doc": np.minimum.reduceat(doc, cuts) if len(cuts) else doc,
                    }
                )

    return run


def _pack_bits(rows: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(_CHUNK, np.uint8)
    bits[rows["bit"]] = 1
    return pd.DataFrame({"chunk": rows["chunk"][:1], "bits": [np.packbits(bits).tobytes()]})


def frequent_filter(prints: DataFrame, count: int) -> Filter:
    """A test that passes all of these ``count`` fingerprints and, by chance, some others."""
    size = min(max(1 << (16 * count).bit_length(), _CHUNK), BITMAP_BITS)
    places = F.array(*[F.shiftrightunsigned("print", shift).bitwiseAND(F.lit(size - 1)) for shift in (0, 32)])
    bits = prints.select(F.explode(places).alias("place")).select(
        F.floor(F.col("place") / _CHUNK).cast("int").alias("chunk"), (F.col("place") % _CHUNK).cast("int").alias("bit")
    )
    packed = bits.distinct().groupBy("chunk").applyInPandas(_pack_bits, "chunk int, bits binary")
    bitmap = np.zeros((size // _CHUNK, _CHUNK // 8), np.uint8)
    for row in packed.toLocalIterator():
        bitmap[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    shared = prints.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def passes(values: np.ndarray) -> np.ndarray:
        held = np.ones(len(values), np.uint8)
        for shift in (0, 32):
            place = values >> np.uint64(shift) & np.uint64(size - 1)
            held &= shared.value[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)
        return (held & 1).astype(bool)

    return passes


def _look_up(mask: int):
    """The text of the wanted fingerprints of each part, from one occurrence each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words in _parts(batches, mask):
            wanted = np.unique(np.concatenate([np.zeros(0, np.int64), *rows["wanted"]])).view(np.uint64)
            langs = rows["lang"].to_numpy()
            found = [(seed, 0, lang, "", 0) for seed, lang in zip(rows["seed"], langs, strict=True)]
            for size in range(1, MAX_WORDS + 1):
                at = words.runs(size)
                at = at[np.isin(words.fingerprints(at, size), wanted)]
                both = pd.DataFrame({"print": words.fingerprints(at, size).view(np.int64), "other": words.fingerprints(at, size, 1)})
                one = both.drop_duplicates()
                at = at[one.index]
                phrases = [words.text(i, size) for i in at]
                found += zip(one["print"], one["other"], langs[words.doc[at]], phrases, [size] * len(at), strict=True)
            yield pd.DataFrame(found, columns=["print", "other", "lang", "phrase", "size"])

    return run


def _count_texts(wanted: np.ndarray, mask: int):
    """Count the phrases with these fingerprints as text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words in _parts(batches, mask):
            langs, times = rows["lang"].to_numpy(), Counter()
            for size in range(1, MAX_WORDS + 1):
                at = words.runs(size)
                at = at[np.isin(words.fingerprints(at, size), wanted)]
                times.update((langs[words.doc[i]], words.text(i, size), size) for i in at)
            yield pd.DataFrame([(*key, n) for key, n in times.items()], columns=["lang", "phrase", "size", "times"])

    return run


def frequent_phrases(docs: DataFrame, text_col: str, lang_col: str, least: int, print_bits: int = 64) -> DataFrame:
    """All phrases of up to four words that occur ``least`` times in a language or more.

    Returns ``lang, phrase, size, times``; the phrase of size 0 counts all words of the language.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    rows = docs.select(
        common.row_key(text_col).alias("doc"),
        lang.alias("lang"),
        F.xxhash64(lang, F.lit("language")).alias("seed"),
        F.col(text_col).cast("binary").alias("text"),
    )
    mask = (1 << print_bits) - 1
    frequent, levels = None, []
    for sizes, part in [((1,), 1), ((2,), 1), ((3, 4), 2)]:
        counted = rows.select("doc", "seed", "text").mapInPandas(
            _count_runs(sizes, part, frequent, mask), "print long, other long, times long, doc long"
        )
        level = common.shared_copy(
            counted.groupBy("print")
            .agg(F.sum("times").alias("times"), F.min("doc").alias("doc"), F.min("other").alias("other"), F.max("other").alias("last"))
            .withColumn("several", F.col("other") != F.col("last"))
            .where(F.col("times") >= least)
        )
        levels.append(level)
        frequent = frequent_filter(level, level.count())
    alike = (F.max("several") | (F.count(F.lit(1)) > 1)).alias("several")
    found = levels[0].union(levels[1]).union(levels[2]).groupBy("print").agg(
        F.min("times").alias("times"), F.min("doc").alias("doc"), F.min("other").alias("other"), alike
    )
    wanted = found.groupBy("doc").agg(F.collect_set("print").alias("wanted"))
    phrases = rows.join(wanted, "doc").select("seed", "lang", "text", "wanted").mapInPandas(
        _look_up(mask), "print long, other long, lang string, phrase string, size int"
    )
    single = found.where("not several").join(phrases.dropDuplicates(["print", "other"]), ["print", "other"])
    # Two phrases in 64 bits: none are expected among billions, so the list is short.
    several = np.array([row["print"] for row in found.where("several").select("print").collect()], np.int64)
    columns = ["lang", "phrase", "size", "times"]
    if not len(several):
        return single.select(columns)
    as_text = rows.select("lang", "seed", "text").mapInPandas(
        _count_texts(several.view(np.uint64), mask), "lang string, phrase string, size int, times long"
    )
    exact = as_text.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    return single.select(columns).union(exact.select(columns))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, count: int = 2000
) -> DataFrame:
    """Each language's ``count`` phrases whose words belong together most.

    A phrase is two to four words in a row, in lower case (A-Z only), without a punctuation
    mark or line break between them.  It is cut in two where its score is lowest: ``a``, its
    count, against ``l`` and ``r``, the counts of the two parts.  Phrases that mostly occur inside
    a longer one (80 % or more) are left out.  Returns ``lang, rank, phrase, a, l, r, n, score``,
    with ``n`` the words of the language.  Null texts are empty and a null language is ``und``.
    """
    known = common.shared_copy(frequent_phrases(docs, text_col, lang_col, least))
    words = F.split("phrase", " ")
    long = known.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), words.alias("words"))
    cut = long.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    total = cut.count()
    for side, times in (("left", "l"), ("right", "r")):
        uses = cut.groupBy("lang", side).agg(F.count(F.lit(1)).alias("uses"))
        facts = uses.join(known.select("lang", F.col("phrase").alias(side), F.col("times").alias(times)), ["lang", side])
        facts = facts.select(F.struct("lang", side).alias("part"), times, "uses")
        cut = common.join_facts(cut.withColumn("part", F.struct("lang", side)), facts, "part", "uses", total).drop("part")
    score = F.expr("(2000000BD * a) div (cast(l as decimal(20)) + r)")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    inner = long.where("size > 2").select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    ).select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
    inside = inner.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase")).agg(
        F.max("a").alias("longer")
    )
    own = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * a")
    ranked = common.first_rows(
        own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"),
        "lang",
        [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()],
        count,
    )
    sizes = known.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def phrases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two thousand strongest phrases of every language."""
    return collocations(common.documents(spark, base_dir))
