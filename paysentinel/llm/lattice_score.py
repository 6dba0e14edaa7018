"""Language-model scores from a subword lattice.

The vocabulary of an existing subword tokenizer gives the pieces; how likely each piece
is comes from the training documents, by expectation-maximisation over all segmentations
of their words.  A word's probability is the sum over all ways to
build it from pieces, found by a forward recursion in log space, and a text's is the
product over its words and one end mark.

Words are counted over the whole collection.  Each distinct word is scored once, and
documents look up their words: the most frequent ones in a broadcast table of fixed
size, the others by a join on the word.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import common
from paysentinel.llm.hashed_words import in_parts, mixed

#: Words in the broadcast table at most: only words that make up at least this part of the
#: collection are in it, and there cannot be more of those.
FREQUENT = 1_000_000
#: Rounds of expectation-maximisation.
ROUNDS = 4
#: Stands for the end of a text; no word holds a space.
END = b" end"


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        learn = batch["learn"].to_numpy()
        for first, texts in in_parts(batch["text"], 1 << 24):
            everywhere: Counter[bytes] = Counter()
            learned: Counter[bytes] = Counter()
            for text, use in zip(texts, learn[first : first + len(texts)], strict=True):
                (learned if use else everywhere).update(text.lower().split())
            learned[END] = int(learn[first : first + len(texts)].sum())
            everywhere[END] = len(texts) - learned[END]
            words = list(everywhere.keys() | learned.keys())
            yield pd.DataFrame(
                {"word": words, "n": [everywhere[w] for w in words], "c": [learned[w] for w in words]}
            )


class Lattice:
    """All ways to build each of many words from pieces, as arrays of edges.

    A word begins with the mark that the vocabulary puts before words.  Pieces are found
    by rolling hashes of the words' code points.  A character that is no piece has an edge
    of its own, numbered after the last piece, so every word can be built.
    """

    STEP = 0x9E3779B97F4A7C15

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        joined = "".join(pieces)
        at = np.cumsum([0] + [len(p) for p in pieces])
        sums, back = self._sums(joined)
        hashes = mixed((sums[at[1:]] - sums[at[:-1]]) * back[at[:-1]])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[hashes >> np.uint64(42)] = True
        self.unlisted = len(pieces)

    def _sums(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        codes = mixed(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1))
        powers = np.full((2, len(codes) + 1), 1, np.uint64)
        powers[:, 1:] = [[self.STEP], [pow(self.STEP, -1, 2**64)]]
        powers = np.multiply.accumulate(powers, axis=1)
        return np.concatenate([[np.uint64(0)], np.cumsum(codes * powers[0, :-1])]), powers[1]

    def read(self, words: list[bytes]) -> np.ndarray:
        """Find the edges of ``words``; returns the order in which they are held, shortest last."""
        texts = ["▁" + w.decode() for w in words]
        size = np.array([len(t) for t in texts])
        held = np.argsort(-size, kind="stable")
        size = size[held]
        sums, back = self._sums("".join([texts[i] for i in held]))
        begin = np.cumsum(size) - size
        left = np.repeat(begin + size, size) - np.arange(size.sum())
        found = []
        for length in range(1, self.longest + 1):
            start = np.flatnonzero(left >= length)
            if not len(start):
                break
            key = mixed((sums[start + length] - sums[start]) * back[start])
            likely = np.flatnonzero(self.maybe[key >> np.uint64(42)])
            spot = np.minimum(np.searchsorted(self.hashes, key[likely]), len(self.hashes) - 1)
            true = self.hashes[spot] == key[likely]
            piece = np.full(len(start), -1)
            piece[likely[true]] = self.order[spot[true]]
            if length == 1:
                piece[piece < 0] = self.unlisted
            hit = np.flatnonzero(piece >= 0)
            found.append((start[hit], np.full(len(hit), length), piece[hit]))
        start, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        owner = np.repeat(np.arange(len(size)), size)[start]
        # A word has one node more than characters; node t is what the first t characters reach.
        reached = start - begin[owner] + length
        order = np.lexsort((owner, reached))
        self.piece, self.to = piece[order], (start + owner + length)[order]
        self.source = (start + owner)[order]
        self.steps = np.searchsorted(reached[order], np.arange(1, size[0] + 2))
        self.last = begin + np.arange(len(size)) + size
        return held

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """The log probability of reaching each node, over all ways."""
        self.reach = np.zeros(int(self.last[-1]) + 1)
        self.weight = log_probs[self.piece]
        for a, b in zip(self.steps, self.steps[1:], strict=False):
            way, to = self.reach[self.source[a:b]] + self.weight[a:b], self.to[a:b]
            new = np.flatnonzero(np.diff(to, prepend=-1))
            top = np.maximum.reduceat(way, new)
            total = np.add.reduceat(np.exp(way - np.repeat(top, np.diff(new, append=b - a))), new)
            self.reach[to[new]] = top + np.log(total)
        return self.reach[self.last]

    def expected(self, times: np.ndarray) -> np.ndarray:
        """How often each piece is used if the words occur ``times``, after :meth:`forward`."""
        flow = np.zeros(len(self.reach))
        flow[self.last] = times
        share = np.exp(self.reach[self.source] + self.weight - self.reach[self.to])
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1], strict=True):
            share[a:b] *= flow[self.to[a:b]]
            flow[self.source[a:b]] += share[a:b]
        return np.bincount(self.piece, share, self.unlisted + 1)


def _use_pieces(model):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, log_probs, _ = model.value
        lattice, total = Lattice(pieces), np.zeros(len(pieces) + 1)
        for batch in batches:
            held = lattice.read(list(batch["word"]))
            lattice.forward(log_probs)
            total += lattice.expected(batch["c"].to_numpy()[held])
        yield pd.DataFrame({"piece": np.arange(len(total)), "times": total})

    return run


def _score_words(model):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, log_probs, end = model.value
        lattice = Lattice(pieces)
        for batch in batches:
            held, scores = lattice.read(list(batch["word"])), np.empty(len(batch))
            scores[held] = lattice.forward(log_probs)
            scores[(batch["word"] == END).to_numpy()] = end
            batch["log10"] = scores / math.log(10)
            yield batch

    return run


def learn_pieces(counts: DataFrame, pieces: list[str], ends: int, rounds: int = ROUNDS):
    """Fit the pieces' probabilities to the training words; returns what the lattice needs.

    Only sums for each piece reach the driver.  One more entry stands for every character
    that is no piece; they share its probability.
    """
    spark = counts.sparkSession
    words = counts.where((F.col("c") > 0) & (F.col("word") != F.lit(END)))
    times = np.ones(len(pieces) + 1)
    for left in range(rounds, -1, -1):
        whole = times.sum() + ends + 0.5
        log_probs = np.log(times / whole)
        log_probs[-1] -= math.log(0x110000)
        model = spark.sparkContext.broadcast((pieces, log_probs, math.log((ends + 0.5) / whole)))
        if left:
            used = words.mapInPandas(_use_pieces(model), "piece int, times double")
            used = used.groupBy("piece").agg(F.sum("times").alias("times")).toPandas()
            times = np.full(len(pieces) + 1, 0.01)
            times[used["piece"]] += used["times"]
    return model


def _look_up(frequent):
    """Sum up each text's frequent words; the others go on as rows of their own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, known, base, score = frequent.value
        place = dict(zip(words, range(len(words)), strict=True))
        for batch in batches:
            for first, texts in in_parts(batch["text"]):
                ids = batch["id"].iloc[first : first + len(texts)].to_numpy()
                split = [text.lower().split() + [END] for text in texts]
                sizes = np.array([len(s) for s in split])
                at = np.fromiter((place.get(w, -1) for s in split for w in s), int, int(sizes.sum()))
                owner = np.repeat(np.arange(len(texts)), sizes)
                found = at >= 0
                total = lambda values: np.bincount(owner[found], values[at[found]], len(texts))
                # A text's own row looks for a word that cannot be, so it meets no other row.
                own = pd.DataFrame(
                    {
                        "id": ids,
                        "word": [b" %a" % i for i in ids.tolist()],
                        "times": 0,
                        "n_tokens": sizes,
                        "n_known": total(known).astype(int),
                        "base": total(base),
                        "score": total(score),
                    }
                )
                begin = np.cumsum(sizes) - sizes
                missed = np.flatnonzero(~found)
                rare = Counter((o, split[o][k]) for o, k in zip(owner[missed].tolist(), (missed - begin[owner[missed]]).tolist(), strict=True))
                other = pd.DataFrame(
                    {
                        "id": ids[[o for o, _ in rare]] if rare else ids[:0],
                        "word": [w for _, w in rare],
                        "times": list(rare.values()),
                        "n_tokens": 0,
                        "n_known": 0,
                        "base": 0.0,
                        "score": 0.0,
                    }
                )
                yield pd.concat([own, other]) if len(other) else own

    return run


def score_texts(
    docs: DataFrame, learn, model_file: str, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """Score every whole text by a subword lattice and by plain word counts.

    Learns from the documents where the column ``learn`` is true.  Returns a row per id:
    ``n_tokens`` (words and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (the text's log10 probability by smoothed word counts) and ``score`` (by
    the lattice).  Words are lower-cased A-Z; null and empty texts are an end alone; with
    nothing to learn from, all pieces are equally likely.  Rows that repeat an id are
    added up.  ``model_file`` is a sentencepiece model.
    """
    import sentencepiece

    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    kind = dict(texts.dtypes)["id"]
    counts = common.shared_copy(
        texts.mapInPandas(_count, "word binary, n long, c long")
        .groupBy("word")
        .agg(F.sum(F.col("n") + F.col("c")).alias("n"), F.sum("c").alias("c"))
    )
    train = counts.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (tokenizer.is_control, tokenizer.is_unknown, tokenizer.is_byte)
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.vocab_size()) if not any(test(i) for test in special)]
    ends = counts.where(F.col("word") == F.lit(END)).select("c").first()
    lattice = learn_pieces(counts, pieces, ends[0] if ends else 0)
    base = F.log10((F.col("c") + 0.5) / F.lit(train[0] + 0.5 * (train[1] + 1)))
    scored = common.shared_copy(
        counts.mapInPandas(_score_words(lattice), "word binary, n long, c long, log10 double").select(
            "word", "n", (F.col("c") > 0).cast("int").alias("known"), base.alias("base_each"), F.col("log10").alias("score_each")
        )
    )
    tokens = scored.agg(F.sum("n")).first()[0] or 0
    top = scored.where(F.col("n") * frequent >= tokens).toPandas()
    table = spark.sparkContext.broadcast(
        ([bytes(w) for w in top["word"]], *[top[c].to_numpy() for c in ("known", "base_each", "score_each")])
    )
    fields = f"id {kind}, word binary, times long, n_tokens long, n_known long, base double, score double"
    parts = texts.select("id", "text").mapInPandas(_look_up(table), fields)
    added = lambda each, own: F.sum(F.coalesce(F.col(each) * F.col("times"), F.lit(0)) + F.col(own))
    return (
        parts.join(scored, "word", "left")
        .groupBy("id")
        .agg(
            F.sum(F.col("n_tokens")).alias("n_tokens"),
            added("known", "n_known").alias("n_known"),
            F.lit(train[0]).cast("long").alias("train_tokens"),
            added("base_each", "base").alias("base_score"),
            added("score_each", "score").alias("score"),
        )
        .withColumnRenamed("id", id_col)
    )


def lattice_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model of four fifths of them; the others are held out."""
    held_out = common.hash_fold("doc_id", 5) == 1
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = score_texts(common.documents(spark, base_dir), ~held_out, model_file)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
