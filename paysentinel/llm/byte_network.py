"""A small convolutional network over bytes that scores the quality of texts.

A text is read in overlapping chunks that cover all of it.  Learned filters slide over the
bytes of each chunk and keep their strongest response.  Over the chunks these are pooled
by maximum, mean and minimum: the maximum finds a trace of junk anywhere, the minimum a
chunk where the usual letter patterns are missing, as in text that repeats one word.  A
layer of hidden units combines them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import common

CHUNK, STRIDE = 256, 224
WIDTH, FILTERS, HIDDEN = 5, 16, 16
#: Labelled documents of each class to learn from at most.
SAMPLE = 1500


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of all texts, padded with zeros, and where each text's begin.

    An empty text has one chunk of zeros.
    """
    size = np.array([len(t) for t in texts], np.int64)
    count = np.maximum(1, -(-(size - (CHUNK - STRIDE)) // STRIDE))
    first = np.concatenate([[0], np.cumsum(count)])
    padded = np.zeros(int(first[-1]) * STRIDE + CHUNK, np.uint8)
    for begin, text in zip(first[:-1] * STRIDE, texts, strict=True):
        padded[begin : begin + len(text)] = np.frombuffer(text, np.uint8)
    cut = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[: first[-1] * STRIDE : STRIDE].copy()
    # The last chunk of a text must not look into the next text.
    last = first[1:] - 1
    left = size - (count - 1) * STRIDE
    cut[last] = np.where(np.arange(CHUNK) < left[:, None], cut[last], 0)
    return cut, first


class Network:
    """The weights, the forward pass and one step of learning."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "inner": rng.normal(0, 0.2, (3 * FILTERS, HIDDEN)).astype(np.float32),
            "inner_bias": np.zeros(HIDDEN, np.float32),
            "outer": rng.normal(0, 0.2, HIDDEN).astype(np.float32),
            "outer_bias": np.zeros(1, np.float32),
        }
        self.memory = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in self.weights.items()}
        self.steps = 0

    def responses(self, cut: np.ndarray, places: bool = False):
        """Each filter's strongest response in each chunk, and where it is if asked for."""
        spots, strongest = CHUNK - WIDTH + 1, np.empty((len(cut), FILTERS), np.float32)
        where = np.empty((len(cut), FILTERS), np.int64) if places else None
        for low in range(0, len(cut), 64):
            part = cut[low : low + 64]
            sums = self.weights["filters"][0][part[:, :spots]]
            for k in range(1, WIDTH):
                sums += self.weights["filters"][k][part[:, k : k + spots]]
            strongest[low : low + 64] = sums.max(axis=1)
            if places:
                where[low : low + 64] = sums.argmax(axis=1)
        return np.tanh(strongest / 2), where

    def pooled(self, strong: np.ndarray, first: np.ndarray) -> np.ndarray:
        begin, count = first[:-1], np.diff(first)[:, None]
        mean = np.add.reduceat(strong, begin) / count
        return np.hstack([np.maximum.reduceat(strong, begin), mean, np.minimum.reduceat(strong, begin)])

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        hidden = np.tanh(pooled @ w["inner"] + w["inner_bias"])
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ w["outer"] + w["outer_bias"], -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        cut, first = chunks(texts)
        return self.combine(self.pooled(self.responses(cut)[0], first))[1]

    def learn(self, texts: list[bytes], labels: np.ndarray, rate: float) -> None:
        w, (cut, first) = self.weights, chunks(texts)
        strong, where = self.responses(cut, places=True)
        pooled = self.pooled(strong, first)
        hidden, p = self.combine(pooled)
        error = ((p - labels) / len(labels)).astype(np.float32)
        to_hidden = error[:, None] * w["outer"] * (1 - hidden**2)
        to_pooled = to_hidden @ w["inner"].T
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        high, mean, low = np.split(to_pooled[owner], 3, axis=1)
        top, _, bottom = np.split(pooled[owner], 3, axis=1)
        back = high * (strong == top) + mean / np.diff(first)[owner][:, None] + low * (strong == bottom)
        back *= (1 - strong**2) / 2
        filters = np.zeros_like(w["filters"])
        for k in range(WIDTH):
            byte = np.take_along_axis(cut, where + k, axis=1)
            np.add.at(filters[k], (byte, np.arange(FILTERS)), back)
        self._adam(
            {
                "filters": filters,
                "inner": pooled.T @ to_hidden,
                "inner_bias": to_hidden.sum(axis=0),
                "outer": hidden.T @ error,
                "outer_bias": error.sum(keepdims=True),
            },
            rate,
        )

    def _adam(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for name, g in gradients.items():
            mean, square = self.memory[name]
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            fair = np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
            self.weights[name] -= rate * fair * mean / (np.sqrt(square) + 1e-8)


def train(texts: list[bytes], labels: np.ndarray, steps: int = 600, batch: int = 48) -> Network:
    """Fit a network to labelled texts, in a fixed number of steps."""
    network, rng = Network(), np.random.default_rng(3)
    share = float(np.clip(labels.mean(), 0.02, 0.98)) if len(labels) else 0.5
    network.weights["outer_bias"][:] = np.log(share / (1 - share))
    for step in range(steps if len(texts) else 0):
        chosen = rng.integers(0, len(texts), batch)
        network.learn([texts[i] for i in chosen], labels[chosen], 0.01 * (1 - step / steps) + 0.0005)
    return network


def _score(model):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = Network()
        network.weights = model.value
        for batch in batches:
            scores = np.zeros(len(batch))
            texts = [t or b"" for t in batch["text"]]
            for low in range(0, len(texts), 64):
                scores[low : low + 64] = network.score(texts[low : low + 64])
            yield pd.DataFrame({"id": batch["id"], "score": scores})

    return run


def draw_labels(labels: DataFrame, sample: int) -> tuple[pd.DataFrame, dict[int, int]]:
    """At most ``sample`` ids of each label, drawn by a hash of the id, and the labels' true counts.

    ``labels`` has ``id`` and ``label``.  No text is read.  The hash first leaves a few times the
    sample, so that what reaches the driver does not grow with the table.
    """
    counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    place = F.xxhash64("id", F.lit("sample"))
    drawn = [
        labels.where((F.col("label") == label) & (F.pmod(place, F.lit(1 << 30)) < min(1, 3 * sample / n) * (1 << 30)))
        .orderBy(place, "id").limit(sample).toPandas()
        for label, n in sorted(counts.items())
    ]
    return pd.concat([labels.limit(0).toPandas(), *drawn]), counts


def score_quality(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text: the id and ``score``, the probability of label 1.

    ``labels`` has the ids of documents to learn from and their ``label``, 0 or 1; other labels
    and missing ids are left out.  The texts of at most ``sample`` ids of each label are learned from,
    and weighted back to the labels' true shares.  Null texts count as empty and get a score too.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    known = labels.where("label in (0, 1)").select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label"))
    picked, counts = draw_labels(known.where("id is not null"), sample)
    wanted = spark.createDataFrame(list(picked.itertuples(index=False, name=None)), known.schema)
    learned = rows.join(F.broadcast(wanted), "id").toPandas().sort_values(["id", "text"], ignore_index=True)
    # A label with more texts than the sample holds is drawn more often, as it should be.
    rng, total, chosen = np.random.default_rng(1), sum(counts.values()), []
    for label, n in sorted(counts.items()):
        own = np.flatnonzero(learned["label"] == label)
        chosen += rng.choice(own, max(1, round(4000 * n / total))).tolist() if len(own) else []
    model = train([bytes(learned["text"].iat[i]) for i in chosen], learned["label"].to_numpy(np.float32)[chosen])
    shared = spark.sparkContext.broadcast(model.weights)
    kind = dict(rows.dtypes)["id"]
    return rows.mapInPandas(_score(shared), f"id {kind}, score double").withColumnRenamed("id", id_col)


def quality_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, by a network taught with four fifths of the labels."""
    docs = common.documents(spark, base_dir)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = common.hash_fold("doc_id", 5) == 0
    scores = score_quality(docs, labels.where(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )
