"""Packing documents into training sequences along a space-filling curve.

Each document becomes a hashed word vector, projected to three dimensions.  Its place on
a Hilbert curve through that space is its sort key, so neighbours in the order use
similar words.  The tokens of the documents, one document after another in that order,
are cut into sequences of full length; what is left at the end goes into sequences whose
lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentinel.llm import common
from paysentinel.llm.hashed_words import in_parts, word_hashes
from paysentinel.session import new_scratch_path

DIMENSIONS, BITS = 3, 16
VECTOR = 1024
#: Words whose tokens a worker remembers at most.
REMEMBERED = 250_000
#: Marks at the end of a word; vocabularies keep them apart from its letters.
MARKS = string.punctuation


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of whole-number points, one row each.

    The points' bits are turned into the curve's own frame of reference from the top
    down, one halving of the cube at a time, and then interleaved.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            upper = (x[d] >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swapped)
            if d:
                x[d] ^= swapped
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            key = (key << 1) | ((x[d] >> level) & 1)
    return key


def _curve_places():
    projection = np.random.default_rng(11).standard_normal((VECTOR, DIMENSIONS))

    def places(texts: pd.Series) -> pd.Series:
        keys = []
        for _, part in in_parts(texts):
            words, first = word_hashes(part)
            owner = np.repeat(np.arange(len(part)), np.diff(first))
            cell = owner * VECTOR + (words % np.uint64(VECTOR)).astype(np.int64)
            vectors = np.bincount(cell, minlength=len(part) * VECTOR).reshape(len(part), VECTOR)
            length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1, keepdims=True))
            spot = vectors @ projection / np.maximum(length, 1)
            scaled = (np.clip(spot / 8 + 0.5, 0, 1) * (2**BITS - 1)).astype(np.int64)
            keys.append(hilbert_key(scaled, BITS))
        return pd.Series(np.concatenate(keys) if keys else [], dtype="int64")

    return F.pandas_udf(places, "long")


class Encoder:
    """Token ids of words, each encoded once and remembered."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Punctuation, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # For words that normalizing leaves as they are: the same vocabulary without the costly steps before it.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), Punctuation("contiguous")])
        size = self.tokenizer.get_vocab_size()
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.known: dict[bytes, bytes] = {}

    def learn(self, split: list[list[bytes]]) -> None:
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*split)
        if not new:
            return
        words = b" ".join(new).decode().split(" ")
        stems = [word.rstrip(MARKS) for word in words]
        each = lambda measure, texts, kind=bool: np.fromiter(map(measure, texts), kind, len(words))
        simple, plain = each(str.isalpha, stems), each(str.isascii, words) & each(str.islower, words)
        closing = 1 + (each(len, words, int) > each(len, stems, int))
        words = np.array(words, object)
        self._encode_each(words[~simple].tolist())
        for tokenizer, chosen in ((self.plain, simple & plain), (self.tokenizer, simple & ~plain)):
            self._encode_simple(tokenizer, words[chosen].tolist(), closing[chosen])

    def _encode_simple(self, tokenizer, words: list[str], closing: np.ndarray) -> None:
        """Words of letters, with or without marks behind them.

        Their letters end in one closing token and their marks in another, so many words can go
        in one call and be told apart again.
        """
        for low in range(0, len(words), 500):
            some, wanted = words[low : low + 500], np.cumsum(closing[low : low + 500])
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == wanted[-1] and ends[-1] == len(ids):
                data, cuts = ids.tobytes(), [0, *(4 * ends[wanted - 1]).tolist()]
                self.known.update(zip(map(str.encode, some), map(data.__getitem__, map(slice, cuts, cuts[1:])), strict=False))
            else:
                self._encode_each(some)

    def _encode_each(self, words: list[str]) -> None:
        for low in range(0, len(words), 5000):
            some = words[low : low + 5000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((text.encode(), np.array(f.ids, "<u4").tobytes()) for text, f in zip(some, found, strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # A text with "<|" may spell a special token, which has a case.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        self.learn(split)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def _tokens(vocabulary, end_id: int):
    """Turn ordered documents into token ids; each task numbers its own tokens from 0."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Python workers keep broadcast values between tasks, and so the words encoded before.
        shared = vocabulary.value
        if "encoder" not in shared:
            shared["encoder"] = Encoder(shared["json"])
        encoder = shared["encoder"]
        end = np.array([end_id], "<u4").tobytes()
        part, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in in_parts(batch["text"]):
                ids = [tokens + end for tokens in encoder.encode(texts)]
                sizes = np.array([len(i) // 4 for i in ids])
                starts = position + np.cumsum(sizes) - sizes
                position += int(sizes.sum())
                yield pd.DataFrame(
                    {
                        "id": batch["id"].iloc[first : first + len(texts)].to_numpy(),
                        "part": part,
                        "place": starts,
                        "doc_tokens": sizes,
                        "ids": ids,
                    }
                )

    return run


def _cut(length: int):
    """Cut documents where sequences end."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, at, size, all_tokens, ids in batch.itertuples(index=False):
                full, rest = divmod(all_tokens, length)
                start = 0
                while start < size:
                    number, offset = divmod(at + start, length)
                    room = length - offset
                    if number == full:  # the end: a sequence for each power of two in the rest
                        done = 0
                        while True:
                            room = 1 << ((rest - done).bit_length() - 1)
                            if offset < done + room:
                                break
                            done, number = done + room, number + 1
                        offset -= done
                        room -= offset
                    taken = min(room, size - start)
                    found.append((doc, start, taken, size, number, offset, ids[4 * start : 4 * (start + taken)]))
                    start += taken
            yield pd.DataFrame(found, columns=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return run


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    Returns a row per piece of a document: the id, ``start`` (tokens of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids``, the token ids as unsigned little-endian 32-bit numbers.  Every document ends
    with ``end_id``; a null or empty text is that id alone.  Repeated rows are packed as
    often as they occur.  ``tokenizer_file`` is a vocabulary for the tokenizers library
    whose tokens never cross white space.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast({"json": file.read()})
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = dict(texts.dtypes)["id"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning reads its input twice, so the keys are computed and stored first.
    keyed_dir = new_scratch_path(spark, "curve")
    texts.withColumn("key", _curve_places()("text")).write.option("compression", "zstd").parquet(keyed_dir)
    ordered = spark.read.parquet(keyed_dir).repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id")
    tokens_dir = new_scratch_path(spark, "tokens")
    ordered.mapInPandas(
        _tokens(vocabulary, end_id), f"id {kind}, part int, place long, doc_tokens long, ids binary"
    ).write.option("compression", "zstd").parquet(tokens_dir)
    tokens = spark.read.parquet(tokens_dir)
    # One row per task of the ordering above.
    sizes = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(
        "part",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"),
        F.sum("size").over(Window.partitionBy()).alias("all_tokens"),
    )
    placed = tokens.join(F.broadcast(begins), "part").select(
        "id", (F.col("begin") + F.col("place")).alias("at"), "doc_tokens", "all_tokens", "ids"
    )
    schema = f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return placed.mapInPandas(_cut(length), schema).withColumnRenamed("id", id_col)


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = pack(common.documents(spark, base_dir), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
