"""Language identification of texts that may mix languages.

Every word gets a score for each language from its letter trigrams, counted over all
training documents.  The word's script narrows the candidates to the languages that use
it.  A Viterbi path with a penalty for each change of language then labels the words, so
single odd words do not break a span while real passages in another language do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import common

#: First code point of each run of letters that one script uses.
SCRIPTS = {
    0x0041: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Indic", 0x0E00: "Thai", 0x0E80: "Other", 0x10A0: "Georgian", 0x1100: "Hangul",
    0x1200: "Ethiopic", 0x1380: "Other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "Other", 0x2C60: "Latin",
    0x2C80: "Other", 0x3040: "Kana", 0x3100: "Han", 0xA000: "Other", 0xAC00: "Hangul", 0xD7B0: "Other", 0xF900: "Han",
    0xFB00: "Latin", 0xFB13: "Other", 0xFB50: "Arabic", 0xFE00: "Other", 0xFF21: "Latin", 0xFF66: "Kana", 0x20000: "Han",
}
NAMES = list(dict.fromkeys(SCRIPTS.values()))
BUCKETS = 1 << 15
UNKNOWN = "und"


def _script_table() -> np.ndarray:
    """For each code point below 0x30000, 0 if it is no letter, else 1 + its script's number."""
    table = np.zeros(0x30000, np.uint8)
    edges = [*SCRIPTS, len(table)]
    for low, high, name in zip(edges, edges[1:], SCRIPTS.values(), strict=False):
        table[low:high] = NAMES.index(name) + 1
    letters = np.fromiter((chr(c).isalpha() for c in range(len(table))), bool, len(table))
    return np.where(letters, table, 0).astype(np.uint8)


def _read(texts: list[str], scripts: np.ndarray):
    """The texts' words: where each text's begin, letters, script, and where trigrams begin; and all trigrams."""
    lower = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lower) + "\n").encode("utf-32-le", "replace"), "<u4")
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in lower]) + 1)
    kind = scripts[np.minimum(codes, len(scripts) - 1)]
    plain = np.where(kind > 0, codes, 32)  # digits and marks count as the edge of a word
    grams = np.zeros(len(codes), np.uint32)
    grams[1:-1] = plain[:-2] * 0x9E3779B1 + plain[1:-1] * 0x85EBCA6B + plain[2:] * 0xC2B2AE35
    grams = ((grams ^ (grams >> 15)) * np.uint32(0x2C1B3C6D)) >> 17
    if not len(starts):
        return first, starts, starts, starts, grams, kind
    letters = np.add.reduceat((kind > 0).astype(np.int64), starts)
    return first, letters, np.maximum.reduceat(kind, starts), starts, grams, kind


def _parts(texts: pd.Series, size: int = 1 << 22) -> Iterator[tuple[int, list[str]]]:
    part, total, first = [], 0, 0
    for i, text in enumerate(texts):
        text = text or ""
        if part and total + len(text) > size:
            yield first, part
            part, total, first = [], 0, i
        part.append(text)
        total += len(text)
    if part:
        yield first, part


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count trigrams by language, and words by language and script (after the trigrams)."""
    scripts = _script_table()
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            total = counts.setdefault(lang, np.zeros(BUCKETS + 256, np.int64))
            for _, part in _parts(rows["text"]):
                _, _, script, _, grams, kind = _read(part, scripts)
                total[:BUCKETS] += np.bincount(grams[kind > 0], minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(script, minlength=256)
    for lang, total in counts.items():
        at = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "at": at, "n": total[at]})


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Count the labelled documents: the languages, their trigram log probabilities, and which scripts each uses.

    Rows without text or language are left out.  What reaches the driver is one number
    for each language and trigram bucket.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counted = rows.mapInPandas(_learn, "lang string, at int, n long").groupBy("lang", "at").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    langs = sorted(table["lang"].unique())
    counts = np.zeros((len(langs), BUCKETS + 256))
    counts[[langs.index(x) for x in table["lang"]], table["at"]] = table["n"]
    grams = counts[:, :BUCKETS] + 0.1
    script = counts[:, BUCKETS:]
    uses = script > 0.01 * script.sum(axis=1, keepdims=True)
    return langs, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32), uses


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label for each row of ``scores``, sequence by sequence.

    Sequence k has the rows first[k] to first[k + 1].  All sequences advance together,
    longest first, so that those still going on are always the leading ones.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    stays = np.zeros(scores.shape, bool)
    came_from = np.zeros(len(scores), np.int16)
    best = np.zeros((len(size), scores.shape[1]), np.float32)
    going = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    for t, n in enumerate(going):
        at, now = begin[:n] + t, best[:n]
        top = now.argmax(axis=1)
        change = now[np.arange(n), top][:, None] - penalty
        stays[at], came_from[at] = now >= change, top
        found = np.maximum(now, change) + scores[at]
        best[:n] = found - found.max(axis=1, keepdims=True)  # only differences count, and they stay small
    label = best.argmax(axis=1)
    labels = np.zeros(len(scores), np.int16)
    for t in range(len(going) - 1, -1, -1):
        n = going[t]
        at, now = begin[:n] + t, label[:n]
        labels[at] = now
        label[:n] = np.where(stays[at, now], now, came_from[at])
    return labels


def _label(model, penalty: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        langs, weights, uses = model.value
        scripts = _script_table()
        allowed = uses.T | ~uses.any(axis=0)[:, None]  # a script that no language uses rules none out
        for batch in batches:
            for start, part in _parts(batch["text"]):
                first, letters, script, starts, grams, kind = _read(part, scripts)
                scores = np.zeros((len(starts), len(langs)), np.float32)
                if len(starts) and langs:
                    for k, own in enumerate(weights):  # one language at a time, as a text may be long
                        scores[:, k] = np.add.reduceat(np.where(kind == 0, 0, own[grams]), starts)
                    scores[~allowed[script] & (script > 0)[:, None]] -= 1000
                labels = viterbi(scores, first, penalty) if langs else np.zeros(len(starts), np.int16)
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                share = np.bincount(owner * max(1, len(langs)) + labels, letters, len(part) * max(1, len(langs)))
                share = share.reshape(len(part), -1)
                total = share.sum(axis=1)
                known = (total > 0) & bool(langs)
                turns = np.flatnonzero(np.diff(labels, prepend=-1).astype(bool) | np.diff(owner, prepend=-1).astype(bool))
                ends = np.append(turns[1:], len(labels))[: len(turns)]
                spans = [[] for _ in part]
                for a, b in zip(turns, ends, strict=True) if langs else ():
                    spans[owner[a]].append((int(a - first[owner[a]]), int(b - a), langs[labels[a]]))
                yield pd.DataFrame(
                    {
                        "id": batch["id"].iloc[start : start + len(part)].to_numpy(),
                        "lang_pred": [langs[k] if ok else UNKNOWN for k, ok in zip(share.argmax(axis=1), known, strict=True)],
                        "score": np.where(known, share.max(axis=1) / np.maximum(total, 1), 0.0),
                        "spans": [s if ok else [] for s, ok in zip(spans, known, strict=True)],
                    }
                )

    return run


def identify(
    docs: DataFrame, train: DataFrame, penalty: float = 12.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Label the languages of every text, learning from the ``text`` and ``lang`` of ``train``.

    Returns a row per row of ``docs``: the id, ``lang_pred`` (the language with most
    letters), ``score`` (its share of the letters) and ``spans``, one for each run of words in
    a language.  A text that is null or has no letter is ``und`` with score 0, and so is
    every text where nothing could be learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(train))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    span = "struct<first_word: long, words: long, lang: string>"
    schema = f"id {kind}, lang_pred string, score double, spans array<{span}>"
    return rows.mapInPandas(_label(model, penalty), schema).withColumnRenamed("id", id_col)


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document, by a model of three quarters of them."""
    docs = common.documents(spark, base_dir)
    held_out: Column = common.hash_fold("doc_id", 4) == 2
    found = identify(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
