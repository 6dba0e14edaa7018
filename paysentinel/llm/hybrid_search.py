"""Ranked search: the best documents for each of a set of queries.

Documents are scored by how often they use a query's terms, rare terms and short documents
counting for more.  The first pass over the documents counts how many hold each term.  In
the second pass every task searches its documents shard by shard, with posting lists for
the queries' terms only.  For each query

* the short posting lists are added up into accumulators, term by term;
* the accumulators then act as one more list beside the long ones, with a known upper bound
  for each block of documents.  Documents are scored completely, block by block, and blocks
  whose bounds add up to less than the worst document kept so far are skipped.

A task keeps its best documents from shard to shard, so that later shards skip more.  All
numbers are whole, so scores and ties do not depend on how documents are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import common

#: A term is a longest run of ASCII letters, digits and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Characters of query terms that are searched for in one pass over the documents.
QUERY_CHARS = 1 << 24
#: Documents whose bounds are added up together.
BLOCK = 64
#: Posting lists with an entry for fewer than one in this many documents are short.
SHORT = 16

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Maps the bytes of a text: A-Z to lower case, and all that is no part of a term to a space.
_TERM_BYTES = bytes(
    ord(chr(b).lower()) if chr(b).isalnum() and b < 128 else b if b >= 128 else 32 for b in range(256)
)
#: Stands for a missing document id while documents are in Python.
_NO_ID = -(2**63)


def query_terms(text: Column) -> Column:
    """The distinct terms of a text, in lower case (A-Z only)."""
    low = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_distinct(F.regexp_extract_all(low, F.lit(TERM), F.lit(0)))


def _term_numbers(texts: pd.Series, vocabulary: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its number of terms and the numbers of those in the vocabulary."""
    for text in texts:
        terms = text.translate(_TERM_BYTES).split() if text else []
        known = np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int64, len(terms))
        yield len(terms), known[known >= 0]


def _count_terms(vocabulary: dict[bytes, int]):
    """Per task: the documents holding each term, then those with any term, then all terms."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for length, known in _term_numbers(batch["text"], vocabulary):
                counts[np.unique(known)] += 1
                counts[-2:] += (length > 0, length)
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"term": filled, "n": counts[filled]})

    return run


class _Shard:
    """Posting lists of some documents, sorted by id: what each term adds to each document's score."""

    def __init__(self, ids: np.ndarray, found: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.padded = -(-len(ids) // BLOCK) * BLOCK
        lengths = [found[i][0] for i in order]
        held = [found[i][1] for i in order]
        size = np.array([100 - 50 + 50 * n * n_docs // n_terms for n in lengths])
        doc = np.repeat(np.arange(len(held)), [len(h) for h in held])
        key, times = np.unique(np.concatenate(held) * len(ids) + doc, return_counts=True)
        term, self.doc = np.divmod(key, len(ids))
        self.adds = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * size[self.doc]))
        self.cuts = np.searchsorted(term, np.arange(len(weights) + 1))
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def long_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """A long list by blocks of documents, and each block's largest addition."""
        if term not in self.blocks:
            adds = np.zeros(self.padded, np.int64)
            a, b = self.cuts[term : term + 2]
            adds[self.doc[a:b]] = self.adds[a:b]
            adds = adds.reshape(-1, BLOCK)
            self.blocks[term] = adds, adds.max(axis=1)
        return self.blocks[term]

    def best(self, terms: np.ndarray, kept: tuple[np.ndarray, np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best documents, those of ``kept`` from earlier shards included."""
        sizes = self.cuts[terms + 1] - self.cuts[terms]
        short = sizes * SHORT < len(self.ids)
        sums = np.zeros(self.padded, np.int64)
        for term in terms[short]:
            a, b = self.cuts[term : term + 2]
            sums[self.doc[a:b]] += self.adds[a:b]
        sums = sums.reshape(-1, BLOCK)
        lists = [(sums, sums.max(axis=1)), *[self.long_list(term) for term in terms[~short]]]
        bound = np.sum([most for _, most in lists], axis=0)
        order = np.argsort(-bound, kind="stable")
        for a in range(0, len(order), 16):
            # Ties go to the smaller id, so a block that can only reach the worst score kept counts too.
            least = max(1, kept[0][-1]) if len(kept[0]) == count else 1
            some = order[a : a + 16]
            some = some[bound[some] >= least]
            if not len(some):
                break
            scores = np.sum([adds[some] for adds, _ in lists], axis=0)
            row, at = np.nonzero(scores >= least)
            scores = np.concatenate([kept[0], scores[row, at]])
            ids = np.concatenate([kept[1], self.ids[some[row] * BLOCK + at]])
            top = np.lexsort([ids, -scores])[:count]
            kept = scores[top], ids[top]
        return kept


def _search(vocabulary: dict[bytes, int], queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, count: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        kept = [none] * len(queries)
        for batch in batches:
            found = list(_term_numbers(batch["text"], vocabulary))
            if sum(len(known) for _, known in found):
                shard = _Shard(batch["id"].to_numpy(), found, weights, n_docs, n_terms)
                kept = [shard.best(terms, k, count) for terms, k in zip(queries, kept, strict=True)]
        yield pd.DataFrame(
            {
                "query": np.repeat(np.arange(len(kept)), [len(s) for s, _ in kept]),
                "id": np.concatenate([none[1], *[ids for _, ids in kept]]),
                "score": np.concatenate([none[0], *[scores for scores, _ in kept]]),
            }
        )

    return run


def search(
    docs: DataFrame,
    queries: DataFrame,
    count: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``count`` best documents for each query, with ``rank`` from 1 and ``score``.

    Documents that hold none of a query's terms are never returned, equal scores are ranked by
    ascending id, and a missing id comes first.  Null texts have no terms.  Rows of ``queries``
    that repeat an id make one query of all their terms; documents that repeat an id are ranked
    on their own.  Query terms are held in memory, a bounded part of them at a time: a
    larger set of queries takes several passes over the documents.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    wanted = common.shared_copy(
        queries.select(F.col(query_col).alias("query_id"), F.explode(query_terms(F.col(query_text_col))).alias("term")).distinct()
    )
    chars = wanted.agg(F.coalesce(F.sum(F.length("term") + 8), F.lit(0))).first()[0]
    parts = math.ceil(chars / QUERY_CHARS)
    kind = wanted.schema["query_id"].dataType
    results = docs.sparkSession.createDataFrame([], f"{query_col} {kind.simpleString()}, {id_col} long, score long")
    for part in range(parts):
        rows = wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part).collect()
        vocabulary = {term: i for i, term in enumerate(sorted({row["term"].encode() for row in rows}))}
        by_query: dict = {}
        for row in rows:
            by_query.setdefault(row["query_id"], []).append(vocabulary[row["term"].encode()])
        counts = texts.select("text").mapInPandas(_count_terms(vocabulary), "term long, n long")
        totals = dict(counts.groupBy("term").agg(F.sum("n")).collect())
        n_docs, n_terms = totals.get(len(vocabulary), 0), totals.get(len(vocabulary) + 1, 0)
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(vocabulary))]
        terms = [np.array(sorted(t)) for t in by_query.values()]
        found = texts.mapInPandas(
            _search(vocabulary, terms, np.array(weights, np.int64), n_docs, n_terms, count), "query long, id long, score long"
        )
        names = docs.sparkSession.createDataFrame(list(enumerate(by_query)), f"query long, {query_col} {kind.simpleString()}")
        results = results.union(found.join(F.broadcast(names), "query").select(query_col, "id", "score"))
    best = common.first_rows(results, query_col, [F.col("score").desc(), F.col(id_col).asc()], count)
    own_id = F.when(F.col(id_col) != _NO_ID, F.col(id_col))
    return best.select(query_col, F.col("rank").cast("int").alias("rank"), own_id.alias(id_col), "score")


def search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty best documents for each benchmark item."""
    return search(common.documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
