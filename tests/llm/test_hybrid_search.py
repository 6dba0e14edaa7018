"""Ranked search against scoring every document for every query."""

import math
import random
import re

import pytest

from paysentinel.llm import hybrid_search
from tests.llm.test_documents import no_docs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, count):
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    holders = {t: sum(t in have for _, have in held) for t in set().union(*wanted.values())}
    rows = []
    for item, some in wanted.items():
        scores = []
        for doc_id, have in held:
            score = 0
            for term in some & set(have):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                size = 100 - 50 + 50 * len(have) * n_docs // n_terms
                score += weight * (1000000000 * have.count(term) // (1000 * have.count(term) + 20 * size))
            if score:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "straße", "日本", "a1"]
    common = [2.0 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, common, k=rng.choice([1, 5, 40, 300])))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(80)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, "...!"), (2003, "W1-w2_W3\tÉ,é")]
    queries = [(i, " ".join(rng.choices(vocabulary, common, k=12))) for i in range(12)]
    queries += [(12, docs[7][1].upper()), (13, None), (14, "nowhere"), (1, "extra w250"), (2, queries[2][1])]
    return docs, queries


@pytest.mark.parametrize("batch,chars", [(10000, 1 << 24), (100, 200)])
def test_search_matches_brute_force(spark, monkeypatch, tables, batch, chars):
    monkeypatch.setattr(hybrid_search, "QUERY_CHARS", chars)
    docs, queries = tables
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, term string, score int")
        asked = spark.createDataFrame(queries, "item_id long, text string")
        found = hybrid_search.search(table.repartition(3), asked, count=20).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found)) == plain_search(docs, queries, 20)


def test_odd_tables(spark, no_docs):
    asked = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert hybrid_search.search(no_docs, asked).count() == 0
    docs = spark.createDataFrame([(None, "one"), (5, "one"), (5, "one"), (6, None), (7, "a"), (8, "b")], "doc_id long, text string")
    assert hybrid_search.search(docs, asked.limit(0)).count() == 0
    assert [(r["rank"], r["doc_id"]) for r in hybrid_search.search(docs, asked).orderBy("rank").collect()] == [(1, None), (2, 5), (3, 5)]
