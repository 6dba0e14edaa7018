"""SimHash groups against plain Python: fingerprints bit by bit, links by comparing all pairs."""

import random

import numpy as np
import pytest
import xxhash

from paysentinel.llm import golay_simhash
from tests.llm.test_documents import TEXTS, docs, no_docs, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest place connected to each, by comparing every pair."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
            if low < root[i]:
                root[i], changed = low, True
    return root


def test_documents_match_brute_force(docs):
    found = {row["doc_id"]: row for row in golay_simhash.similar_fingerprints(docs).collect()}
    prints = [plain_fingerprint(t) for t in TEXTS]
    assert [found[i]["fingerprint"] for i in range(len(TEXTS))] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in range(len(TEXTS))] == groups(prints)


def test_every_pair_within_three_bits_shares_a_key():
    rng = random.Random(5)
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            b ^= 1 << bit
        place, keys = golay_simhash.bucket_keys(np.array([a, b], np.uint64))
        assert set(keys[place == 0]) & set(keys[place == 1])


@pytest.mark.parametrize("block", [4096, 16])
def test_crowded_keys_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(golay_simhash, "BLOCK", block)
    rng = random.Random(block)
    prints = set()
    for _ in range(6):  # chains of fingerprints, each a few bits from the one before
        at = rng.getrandbits(64)
        for _ in range(60):
            for bit in rng.sample(range(12), rng.randint(1, 4)):
                at ^= 1 << bit
            prints.add(at)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = {i: {i} for i in range(len(prints))}
    place = {p: i for i, p in enumerate(signed)}
    for a, b in golay_simhash.fingerprint_links(rows).collect():
        links[place[a]].add(place[b])
        links[place[b]].add(place[a])
    true = groups(prints)
    for i in links:
        reached, edge = {i}, [i]
        while edge:
            edge = [j for k in edge for j in links[k] if j not in reached and not reached.add(j)]
        assert reached == {j for j, r in enumerate(true) if r == true[i]}


def test_empty_table_and_rows_without_ids(spark, no_docs):
    assert golay_simhash.similar_fingerprints(no_docs).count() == 0
    text = prose(8)
    rows = [(None, text, 1), (7, text, 2), (7, None, 3), (None, prose(9), 4)]
    found = golay_simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint long"))
    assert sorted(str(r["component_id"]) for r in found.collect()) == ["7", "7", "7", "None"]
