"""Phrase mining against counting every phrase as text."""

import random
import re
from collections import Counter

import pytest

from paysentinel.llm import phrases
from tests.llm.test_documents import no_docs


def plain_counts(docs):
    counts = Counter()
    for text, lang in docs:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            for size in range(5):
                for i in range(len(words) - max(size, 1) + 1):
                    counts[lang or "und", tuple(words[i : i + size])] += 1
    return counts


def plain_collocations(docs, least, count):
    counts = plain_counts(docs)
    known = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    covered = {}
    for (lang, words), n in known.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                key = lang, words[i : i + size]
                covered[key] = max(covered.get(key, 0), n)
    rows = []
    for (lang, words), a in known.items():
        if 100 * covered.get((lang, words), 0) >= 80 * a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    found, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= count:
            found.append((lang, rank[lang], phrase.decode(), -a, l, r, counts[lang, ()], -score))
    return sorted(found)


def made_up(seed, n):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "日本", "A", "a", "\x1f", "x" * 300]
    weights = [1 / (i + 1) for i in range(len(words))]
    ends = [" ", " ", "  ", "\t", ", ", ".", "\n", "!\r\n"]
    texts = []
    for _ in range(n):
        text = "".join(w + rng.choice(ends) for w in rng.choices(words, weights, k=rng.randint(0, 120)))
        texts.append((text + " New York City Hall" * rng.randint(0, 3), rng.choice(["en", "en", "fr", None, "und"])))
    return [*texts, (None, "en"), ("", "fr"), ("...", None), texts[0], texts[0]]


def test_collocations_match_brute_force(spark):
    docs = made_up(1, 400)
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, phrase int").repartition(3)
    found = phrases.collocations(table, least=8, count=50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs, 8, 50)


@pytest.mark.parametrize("bits", [64, 10])
def test_phrases_that_share_a_fingerprint_are_told_apart(spark, bits):
    docs = made_up(2, 60)
    table = spark.createDataFrame(docs, "text string, lang string")
    found = phrases.frequent_phrases(table, "text", "lang", 5, print_bits=bits).collect()
    true = {(lang, " ".join(words)): n for (lang, words), n in plain_counts(docs).items() if n >= 5}
    assert {(r["lang"], r["phrase"]): r["times"] for r in found} == true
    assert len(found) == len(true)


def test_empty_table(no_docs):
    assert phrases.collocations(no_docs).count() == 0
