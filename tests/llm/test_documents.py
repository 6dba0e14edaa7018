"""The document operators on small tables built here, against plain Python."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentinel.llm import (
    byte_network,
    curve_packing,
    exact_dedup,
    language_spans,
    lattice_score,
    licence_scan,
    near_duplicates,
    quality_votes,
    repeated_lines,
    source_mix,
)

SCHEMA = "doc_id long, text string, source string, lang string, id string, size string, word string, copies string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def prose(seed, n=120):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


def changed(text, *places):
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


# Texts made up for these tests: nulls, blanks, copies, near copies, a long one and odd characters.
BASE = prose(1)
TEXTS = [
    None, "", "  \n\t ", "Same Text", "same text", "SAME TEXT", BASE, changed(BASE, 60), changed(BASE, 20), BASE.upper(),
    prose(2), "É É é", "x" * 5000, prose(3, 30_000), "one two", "# $ %" * 40, "<|endoftext|> it's, well... 12,5 naïve?!",
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, ["en", None][i % 2], "a", "b", "c", "d") for i, t in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "none")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def low(text):
    return (text or "").encode().lower()


OPERATORS = {
    "exact": exact_dedup.keep_one_of_each,
    "near": near_duplicates.similar_documents,
    "mix": source_mix.mix,
    "votes": quality_votes.judge,
    "pack": lambda d: curve_packing.pack(d, curve_packing.vocabulary_file()),
    "lattice": lambda d: lattice_score.score_texts(d, F.lit(True), MODEL),
    "languages": lambda d: language_spans.identify(d, d),
    "network": lambda d: byte_network.score_quality(d, d.select("doc_id", F.lit(1).alias("label"))),
    "lines": repeated_lines.remove_repeats,
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_empty_table_gives_no_rows(no_docs, name):
    assert OPERATORS[name](no_docs).count() == 0


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_repeated_rows_are_accepted(docs, spark, tmp_path, name):
    docs.union(docs.where("doc_id < 8")).write.parquet(str(tmp_path / "twice"))
    assert OPERATORS[name](spark.read.parquet(str(tmp_path / "twice"))).count() > 0


def test_exact_groups(docs):
    found = by_id(exact_dedup.duplicate_groups(exact_dedup.located(docs)))
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(low(text), []).append(i)
    for i, text in enumerate(TEXTS):
        group, row = groups[low(text)], found[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(group), len(group), i == max(group))
        assert bytes(row["digest"]) == hashlib.sha256(low(text)).digest()


def test_texts_that_share_a_digest_stay_apart(docs):
    weak = lambda text: F.substring(F.unhex(F.sha2(text, 256)), 1, 0)
    found = by_id(exact_dedup.duplicate_groups(exact_dedup.located(docs), digest=weak))
    true = by_id(exact_dedup.duplicate_groups(exact_dedup.located(docs), files_per_batch=1))
    assert {i: r["keep_id"] for i, r in found.items()} == {i: r["keep_id"] for i, r in true.items()}


def test_near_duplicates_match_brute_force(docs):
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := low(t).split()) else set() for t in TEXTS]
    like = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    found = by_id(near_duplicates.similar_documents(docs))
    for i, a in enumerate(sets):
        linked = [j for j, b in enumerate(sets) if j != i and like(a, b)]
        assert found[i]["links"] == len(linked)
        assert all(found[j]["class_id"] == found[i]["class_id"] for j in linked)


def test_rows_with_missing_or_repeated_ids_are_kept(spark):
    near = changed(prose(70), 60)
    rows = [(None, prose(71), "a"), (None, prose(72), "a"), (1, prose(70), "a"), (2, near, "a"), (2, prose(73), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = lambda df: {row["text"] for row in df.collect()}
    assert texts(quality_votes.keep_good(docs)) == texts(docs)
    assert texts(near_duplicates.keep_one_of_each(docs)) == texts(docs) - {near}
    assert texts(source_mix.mix(docs)) == texts(docs)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 40), f"s{i % 7}", None, "", "", "", "") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (by_id(source_mix.copies_to_take(docs.repartition(n))) for n in (3, 11))
    assert {i: r["copies"] for i, r in first.items()} == {i: r["copies"] for i, r in again.items()}
    taken = Counter()
    for row in first.values():
        assert 0 <= row["copies"] <= 3 and row["target"] <= 3 * row["source_size"]
        taken[row["source"]] += row["copies"] * row["size"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 0.01 * r["target"] + 40 for r in first.values())


def test_repeated_words_are_counted(spark):
    texts = ["a b c d e a b c d e", "a a a a a a a", "a b c d e f g h i j", "x a b c d e f y a b c d e f z", None, "a\na\n b"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(quality_votes.text_measures(frame).withColumnRenamed("id", "doc_id"))
    assert [found[i]["n_repeat_words"] for i in range(6)] == [10, 7, 0, 12, 0, 0]
    assert found[5]["n_dup_lines"] == 1


def test_clean_text_of_a_rare_script_is_kept(spark):
    # Sentences made up for this test, among many more English and many poor texts.
    hindi = "यह एक साफ़ और सुंदर वाक्य है। हम हर दिन नई किताबें पढ़ते हैं, और अपने मित्रों के साथ विचार बाँटते हैं।"
    arabic = "هذا نصٌّ عربيٌّ واضحٌ، نقرأ فيه كلَّ يومٍ كتابًا جديدًا، ثمَّ نتحدَّثُ مع الأصدقاء؟"
    texts = [hindi, arabic, *[prose(k, 40) for k in range(400)], *["# $ %1 |2| " * 10 + prose(k, 9) for k in range(100)]]
    found = by_id(quality_votes.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["n_plain"] for i in (0, 1)] == [len(hindi.split()), len(arabic.split())]
    assert found[0]["kept"] and found[1]["kept"] and not found[500]["kept"]


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(curve_packing.vocabulary_file())
    pieces = sorted(curve_packing.pack(docs, curve_packing.vocabulary_file(), length=64).collect(), key=lambda r: (r["doc_id"], r["start"]))
    made = {}
    for row in pieces:
        assert len(row["ids"]) == 4 * row["length"] and row["start"] == len(made.get(row["doc_id"], b"")) // 4
        made[row["doc_id"]] = made.get(row["doc_id"], b"") + bytes(row["ids"])
    for i, text in enumerate(TEXTS):
        wanted = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(made[i], "<u4").tolist() == wanted
    lengths = Counter()
    for row in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"]
    assert all(n == 64 or n & (n - 1) == 0 for n in lengths.values())


def test_hilbert_neighbours_touch():
    points = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    order = points[np.argsort(curve_packing.hilbert_key(points, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_lattice_sums_all_segmentations():
    pieces, p = ["▁", "a", "b", "ab", "▁a", "▁ab"], {"▁": 0.1, "a": 0.2, "b": 0.1, "ab": 0.1, "▁a": 0.2, "▁ab": 0.05}

    def ways(text):
        return 1.0 if not text else sum(q * ways(text[len(x) :]) for x, q in p.items() if text.startswith(x))

    words = [b"ab", b"a", b"abab", b"b", b"aab"]
    lattice = lattice_score.Lattice(pieces)
    held = lattice.read(words)
    found = np.exp(lattice.forward(np.log([*p.values(), 1e-9])))
    assert np.allclose(found, [ways("▁" + words[i].decode()) for i in held])


def test_base_score_matches_counts(docs):
    found = by_id(lattice_score.score_texts(docs, F.col("doc_id") % 2 == 0, MODEL, frequent=5))
    counts = Counter(w for t in TEXTS[::2] for w in [*low(t).split(), None])
    total = sum(counts.values())
    for i, text in enumerate(TEXTS):
        tokens = [*low(text).split(), None]
        wanted = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert math.isclose(found[i]["base_score"], wanted, rel_tol=1e-9)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
        assert found[i]["score"] < 0


def test_language_spans_of_mixed_text(spark):
    # Made-up languages with letters of their own.
    word = lambda rng, letters: "".join(rng.choice(list(letters), 5))
    rng = np.random.default_rng(4)
    text = lambda letters, n=60: " ".join(word(rng, letters) for _ in range(n))
    kinds = {"aa": "abcdef", "bb": "mnopqr", "cc": "абвгде"}
    train = spark.createDataFrame([(text(x), lang) for lang, x in kinds.items() for _ in range(20)], "text string, lang string")
    mixed = [text("abcdef") + " " + text("mnopqr", 20), text("абвгде"), "12 34", None]
    found = by_id(language_spans.identify(spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string"), train))
    assert [found[i]["lang_pred"] for i in range(4)] == ["aa", "cc", "und", "und"]
    assert [tuple(s) for s in found[0]["spans"]] == [(0, 60, "aa"), (60, 20, "bb")]


def test_network_learns_held_out_texts():
    good, bad = [prose(i).encode() for i in range(80)], [prose(i).replace(" ", "## ").encode() for i in range(100, 180)]
    labels = np.repeat([1.0, 0.0], 60).astype(np.float32)
    network = byte_network.train(good[:60] + bad[:60], labels, steps=60)
    scores = network.score(good[60:] + bad[60:])
    assert scores[:20].min() > scores[20:].max()


def test_labels_are_drawn_by_id_up_to_the_sample(spark):
    labels = spark.range(20000).select("id", F.when(F.col("id") % 10 == 0, 0).otherwise(1).alias("label"))
    drawn, counts = byte_network.draw_labels(labels, 300)
    assert counts == {0: 2000, 1: 18000}
    assert drawn.groupby("label").size().to_dict() == {0: 300, 1: 300} and drawn["id"].is_unique
    assert byte_network.draw_labels(labels.where("id < 50"), 300)[0].groupby("label").size().to_dict() == {0: 5, 1: 45}


def test_held_out_quality_is_told_apart(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    rows = byte_network.quality_score_job(spark, base).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert good and bad
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) > 0.95 * len(good) * len(bad)


def test_repeated_passages_go_once(spark):
    passage = "\n".join(prose(k, 20) for k in range(50, 53))
    texts = [f"{prose(7, 9)}\n{passage}", f"{passage}\n{prose(8, 9)}", f"{prose(9, 9)}\n{prose(50, 20)}", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(repeated_lines.remove_repeats(frame))
    assert [found[i]["text"] for i in range(5)] == [texts[0], prose(8, 9), texts[2], None, ""]


def test_documents_that_share_an_id_keep_their_own_lines(spark):
    passage, own = "\n".join(prose(k, 20) for k in range(80, 83)), "\n".join(prose(k, 20) for k in range(90, 93))
    rows = [(1, passage), (2, f"{passage}\n{prose(5, 9)}"), (2, own), (None, f"{prose(6, 9)}\n{own}"), (None, "short")]
    found = repeated_lines.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in found) == sorted([passage, prose(5, 9), own, prose(6, 9), "short"])


def test_many_repeated_lines_take_time_in_proportion(spark):
    text = "\n".join(f"{prose(1, 6)} {i}" for i in range(60_000))
    rows = [(1, text), (2, f"first\n{text}\nlast")]
    found = by_id(repeated_lines.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1]["removed_lines"] == [] and found[2]["text"] == "first\nlast"


def test_long_sequences_are_labelled_like_short_ones():
    rng = np.random.default_rng(4)
    scores = rng.normal(0, 4, (100_000, 3)).astype(np.float32)
    far = scores - np.float32(1000)  # the same for every label, so no label may change
    ends = np.arange(0, 100_001, 500)
    whole = language_spans.viterbi(far, np.array([0, len(far)]), 12.0)
    parts = language_spans.viterbi(scores, ends, 12.0)
    assert (whole != parts).mean() < 0.02
    assert (whole == language_spans.viterbi(scores, np.array([0, len(far)]), 12.0)).mean() > 0.999


def test_longer_repeats_behind_a_frequent_line_go_whole(spark):
    frequent, rest = prose(60, 40), prose(61, 25)
    texts = [f"{frequent}\n{prose(62, 9)}", f"{frequent}\n{rest}", f"{prose(63, 9)}\n{frequent}\n{rest}\n{prose(64, 9)}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(repeated_lines.remove_repeats(frame))
    assert [found[i]["removed_lines"] for i in range(3)] == [[], [], [1, 2]]


def test_line_removal_matches_brute_force(spark):
    # Documents drawn from a few lines, so that passages of all lengths repeat within and across them.
    rng = np.random.default_rng(12)
    lines = [prose(200 + k, int(n)) for k, n in enumerate(rng.integers(1, 40, 12))]
    texts = []
    for _ in range(60):
        text = [lines[k] for k in rng.integers(0, 12, rng.integers(1, 9))]
        if texts and rng.random() < 0.7:
            other = texts[rng.integers(len(texts))]
            low = rng.integers(len(other))
            text[1:1] = other[low : low + rng.integers(1, 7)]
        texts.append(text)
    runs = [
        (tuple(text[a:b]), (i, a), range(a, b))
        for i, text in enumerate(texts) for a in range(len(text)) for b in range(a + 1, len(text) + 1)
        if len(" ".join(text[a:b]).split()) >= repeated_lines.UNIT
    ]
    first = {}
    for run, place, _ in runs:
        first[run] = min(place, first.get(run, place))
    removed = {i: set() for i in range(len(texts))}
    for run, place, covered in runs:
        if place != first[run]:
            removed[place[0]].update(covered)
    assert sum(map(len, removed.values())) > 50
    frame = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(repeated_lines.remove_repeats(frame))
    assert {i: set(found[i]["removed_lines"]) for i in found} == removed


def test_licences_are_named(spark):
    texts = [prose(i) for i in range(30)] + ["x\nReleased under the MIT License.", "All rights reserved.", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["at"], r["family"]) for r in licence_scan.licence_notices(frame).collect()}
    assert found == {(30, 1, "mit"), (31, 0, "unknown")}


def test_licences_that_differ_in_one_word_are_told_apart(spark):
    # Notices made up for this test.
    gnu = "This work is licensed under the GNU{} General Public License, version 3."
    terms = "Copyright 2020 Jane Doe. This program is free software; you may use it under the terms of the GNU{} General Public License."
    notices = {
        gnu.format(""): "gpl", gnu.format(" Affero"): "agpl", gnu.format(" Lesser"): "lgpl",
        terms.format(""): "gpl", terms.format(" Affero"): "agpl", terms.format(" Lesser"): "lgpl",
        "Licensed under the Eclipse Public License, version 2.0.": "epl", "Licensed under the ISC License.": "isc",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd", "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC0 1.0.": "cc0",
        "Licensed under the Artistic License, Version 2.0.": "unknown",
        f"{prose(40, 300)} Released under the MIT License. {prose(41, 300)}": "mit",
    }
    frame = spark.createDataFrame(list(enumerate([*notices, *map(prose, range(30))])), "doc_id long, text string")
    found = {r["doc_id"]: r["family"] for r in licence_scan.licence_notices(frame).collect()}
    assert found == dict(enumerate(notices.values()))


def test_crc_folds(spark):
    from paysentinel.llm.common import hash_fold

    rows = spark.range(50).select("id", hash_fold("id", 5).alias("fold")).collect()
    assert all(r["fold"] == zlib.crc32(str(r["id"]).encode()) % 5 for r in rows)
