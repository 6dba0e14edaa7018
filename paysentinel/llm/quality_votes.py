"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good or bad, or abstains.
Expectation-maximisation over the counts of vote patterns estimates how often good and
bad texts get each vote of a rule, without labels.  A document is kept by
the posterior probability that its votes give, so one failed rule alone does not
drop it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import common

#: Words in the windows that repeated passages are found by.
WINDOW = 5

#: Marks that end or part words beyond Latin script: Greek, Armenian, Arabic, Indic, Ethiopic, Khmer and East Asian ones.
MARKS = r"\x{37E}\x{387}\x{589}\x{60C}\x{61B}\x{61F}\x{6D4}\x{964}\x{965}\x{1362}-\x{1367}\x{17D4}\x{17D5}\x{3001}\x{3002}\x{300C}-\x{300F}\x{FF01}\x{FF0C}\x{FF1A}\x{FF1B}\x{FF1F}"

#: A word of letters and their combining marks and joiners, with one ASCII mark after it at most.
PLAIN = rf"(?<![^{common.SPACE}])[\p{{L}}{MARKS}][\p{{L}}\p{{M}}\x{{200C}}\x{{200D}}{MARKS}'’-]*+[.,;:?!]?(?![^{common.SPACE}])"

#: Rule: (good up to, bad from) for its measure, which is lower for better text.  Between
#: the two the rule abstains; one without a good bound can only speak against a text.
RULES = {
    "odd_words": (0.2, 0.45),
    "repeated_words": (None, 0.2),
    "repeated_lines": (None, 0.3),
    "same_word_again": (None, 0.2),
    "symbols": (None, 0.3),
    "capitals": (None, 0.6),
    "loud_marks": (None, 0.3),
    "cell_marks": (None, 0.15),
}

#: How often good and bad texts are taken to get each vote before any text is seen.
FIRST_GUESS = {"good": {1: 0.45, 0: 0.54, -1: 0.01}, "bad": {1: 0.2, 0: 0.5, -1: 0.3}}


def word_windows(words: Column, size: int = WINDOW) -> Column:
    """A hash of each run of ``size`` words."""
    starts = F.when(F.size(words) >= size, F.slice(words, 1, F.size(words) - (size - 1))).otherwise(
        F.array().cast("array<string>")
    )
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)]))


def with_repeated_words(docs: DataFrame, windows: str = "windows", size: int = WINDOW) -> DataFrame:
    """Add ``n_repeat_words``: how many words lie in windows that occur more than once.

    The steps are columns of their own, so that a function over one array can look into
    another without computing it again for each element.
    """
    entries = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(windows) > F.size(F.array_distinct(windows))
    steps = docs.withColumn("_sorted", F.when(repeats, F.array_sort(entries)))
    same = lambda s, k: F.coalesce(F.get("_sorted", k)["h"] == s["h"], F.lit(False))
    repeated = F.transform("_sorted", lambda s, k: F.when(same(s, k - 1) | same(s, k + 1), s["i"]))
    steps = steps.withColumn("_places", F.array_sort(F.array_compact(repeated)))
    # A window adds the words up to the next repeated one, or all of its own.
    added = F.transform(
        "_places", lambda p, k: F.least(F.lit(size), F.coalesce(F.get("_places", k + 1) - p, F.lit(size)))
    )
    total = F.aggregate(added, F.lit(0), lambda total, n: total + n)
    return steps.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("_sorted", "_places")


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text, as the rules need them; all 0 for null."""
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: line.rlike(common.WORD)
    split = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id",
        "text",
        common.words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
    )
    hashed = with_repeated_words(split.withColumn("windows", word_windows(F.col("words"))))
    words = F.col("words")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    again = F.filter(F.transform(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1))), lambda same: same)
    measured = hashed.select(
        "id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").alias("n_lines"),
        F.size(again).alias("n_same_again"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"!(?=[\x20\x09-\x0D]|$)").alias("n_loud"),
        count(r"\|").alias("n_cells"),
        count(PLAIN).alias("n_plain"),
    )
    return measured.select("id", *[F.col(c).cast("long") for c in measured.columns[1:]])


def votes(measures: DataFrame) -> DataFrame:
    """The measures with a vote for each rule: 1 good, -1 bad, 0 none."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    value = {
        "odd_words": 1 - share("n_plain", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "same_word_again": share("n_same_again", "n_words"),
        "symbols": share("n_symbols", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "loud_marks": share("n_loud", "n_words"),
        "cell_marks": share("n_cells", "n_words"),
    }
    vote = {}
    for name, (good, bad) in RULES.items():
        speaks_for = F.lit(False) if good is None else value[name] <= good
        vote[f"vote_{name}"] = F.when(value[name] >= bad, -1).when(speaks_for, 1).otherwise(0)
    return measures.withColumns(vote)


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the log odds of a good text before any vote, and for each rule what each of
    its votes adds.  With no patterns that is the first guess.
    """
    guess = FIRST_GUESS
    prior = math.log(0.8 / 0.2)
    step = [{v: math.log(guess["good"][v] / guess["bad"][v]) for v in (1, 0, -1)} for _ in RULES]
    for _ in range(rounds if patterns else 0):
        size = {"good": 1.0, "bad": 1.0}
        # The guess goes on counting as ten texts of each kind.
        seen = [{side: {v: 10 * p for v, p in guess[side].items()} for side in guess} for _ in RULES]
        for pattern, n in patterns:
            odds = prior + sum(gain[vote] for gain, vote in zip(step, pattern, strict=True))
            good = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            for side, weight in (("good", good * n), ("bad", (1 - good) * n)):
                size[side] += weight
                for rule, vote in zip(seen, pattern, strict=True):
                    rule[side][vote] += weight
        prior = math.log(size["good"] / size["bad"])
        rate = lambda rule, side, v: rule[side][v] / sum(rule[side].values())
        step = [{v: math.log(rate(rule, "good", v) / rate(rule, "bad", v)) for v in (1, 0, -1)} for rule in seen]
    return prior, step


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: the id, its measures, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability of a good text.  ``base_failed`` marks texts
    of fewer than 10 words, empty and null ones among them, and those where more than a
    fifth of the words lie in repeated five-word windows; they are never kept.
    """
    measures = common.shared_copy(text_measures(docs, id_col, text_col))
    voted = votes(measures)
    names = [f"vote_{name}" for name in RULES]
    # At most one row for each of the 3 ** 8 possible patterns.
    patterns = [(tuple(row[:-1]), row[-1]) for row in voted.groupBy(*names).count().orderBy(*names).collect()]
    prior, step = estimate(patterns)
    odds = F.lit(prior)
    for name, gain in zip(names, step, strict=True):
        odds += F.when(F.col(name) == 1, gain[1]).when(F.col(name) == -1, gain[-1]).otherwise(gain[0])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = voted.withColumns({"quality": 1 / (1 + F.exp(-odds)), "base_failed": failed})
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`judge` keeps, with their columns; ids may be missing or repeated."""
    rows = docs.withColumn("_row", common.row_key(id_col, text_col))
    kept = judge(rows, "_row", text_col).where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def quality_votes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rules' joint verdict on every document, with the counts behind it."""
    return judge(common.documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
