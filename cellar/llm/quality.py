"""Weak supervision of text quality: rules vote, their accuracies are learned."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.tables import SPACE_PATTERN, WORD_PATTERN, documents, stored

SYMBOLS = "#*$%&|<>"
# Letters, then at most one mark, then white space or the end.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?(?![^\x20\x09-\x0D])"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_features(docs: DataFrame, id_col: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Counts over each whole text that the quality rules look at.

    To count words inside 3-word windows that occur twice or more, each window
    becomes one number: its hash in the high bits, its place in the low bits
    that the text's length needs. Sorting these brings equal windows together
    without leaving the row. The few that look equal are then compared by their
    whole hashes. Columns named in ``keep`` stay beside the counts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    worded = docs.select(
        F.col(id_col), *keep, text.alias("text"),
        F.array_remove(F.split(text, SPACE_PATTERN), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(WORD_PATTERN))).alias("lines"))
    counted = worded.withColumn("n", F.size("words"))
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.col("n") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = counted.withColumn("bits", F.length(F.bin("n"))).withColumn("windows", windows)
    high = lambda x: F.call_function("shiftright", x, F.col("bits"))
    packed = F.sort_array(F.transform("windows", lambda h, i: F.call_function(
        "shiftleft", high(h), F.col("bits")) + i))
    same = lambda x, y: F.coalesce(high(x) == high(y), F.lit(False))
    repeats = F.filter("packed", lambda x, i: same(x, F.get("packed", i + 1))
                       | ((i > 0) & same(x, F.get("packed", F.greatest(i - 1, F.lit(0))))))
    low = lambda x: x - F.call_function("shiftleft", high(x), F.col("bits"))
    near = lambda x, i: F.coalesce(F.get("likely", i)["h"] == x["h"], F.lit(False))
    equal = lambda x, i: near(x, i + 1) | ((i > 0) & near(x, F.greatest(i - 1, F.lit(0))))
    return (hashed.withColumn("packed", packed).withColumn("repeats", repeats)
            .withColumn("likely", F.sort_array(F.transform("repeats", lambda x: F.struct(
                F.get("windows", low(x).cast("int")).alias("h"), low(x).alias("i")))))
            .withColumn("starts", F.sort_array(F.transform(F.filter("likely", equal), lambda x: x["i"])))
            .select(
                id_col, *keep, F.col("n").cast("long").alias("n_words"),
                F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, "")))
                .cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
                .alias("n_dup_lines"),
                F.aggregate(
                    F.transform("starts", lambda x, i: F.least(
                        F.lit(3).cast("long"),
                        F.coalesce(F.get("starts", i + 1) - x, F.lit(3).cast("long")))),
                    F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"),
                F.size("lines").cast("long").alias("n_lines"),
                F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
                F.regexp_count("text", F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
                F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words")))


def _vote(good: Column | None = None, bad: Column | None = None) -> Column:
    """1 for good text, -1 for bad text, 0 to abstain."""
    vote = F.when(F.lit(False) if bad is None else bad, -1)
    return (vote if good is None else vote.when(good, 1)).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules. Most know one kind of bad text and abstain elsewhere.

    Texts without words get no votes.
    """
    some = F.col("n_words") > 0
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    capitals = F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "plain_words": _vote(per_word("n_plain_words") > 0.85,
                             some & (per_word("n_plain_words") < 0.6)),
        "symbols": _vote(bad=per_word("n_symbols") > 0.1),
        "capitals": _vote(bad=capitals > 0.3),
        "word_length": _vote(bad=some & ~per_word("word_chars").between(2.0, 16.0)),
        "repetition": _vote(bad=per_word("n_repeat_words") > 0.25),
        "lines": _vote(bad=F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "variety": _vote(bad=(F.col("n_words") >= 20)
                         & (F.col("n_distinct_words") < 2 * F.sqrt("n_words"))),
    }


def learn_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100,
                     belief: float = 0.02) -> tuple[float, list[float]]:
    """Expectation-maximisation over counts of vote patterns.

    Returns the share of good texts and how often each rule's votes are right.
    The start and a prior worth ``belief`` of all texts say that rules are
    right 9 times in 10, which tells the two hidden classes apart and keeps
    rules that hardly ever vote at a sane accuracy at any corpus size.
    """
    total = sum(n for _, n in patterns)
    n_rules = len(patterns[0][0]) if patterns else 0
    prior = belief * total
    share, accuracy = 0.5, [0.9] * n_rules
    for _ in range(rounds if total else 0):
        good, hits, votes_cast = 0.0, [0.9 * prior] * n_rules, [prior] * n_rules
        for votes, n in patterns:
            p = posterior(votes, share, accuracy)
            good += p * n
            for i, v in enumerate(votes):
                if v:
                    hits[i] += (p if v > 0 else 1 - p) * n
                    votes_cast[i] += n
        new_share = min(0.9, max(0.1, good / total))
        new_accuracy = [min(0.99, max(0.5, h / c)) for h, c in zip(hits, votes_cast)]
        moved = abs(new_share - share) + sum(abs(a - b) for a, b in zip(accuracy, new_accuracy))
        share, accuracy = new_share, new_accuracy
        if moved < 1e-9:
            break
    return share, accuracy


def posterior(votes: tuple[int, ...], share: float, accuracy: list[float]) -> float:
    """Probability that a text with these votes is good."""
    odds = math.log(share / (1 - share)) + sum(
        v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))
    return 1 / (1 + math.exp(-odds))


def judge(features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``quality`` (posterior probability) and ``good`` to text features.

    All rows are counted by vote pattern; at most 3 to the power of the number
    of rules counts reach the driver. An empty table gives an empty result.
    """
    rules = rule_votes()
    voted = features.select("*", *[v.alias(f"vote_{k}") for k, v in rules.items()])
    names = [f"vote_{k}" for k in rules]
    patterns = [(tuple(r[n] for n in names), r["count"])
                for r in voted.groupBy(*names).count().collect()]
    share, accuracy = learn_accuracies(sorted(patterns))
    odds = F.lit(math.log(share / (1 - share)))
    for name, a in zip(names, accuracy):
        odds = odds + F.col(name) * math.log(a / (1 - a))
    return (voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("good", F.col("quality") >= threshold))


def judge_documents(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One verdict per document: hard limits first, then the posterior.

    A text fails outright with under 50 words or when more than half of its
    words are repeated. Null and empty texts have no words and so fail. Columns named
    in ``keep`` come along, so that a caller can act on the verdicts without a join.
    """
    judged = judge(stored(text_features(docs, keep=keep), "text-features"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("good"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, with the counts behind it."""
    judged = judge_documents(documents(spark, tables_dir))
    votes = [c for c in judged.columns if c.startswith("vote_")]
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "quality", *votes)
