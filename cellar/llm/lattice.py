"""Scoring texts with the likelihood of all their segmentations into subwords."""

from __future__ import annotations

import base64
import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.tables import documents, stored

#: A word is common when it makes up at least one in so many tokens; there can be no more
#: common words than that, so their table may go to every task.
COMMON_WORDS = 500_000
FLUSH_WORDS = 300_000


def vocabulary_scores(rank_file: str) -> dict[bytes, float]:
    """Log probabilities of an existing vocabulary's pieces from their ranks (Zipf's law).

    Pieces with capital letters never occur in lower-cased words and are left
    out. All single bytes stay, so that every word has a segmentation.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    weights = {p: 1 / (r + 10) for p, r in ranks.items() if p == p.lower()}
    total = sum(weights.values())
    return {p: math.log(w / total) for p, w in weights.items()}


def _log_add(values: list[float]) -> float:
    if len(values) == 1:
        return values[0]
    top = max(values)
    return top + math.log(sum([math.exp(v - top) for v in values]))


def forward(word: bytes, scores: dict[bytes, float], longest: int) -> list[float]:
    """Log probability of all segmentations of every prefix, by forward recursion.

    ``longest`` is the length of the longest piece that has a score.
    """
    alpha = [0.0]
    for end in range(1, len(word) + 1):
        alpha.append(_log_add([
            alpha[start] + scores[word[start:end]]
            for start in range(max(0, end - longest), end) if word[start:end] in scores]))
    return alpha


def best_pieces(word: bytes, scores: dict[bytes, float], longest: int) -> Iterator[bytes]:
    """The pieces of a word's most probable segmentation, last first."""
    best, back = [0.0], [0]
    for end in range(1, len(word) + 1):
        top, at = -math.inf, 0
        for start in range(max(0, end - longest), end):
            score = scores.get(word[start:end])
            if score is not None and best[start] + score > top:
                top, at = best[start] + score, start
        best.append(top)
        back.append(at)
    end = len(word)
    while end:
        yield word[back[end]:end]
        end = back[end]


def count_words(docs: DataFrame, held_out: str) -> DataFrame:
    """Every word of ``docs`` with its count in the texts that are not held out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            for word in other:
                words.setdefault(word, 0)
            return pa.RecordBatch.from_arrays(
                [pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())],
                names=["word", "n"])

        words: Counter[bytes] = Counter()
        other: set[bytes] = set()
        for batch in batches:
            for text, out in zip(batch.column(0), batch.column(1).to_pylist()):
                (other if out else words).update((text.as_py() or b"").lower().split())
                if len(words) + len(other) > FLUSH_WORDS:
                    yield counted()
                    words.clear()
                    other.clear()
        yield counted()

    return (docs.select(F.col("text").cast("binary"), F.expr(held_out))
            .mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def learn_pieces(words: DataFrame, scores: dict[bytes, float]) -> dict[bytes, float]:
    """Piece scores fitted to all counted words, each cut in its most probable way.

    At most one sum per piece of the vocabulary reaches the driver. Pieces never
    met keep a small part of their earlier probability.
    """
    sent = words.sparkSession.sparkContext.broadcast(scores)
    longest = max(map(len, scores))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[bytes, float] = {}
        for batch in batches:
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                for piece in best_pieces(b" " + word, sent.value, longest):
                    totals[piece] = totals.get(piece, 0.0) + n
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals.keys(), pa.binary()), pa.array(totals.values(), pa.float64())],
            names=["piece", "n"])

    sums = {bytes(r.piece): r.n for r in
            words.where("n > 0").select("word", "n").mapInArrow(expect, "piece binary, n double")
            .groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    weights = {p: sums.get(p, 0.0) + math.exp(s) for p, s in scores.items()}
    total = sum(weights.values())
    return {p: math.log(w / total) for p, w in weights.items()}


def score_texts(docs: DataFrame, held_out: str, rank_file: str) -> DataFrame:
    """log10 probability of each text, learned from texts for which ``held_out`` is false.

    A text is its words, with A-Z lower-cased, and one end. A word's probability
    is the sum over a lattice: all its segmentations into pieces of an existing
    vocabulary, whose scores are fitted to the corpus, and one edge over the
    whole word for words seen in training. The edge weighs the word's count less
    a discount; the discounts together are what the pieces share out (absolute
    discounting). ``base_score`` is the same with add-one word frequencies.

    Word counts come from all training texts and grow with them. Common words
    are few by definition and looked up in the tasks that read the texts; only
    the others are joined with the vocabulary, so no hot word is shuffled.

    Null and empty texts are the end alone. A text for which ``held_out`` is null, as
    for a null ``doc_id``, is learned from. Each row of ``docs`` gives one row.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    words = stored(count_words(docs, "held_out"), "word-counts")
    sums = words.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"),
        F.count_if(F.col("n") == 1).alias("n1"), F.count_if(F.col("n") == 2).alias("n2")).first()
    ends = docs.where("not held_out").count()
    tokens, kinds = sums.n + ends, sums.v + (ends > 0)
    discount = sums.n1 / (sums.n1 + 2 * sums.n2) if sums.n1 and sums.n2 else 0.5
    pieces = learn_pieces(words, vocabulary_scores(rank_file))
    # Without any training word the pieces carry all the weight there is.
    total = tokens + 1
    shared = (discount * sums.v + 0.5) / total
    sent = spark.sparkContext.broadcast(pieces)
    longest = max(map(len, pieces))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(1).to_numpy()
            lattice = np.array([forward(b" " + w, sent.value, longest)[-1]
                                for w in batch.column(0).to_pylist()], np.float64)
            whole = np.maximum(n - discount, 0) / total
            with np.errstate(divide="ignore"):
                score = np.logaddexp(np.log(whole), np.log(shared) + lattice) / math.log(10)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score)], names=["word", "n", "score"])

    scored = stored(words.mapInArrow(score_words, "word binary, n long, score double"),
                    "word-scores")
    common = scored.where(F.col("n") >= max(1, tokens / COMMON_WORDS)).collect()
    base = lambda n: np.log10((n + 1) / (tokens + kinds + 1))
    places = spark.sparkContext.broadcast({bytes(r.word): i for i, r in enumerate(common)})
    values = spark.sparkContext.broadcast((
        base(np.array([r.n for r in common] + [0.0])), np.array([r.score for r in common] + [0.0])))
    end_base, end_score = float(base(ends)), math.log10((ends + 0.5) / total)
    lone = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()),
                      ("word", pa.binary()), ("times", pa.int64()), ("known", pa.int64()),
                      ("base", pa.float64()), ("score", pa.float64())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bases, scores = values.value
        for batch in batches:
            rows = []
            for row, doc_id, out, text in zip(*(c.to_pylist() for c in batch.columns[:3]),
                                              batch.column(3)):
                found = (text.as_py() or b"").lower().split()
                at = np.fromiter(map(places.value.get, found, repeat(-1)), np.int64, len(found))
                known = at[at >= 0]
                # This row's key matches no word: words hold no white space.
                rows.append((row, doc_id, out, b" %d" % row, len(found) + 1,
                             len(known) + (ends > 0), float(bases[known].sum()) + end_base,
                             float(scores[known].sum()) + end_score))
                rare = Counter([found[i] for i in np.flatnonzero(at < 0)])
                rows += [(row, doc_id, out, w, n, 0, 0.0, 0.0) for w, n in rare.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), lone)] if rows
                else [pa.array([], f.type) for f in lone], schema=lone)

    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out",
                        F.col("text").cast("binary")).mapInArrow(
        look_up, "row long, doc_id long, held_out boolean, word binary, times long, known long, "
                 "base double, score double")
    rare = scored.select("word", F.col("n").alias("rare_n"), F.col("score").alias("rare_score"))
    is_rare = F.col("rare_n").isNotNull()
    rare_base = F.log10((F.col("rare_n") + 1) / F.lit(float(tokens + kinds + 1)))
    return (parts.join(rare, "word", "left").groupBy("row", "doc_id", "held_out").agg(
        F.sum(F.when(is_rare, 0).otherwise(F.col("times"))).alias("n_tokens"),
        F.sum(F.when(is_rare, F.when(F.col("rare_n") > 0, F.col("times")).otherwise(0))
              .otherwise(F.col("known"))).alias("n_known"),
        F.sum(F.when(is_rare, F.col("times") * rare_base).otherwise(F.col("base")))
        .alias("base_score"),
        F.sum(F.when(is_rare, F.col("times") * F.col("rare_score")).otherwise(F.col("score")))
        .alias("score"))
        .select("doc_id", "held_out",
                "n_tokens", "n_known",
                F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of all documents, learned from six sevenths of them."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return score_texts(documents(spark, tables_dir), "crc32(cast(doc_id as string)) % 7 = 2", file)
