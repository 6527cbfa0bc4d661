"""Mining phrases whose words occur together far more often than by chance.

Counting is the large part: most sequences of words occur once or twice. Each task
counts in a trie of word ids whose leaves are hash containers, and hands on whole
subtrees as sorted runs when its memory is full. Spark merges the runs by phrase, so
that a common first word's continuations are spread over all tasks. Sequences of
three words are counted only where both pairs in them are frequent.
"""

from __future__ import annotations

from bisect import insort
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.tables import BIT_PLACES, bit_table, bits_at, documents, stored

MIN_COUNT = 10
TOP = 2000
UNKNOWN_LANG = "und"

# What ends a piece becomes a line feed, and A-Z become a-z.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\x0d",
                       b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
# No word holds a full stop, so it stands for the end of a piece. Its id is 0.
END = b"."
SLICE_BYTES = 1_000_000
STEP_WORDS = 1_000_000

Run = tuple[np.ndarray, np.ndarray]


class PhraseTrie:
    """Counts of word-id sequences in hash containers under a shallow trie.

    A sequence is one number with the first word's id in its highest bits, so a
    subtree is a range of numbers. A container that outgrows ``burst`` sequences is
    split at its middle: between first words, or between second ones where a single
    first word fills it. Beyond ``capacity`` sequences, the containers whose
    sequences repeat least leave as sorted runs.
    """

    def __init__(self, burst: int, capacity: int):
        self.burst, self.capacity, self.size = burst, capacity, 0
        self.starts = [0]
        self.containers: dict[int, dict[int, int]] = {0: {}}

    def add(self, keys: np.ndarray, counts: np.ndarray) -> Iterator[Run]:
        """Count ascending ``keys``; yields the runs that have to leave."""
        cuts = np.searchsorted(keys, self.starts[1:])
        for start, some, their in zip(self.starts[:], np.split(keys, cuts), np.split(counts, cuts)):
            container = self.containers[start]
            before = len(container)
            for key, n in zip(some.tolist(), their.tolist()):
                container[key] = container.get(key, 0) + n
            self.size += len(container) - before
            self._split(start)
        if self.size > self.capacity:
            yield from self.leave(self.capacity // 2)

    def _split(self, start: int) -> None:
        container = self.containers[start]
        if len(container) > self.burst:
            upper = sorted(container)[len(container) // 2:]
            insort(self.starts, upper[0])
            self.containers[upper[0]] = {key: container.pop(key) for key in upper}
            self._split(start)
            self._split(upper[0])

    def leave(self, stay: int = 0) -> Iterator[Run]:
        """Runs of whole containers until at most ``stay`` sequences are left."""
        repeats = {s: sum(c.values()) / len(c) for s, c in self.containers.items() if c}
        for start in sorted(repeats, key=repeats.get):
            if self.size <= stay:
                return
            container = self.containers[start]
            self.containers[start] = {}
            self.size -= len(container)
            keys = np.fromiter(container.keys(), np.int64, len(container))
            order = np.argsort(keys)
            yield keys[order], np.fromiter(container.values(), np.int64, len(keys))[order]


def _mixed(hashes: list[np.ndarray]) -> np.ndarray:
    """A place in the bit table for each sequence, from the hashes of its words."""
    h = reduce(lambda a, b: (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b, hashes)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h >> np.uint64(32)) % np.uint64(BIT_PLACES)


def _word_hash(lang: bytes, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh3_64_intdigest(lang))


class TaskCounts:
    """Counts the sequences of ``lengths`` words in one task's texts.

    With ``pairs``, a bit table from :func:`frequent_pairs`, sequences of three
    words count only where both pairs in them have their bits set.
    """

    def __init__(self, lengths: list[int], pairs: np.ndarray | None, burst: int, capacity: int):
        self.pairs, self.capacity = pairs, capacity
        # Three ids fit into 63 bits, as there are at most capacity + STEP_WORDS words.
        self.tries = {k: PhraseTrie(burst, capacity) for k in lengths}
        self._forget()

    def _forget(self) -> None:
        ids = count(1).__next__
        # Words of two languages never share an id.
        self.vocabulary = defaultdict(lambda: defaultdict(ids, {END: 0}))
        self.words, self.langs = [b""], [b""]
        self.hashes = np.zeros(1, np.uint64)
        self.totals: dict[bytes, int] = defaultdict(int)

    def add(self, lang: bytes, text: bytes) -> Iterator[pa.RecordBatch]:
        """Count a folded text; yields rows for what has to leave."""
        tokens = text.replace(b"\n", b" . ").split()
        tokens.append(END)
        for start in range(0, len(tokens), STEP_WORDS):
            # Sequences that start in this step may end in the next.
            ids = self._ids(lang, tokens[start:start + STEP_WORDS + 2])
            self.totals[lang] += int(np.count_nonzero(ids[:STEP_WORDS]))
            for k, trie in self.tries.items():
                keys = self._sequences(ids, k)
                for run in trie.add(*np.unique(keys, return_counts=True)):
                    yield self._rows(k, run)
            if len(self.words) > self.capacity:
                yield from self.finish()

    def _ids(self, lang: bytes, tokens: list[bytes]) -> np.ndarray:
        known = self.vocabulary[lang]
        before = len(known)
        ids = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
        new = [*islice(reversed(known), len(known) - before)][::-1]
        self.words += new
        self.langs += [lang] * len(new)
        if self.pairs is not None:
            self.hashes = np.concatenate([self.hashes, np.array(
                [_word_hash(lang, w) for w in new], np.uint64)])
        return ids

    def _sequences(self, ids: np.ndarray, k: int) -> np.ndarray:
        n = min(STEP_WORDS, len(ids) - k + 1)
        if n <= 0:
            return ids[:0]
        columns = [ids[i:i + n] for i in range(k)]
        whole = np.logical_and.reduce([c > 0 for c in columns])
        if self.pairs is not None:
            place = _mixed([self.hashes[ids[:n + 1]], self.hashes[ids[1:n + 2]]])
            hit = bits_at(self.pairs, place)
            whole &= hit[:-1] & hit[1:]
        return reduce(lambda a, b: a << 21 | b, [c[whole] for c in columns])

    def _rows(self, k: int, run: Run) -> pa.RecordBatch:
        keys, counts = run
        ids = [(keys >> 21 * i & (1 << 21) - 1).tolist() for i in reversed(range(k))]
        words = [map(self.words.__getitem__, column) for column in ids]
        return self._batch([self.langs[i] for i in ids[0]], [*map(b" ".join, zip(*words))], counts)

    @staticmethod
    def _batch(langs: list[bytes], phrases: list[bytes], counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.binary()).cast(pa.string()),
             pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
            names=["lang", "phrase", "n"])

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Rows for all that is left, and for the number of words under the empty phrase."""
        for k, trie in self.tries.items():
            for run in trie.leave():
                yield self._rows(k, run)
        if 1 in self.tries:
            yield self._batch([*self.totals], [b""] * len(self.totals), [*self.totals.values()])
        self._forget()


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[bytes, bytes]]:
    """Folded texts by language, joined or cut at piece ends into about a million bytes."""
    waiting: dict[bytes, list[bytes]] = defaultdict(list)
    size: dict[bytes, int] = defaultdict(int)
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        folded, at = (text.as_py() or b"").translate(FOLD), 0
        while at < len(folded):
            end = folded.find(b"\n", at + SLICE_BYTES)
            end = len(folded) if end < 0 else end
            waiting[lang].append(folded[at:end])
            size[lang] += end - at
            at = end
            if size[lang] >= SLICE_BYTES:
                yield lang, b"\n".join(waiting.pop(lang))
                del size[lang]
    for lang, texts in waiting.items():
        yield lang, b"\n".join(texts)


def count_phrases(docs: DataFrame, lengths: list[int], pairs: np.ndarray | None = None,
                  burst: int = 20_000, capacity: int = 400_000) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for all sequences of ``lengths`` (up to 3) words.

    Where single words are counted, the empty phrase has the number of all words.
    A task holds ``capacity`` sequences of each length and about as many words;
    what goes beyond leaves it early.
    """
    shared = None if pairs is None else docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TaskCounts(lengths, shared and shared.value, burst, capacity)
        for batch in batches:
            for lang, text in _slices(batch):
                yield from counts.add(lang, text)
        yield from counts.finish()

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).cast("binary"),
                        F.col("text").cast("binary"))
    # Runs hold each phrase once, so summing them again before the shuffle would gain nothing.
    return (texts.mapInArrow(run, "lang string, phrase string, n long")
            .repartition("lang", "phrase")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """The bit table of all given pairs (``lang``, ``phrase``); it rules out most others."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, phrases = (c.to_pylist() for c in batch.columns)
            hashes = np.array([[_word_hash(lang, w) for w in phrase.split(b" ")]
                               for lang, phrase in zip(langs, phrases)], np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_mixed([hashes[:, 0], hashes[:, 1]]).astype(np.int64))], names=["place"])

    return bit_table(pairs.select(F.col("lang").cast("binary"), F.col("phrase").cast("binary"))
                     .mapInArrow(places, "place long"))


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two and three words with the cut that scores lowest.

    ``score`` is the floor of 1000000 * a * a / (l * r), where the phrase occurs
    ``a`` times and its parts ``l`` and ``r`` times, computed in 38 digits.
    """
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")
    cuts = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), cut).select(
        "*", F.array_join(F.slice(words, 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("cut") + 1, 3), " ").alias("rest"))
    return (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")),
                      ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")),
                  ["lang", "rest"])
            .withColumn("score", F.expr(
                "(cast(a as decimal(38, 0)) * a * 1000000) div (cast(l as decimal(38, 0)) * r)"))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP,
                 covered_percent: int = 50, **task_limits: int) -> DataFrame:
    """The ``top`` phrases of two or three words of each ``lang`` by score.

    Phrases occur at least ``min_count`` times, within pieces between punctuation
    marks and line ends, in lower case (A-Z). A pair goes if some phrase of three
    words covers ``covered_percent`` of its places. Ties rank by count, then by
    phrase in byte order. Documents without a language count as ``und``; null and
    empty texts have no words. Returns ``lang``, ``rank``, ``phrase``, its count
    ``a``, those of its parts ``l`` and ``r``, all words ``n`` of the language, and
    ``score``.
    """
    def frequent(counts: DataFrame, name: str) -> DataFrame:
        return stored(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), name)

    short = frequent(count_phrases(docs, [1, 2], **task_limits), "words-and-pairs")
    pairs = frequent_pairs(short.where("phrase like '% %'"))
    triples = frequent(count_phrases(docs, [3], pairs, **task_limits), "triples")
    words = F.split("phrase", " ")
    inside = F.explode(F.array(*[F.array_join(F.slice(words, i, 2), " ") for i in (1, 2)]))
    covers = (triples.select("lang", inside.alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("covered")))
    kept = (scored_phrases(short.union(triples)).join(covers, ["lang", "phrase"], "left")
            .where(F.col("covered").isNull() | (100 * F.col("covered") < covered_percent * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = short.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of ``documents``."""
    return collocations(documents(spark, tables_dir).select("lang", "text"))
