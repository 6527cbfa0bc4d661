"""Finding every byte that lies in a long string occurring more than once.

In suffix order, suffixes that begin with the same 400 bytes stand side by
side; a position repeats exactly when such an interval holds another one.
Sorting all suffixes of a large corpus would take many times its size, so the
intervals are counted instead, and only where needed: positions share a
landmark (the least hash of the 32-byte strings in their 400 bytes), and whole
ranges of positions around a landmark are settled at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.tables import ROW_KEY, by_row_key, documents, stored, with_row_keys

LENGTH = 400
LANDMARK = 32
BLOCK = 32
PART = 1 << 19

_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_RANDOM.integers(1, 2 ** 62, dtype=np.uint64)) * 4 + 1
_SIZE = PART + 4 * LENGTH
_POWERS = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(
    _SIZE, _BASE, np.uint64))))
_INVERSE = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(
    _SIZE, pow(_BASE, -1, 2 ** 64), np.uint64))))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window of ``width`` values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def landmarks(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Landmarks of a text: place, first and last position they serve, inner and outer hash.

    The inner string lies in every 400-byte string the landmark can serve; the
    outer string (hash 0 where the text ends before) holds all of them. Very
    long texts are done in parts.
    """
    for begin in range(0, len(text) - LENGTH + 1, PART):
        low = max(0, begin - LENGTH)
        data = np.frombuffer(text[low:begin + PART + 2 * LENGTH], np.uint8)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _POWERS[:len(data)], out=sums[1:])

        def hashed(at: np.ndarray, length: int) -> np.ndarray:
            return _mixed((sums[at + length] - sums[at]) * _INVERSE[at])

        starts = np.arange(begin - low, min(begin - low + PART, len(data) - LENGTH + 1))
        grams = np.arange(starts[0], starts[-1] + LENGTH - LANDMARK + 1)
        ranked = hashed(grams, LANDMARK) >> np.uint64(20) << np.uint64(20) | grams.astype(np.uint64)
        place = (window_minima(ranked, LENGTH - LANDMARK + 1)
                 & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.concatenate((first[1:], [len(place)])) - 1
        place = place[first]
        reach = LENGTH - LANDMARK
        inside = (place >= reach) & (place + LENGTH <= len(data))
        outer = np.zeros(len(place), np.uint64)
        outer[inside] = hashed(place[inside] - reach, reach + LENGTH)
        yield (place + low, starts[first] + low, starts[last] + low,
               hashed(place, LANDMARK).view(np.int64), outer.view(np.int64))


def find_landmarks(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "place", "first", "last", "inner_hash", "outer_hash"]
        for batch in batches:
            for_docs = [np.zeros((6, 0), np.int64)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for columns in landmarks(text.as_py() or b""):
                    for_docs.append(np.stack([np.full(len(columns[0]), doc_id), *columns]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in np.concatenate(for_docs, axis=1)], names=names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        find, "doc_id long, place long, first long, last long, inner_hash long, outer_hash long")


def _settle(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Ranges of positions that all repeat, and those to look into more closely.

    Ranges of which not even the inner string occurs at two places are dropped.
    Of the ranges that share an outer string one is looked into all the same
    when a range that is still open has its inner string: it stands for the
    others where an open position repeats only in them.
    """
    at = F.xxhash64("doc_id", "place")

    def at_two_places(hash_col: str) -> DataFrame:
        """Written first, so that adaptive execution can split a frequent string in the join."""
        return stored(rows.where(F.col(hash_col) != 0).groupBy(hash_col)
                .agg(F.min(at).alias("least"), F.max(at).alias("most"))
                .where("least <> most").select(hash_col, "least"), "at-two-places")

    judged = stored(
        rows.join(at_two_places("inner_hash").drop("least"), "inner_hash")
        .join(at_two_places("outer_hash"), "outer_hash", "left")
        .select("doc_id", "place", "first", "last", "inner_hash",
                F.col("least").isNotNull().alias("settled"),
                F.coalesce(F.col("least") == at, F.lit(False)).alias("stands_for_others")), name)
    open_ = judged.where("not settled")
    others = judged.where("stands_for_others").join(
        open_.select("inner_hash").distinct(), "inner_hash", "left_semi")
    columns = ["doc_id", "place", "first", "last"]
    return (judged.where("settled").select("doc_id", "first", "last"),
            open_.select(*columns).union(others.select(*columns)))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges ``first`` to ``last`` of positions at which a repeated 400-byte string starts."""
    whole, open_ = _settle(stored(find_landmarks(docs), "landmarks"), "landmarks-judged")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                text = r[2].as_py()
                for mark in r[1]:
                    low = max(0, mark["place"] - LENGTH)
                    rows.append({"doc_id": r[0], **mark, "low": low,
                                 "around": text[low:mark["place"] + LENGTH]})
            yield pa.RecordBatch.from_pylist(rows, schema=around)

    around = pa.schema([(n, pa.int64()) for n in ("doc_id", "place", "first", "last", "low")]
                       + [("around", pa.binary())])
    marks = open_.groupBy("doc_id").agg(F.collect_list(F.struct("place", "first", "last")).alias("m"))
    texts = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                   .join(marks, "doc_id").select("doc_id", "m", "text")
                   .mapInArrow(cut, "doc_id long, place long, first long, last long, low long, "
                                    "around binary"), "landmark-texts")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of 32 positions, counted back from the landmark."""
        for batch in batches:
            out = []
            for doc_id, place, first, last, low, text in zip(*(c.to_pylist() for c in batch.columns)):
                for i in range((place - last) // BLOCK, (place - first) // BLOCK + 1):
                    top = place - BLOCK * i
                    bottom = top - BLOCK + 1
                    inner = text[top - low:bottom + LENGTH - low]
                    outer = text[bottom - low:top + LENGTH - low] if bottom >= low else b""
                    out.append((doc_id, top, max(first, bottom), min(last, top),
                                xxhash.xxh3_64_intdigest(inner, i) - 2 ** 63,
                                xxhash.xxh3_64_intdigest(outer, i) - 2 ** 63
                                if len(outer) == LENGTH + BLOCK - 1 else 0, place))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 7)],
                names=["doc_id", "place", "first", "last", "inner_hash", "outer_hash", "mark"])

    ranges = "doc_id long, place long, first long, last long, inner_hash long, outer_hash long"
    in_blocks = stored(texts.mapInArrow(blocks, ranges + ", mark long"), "landmark-blocks")
    more, open_ = _settle(in_blocks.drop("mark"), "blocks-judged")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at, hashes = [], [], []
            for doc_id, low, text, opened in zip(*(c.to_pylist() for c in batch.columns)):
                for r in opened:
                    for s in range(r["first"], r["last"] + 1):
                        ids.append(doc_id)
                        at.append(s)
                        hashes.append(xxhash.xxh3_64_intdigest(text[s - low:s - low + LENGTH])
                                      - 2 ** 63)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (ids, at, hashes)], names=["doc_id", "at", "h"])

    opened = (in_blocks.select("doc_id", "place", "first", "last", "mark")
              .join(open_, ["doc_id", "place", "first", "last"]).groupBy("doc_id", "mark")
              .agg(F.collect_list(F.struct("first", "last")).alias("opened")))
    # Parts of very long texts may share a landmark; each part brings its own text.
    positions = stored(
        texts.select("doc_id", F.col("place").alias("mark"), "low", "around")
        .dropDuplicates(["doc_id", "mark"]).join(opened, ["doc_id", "mark"])
        .select("doc_id", "low", "around", "opened")
        .mapInArrow(single, "doc_id long, at long, h long"), "positions")
    place = F.xxhash64("doc_id", "at")
    twice = positions.groupBy("h").agg(F.min(place).alias("x"), F.max(place).alias("y")) \
        .where("x <> y").select("h")
    last = positions.join(twice, "h").select("doc_id", F.col("at").alias("first"),
                                             F.col("at").alias("last"))
    return whole.union(more).union(last)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Each document's bytes without those in any repeated 400-byte string.

    Strings count as repeated wherever else they start, in the same document
    too; all copies go. Documents are never joined. Every row is a document of
    its own, also when its ``doc_id`` is null or occurs again. Null texts are
    empty, and texts under 400 bytes stay whole. Returns ``doc_id``, ``kept``
    (binary), and the removed ``spans``.
    """
    docs = with_row_keys(docs.select("doc_id", "text"))
    ranges = stored(repeated_ranges(by_row_key(docs)).groupBy(F.col("doc_id").alias(ROW_KEY)).agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last")), "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, first, last in zip(batch.column(1), batch.column(2), batch.column(3)):
                text = text.as_py() or b""
                runs: list[list[int]] = []
                if first.is_valid:
                    for a, b in sorted(zip(first.values.to_pylist(), last.values.to_pylist())):
                        if runs and a <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], b + LENGTH)
                        else:
                            runs.append([a, b + LENGTH])
                ends = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
                spans.append([{"start": a, "stop": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(
                    pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                names=["doc_id", "kept", "spans"])

    return (docs.withColumn("text", F.col("text").cast("binary")).join(ranges, ROW_KEY, "left")
            .select("doc_id", "text", "first", "last")
            .mapInArrow(cut, "doc_id long, kept binary, spans array<struct<start:long,stop:long>>"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats, and a digest of what does not."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return cut_repeats(documents(spark, tables_dir)).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
