"""Packing tokenised documents into fixed-length training sequences.

Best-fit packing in synchronous rounds. Lengths are whole numbers up to the
sequence length, so sorting documents and gaps by size is a counting sort: one
distributed aggregate gives the number of pieces of every length, and runs of
sequences with equally large gaps stand for single gaps. Each round takes the
longest length left, sweeps the gap runs upwards from the first that it fits
into, gives the k-th piece of the length the k-th gap, and updates the gaps.
The rounds yield rank intervals, and every piece finds its place from its rank
among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.tables import documents, stored

END_ID = 2
#: Pieces of one length are ranked in this many buckets, and one more per million pieces.
RANK_BUCKETS = 256
_WS = "\x09-\x0D\x20\x85\xA0  -     　"
# Byte-level vocabularies never join a character to the white space after it,
# so a text may be encoded in such parts, each remembered for its next use.
_PART = re.compile(f"[{_WS}]*[^{_WS}]+|[{_WS}]+")
# Bytes that one worker's remembered parts may take.
REMEMBERED_BYTES = 300_000_000


class PartEncoder:
    """Token ids of texts as little-endian 32-bit numbers, with parts remembered."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # A byte-level vocabulary writes every byte as one character.
        lengths = {i: len(piece) for piece, i in self._tokenizer.get_vocab(False).items()}
        lengths |= {i: len(token.content.encode())
                    for i, token in self._tokenizer.get_added_tokens_decoder().items()}
        self._lengths = np.zeros(max(lengths) + 1, np.int64)
        self._lengths[list(lengths)] = list(lengths.values())
        self._known: dict[str, bytes] = {}
        self._room = REMEMBERED_BYTES

    def _ids(self, text: str) -> np.ndarray:
        found, = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.asarray(found.ids, "<u4")

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of each part, with those that may follow one another encoded in one go."""
        chained = [p for p in parts if p[0] in " \t\n\r" and not p.isspace()]
        found = {p: self._ids(p).tobytes() for p in set(parts).difference(chained)}
        for start in range(0, len(chained), 10_000):
            some = chained[start:start + 10_000]
            ids = self._ids("".join(some))
            ends = np.cumsum([len(p.encode()) for p in some])
            stops = 4 * (np.searchsorted(np.cumsum(self._lengths[ids]), ends) + 1)
            raw, begin = ids.tobytes(), 0
            for part, stop in zip(some, stops.tolist()):
                found[part] = raw[begin:stop]
                begin = stop
        return found

    def encode(self, text: str) -> bytes:
        parts = _PART.findall(text)
        known = self._known
        new = list(set(parts).difference(known))
        if not new:
            return b"".join(map(known.__getitem__, parts))
        found = self._encode_parts(new)
        # A character takes up to 4 bytes as text and 16 as ids.
        size = 200 * len(new) + 20 * sum(map(len, new))
        if size <= self._room:
            self._room -= size
            known.update(found)
            return b"".join(map(known.__getitem__, parts))
        # Once the memory is full, what it holds stays: common parts come early.
        return b"".join([found[p] if p in found else known[p] for p in parts])


@cache
def part_encoder(tokenizer_file: str) -> PartEncoder:
    """A Python worker's encoder, which keeps its parts from one task to the next."""
    return PartEncoder(tokenizer_file)


PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024) -> DataFrame:
    """Documents as token pieces of at most ``capacity``, each ended by ``END_ID``.

    Only a longer document is cut: into full pieces, after a first piece that
    takes the remainder. Null and empty texts are the end token alone.
    """
    end = np.asarray([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = part_encoder(tokenizer_file)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids_crc32", pa.int64())])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                start, stop = 0, n % capacity or capacity
                piece = 0
                while start < n:
                    rows.append((doc_id, piece, start, stop - start,
                                 zlib.crc32(memoryview(ids)[4 * start:4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) \
                if rows else pa.RecordBatch.from_pylist([], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit_rounds(counts: dict[int, int], capacity: int
                    ) -> tuple[dict[int, list[tuple[int, int, int]]], int]:
    """Place ``counts`` pieces per length into gaps.

    Returns, per length, intervals ``(first_rank, first_sequence, offset)``:
    the piece of rank ``first_rank + i`` lies in sequence ``first_sequence + i``
    from ``offset`` on. Also returns the number of sequences. The work depends on
    ``capacity`` alone, never on the number of pieces.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, sequences)
    gaps: list[int] = []  # ascending, those that have runs
    placed: dict[int, list[tuple[int, int, int]]] = {}
    sequences = 0

    def open_gap(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in runs:
                runs[gap] = []
                insort(gaps, gap)
            runs[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        placed[length] = []
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-left // (capacity // length))
                open_gap(capacity, sequences, new)
                sequences += new
                continue
            gap = gaps[at]
            first, n = runs[gap].pop()
            if not runs[gap]:
                del runs[gap], gaps[at]
            used = min(n, left)
            placed[length].append((rank, first, capacity - gap))
            open_gap(gap, first + used, n - used)
            open_gap(gap - length, first, used)
            rank, left = rank + used, left - used
    return placed, sequences


def pack(pieces: DataFrame, order: list[str], capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    ``order`` names columns that tell rows apart. Ranks within a length are
    counted in hashed buckets, so that a length that very many pieces share is
    ranked by many tasks. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    buckets = spark.createDataFrame(
        [(length, RANK_BUCKETS + n // 1_000_000) for length, n in counts.items()],
        "length long, buckets long")
    bucketed = pieces.join(F.broadcast(buckets), "length").withColumn(
        "bucket", F.pmod(F.xxhash64(*order), "buckets"))
    # At most capacity * RANK_BUCKETS counts, and one per million pieces.
    sizes = bucketed.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = sizes.select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))
    placed, _ = best_fit_rounds(counts, capacity)
    tables = spark.sparkContext.broadcast(
        {length: np.asarray(runs, np.int64).reshape(-1, 3) for length, runs in placed.items()})

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("rank").to_numpy()
            sequence, offset = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                runs = tables.value[int(length)]
                at = np.searchsorted(runs[:, 0], ranks[rows], "right") - 1
                sequence[rows] = runs[at, 1] + ranks[rows] - runs[at, 0]
                offset[rows] = runs[at, 2]
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(offset)],
                names=[*kept.schema.names, "sequence_id", "offset"])

    within = Window.partitionBy("length", "bucket").orderBy(*order)
    ranked = (bucketed.withColumn("in_bucket", F.row_number().over(within) - 1)
              .join(F.broadcast(firsts), ["length", "bucket"])
              .select(*pieces.columns,
                      (F.col("first_rank") + F.col("in_bucket")).cast("long").alias("rank")))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(locate, schema)


def pack_table(docs: DataFrame, tokenizer_file: str | None = None,
               capacity: int = 1024) -> DataFrame:
    """Token pieces of ``docs`` with their places in as few sequences as best fit finds.

    ``tokenizer_file`` defaults to the byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names; executors read the same path.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(token_pieces(docs, file, capacity), "token-pieces")
    return pack(pieces, ["doc_id", "piece", "start", "ids_crc32"], capacity)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as pieces of training sequences of 1024 tokens."""
    return pack_table(documents(spark, tables_dir))
