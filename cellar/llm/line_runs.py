"""Removing runs of lines that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.tables import ROW_KEY, documents, may_be_among, stored, with_row_keys

RUN_WORDS = 50

PRINTS = f"{ROW_KEY} long, line int, stop int, print long"
# An odd number has an inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15


def windows(upto: np.ndarray, run_words: int) -> np.ndarray:
    """Shortest windows of ``run_words`` words that begin or end with each line.

    ``upto`` has the number of words before each line, and of all lines last. A
    window is its first line and the one after its last.
    """
    ends = np.searchsorted(upto, upto[:-1] + run_words)
    starts = np.searchsorted(upto, upto[1:] - run_words, side="right") - 1
    begun, ended = np.flatnonzero(ends < len(upto)), np.flatnonzero(starts >= 0)
    both = np.concatenate([begun * len(upto) + ends[begun], starts[ended] * len(upto) + ended + 1])
    return np.stack(np.divmod(np.unique(both), len(upto)), 1)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


def window_prints(hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """A hash of the line hashes in each window, from running sums, however long windows are."""
    n = len(hashes)
    sums = np.concatenate([np.zeros(1, np.uint64),
                           (hashes * _powers(_BASE, n)[:n]).cumsum(dtype=np.uint64)])
    start, stop = found.T
    return ((sums[stop] - sums[start]) * _powers(pow(_BASE, -1, 2 ** 64), n)[start]).view(np.int64)


def line_prints(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Fingerprints of each row's line windows.

    Every line gives the shortest windows of lines that hold ``run_words`` words
    and begin or end with it. A single line may be such a window, so only the
    least of one window can be taken: every window counts. Each line of a run of
    that many words lies in a window within the run.
    """
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines = (text.as_py() or b"").split(b"\n")
                upto = np.array([0, *map(len, map(bytes.split, lines))]).cumsum()
                if upto[-1] < run_words:
                    continue
                found = windows(upto, run_words)
                prints = window_prints(
                    np.array([*map(xxhash.xxh3_64_intdigest, lines)], np.uint64), found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), key)), pa.array(found[:, 0].astype(np.int32)),
                     pa.array(found[:, 1].astype(np.int32)), pa.array(prints)],
                    names=[ROW_KEY, "line", "stop", "print"])

    return docs.select(ROW_KEY, F.col("text").cast("binary")).mapInArrow(hash_lines, PRINTS)


def repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Per row with lines to remove, their ranges: ``lines`` and ``stops`` (exclusive).

    A fingerprint's first place (least ``row_key``, then line) stays, and all its
    later places go. As the windows within a repeated run cover each of its lines,
    matches need no extending: a run goes whole, in time linear in its lines.
    """
    prints = stored(line_prints(docs, run_words), "line-prints")
    firsts = stored(
        prints.groupBy("print").agg(F.min(F.struct(ROW_KEY, "line")).alias("first"),
                                    F.count("*").alias("places"))
        .where("places > 1").select("print", F.col(f"first.{ROW_KEY}").alias("first_key"),
                                    F.col("first.line").alias("first_line")), "first-places")
    later = prints.join(firsts, "print").where(
        (F.col(ROW_KEY) != F.col("first_key")) | (F.col("line") != F.col("first_line")))
    return (later.groupBy(ROW_KEY).agg(F.collect_list(F.struct("line", "stop")).alias("ranges"))
            .select(ROW_KEY, F.col("ranges.line").alias("lines"), F.col("ranges.stop").alias("stops")))


def drop_repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with their texts cut, and ``removed_lines`` (how many) added.

    All other columns stay as they are. Rows without a ``doc_id`` come last, and
    rows that share one are told apart. Null texts stay null and texts without words
    stay; a text of which every line is a later copy becomes empty. Texts that keep
    all lines stay where they are: a bit table rules nearly all of them out of the
    join that brings the ranges.
    """
    keyed = with_row_keys(docs)
    repeated = stored(repeated_lines(keyed, run_words), "repeated-lines")
    @F.pandas_udf("text string, removed_lines int")
    def cut(texts: pd.Series, lines: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, stop in zip(texts, lines, stops):
            if first is None:
                rows.append((text, 0))
                continue
            parts = text.split("\n")
            edges = np.zeros(len(parts) + 1, int)
            np.add.at(edges, first, 1)
            np.add.at(edges, stop, -1)
            gone = edges.cumsum()[:-1] > 0
            rows.append(("\n".join(p for p, g in zip(parts, gone) if not g), int(gone.sum())))
        return pd.DataFrame(rows, columns=["text", "removed_lines"])

    columns = [c for c in docs.columns if c != "removed_lines"]
    rows = keyed.select(ROW_KEY, F.struct(*columns).alias("row"), may_be_among(repeated).alias("may_repeat"))
    touched = (rows.where("may_repeat").join(repeated, ROW_KEY, "left")
               .select("row", cut("row.text", "lines", "stops").alias("cut"))
               .select(*[F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in columns],
                       "cut.removed_lines"))
    whole = rows.where("not may_repeat").select("row.*", F.lit(0).alias("removed_lines"))
    return whole.unionByName(touched)


def document_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without line runs of 50 words or more that occur earlier."""
    return drop_repeated_runs(documents(spark, tables_dir).select("doc_id", "text"))
