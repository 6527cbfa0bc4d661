"""Nearest neighbours by inner product with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.tables import stored

CODEWORDS = 16
SAMPLE_ROWS = 20_000
PILOT_QUERIES = 256
BLOCK_ROWS = 4096


def learn_codewords(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows of the given order."""
    k = min(k, len(vectors))
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = (vectors @ centres.T - 0.5 * (centres ** 2).sum(1)).argmax(1)
        for j in np.unique(nearest):
            centres[j] = vectors[nearest == j].mean(0)
    return centres


def visit_order(query: np.ndarray, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Cells (pairs of codewords) by falling sum of inner products, from a heap."""
    half = first.shape[1]
    a, b = first @ query[:half], second @ query[half:]
    by_a, by_b = np.argsort(-a), np.argsort(-b)
    heap = [(-(a[by_a[0]] + b[by_b[0]]), 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(by_a[i]) * len(second) + int(by_b[j])
        if i == 0 and j + 1 < len(b):
            heapq.heappush(heap, (-(a[by_a[0]] + b[by_b[j + 1]]), 0, j + 1))
        if i + 1 < len(a):
            heapq.heappush(heap, (-(a[by_a[i + 1]] + b[by_b[j]]), i + 1, j))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(array), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` best scores, ties to smaller ids."""
    k = min(k, scores.shape[1])
    edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    rows, cols = np.nonzero((scores >= edge) & np.isfinite(scores))
    order = np.lexsort((ids[cols], -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], cols[place < k]


HITS = "query_id long, vec_id long, cell int, score double"


def _hits(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray],
          cells: np.ndarray, k: int) -> pa.RecordBatch:
    scores = queries[1] @ rows[1].T
    scores[queries[0][:, None] == rows[0][None, :]] = -np.inf
    q, v = _best(scores, rows[0], k)
    return pa.RecordBatch.from_arrays(
        [pa.array(queries[0][q]), pa.array(rows[0][v]), pa.array(cells[v].astype(np.int32)),
         pa.array(scores[q, v])], names=["query_id", "vec_id", "cell", "score"])


def _top(hits: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.95,
           codewords: int = CODEWORDS) -> DataFrame:
    """The ``k`` nearest other rows found for each row that meets ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``. Null and zero vectors, those
    with null or non-finite components and those of another length than most
    take no part. Each half of a vector is quantised with ``codewords``
    centres fitted on at most ``SAMPLE_ROWS`` rows; all rows are indexed by
    their pair of centres. A query visits pairs by falling summed product until
    they hold a set share of all rows, and what it visits is scored exactly.

    That share is measured: ``PILOT_QUERIES`` queries are compared with every
    row, and the share is taken that would have found ``recall`` of their
    neighbours. Well clustered vectors need little, unstructured ones much.

    Cells are cut into blocks of rows and of queries, so that no task holds a
    cell whole, however many vectors are alike.
    """
    spark = vectors.sparkSession
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    usable = vectors.select("vec_id", "embedding").where(
        F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
        & (norm > 0) & (norm < float("inf")))
    length = usable.agg(F.mode(F.size("embedding"))).first()[0]
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not length:
        return empty
    usable = usable.where(F.size("embedding") == length)
    half = length // 2
    sample = np.array([r[0] for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id")
                       .limit(SAMPLE_ROWS).select("embedding").collect()], np.float64)
    first, second = (learn_codewords(part, codewords) for part in (sample[:, :half],
                                                                    sample[:, half:]))

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, length))
            a = (x[:, :half] @ first.T - 0.5 * (first ** 2).sum(1)).argmax(1)
            b = (x[:, half:] @ second.T - 0.5 * (second ** 2).sum(1)).argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((a * len(second) + b).astype(np.int32))],
                names=["vec_id", "embedding", "cell"])

    kind = dict(usable.dtypes)["embedding"]
    index = stored(usable.mapInArrow(
        quantise, f"vec_id long, embedding {kind}, cell int"), "vector-index")
    # At most codewords squared counts.
    counts = np.zeros(len(first) * len(second), np.int64)
    for r in index.groupBy("cell").count().collect():
        counts[r.cell] = r["count"]
    queries = index.where(is_query)

    pilot = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PILOT_QUERIES) \
        .select("vec_id", "embedding").collect()
    if not pilot:
        return empty
    pilots = (np.array([r[0] for r in pilot]), np.array([r[1] for r in pilot], np.float64))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _hits(pilots, (batch.column(0).to_numpy(), _matrix(batch.column(1))),
                            batch.column(2).to_numpy(), k)

    true = {}
    for r in _top(index.mapInArrow(compare, HITS), k).select("query_id", "cell").collect():
        true.setdefault(r.query_id, []).append(r.cell)
    needed = []
    for query_id, query in zip(*pilots):
        order = np.fromiter(visit_order(query, first, second), int)
        upto = dict(zip(order, counts[order].cumsum()))
        needed += [upto[c] for c in true.get(query_id, [])]
    goal = np.quantile(needed, recall) if needed else 0

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = []
            for query in _matrix(batch.column(1)) if batch.num_rows else []:
                cells, seen = [], 0
                for cell in visit_order(query, first, second):
                    if counts[cell]:
                        cells.append(cell)
                        seen += counts[cell]
                    if seen >= goal:
                        break
                visited.append(cells)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(visited, pa.list_(pa.int32()))],
                names=["query_id", "query", "cells"])

    visits = (queries.select("vec_id", "embedding")
              .mapInArrow(visit, f"query_id long, query {kind}, cells array<int>"))
    blocks = lambda: F.broadcast(spark.createDataFrame(
        [(c, int(-(-n // BLOCK_ROWS))) for c, n in enumerate(counts) if n], "cell int, blocks int"))
    query_blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    block = lambda key, n: F.pmod(F.xxhash64(key), n).cast("int")
    asked = (visits.select("query_id", "query", F.explode("cells").alias("cell")).join(blocks(), "cell")
             .withColumn("query_block", block("query_id", F.lit(query_blocks)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    held = (index.join(blocks(), "cell").withColumn("block", block("vec_id", F.col("blocks")))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))

    def rerank(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "cell": pa.array([], pa.int32()), "score": pa.array([], pa.float64())})
        rows = (held["vec_id"].to_numpy(), _matrix(held["embedding"]))
        cells = held["cell"].to_numpy()
        ids, vectors = asked["query_id"].to_numpy(), _matrix(asked["query"])
        return pa.Table.from_batches([
            _hits((ids[i:i + 1024], vectors[i:i + 1024]), rows, cells, k)
            for i in range(0, len(ids), 1024)])

    key = ["cell", "block", "query_block"]
    hits = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(rerank, HITS)
    return _top(hits, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth embedding."""
    return search(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 20 = 0")
