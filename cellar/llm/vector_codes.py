"""Compressing vectors into short codes with codebooks learned by ball k-means.

Vectors are cut into equal parts, and each part position has a codebook of its
own. The parts of one codebook entry form a ball around it. In the next round
only entries within twice a ball's radius can take parts from it (the ball's
neighbours), and a neighbour at distance g only parts that lie at least g / 2
from their own entry (a ring). Parts nearer than half the way to the closest
neighbour form the stable core and are compared with nothing. All distances are
whole numbers, so balls and rings give exactly what comparing every entry would.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.tables import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Balls are written down every so many rounds. Between these, parts are compared
# starting from an older ball, which costs more comparisons and no disk.
ROUNDS_PER_BALLS = 3

CODED = "vec_id long, label int, components array<long>, codes binary, error long"
SUMS = "part int, entry int, size long, sums array<long>"


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def nearest_entries(parts: np.ndarray, entries: np.ndarray, balls: np.ndarray | None = None
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, ties to the lower one, and its squared distance.

    ``balls`` has the entry that each part belonged to before; without it every
    part is compared with every entry.
    """
    if balls is None:
        apart = _squares(parts[:, None], entries[None])
        nearest = apart.argmin(1)
        return nearest, np.take_along_axis(apart, nearest[:, None], 1)[:, 0]
    between = _squares(entries[:, None], entries[None])
    nearest, least = balls.copy(), _squares(parts, entries[balls])
    for ball in np.unique(balls):
        members = np.flatnonzero(balls == ball)
        members = members[np.argsort(-least[members], kind="stable")]
        # Ascending, for the search of where a ring ends.
        inward = -4 * least[members]
        for other in np.argsort(between[ball], kind="stable"):
            ring = members[:np.searchsorted(inward, -between[ball, other], "right")]
            if not len(ring):
                break  # outside the ball's reach, as are all entries further away
            if other == ball:
                continue
            apart = _squares(parts[ring], entries[other])
            closer = (apart < least[ring]) | ((apart == least[ring]) & (other < nearest[ring]))
            nearest[ring[closer]], least[ring[closer]] = other, apart[closer]
    return nearest, least


def _coded(batch: pa.RecordBatch, codebooks: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts, codes and squared distances of a batch, each (vectors, part positions, ...)."""
    positions, _, width = codebooks.shape
    parts = batch.column("components").flatten().to_numpy().reshape(-1, positions, width)
    codes = np.empty(parts.shape[:2], np.int64)
    apart = np.empty(parts.shape[:2], np.int64)
    known = batch.column("codes")
    balls = None if known.null_count else np.frombuffer(
        b"".join(known.to_pylist()), np.uint8).reshape(codes.shape).astype(np.int64)
    for p in range(positions):
        codes[:, p], apart[:, p] = nearest_entries(
            parts[:, p], codebooks[p], None if balls is None else balls[:, p])
    return parts, codes, apart


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with the ``codes`` of their nearest entries and the squared ``error``."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, codes, apart = _coded(batch, codebooks)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("vec_id", "label", "components")),
                     pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                     pa.array(apart.sum(1))], names=[*batch.schema.names[:4], "error"])
    return vectors.select("vec_id", "label", "components", "codes").mapInArrow(code, CODED)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after each entry has become the floored mean of the parts nearest to it.

    Each task sends one row per entry, and the driver gets sums for the codebooks
    alone.
    """
    positions, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros((positions, entries), np.int64)
        sums = np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                parts, codes, _ = _coded(batch, codebooks)
                for p in range(positions):
                    sizes[p] += np.bincount(codes[:, p], minlength=entries)
                    for e in np.unique(codes[:, p]):
                        sums[p, e] += parts[codes[:, p] == e, p].sum(0)
        p, e = np.nonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(sizes[p, e]),
             pa.array(list(sums[p, e]), pa.list_(pa.int64()))],
            names=["part", "entry", "size", "sums"])

    moved = codebooks.copy()
    means = (vectors.mapInArrow(add, SUMS)
             .select("part", "entry", "size", F.posexplode("sums").alias("place", "sum"))
             .groupBy("part", "entry", "place").agg(F.sum("sum").alias("sum"),
                                                    F.sum("size").alias("size")))
    for r in means.collect():
        moved[r.part, r.entry, r.place] = r["sum"] // r["size"]
    return moved


def whole_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """Usable vectors with whole-numbered ``components``: the floors of ``scale`` times each.

    Null and empty vectors and those with a null or non-finite component are left
    out. Where lengths differ or don't divide into ``parts``, vectors are filled
    up with zeros, which changes no distance.
    """
    x = F.col("embedding")
    infinite = F.lit(float("inf"))
    usable = vectors.where((F.size(x) > 0) & F.forall(
        x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < infinite), F.lit(False))))
    longest = usable.agg(F.max(F.size(x))).first()[0] or 0
    width = -(-longest // parts) * parts
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(float(scale))))
    return usable.select(
        "vec_id", "label",
        F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(x)))
        .alias("components"), F.lit(None).cast("binary").alias("codes"))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component) behind them.

    Codebooks start as the parts of the vectors with the ``entries`` smallest
    ``vec_id`` (repeated ids in order of their components), fewer if there are
    fewer vectors; at most 256. An entry that no part is nearest to stays where it
    is. Distances are exact while squared ones fit 64 bits. Returns columns
    ``vec_id``, ``label``, ``components``, ``codes`` (a byte per part) and ``error``
    (squared distance to the coded vector); without usable vectors no rows.
    """
    rows = whole_vectors(vectors, parts, scale)
    first = rows.orderBy("vec_id", "components").select("components").limit(entries).collect()
    if not first:
        return rows.sparkSession.createDataFrame([], CODED), np.empty((parts, 0, 0), np.int64)
    codebooks = np.array([r.components for r in first], np.int64)
    codebooks = codebooks.reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for turn in range(rounds):
        if turn % ROUNDS_PER_BALLS == 0:
            rows = stored(encode(rows, codebooks), "balls")
        codebooks = _moved(rows, codebooks)
    return encode(rows, codebooks), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable embedding, with its error and that of all with its label."""
    coded, codebooks = compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    codes = stored(coded.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error"),
                   "vector-codes")
    labels = stored(codes.groupBy(F.col("label").alias("of_label"))
                    .agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
