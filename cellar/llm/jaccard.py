"""Joining documents whose sets of word shingles are alike.

The shingles of a size band are hashed into segments. Two sets that are
alike differ in few shingles, so many of their segments are equal; documents
that share a segment are candidates, and candidates are verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.components import connected_components
from cellar.llm.tables import documents, stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Shingles per segment: more make chance matches rarer and call for more segments.
SEGMENT_SHINGLES = 4.5
#: Chance that a pair of just the least similarity shares no indexed segment.
MISSED = 1e-9
#: Shingles of the sets that are compared at once, about; two such blocks meet in a task.
BLOCK_SHINGLES = 100_000
#: Sets in a block, about: a task holds a few matrices of all its sets by all its sets.
BLOCK_SETS = 2_000
MATRIX_COLUMNS = 4096

_SEEDS = np.random.default_rng(5).integers(1, 2 ** 63, 512, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of a text's distinct 5-word shingles; of all its words, if fewer."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    n = len(words) - width + 1
    shingles = np.full(n, width, np.uint64)
    for i in range(width):
        shingles = _mixed(shingles * _SEEDS[i] + hashes[i:i + n])
    return np.unique(shingles)


def id_of(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2 ** 63


def band(size: int) -> int:
    """Size bands widen by a third; small sizes have their own."""
    return size if size < 4 else 4 + int(math.log(size / 4) / math.log(4 / 3) + 1e-9)


def segments_of(shingles: np.ndarray) -> np.ndarray:
    """Keys of the segments under which a set is indexed.

    A set is indexed in its own band and in those of smaller sets that can be
    alike. In a band with sets of up to ``top`` shingles, alike sets differ in
    at most ``top / 3``. A segment is then equal and not empty with chance
    ``hit``, so a fixed number of segments finds all but ``MISSED`` of the least
    similar pairs, however large the sets; small sets are partitioned several
    times to have that many.
    """
    n = len(shingles)
    keys = []
    for b in range(band(-(-n * SIMILAR_PERCENT // 100)), band(n) + 1):
        top = b if b < 4 else 4 * (4 / 3) ** (b - 3)
        count = max(1, round(top / SEGMENT_SHINGLES))
        differ = top / 3
        hit = (1 - 1 / count) ** differ * (1 - (1 - 1 / count) ** top) if count > 1 else 0.0
        if top < 3 * SEGMENT_SHINGLES or hit < 0.05:
            count = max(2, round(top / 2))
            hit = (1 - 1 / count) ** differ * (1 - (1 - 1 / count) ** top)
        needed = math.ceil(math.log(MISSED) / math.log(1 - hit))
        rounds = -(-needed // count)
        mixed = _mixed(shingles[None, :] * _SEEDS[8:8 + rounds, None])
        segment = (mixed >> np.uint64(20)) % np.uint64(count) + (
            np.arange(rounds, dtype=np.uint64) * np.uint64(count))[:, None]
        used = segment < needed
        segment, mixed = segment[used], mixed[used]
        if not len(segment):
            continue
        order = np.argsort(segment, kind="stable")
        segment, mixed = segment[order], mixed[order]
        starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        sums = np.add.reduceat(mixed, starts)
        keys.append(_mixed(sums * _SEEDS[6] + segment[starts] * np.uint64(1000) + np.uint64(b)))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def shingled(docs: DataFrame) -> DataFrame:
    """Per document: size and id of its shingle set, and segment keys.

    A set that a task has met before gets no keys again, so that a text with
    very many copies is indexed once a task at most.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, sets, keys = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                set_id = id_of(shingles)
                sizes.append(len(shingles))
                sets.append(set_id if len(shingles) else None)
                keys.append(None if set_id in seen or not len(shingles) else segments_of(shingles))
                seen.add(set_id)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_id", "keys"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        index, "doc_id long, n_shingles long, set_id long, keys array<long>")


def shared_segments(sets: DataFrame) -> DataFrame:
    """``key`` and ``set_id`` of all keys that several sets share.

    Rows arrive sorted, so a key's sets follow each other and none is held back
    but the first, which waits for a second one.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = last = None
        shown = False  # whether the first set of the current key has been sent
        for batch in batches:
            keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(keys):
                continue
            joined = np.concatenate(([keys[0] == key], keys[1:] == keys[:-1]))
            again = joined & np.concatenate(([ids[0] == last], ids[1:] == ids[:-1]))
            keys_, ids_, joined = keys[~again], ids[~again], joined[~again]
            if len(keys_):
                followed = np.concatenate((joined[1:], [False]))
                rows = joined | followed
                out = (keys_[rows], ids_[rows])
                if joined[0] and not shown:
                    out = (np.append(out[0], key), np.append(out[1], first))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, out)), names=["key", "set_id"])
                key, first, last, shown = keys_[-1], ids_[-1], ids[-1], bool(rows[-1])

    return (sets.where("keys is not null").select(F.explode("keys").alias("key"), "set_id")
            .repartition("key").sortWithinPartitions("key", "set_id")
            .mapInArrow(repeated, "key long, set_id long"))


def linked_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Those of the distinct pairs ``(a, b)`` whose sets are alike."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= SIMILAR_PERCENT * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(
                pa.array(alike, pa.bool_()))

    side = lambda name: contents.select(F.col("set_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(compare, "a long, b long"))


def joined_up(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that a chain of links leads to, itself if none.

    All sets are compared at once: a product of 0/1 matrices with a column for
    every shingle that several sets have counts what each two have in common.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[column] > 1
    owner, column = owner[several], (np.cumsum(times > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        here = slice(*np.searchsorted(column, [start, start + MATRIX_COLUMNS]))
        has = np.zeros((n, MATRIX_COLUMNS), np.float32)
        has[owner[here], column[here] - start] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    linked = 100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    first = np.arange(n)
    while True:
        nearer = np.where(linked, first, n).min(axis=1)
        if (nearer == first).all():
            return first
        first = nearer


def links_within(groups: DataFrame, contents: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join up the alike sets of each group.

    ``groups`` has a row per ``hub`` and ``set_id``, with the number of ``blocks``
    that the hub's sets are dealt into. Every two blocks meet in a task of their
    own, which returns at most one link per set, however many there are.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        first = joined_up([s.values.to_numpy() for s in table.column("shingles")])
        tied = first != np.arange(len(first))
        return pa.table({"a": ids[tied], "b": ids[first[tied]]})

    block = F.pmod(F.xxhash64("set_id"), "blocks")
    return (groups.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .where("block <> other or blocks = 1")
            .select("hub", F.least("block", "other").alias("x"),
                    F.greatest("block", "other").alias("y"), "set_id")
            .join(contents, "set_id")
            .groupBy("hub", "x", "y").applyInArrow(compare, "a long, b long"))


def alike_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Documents are linked when their sets of 5-word shingles have a Jaccard
    similarity of 0.75 or more; a component is named by its least ``doc_id``.
    Null and empty texts have no shingles and are linked with nothing.

    Documents with equal sets are one node from the start. Under each key, every
    set is first compared with the hub, the set that shares the most keys in
    all: of an original and its edited copies that is the original. This joins
    groups of copies without pairing their members. Only where a hub's sets are
    still in different components are they compared with each other, in blocks.
    """
    sets = stored(shingled(docs), "shingle-sets")
    shared = stored(shared_segments(sets), "shared-segments")
    sizes = stored(sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n")), "set-sizes")

    wanted = shared.select("set_id").distinct().join(sizes, "set_id").select(
        F.col("first_id").alias("doc_id"))

    def contents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(id_of, found), pa.int64()),
                 pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))],
                names=["set_id", "shingles"])

    # Rows that repeat a doc_id may repeat a set here, which only repeats its links.
    contents = stored(docs.select("doc_id", F.col("text").cast("binary"))
                      .join(wanted, "doc_id", "left_semi").select("text")
                      .mapInArrow(contents_of, "set_id long, shingles array<long>"), "set-contents")

    degrees = shared.groupBy("set_id").agg(F.count("*").alias("degree"))
    hubs = (shared.join(degrees, "set_id").groupBy("key")
            .agg(F.max_by("set_id", F.struct("degree", "set_id")).alias("hub")))
    spokes = stored(shared.join(hubs, "key").select("hub", "set_id").distinct(), "spokes")
    links = stored(linked_pairs(spokes.where("hub <> set_id").select(
        F.col("hub").alias("a"), F.col("set_id").alias("b")), contents), "hub-links")
    groups = stored(connected_components(links), "set-groups").withColumnRenamed("node", "set_id")

    # A hub has been compared with its sets, so two of them are left to compare at least.
    open_hubs = (spokes.join(groups, "set_id", "left").join(sizes, "set_id").groupBy("hub")
                 .agg(F.count("*").alias("sets"), F.sum("n").alias("n"),
                      F.min(F.coalesce("component", "set_id")).alias("least"),
                      F.max(F.coalesce("component", "set_id")).alias("most"))
                 .where("sets > 2 and least <> most")
                 .select("hub", F.greatest(F.ceil(F.col("n") / BLOCK_SHINGLES),
                                           F.ceil(F.col("sets") / BLOCK_SETS)).alias("blocks")))
    more = links_within(spokes.join(open_hubs, "hub"), contents)
    groups = connected_components(links.union(more)).withColumnRenamed("node", "set_id")

    named = (sizes.join(groups, "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = stored(named.join(least, "component").select("set_id", "component_id"), "set-components")
    return (sets.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus."""
    return alike_documents(documents(spark, tables_dir))
