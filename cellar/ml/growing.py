"""Random forests grown level by level from counts.

Features are cut into bins once, so that a training row takes a dozen bytes and
stays in memory. For each level every task counts its rows by node, bin and class, Spark
adds up the tasks' counts per tree, and the best split of each node follows from the
sums. What moves between tasks grows with the trees and the number of tasks, not with
the rows. The result is an MLlib forest, which scores, saves and loads like any other.

All draws depend on the seed, the tree and the rows' layout alone. So a forest with a
lower depth limit is the top of the deeper one.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import fresh_path

MAX_CLASSES = 100
# Rows whose values place the limits of the bins; fewer are all looked at.
BIN_ROWS = 10_000
BLOCK_ROWS = 1 << 18
# Rows counted at once, few enough for the processor's cache.
COUNTED_ROWS = 1 << 14
# Nodes of a tree whose counts travel together.
NODES = 64


@dataclass
class Tree:
    """A tree's nodes in the order of their levels, the root first; right children follow left ones.

    A row whose bin of ``feature`` is above ``cut`` goes right. Leaves lead to themselves.
    """

    classes: int
    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, int))
    cut: np.ndarray = field(default_factory=lambda: np.full(1, 255, np.uint8))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, int))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(1))
    counts: np.ndarray | None = None
    # Nodes that may still split.
    open: np.ndarray = field(default_factory=lambda: np.zeros(1, int))

    def split(self, found: np.ndarray, grow_on: bool) -> None:
        """Split the open nodes as ``found`` says: feature, cut, gain, counts left and right."""
        k = self.classes
        if self.counts is None:
            self.counts = found[:1, 3:3 + k] + found[:1, 3 + k:]
        splits = found[:, 0] >= 0
        nodes, found = self.open[splits], found[splits]
        first = len(self.feature)
        self.feature[nodes], self.cut[nodes], self.gain[nodes] = found[:, 0], found[:, 1], found[:, 2]
        self.left[nodes] = first + 2 * np.arange(len(nodes))
        children = found[:, 3:].reshape(-1, k)
        new = np.arange(first, first + len(children))
        self.feature = np.append(self.feature, np.zeros(len(new), int))
        self.cut = np.append(self.cut, np.full(len(new), 255, np.uint8))
        self.left = np.append(self.left, new)
        self.gain = np.append(self.gain, np.zeros(len(new)))
        self.counts = np.concatenate([self.counts, children])
        self.open = new[(children > 0).sum(axis=1) > 1] if grow_on else new[:0]


@dataclass
class Grown:
    """Trees grown so far on some rows with some settings, which any number of fits may share.

    A tree depends on its number, not on how many there are: a smaller forest is the
    first trees of a larger one.
    """

    rows: int = 0
    limits: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.ones(0))
    trees: list[Tree] = field(default_factory=list)


def bin_limits(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` limits between different values, with like numbers of rows between them."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(between) < bins:
        return between
    upto = counts.cumsum()[:-1]
    wanted = np.arange(1, bins) * len(values) / bins
    after = np.searchsorted(upto, wanted).clip(1, len(upto) - 1)
    nearer = np.where(wanted - upto[after - 1] <= upto[after] - wanted, after - 1, after)
    return between[np.unique(nearer)]


def binned(rows: DataFrame, limits: list[np.ndarray]) -> DataFrame:
    """Blocks of rows of a partition: their place, and per row the bin of every feature and the label."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, codes, labels = 0, 0, [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int64()), "block": pa.array([blocks], pa.int64()),
                "codes": pa.array([np.concatenate(codes).tobytes()], pa.binary()),
                "labels": pa.array([np.concatenate(labels).tobytes()], pa.binary())})
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column(2)[0].as_py()
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            codes.append(np.stack([np.searchsorted(limit, x[:, i]) for i, limit in enumerate(limits)],
                                  axis=1).astype(np.uint8))
            labels.append(batch.column(1).to_numpy().astype(np.uint8))
            if sum(map(len, labels)) >= BLOCK_ROWS:
                yield block()
                blocks, codes, labels = blocks + 1, [], []
        if labels:
            yield block()
    return rows.select("features", "label", F.spark_partition_id()).mapInArrow(
        pack, "part long, block long, codes binary, labels binary")


def draw_table(rate: float, bootstrap: bool) -> np.ndarray:
    """How often a row is drawn, for each of 65,536 equally likely numbers."""
    if not bootstrap:
        return (np.arange(1 << 16) < rate * (1 << 16)).astype(np.uint8)
    chances = np.array([math.exp(-rate) * rate ** k / math.factorial(k) for k in range(30)])
    return np.searchsorted(chances.cumsum(), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def count_tree(tree: Tree, candidates: np.ndarray, codes: np.ndarray, labels: np.ndarray,
               drawn: np.ndarray, depth: int, bins: int) -> np.ndarray:
    """Drawn rows by candidate, open node, bin and class, for the candidate features of each node."""
    nodes, tried = candidates.shape
    width, k = codes.shape[1], tree.classes
    counts = np.zeros((tried, nodes * bins * k))
    place = np.full(len(tree.feature), -1)
    place[tree.open] = np.arange(nodes)
    # Adding up the cells of many nodes takes longer than counting few rows.
    step = max(COUNTED_ROWS, nodes * bins * k)
    for start in range(0, len(labels), step):
        some = slice(start, start + step)
        flat = codes[some].reshape(-1)
        rows = np.flatnonzero(drawn[some])
        first, at = rows * width, np.zeros(len(rows), int)
        for _ in range(depth):
            right = flat.take(first + tree.feature.take(at)) > tree.cut.take(at)
            at = tree.left.take(at) + right
        at = place.take(at)
        if depth:
            inside = np.flatnonzero(at >= 0)
            rows, first, at = rows.take(inside), first.take(inside), at.take(inside)
        times = drawn[some].take(rows).astype(float)
        cell = at * (bins * k) + labels[some].take(rows)
        for i in range(tried):
            counts[i] += np.bincount(cell + flat.take(first + candidates[:, i].take(at)) * np.int64(k),
                                     times, nodes * bins * k)
    return counts.reshape(tried, nodes, bins * k)


def best_splits(counts: np.ndarray, candidates: np.ndarray, weights: np.ndarray, min_rows: int,
                min_gain: float) -> np.ndarray:
    """Per node: feature (-1: no split), cut, fall of the Gini impurity, counts left and right.

    ``counts`` has the axes candidate, node, bin and class. Of equal splits the earlier
    feature's is taken, then the lower one.
    """
    ones = np.ones(len(weights))
    left = counts.cumsum(axis=2)
    total = left[:, :, -1:]
    left = left[:, :, :-1]
    right = total - left

    def impurity(part):
        """Gini impurity times weight, and the weight."""
        part = part * weights
        size = part @ ones
        return size - np.divide(np.einsum("...k,...k", part, part), size, out=np.zeros_like(size),
                                where=size > 0), size
    (before, size), (below, _), (above, _) = impurity(total), impurity(left), impurity(right)
    gain = (before - below - above) / np.maximum(size, 1e-300)
    least = max(min_rows, 1)
    allowed = ((left @ ones >= least) & (right @ ones >= least)
               & (gain > 1e-15) & (gain >= min_gain))
    gain = np.where(allowed, gain, -1.0).transpose(1, 0, 2)
    nodes, _, cuts = gain.shape
    every = np.arange(nodes)
    # Gains that differ by rounding alone count as equal.
    flat = gain.reshape(nodes, -1)
    best = (flat >= flat.max(axis=1, keepdims=True) - 1e-14).argmax(axis=1)
    tried, cut = best // cuts, best % cuts
    found = flat[every, best]
    return np.column_stack([np.where(found > 0, candidates[every, tried], -1), cut, found,
                            left[tried, every, cut], right[tried, every, cut]])


def grow_level(blocks: DataFrame, trees: list[Tree], depth: int, tried: int, features: int,
               bins: int, weights: np.ndarray, learner: RandomForestClassifier) -> None:
    """Split the open nodes of all trees once."""
    spark, seed = blocks.sparkSession, learner.getSeed() % (1 << 63)
    k = len(weights)
    growing = {}
    for number, tree in enumerate(trees):
        if len(tree.open):
            order = np.random.default_rng([seed, number, depth]).random((len(tree.open), features))
            growing[number] = tree, np.sort(order.argsort(axis=1)[:, :tried], axis=1)
    table = draw_table(learner.getSubsamplingRate(), learner.getBootstrap())
    shared = spark.sparkContext.broadcast((growing, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [row for batch in batches for row in batch.to_pylist()]
        if not blocks:
            return
        labels = np.concatenate([np.frombuffer(b["labels"], np.uint8) for b in blocks])
        codes = np.concatenate([np.frombuffer(b["codes"], np.uint8) for b in blocks]).reshape(len(labels), -1)
        growing, table = shared.value
        for number, (tree, candidates) in growing.items():
            drawn = np.concatenate([table[np.random.Generator(np.random.SFC64(
                [seed, number, b["part"], b["block"]])).integers(0, 1 << 16, len(b["labels"]), np.uint16)]
                for b in blocks])
            counts = count_tree(tree, candidates, codes, labels, drawn, depth, bins)
            starts = range(0, len(candidates), NODES)
            narrow = np.min_scalar_type(int(counts.max()))
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([number] * len(starts), pa.int32()),
                "start": pa.array(list(starts), pa.int32()),
                "counts": pa.array([counts[:, s:s + NODES].astype(narrow).tobytes() for s in starts],
                                   pa.binary())})

    least, min_gain = learner.getMinInstancesPerNode(), learner.getMinInfoGain()

    def choose(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        number, start = key
        candidates = shared.value[0][number][1][start:start + NODES]
        total = np.zeros(tried * len(candidates) * bins * k)
        for part in parts["counts"]:
            total += np.frombuffer(part, f"u{len(part) // len(total)}")
        found = best_splits(total.reshape(tried, len(candidates), bins, k), candidates, weights,
                            least, min_gain)
        return pd.DataFrame({"tree": [number], "start": [start], "found": [found.tobytes()]})

    found = (blocks.mapInArrow(count, "tree int, start int, counts binary").groupBy("tree", "start")
             .applyInPandas(choose, "tree int, start int, found binary").collect())
    shared.unpersist()
    splits: dict[int, list[np.ndarray]] = {}
    for row in sorted(found, key=lambda r: (r["tree"], r["start"])):
        splits.setdefault(row["tree"], []).append(np.frombuffer(row["found"]).reshape(-1, 3 + 2 * k))
    for number, (tree, _) in growing.items():
        tree.split(np.concatenate(splits[number]), depth + 1 < learner.getMaxDepth())


def candidate_count(strategy: str, features: int, trees: int) -> int:
    """Features tried per node, as MLlib reads ``featureSubsetStrategy``."""
    if strategy == "auto":
        strategy = "sqrt" if trees > 1 else "all"
    named = {"all": features, "sqrt": math.ceil(math.sqrt(features)),
             "log2": max(1, math.ceil(math.log2(features))), "onethird": math.ceil(features / 3)}
    if strategy in named:
        return named[strategy]
    return min(features, int(strategy)) if strategy.isdigit() else math.ceil(float(strategy) * features)


def node_table(trees: list[Tree], limits: list[np.ndarray], weights: np.ndarray) -> pa.Table:
    """The nodes as MLlib saves them; leaves with one parent and one grade are joined, as it does."""
    tables = []
    for number, tree in enumerate(trees):
        stats = tree.counts * weights
        size, grade = stats.sum(axis=1), stats.argmax(axis=1)
        own = np.arange(len(grade))
        leaf = tree.left == own
        right = np.where(leaf, own, tree.left + 1)
        while True:
            joined = leaf | (leaf[tree.left] & leaf[right] & (grade[tree.left] == grade[right]))
            if (joined == leaf).all():
                break
            leaf = joined
        kept = np.zeros(len(own), bool)
        level = own[:1]
        while len(level):
            kept[level] = True
            inner = level[~leaf[level]]
            level = np.concatenate([tree.left[inner], right[inner]])
        place = kept.cumsum() - 1
        leaf, left, right, nodes = leaf[kept], tree.left[kept], right[kept], own[kept]
        threshold = [[] if end else [float(limits[f][c])] for end, f, c in
                     zip(leaf, tree.feature[nodes], tree.cut[nodes])]
        shares = stats[nodes] / size[nodes, None]
        tables.append(pa.table({
            "treeID": pa.array(np.full(len(nodes), number), pa.int32()),
            "id": pa.array(np.arange(len(nodes)), pa.int32()),
            "prediction": grade[nodes].astype(float), "impurity": 1 - (shares * shares).sum(axis=1),
            "impurityStats": pa.array(list(stats[nodes]), pa.list_(pa.float64())),
            "rawCount": tree.counts[nodes].sum(axis=1).astype(np.int64),
            "gain": np.where(leaf, -1.0, tree.gain[nodes]),
            "leftChild": pa.array(np.where(leaf, -1, place[left]), pa.int32()),
            "rightChild": pa.array(np.where(leaf, -1, place[right]), pa.int32()),
            "featureIndex": pa.array(np.where(leaf, -1, tree.feature[nodes]), pa.int32()),
            "leftCategoriesOrThreshold": pa.array(threshold, pa.list_(pa.float64()))}))
    return pa.concat_tables(tables)


def mllib_forest(spark: SparkSession, trees: list[Tree], limits: list[np.ndarray], weights: np.ndarray,
                 learner: RandomForestClassifier) -> RandomForestClassificationModel:
    """The trees as an MLlib model, read from its saved form in the work folder."""
    path = fresh_path(spark, "forests", "grown")
    about = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "defaultParamMap": {}}
    model = {"class": "org.apache.spark.ml.classification.RandomForestClassificationModel", **about,
             "uid": learner.uid, "numFeatures": len(limits), "numClasses": len(weights),
             "numTrees": len(trees),
             "paramMap": {p.name: v for p, v in learner.extractParamMap().items() if learner.isSet(p)}}
    spark.createDataFrame(pa.table({"value": [json.dumps(model)]})).coalesce(1).write.text(f"{path}/metadata")
    kind = "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
    spark.createDataFrame(pa.table({
        "_1": pa.array(range(len(trees)), pa.int32()),
        "_2": [json.dumps({"class": kind, **about, "uid": f"{learner.uid}_{i}", "paramMap": {}})
               for i in range(len(trees))],
        "_3": [1.0] * len(trees)})).coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(node_table(trees, limits, weights)).select("treeID", F.struct(
        "id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild",
        F.struct("featureIndex", "leftCategoriesOrThreshold", F.lit(-1).alias("numCategories"))
        .alias("split")).alias("nodeData")).coalesce(1).write.parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)


def look_at(rows: DataFrame, learner: RandomForestClassifier, class_weights: dict[int, float]) -> Grown:
    """A forest without trees: the rows' number, the limits of the bins and the classes' weights."""
    n, low, high = rows.agg(F.count(F.lit(1)), F.min("label"), F.max("label")).first()
    if not n:
        raise ValueError("no rows to fit a forest to")
    if low < 0 or high >= MAX_CLASSES:
        raise ValueError(f"labels must be 0 to {MAX_CLASSES - 1}, found {low} to {high}")
    looked_at = rows if n <= BIN_ROWS else rows.sample(BIN_ROWS / n, learner.getSeed())
    values = np.array([r["features"] for r in looked_at.select("features").collect()])
    return Grown(n, [bin_limits(column, learner.getMaxBins()) for column in values.T],
                 np.array([class_weights.get(c, 1.0) for c in range(high + 1)]))


def grow_forest(rows: DataFrame, learner: RandomForestClassifier,
                class_weights: dict[int, float] | None = None,
                grown: Grown | None = None) -> RandomForestClassificationModel:
    """Fit ``learner``'s forest to the ``features`` vectors and ``label`` of ``rows``.

    A drawn row counts with its class's weight, by default 1. Rows are read three
    times; the same rows in the same partitions and order give the same forest.
    ``grown`` holds trees of earlier fits that differ in the number of trees alone. Only
    those that it lacks are grown, and it takes them.
    """
    if learner.getImpurity() != "gini" or not 2 <= learner.getMaxBins() <= 256 or learner.getMaxDepth() < 1:
        raise ValueError("forests are grown by Gini impurity with 2 to 256 bins and at least one level")
    spark = rows.sparkSession
    rows = rows.select(vector_to_array(learner.getFeaturesCol()).alias("features"),
                       F.col(learner.getLabelCol()).cast("int").alias("label"))
    grown = grown if grown is not None else Grown()
    if not grown.rows:
        grown.__dict__.update(look_at(rows, learner, class_weights or {}).__dict__)
    n, limits, weights, wanted = grown.rows, grown.limits, grown.weights, learner.getNumTrees()
    missing = wanted - len(grown.trees)
    if missing > 0:
        tried = candidate_count(learner.getFeatureSubsetStrategy(), len(limits), wanted)
        trees = grown.trees + [Tree(len(weights)) for _ in range(missing)]
        blocks = binned(rows, limits).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One task per core adds up most rows before anything moves; little work needs fewer.
            tasks = max(min(spark.sparkContext.defaultParallelism, math.ceil(n * missing / 2_000_000)),
                        math.ceil(n / 4_000_000))
            for depth in range(learner.getMaxDepth()):
                if not any(len(tree.open) for tree in trees):
                    break
                grow_level(blocks.coalesce(tasks), trees, depth, tried, len(limits), learner.getMaxBins(),
                           weights, learner)
        finally:
            blocks.unpersist()
        grown.trees = trees
    return mllib_forest(spark, grown.trees[:wanted], limits, weights, learner)
