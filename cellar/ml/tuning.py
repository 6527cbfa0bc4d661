"""Fold assignment, grid cross-validation and selection of the grade model.

Each grid point is scored by weighted F1 on each fold, with the whole
pipeline (standardiser included) fitted on the other folds only. Points
that differ in depth alone share a fit, and those that differ in the number of
trees share trees. Fits run concurrently, those of different folds too,
from a small driver thread pool, as ``CrossValidator(parallelism=...)``
does, so their Spark jobs share the cluster. The fold table is persisted for
the length of the search, so the input is parsed and deduplicated once
rather than once per fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.ml.forest import canonical_input, fit_grade_model
from cellar.ml.growing import Grown
from cellar.ml.trees import depth_cells, grown_trees
from cellar.operators.classification import class_counts, weighted_metrics

GRID_TREES = [50, 100]
GRID_DEPTHS = [5, 8, 10]


def default_grid() -> list[tuple[int, int]]:
    return [(t, d) for t in GRID_TREES for d in GRID_DEPTHS]


def hash_fold(key: str | Column = "sample_id", k: int = 3, salt: str = "42") -> Column:
    """Fold of a row from the MD5 of ``salt:key``: first 8 hex digits, modulo k.

    Depends only on the key, so folds repeat across engines, partitionings
    and row orders.
    """
    c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), c.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(k)).cast("int")


def random_folds(df: DataFrame, k: int = 3, seed: int = 42, key: str = "sample_id") -> DataFrame:
    """Assign each row to one of k folds with probability 1/k, seeded.

    The rows are first put in the canonical layout, so the same seed and
    rows give the same folds whatever the input partitioning.
    """
    canon = canonical_input(df, key)
    return canon.withColumn("fold", F.least(F.floor(F.rand(seed) * k), F.lit(k - 1)).cast("int"))


@dataclass
class FoldScore:
    num_trees: int
    max_depth: int
    fold: int
    test_rows: int
    f1: float | None


def fold_splits(folded: DataFrame) -> Iterator[tuple[int, DataFrame, DataFrame, int]]:
    """For each fold of ``folded`` (column ``fold``): the fold, training rows, test rows, their number.

    Training rows are laid out once and kept until the caller has done with all folds.
    """
    with open_folds(folded) as folds:
        yield from folds


@contextmanager
def open_folds(folded: DataFrame) -> Iterator[list[tuple[int, DataFrame, DataFrame, int]]]:
    """What :func:`fold_splits` gives, for all folds at once."""
    data = folded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["fold"]: r["n"] for r in
                 data.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
        trains = {fold: canonical_input(data.where(F.col("fold") != fold), rows=sum(sizes.values()) - n)
                  .persist(StorageLevel.MEMORY_AND_DISK) for fold, n in sorted(sizes.items())}
        try:
            yield [(fold, train, data.where(F.col("fold") == fold), sizes[fold])
                   for fold, train in trains.items()]
        finally:
            for train in trains.values():
                train.unpersist()
    finally:
        data.unpersist()


def cross_validate(folded: DataFrame, grid: list[tuple[int, int]] | None = None,
                   parallelism: int = 4, features: list[str] | None = None) -> list[FoldScore]:
    """Weighted F1 of every grid point on every fold of ``folded`` (column ``fold``)."""
    settings = [dict(num_trees=t, max_depth=d, features=features) for t, d in grid or default_grid()]
    return [FoldScore(s["num_trees"], s["max_depth"], fold, rows, f1)
            for s, fold, rows, f1 in score_settings(folded, settings, parallelism)]


def score_settings(folded: DataFrame, settings: list[dict], parallelism: int = 4,
                   grown: dict[tuple, Grown] | None = None) -> list[tuple[dict, int, int, float | None]]:
    """(setting, fold, test rows, weighted F1) of every setting on every fold.

    A setting holds arguments of :func:`cellar.ml.forest.fit_grade_model`, its
    ``num_trees`` and ``max_depth`` among them. Settings that differ in depth alone share
    one fit, the deepest: the shallower forests are its upper levels. Fits that differ in
    the number of trees alone share trees, also with earlier calls on the same folds that
    were given the same ``grown``.
    """
    grown = {} if grown is None else grown
    fits: dict[tuple[str, int], list[int]] = {}
    for i, s in enumerate(settings):
        alike = repr(sorted((k, v) for k, v in s.items() if k not in ("num_trees", "max_depth")))
        fits.setdefault((alike, s["num_trees"]), []).append(i)
    # Most trees first: the smaller forests are then there. A single tree tries other features.
    sharing: dict[tuple, list[list[int]]] = {}
    for (alike, trees), same in sorted(fits.items(), key=lambda fit: -fit[0][1]):
        deepest = max(settings[i]["max_depth"] for i in same)
        sharing.setdefault((alike, deepest, trees > 1), []).append(same)

    def run(job) -> dict[tuple[int, int], float | None]:
        (fold, train, test, _), key = job
        forest, found = grown.setdefault((fold, *key), Grown()), {}
        for same in sharing[key]:
            depths = sorted({settings[i]["max_depth"] for i in same})
            setting = {**settings[same[0]], "max_depth": depths[-1]}
            model = fit_grade_model(train, reproducible=False, grown=forest, **setting)
            before = PipelineModel(model.stages[:-1])
            cells = depth_cells(grown_trees(forest, setting["num_trees"]), before.transform(test),
                                depths).groupBy("max_depth", "label", "prediction").agg(
                F.sum("count").alias("count"))
            f1 = {r["max_depth"]: r["weighted_f1"] for r in weighted_metrics(
                class_counts(cells, ["max_depth"]), ["max_depth"]).collect()}
            found |= {(fold, i): f1.get(settings[i]["max_depth"]) for i in same}
        return found

    with open_folds(folded) as folds, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        found = {k: f1 for part in pool.map(run, [(f, key) for f in folds for key in sharing])
                 for k, f1 in part.items()}
        return [(s, fold, rows, found[fold, i]) for fold, _, _, rows in folds
                for i, s in enumerate(settings)]


def best_point(scores: list[FoldScore]) -> tuple[int, int, float]:
    """Grid point with the highest mean F1, ties to fewer trees, then lower depth."""
    sums: dict[tuple[int, int], list[float]] = {}
    for s in scores:
        sums.setdefault((s.num_trees, s.max_depth), []).append(s.f1 or 0.0)
    means = {p: sum(v) / len(v) for p, v in sums.items()}
    (trees, depth), mean = min(means.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))
    return trees, depth, mean
