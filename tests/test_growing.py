"""Forests grown from counts, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.ml import growing
from cellar.ml.features import fit_standardiser
from cellar.ml.forest import fit_grade_model, forest_stage
from cellar.ml.growing import Grown, Tree, best_splits, bin_limits, binned, count_tree
from cellar.ml.scoring import score
from cellar.ml.tuning import cross_validate


def test_counts_and_splits_equal_trying_every_row():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 6, (3000, 4)).astype(np.uint8)
    labels = ((codes[:, 2] > 3) + (codes[:, 0] > 1) * rng.integers(0, 2, 3000)).astype(np.uint8)
    drawn = rng.poisson(1.0, 3000).astype(np.uint8)
    tree = Tree(3)
    inside = {0: np.arange(3000)}
    for depth in range(3):
        tried = np.sort(rng.random((len(tree.open), 4)).argsort(axis=1)[:, :2], axis=1)
        counts = count_tree(tree, tried, codes, labels, drawn, depth, 6)
        found = best_splits(counts.reshape(2, -1, 6, 3), tried, np.ones(3), 1, 0.0)
        nodes = list(tree.open)
        for node, features, (feature, cut, gain, *_) in zip(nodes, tried, found):
            rows = inside[node]

            def gini(part):
                n = np.bincount(labels[part], drawn[part], 3)
                return n.sum() - (n * n).sum() / n.sum() if n.sum() else 0.0
            falls = {(f, c): (gini(rows) - gini(rows[codes[rows, f] <= c]) - gini(rows[codes[rows, f] > c]))
                     / drawn[rows].sum() for f in features for c in range(5)}
            assert max(falls.values()) == pytest.approx(max(gain, 0.0), abs=1e-12)
            assert feature < 0 or falls[feature, cut] == pytest.approx(gain, abs=1e-12)
        tree.split(found, True)
        for node in nodes:
            rows, left = inside[node], tree.left[node]
            if left != node:
                right = codes[rows, tree.feature[node]] > tree.cut[node]
                inside[left], inside[left + 1] = rows[~right], rows[right]


def test_bins_hold_like_numbers_of_rows():
    assert list(bin_limits(np.array([3.0, 1.0, 1.0, 2.0]), 32)) == [1.5, 2.5]
    values = np.random.default_rng(1).normal(size=32_000)
    limits = bin_limits(values, 32)
    assert len(limits) == 31
    assert set(np.bincount(np.searchsorted(limits, values))) == {1000}


def _rows(spark, copies):
    """Two features decide the grade for most rows; those of grade 2 come ``copies`` times."""
    a, b = F.col("id") % 7, F.col("id") % 11
    grade = F.when(F.col("id") % 10 == 0, F.col("id") % 3).when(a < 3, 0).when(b < 6, 1).otherwise(2)
    rows = spark.range(2000).select("id", a.cast("double").alias("a"), b.cast("double").alias("b"),
                                    grade.cast("int").alias("label"))
    times = F.when(F.col("label") == 2, copies).otherwise(1)
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), times))).select(
        (F.col("id") * 10 + F.col("copy")).alias("sample_id"), "a", "b", "label")


def test_class_weights_count_like_repeated_rows(spark):
    settings = dict(num_trees=1, max_depth=4, features=["a", "b"], bootstrap=False)
    weighted = fit_grade_model(_rows(spark, 1), class_weights={2: 3.0}, **settings)
    repeated = fit_grade_model(_rows(spark, 3), **settings)
    rows = _rows(spark, 1)
    found, wanted = ({r.sample_id: r.probability for r in score(m, rows).collect()}
                     for m in (weighted, repeated))
    assert forest_stage(weighted).totalNumNodes > 3
    assert all(found[i] == pytest.approx(wanted[i], abs=1e-12) for i in wanted)


def test_rows_stay_small_and_keep_their_place_when_tasks_are_joined(spark):
    rows = _rows(spark, 1).repartition(6, "sample_id")
    assemble, scaler = fit_standardiser(rows, ["a", "b"])
    vectors = scaler.transform(assemble.transform(rows)).select(F.array("a", "b").alias("features"), "label")
    blocks = binned(vectors, [np.arange(6.5), np.arange(10.5)]).coalesce(2).collect()
    assert len({(b.part, b.block) for b in blocks}) == len(blocks) == 6
    assert sum(len(b.codes) + len(b.labels) for b in blocks) == 2000 * 3


def test_forests_of_several_sizes_share_their_trees(spark, monkeypatch):
    rows = _rows(spark, 1).repartition(3, "sample_id").persist()
    grown = Grown()
    for number in (4, 7, 2):
        settings = dict(num_trees=number, max_depth=4, features=["a", "b"])
        found, wanted = ({r.sample_id: r.probability for r in score(m, rows).collect()}
                         for m in (fit_grade_model(rows, grown=grown, **settings),
                                   fit_grade_model(rows, **settings)))
        assert found == wanted
    assert len(grown.trees) == 7
    started = []

    def watched(blocks, trees, depth, *rest):
        started.append(sum(len(tree.open) > 0 for tree in trees) if depth == 0 else 0)
        return grow_level(blocks, trees, depth, *rest)
    grow_level = growing.grow_level
    monkeypatch.setattr(growing, "grow_level", watched)
    folded = rows.withColumn("fold", (F.col("sample_id") % 3).cast("int"))
    scores = cross_validate(folded, [(3, 2), (3, 4), (6, 4)], features=["a", "b"])
    assert len(scores) == 9 and sum(started) == 3 * 6
    rows.unpersist()
