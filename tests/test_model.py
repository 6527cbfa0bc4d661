"""Invariants of the fitted grade model on real forests, and selection logic."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cellar.ml import tuning
from cellar.ml.forest import fit_grade_model, forest_stage
from cellar.ml.scoring import evaluate, score, score_any
from cellar.ml.tuning import FoldScore, best_point, cross_validate, fold_splits, random_folds
from cellar.operators.dedup import trainable_samples
from cellar.plans import modeling
from cellar.sources import tables


@pytest.fixture(scope="module")
def small(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    samples = tables.wine_samples(spark, folder)
    train = trainable_samples(samples, "train")
    val = trainable_samples(samples, "validation")
    model = fit_grade_model(train, 20, 6)
    return samples, train, val, model


def test_scores_are_distributions(small):
    _, _, val, model = small
    rows = score(model, val, ["sample_id"]).collect()
    assert rows
    for r in rows:
        p, v = r["probability"], r["votes"]
        assert abs(sum(p) - 1.0) < 1e-9
        assert abs(sum(v) - 20) < 1e-9
        assert all(0.0 <= x <= 1.0 for x in p)
        best = max(p)
        assert r["prediction"] == float(p.index(best))


def test_accuracy_beats_majority(small):
    _, _, val, model = small
    m = evaluate(score(model, val, ["label"]))
    top = val.groupBy("label").count().orderBy(F.desc("count")).first()["count"]
    assert m["accuracy"] > top / val.count()


def test_importances_sum_to_one(small):
    imp = forest_stage(small[3]).featureImportances.toArray()
    assert abs(imp.sum() - 1.0) < 1e-9 and (imp >= 0).all()


def test_fit_ignores_input_layout(small):
    _, train, val, _ = small
    a = fit_grade_model(train, 5, 4)
    b = fit_grade_model(train.repartition(7).orderBy(F.desc("sample_id")), 5, 4)
    pa = {r["sample_id"]: tuple(r["probability"]) for r in score(a, val).collect()}
    pb = {r["sample_id"]: tuple(r["probability"]) for r in score(b, val).collect()}
    assert pa == pb


def test_incomplete_rows_get_null_scores(spark, small):
    samples, _, _, model = small
    rows = samples.select("sample_id", *[c for c in samples.columns if c not in
                                         ("sample_id", "winery_id", "lot_code", "color", "vintage",
                                          "dataset", "measured_at", "received_at", "lab_note")])
    scored = score_any(model, rows).collect()
    assert len(scored) == rows.count()
    for r in scored:
        assert (r["prediction"] is None) == (not r["valid"])


def test_random_folds_sizes(small):
    _, train, _, _ = small
    n = train.count()
    sizes = {r["fold"]: r["count"] for r in random_folds(train, 3, 42).groupBy("fold").count().collect()}
    assert sum(sizes.values()) == n and sorted(sizes) == [0, 1, 2]
    sd = (n * (1 / 3) * (2 / 3)) ** 0.5
    assert all(abs(v - n / 3) <= 4 * sd for v in sizes.values())
    again = {r["fold"]: r["count"] for r in random_folds(train.repartition(5), 3, 42)
             .groupBy("fold").count().collect()}
    assert again == sizes


def test_best_point_ties():
    scores = [FoldScore(100, 5, 0, 10, 0.5), FoldScore(50, 8, 0, 10, 0.5),
              FoldScore(50, 5, 0, 10, 0.5), FoldScore(100, 10, 0, 10, 0.4)]
    assert best_point(scores)[:2] == (50, 5)


def test_depths_share_a_fit_and_score_as_fitted_alone(small, monkeypatch):
    folded = random_folds(small[1], 2, 42)
    grid = [(6, 2), (6, 5), (6, 9), (3, 4)]
    alone = {(fold, t, d): evaluate(score(fit_grade_model(train, t, d, reproducible=False), test,
                                          ["label"]))["weighted_f1"]
             for fold, train, test, _ in fold_splits(folded) for t, d in grid}
    fits = []

    def counted(train, **setting):
        fits.append((setting["num_trees"], setting["max_depth"]))
        return fit_grade_model(train, **setting)
    monkeypatch.setattr(tuning, "fit_grade_model", counted)
    found = {(s.fold, s.num_trees, s.max_depth): s.f1 for s in cross_validate(folded, grid)}
    assert found == pytest.approx(alone, abs=1e-12)
    assert sorted(fits) == [(3, 4), (3, 4), (6, 9), (6, 9)]


def _gini(counts):
    n = sum(counts)
    return 0.0 if n == 0 else 1.0 - sum((c / n) ** 2 for c in counts)


def test_stump_matches_brute_force_split(spark):
    # Made-up rows: three low-cardinality features and a 3-class label, so the
    # learner's candidate splits cover every threshold a brute force tries.
    rng = random.Random(7)
    rows = []
    for i in range(300):
        a, b, c = rng.randint(0, 6), rng.randint(0, 4), rng.randint(0, 9)
        label = 0 if b <= 1 else (1 if c < 5 else 2)
        if rng.random() < 0.1:
            label = rng.randint(0, 2)
        rows.append((i, float(a), float(b), float(c), label))
    df = spark.createDataFrame(rows, "sample_id bigint, fa double, fb double, fc double, label int")
    feats = ["fa", "fb", "fc"]

    best = None
    for j, f in enumerate(feats):
        values = sorted({r[j + 1] for r in rows})
        for t in values[:-1]:
            left = [0, 0, 0]
            right = [0, 0, 0]
            for r in rows:
                (left if r[j + 1] <= t else right)[r[4]] += 1
            n = len(rows)
            imp = sum(left) / n * _gini(left) + sum(right) / n * _gini(right)
            if best is None or imp < best[0] - 1e-12:
                best = (imp, f, t, left, right)
    _, f, t, left, right = best

    model = fit_grade_model(df, 1, 1, features=feats, bootstrap=False,
                            featureSubsetStrategy="all")
    tree = forest_stage(model).trees[0]
    assert tree.depth == 1 and tree.numNodes == 3
    scored = {r["sample_id"]: r["prediction"] for r in score(model, df).collect()}
    j = feats.index(f)
    want_left = float(left.index(max(left)))
    want_right = float(right.index(max(right)))
    for r in rows:
        assert scored[r[0]] == (want_left if r[j + 1] <= t else want_right)


def test_saved_and_loaded_stages_agree(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="cellar-saved-"), "m")
    saved = {r["uid"]: r["kind"] for r in modeling.model_save(spark, folder, path).collect()}
    loaded = modeling.model_load(spark, folder, path).collect()
    assert set(saved) == {r["uid"] for r in loaded} and len(saved) == 3
    assert all(saved[r["uid"]].endswith(r["kind"]) for r in loaded)
    # A second fit has ids of its own but learns the same.
    fitted = modeling.pipeline_fit(spark, folder).collect()
    assert ([(r["kind"], r["output"], r["learned"]) for r in fitted]
            == [(r["kind"], r["output"], r["learned"]) for r in loaded])
