"""Filled gaps, explained scores, doubtful grades and the two comparisons of models."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from cellar.plans import modeling
from cellar.sources import tables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _majority_share(rows):
    top = rows.groupBy("label").count().agg(F.max("count")).first()[0]
    return top / rows.count()


def test_logistic_baseline_beats_the_majority(spark, folder):
    found = {r.model: r for r in modeling.logistic_regression_fit(spark, folder).collect()}
    rows = modeling.validation_rows(tables.wine_samples(spark, folder))
    assert set(found) == {"logistic", "forest"}
    for r in found.values():
        assert r.validation_rows == rows.count() and r.validation_accuracy > _majority_share(rows)


def test_retraining_saves_both_models(spark, folder, tmp_path):
    paths = [str(tmp_path / name) for name in ("original", "corrected")]
    found = {r.input: r for r in modeling.retrain_on_corrected(spark, folder, 5, 5, *paths).collect()}
    samples = tables.wine_samples(spark, folder)
    assert found["original"].training_rows == modeling.training_rows(samples).count()
    assert found["original"].validation_rows == modeling.validation_rows(samples).count()
    assert set(found) == {"original", "corrected"}
    for path in paths:
        assert modeling.load_model(path).stages[-1].getNumTrees == 5
