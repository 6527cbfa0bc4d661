"""Weighted classification metrics from confusion cells.

The golden matrix is a recorded evaluation of a grade model on a 160-row
test file; the four metrics recorded with it must follow from it exactly.
"""

from __future__ import annotations

import pytest

from cellar.operators.classification import (
    class_counts, confusion_cells, metrics_of_pairs, per_class_metrics, weighted_metrics)

# (label, predicted grade, rows) of the recorded 160-row evaluation.
GOLDEN_CELLS = [
    (3, 6.0, 1), (4, 5.0, 1), (4, 6.0, 1), (5, 5.0, 47), (5, 6.0, 15), (5, 7.0, 4),
    (6, 5.0, 21), (6, 6.0, 35), (6, 7.0, 9), (7, 5.0, 4), (7, 6.0, 9), (7, 7.0, 9),
    (8, 6.0, 2), (8, 7.0, 2),
]


def _cells(spark, cells):
    return spark.createDataFrame(cells, "label int, prediction double, count bigint")


def test_golden_metrics(spark):
    m = weighted_metrics(class_counts(_cells(spark, GOLDEN_CELLS))).first()
    assert m["n"] == 160
    assert m["correct"] == 91
    assert m["weighted_f1"] == pytest.approx(0.5549291511084611, abs=1e-12)
    assert m["weighted_precision"] == pytest.approx(0.5428391362252664, abs=1e-12)
    assert m["accuracy"] == pytest.approx(0.56875, abs=1e-12)
    assert m["weighted_recall"] == pytest.approx(0.56875, abs=1e-12)


def test_never_predicted_and_never_true_classes(spark):
    # Class 2 is never predicted, class 3 is never true.
    cells = [(0, 0.0, 4), (0, 1.0, 1), (1, 0.0, 2), (1, 1.0, 3), (1, 3.0, 1), (2, 1.0, 1)]
    m = weighted_metrics(class_counts(_cells(spark, cells))).first()
    assert m["weighted_f1"] == pytest.approx(19 / 33, abs=1e-12)
    assert m["weighted_precision"] == pytest.approx(26 / 45, abs=1e-12)
    assert m["accuracy"] == pytest.approx(7 / 12, abs=1e-12)
    per = {r["class"]: r for r in per_class_metrics(class_counts(_cells(spark, cells))).collect()}
    assert per[2]["precision"] == 0.0 and per[2]["predicted"] == 0
    assert per[3]["recall"] is None and per[3]["support"] == 0


def test_metrics_from_pairs_match_cells(spark):
    pairs = spark.createDataFrame(
        [(lbl, pred) for lbl, pred, n in GOLDEN_CELLS for _ in range(n)], "label int, prediction double")
    cells = confusion_cells(pairs)
    assert sorted(tuple(r) for r in cells.collect()) == sorted(GOLDEN_CELLS)
    m = metrics_of_pairs(pairs).first()
    assert m["weighted_f1"] == pytest.approx(0.5549291511084611, abs=1e-12)


def test_nan_prediction_is_wrong_but_counted(spark):
    pairs = spark.createDataFrame([(5, 5.0), (5, float("nan")), (6, 6.0)], "label int, prediction double")
    m = metrics_of_pairs(pairs).first()
    assert m["n"] == 3 and m["correct"] == 2
    per = per_class_metrics(class_counts(confusion_cells(pairs))).collect()
    assert sorted(r["class"] for r in per) == [5, 6]


def test_no_pairs_gives_no_group(spark):
    empty = spark.createDataFrame([], "label int, prediction double")
    assert metrics_of_pairs(empty).count() == 0
