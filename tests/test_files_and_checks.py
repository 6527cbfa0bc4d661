"""Training and scoring from delivered files, command-line options and model checks."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cellar.__main__ import main
from cellar.plans import delivered_models, model_checks, modeling
from conftest import assert_same_rows, duck_views

SMALL_GRID = [(5, 4)]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Made-up deliveries: the grade follows the alcohol, the last column but one."""
    base = tmp_path_factory.mktemp("deliveries")
    rng = random.Random(3)
    for name, rows in [("train.csv", 200), ("new.csv", 40)]:
        lines = ["header"]
        for _ in range(rows):
            grade = rng.randint(4, 6)
            lines.append(";".join([*[f"{rng.random():.3f}" for _ in range(10)], str(grade * 2), str(grade)]))
        if name == "new.csv":
            lines += [lines[1], ";".join(["x"] * 12), lines[2].rsplit(";", 1)[0] + ";-1"]
        (base / name).write_text("\n".join(lines) + "\n")
    return base


def test_train_and_score_files(spark, folder, deliveries, tmp_path):
    train, new, model = str(deliveries / "train.csv"), str(deliveries / "new.csv"), str(tmp_path / "m")
    with pytest.raises(FileNotFoundError):
        delivered_models.score_files_job(spark, folder, new, model)
    got = {r["input"]: r for r in delivered_models.train_files_job(
        spark, folder, train, new, model, SMALL_GRID).collect()}
    assert (got["training"]["files"], got["training"]["rows"], got["training"]["usable"]) == (1, 200, 200)
    assert (got["validation"]["files"], got["validation"]["rows"], got["validation"]["usable"]) == (1, 43, 41)
    assert got["validation"]["accuracy"] > 0.9

    out = str(tmp_path / "scored")
    assert main(["score_files_job", folder, "--files", new, "--model-path", model,
                 "--output-path", out]) == 0
    scored = spark.read.parquet(out)
    rows = {r["line_no"]: r for r in scored.collect()}
    assert sorted(rows) == list(range(2, 45))
    assert not rows[43]["valid"] and rows[43]["prediction"] is None
    assert rows[44]["label"] is None and rows[44]["prediction"] == rows[3]["prediction"]
    metrics = {r["metric"]: r["value"] for r in spark.read.parquet(f"{out}_report/metrics").collect()}
    assert metrics["row_count"] == 41
    assert metrics["accuracy"] == pytest.approx(got["validation"]["accuracy"])


def test_train_evaluate_and_compare(spark, folder, tmp_path):
    path = str(tmp_path / "m")
    with pytest.raises(FileNotFoundError):
        modeling.evaluate_job(spark, folder, path, str(tmp_path / "r"))
    rows = modeling.train_job(spark, folder, path, grid=[(3, 2), (5, 4)]).collect()
    assert len(rows) == 2 and sum(r["is_best"] for r in rows) == 1
    metrics = {r["metric"]: r["value"] for r in
               modeling.evaluate_job(spark, folder, path, str(tmp_path / "r")).collect()}
    matrix = spark.read.parquet(str(tmp_path / "r" / "confusion_matrix"))
    assert metrics["row_count"] == matrix.agg(F.sum("count")).first()[0] > 0
    scored = {r["sample_id"]: r["prediction"] for r in
              modeling.batch_score_job(spark, folder, path, str(tmp_path / "s")).collect()}
    for r in model_checks.scored_vs_logged(spark, folder, model_path=path).collect():
        assert 0 <= r["agreeing"] <= r["samples"] <= len(scored)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_leakage_equals_sql(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(model_checks.dataset_leakage(spark, tables), duck_views(tables),
                     model_checks.DATASET_LEAKAGE_SQL)


def test_chosen_split_has_least_impurity(spark, folder):
    rows = model_checks.stump_split_check(spark, folder).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) > 10 and len(chosen) <= 1
    assert len({r["left_rows"] + r["right_rows"] for r in rows}) == 1
    for r in chosen:
        assert r["gini"] <= min(x["gini"] for x in rows) + 1e-12


def test_balanced_fit_reports_every_grade(spark, folder):
    rows = model_checks.balanced_class_fit(spark, folder, 5, 4).collect()
    train = modeling.training_rows(modeling.tables.wine_samples(spark, folder))
    weighted = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    total = sum(r["weight"] * weighted[r["label"]] for r in rows if r["weight"] is not None)
    assert total == pytest.approx(sum(weighted.values()))
    assert all(r["support"] > 0 or r["plain_recall"] is None for r in rows)
