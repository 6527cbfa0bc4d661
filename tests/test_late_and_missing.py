"""Rows that arrive late, versions without graded pairs, and constant measurements."""

from datetime import datetime

from pyspark.sql import functions as F

from cellar.plans import chemistry, modeling, score_quality
from cellar.schema import MEASUREMENTS, SAMPLE_SCHEMA, SCORE_LOG_SCHEMA

NOW = datetime(2026, 5, 1)


def _samples(spark, rows):
    """Sample rows made up for these tests; ``rows`` gives some fields of each."""
    names = [f.name for f in SAMPLE_SCHEMA]
    base = {"dataset": "train", "color": "red", "measured_at": NOW, "received_at": NOW,
            "quality": 5.0, **{m: 0.1 for m in MEASUREMENTS}}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows],
                                 SAMPLE_SCHEMA)


def test_version_without_graded_pairs_is_listed(spark, tmp_path):
    _samples(spark, [{"sample_id": 1, "quality": None}]).write.parquet(
        str(tmp_path / "wine_samples.parquet"))
    log = {"score_id": 1, "sample_id": 1, "model_version": "m", "scored_at": NOW, "prediction": 5.0}
    spark.createDataFrame([tuple(log.get(f.name) for f in SCORE_LOG_SCHEMA)],
                          SCORE_LOG_SCHEMA).write.parquet(str(tmp_path / "score_log.parquet"))
    rows = score_quality.correct_rate(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [("m", 0, 0, None)]


def test_constant_measurements_have_no_correlation(spark, tmp_path):
    path = str(tmp_path / "wine_samples.parquet")
    _samples(spark, [{"sample_id": i, "alcohol": float(i), "quality": float(3 + i)}
                     for i in range(5)]).write.parquet(path)
    rows = {(r.a, r.b): r.correlation
            for r in chemistry.feature_correlation(spark, str(tmp_path)).collect()}
    assert len(rows) == 66
    assert abs(rows.pop(("alcohol", "label")) - 1) < 1e-12
    assert set(rows.values()) == {None}


def test_cross_validation_scores_the_table_it_is_given(spark, tmp_path):
    some = _samples(spark, [{"sample_id": i, "alcohol": float(i % 7), "quality": 5.0 + i % 2}
                            for i in range(120)])
    sizes = [sum(s.test_rows for s in modeling.cv_scores(
        spark, str(tmp_path), grid=[(2, 2)], samples=table))
        for table in (some, some.where(F.col("sample_id") < 60))]
    assert sizes == [120, 60]


def test_quantiles_of_a_colour_without_valid_values(spark, tmp_path):
    """White samples lack every measurement but keep their rows."""
    rows = [{"sample_id": i, "pH": ph} for i, ph in enumerate([1.0, 3.0])]
    rows.append({"sample_id": 3, "color": "white", **{m: float("nan") for m in MEASUREMENTS}})
    _samples(spark, rows).write.parquet(f"{tmp_path}/wine_samples.parquet")
    found = chemistry.approx_feature_quantiles(spark, str(tmp_path)).where("feature = 'pH'").collect()
    assert sorted((r.color_group, r.q, r.n, r.value) for r in found if r.color_group == "white") == [
        ("white", q, 0, None) for q in chemistry.QUANTILES]
    assert [r.value for r in sorted(found, key=lambda r: r.q) if r.color_group == "red"][::4] == [1.0, 3.0]
