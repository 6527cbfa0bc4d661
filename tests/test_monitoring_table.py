"""Reruns of the daily monitoring table, on scorings made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

from cellar.plans.score_quality import model_monitoring_job
from cellar.schema import SAMPLE_SCHEMA, SCORE_LOG_SCHEMA


def _write(spark, folder, name, schema, rows):
    made = [tuple(r.get(f) for f in schema.names) for r in rows]
    spark.createDataFrame(made, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_rerun_replaces_each_day_of_the_log_only(spark, tmp_path):
    out = str(tmp_path / "monitoring")

    def run(days, grades):
        _write(spark, tmp_path, "wine_samples", SAMPLE_SCHEMA, [
            {"sample_id": day, "quality": grade} for day, grade in zip(days, grades)])
        _write(spark, tmp_path, "score_log", SCORE_LOG_SCHEMA, [
            {"score_id": day, "sample_id": day, "model_version": "a", "prediction": 5.0,
             "scored_at": datetime(2025, 1, day, 12, tzinfo=timezone.utc)} for day in days])
        return {r.day.day: r.n_correct for r in model_monitoring_job(spark, str(tmp_path), out).collect()}

    assert run([1, 2, 3], [5.0, 5.0, 5.0]) == {1: 1, 2: 1, 3: 1}
    # Day 1 has left the log, the sample of day 2 has lost its grade, that of day 3 has another.
    assert run([2, 3], [None, 6.0]) == {1: 1, 3: 0}
