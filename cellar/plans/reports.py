"""Persisted reports of deployed model quality: metrics notes and evaluation reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.classification import class_counts, confusion_cells, weighted_metrics
from cellar.operators.pairs import scored_pairs
from cellar.session import dataset_path
from cellar.sources import tables
from cellar.sources.sinks import metrics_text, write_report, write_texts


def metrics_text_sink(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the three-line metrics note of every model version; return it read back."""
    path = output_path or dataset_path(spark, tables_dir, "metrics_text")
    pairs = scored_pairs(tables.score_log(spark, tables_dir), tables.wine_samples(spark, tables_dir))
    m = weighted_metrics(class_counts(confusion_cells(pairs, ["model_version"]), ["model_version"]),
                         ["model_version"])
    notes = m.select("model_version",
                     metrics_text(F.col("weighted_f1"), F.col("accuracy"), F.col("model_version"))
                     .alias("text"))
    return write_texts(spark, notes, "model_version", path)


def evaluation_report(spark: SparkSession, tables_dir: str, version: str = "forest-2025.11",
                      output_path: str | None = None) -> DataFrame:
    """Write the evaluation report of one model version as separate tables.

    Sections: summary, class_distribution, metrics, sample_predictions,
    confusion_matrix and correct_rate. All but the sample predictions are
    derived from the confusion cells, a small table computed once; the
    sample is an ordered prefix of the pairs. Returns rows written per section.
    """
    path = output_path or dataset_path(spark, tables_dir, "evaluation_report", version)
    log = tables.score_log(spark, tables_dir).where(F.col("model_version") == version)
    pairs = scored_pairs(log, tables.wine_samples(spark, tables_dir), ["scored_at"])
    cells = confusion_cells(pairs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = class_counts(cells)
        # Four numbers: fetched to the driver and written as a small table.
        row = weighted_metrics(counts).first()
        names = ["weighted_f1", "accuracy", "weighted_precision", "weighted_recall"]
        metric_rows = spark.createDataFrame(
            [(k, None if row is None else row[k]) for k in names], "metric string, value double")
        total = cells.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("pairs"))
        correct = cells.agg(
            F.coalesce(F.sum(F.when(F.col("label").cast("double") == F.col("prediction"),
                                    F.col("count"))), F.lit(0)).cast("long").alias("correct"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"))
        correct = correct.withColumn("percent", F.try_divide(F.col("correct") * 100.0, F.col("total")))
        sections = {
            "summary": total,
            "class_distribution": cells.groupBy("label").agg(F.sum("count").alias("count")),
            "metrics": metric_rows,
            "sample_predictions": pairs.orderBy("scored_at", "score_id").limit(15)
                                       .select("scored_at", "score_id", "quality", "prediction"),
            "confusion_matrix": cells,
            "correct_rate": correct,
        }
        return write_report(spark, sections, path)
    finally:
        cells.unpersist()


# The same results as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
METRICS_TEXT_SINK_SQL = """
WITH samples AS (
  SELECT sample_id, any_value(quality) AS quality FROM wine_samples GROUP BY sample_id
), graded AS (
  SELECT sample_id, CAST(trunc(quality) AS INTEGER) AS label FROM samples
  WHERE isfinite(quality) AND quality >= 0
), pairs AS (
  SELECT s.model_version, s.prediction, g.label
  FROM (SELECT DISTINCT score_id, sample_id, model_version, prediction FROM score_log
        WHERE prediction IS NOT NULL) s
  JOIN graded g USING (sample_id)
), lab AS (
  SELECT model_version, label AS c, count(*) AS s, count(*) FILTER (WHERE prediction = label) AS t
  FROM pairs GROUP BY 1, 2
), prd AS (
  SELECT model_version, prediction AS c, count(*) AS p FROM pairs GROUP BY 1, 2
), m AS (
  SELECT l.model_version,
         sum(l.s * 2.0 * l.t / (l.s + coalesce(p.p, 0))) / sum(l.s) AS f1,
         sum(l.t) / sum(l.s) AS acc
  FROM lab l LEFT JOIN prd p ON p.model_version = l.model_version AND p.c = l.c
  GROUP BY l.model_version
)
SELECT model_version,
       'F1 Score: ' || printf('%.4f', round(CAST(f1 AS DECIMAL(38, 18)), 4)) || chr(10) ||
       'Accuracy: ' || printf('%.4f', round(CAST(acc AS DECIMAL(38, 18)), 4)) || chr(10) ||
       'Best Parameters: ' || model_version AS text
FROM m
"""

EVALUATION_REPORT_SQL = """
WITH samples AS (
  SELECT sample_id, any_value(quality) AS quality FROM wine_samples GROUP BY sample_id
), graded AS (
  SELECT sample_id, CAST(trunc(quality) AS INTEGER) AS label FROM samples
  WHERE isfinite(quality) AND quality >= 0
), pairs AS (
  SELECT s.prediction, g.label
  FROM (SELECT DISTINCT score_id, sample_id, prediction FROM score_log
        WHERE prediction IS NOT NULL AND model_version = 'forest-2025.11') s
  JOIN graded g USING (sample_id)
)
SELECT 'summary' AS section, CAST(1 AS BIGINT) AS rows
UNION ALL SELECT 'class_distribution', CAST(count(DISTINCT label) AS BIGINT) FROM pairs
UNION ALL SELECT 'metrics', CAST(4 AS BIGINT)
UNION ALL SELECT 'sample_predictions', CAST(least(count(*), 15) AS BIGINT) FROM pairs
UNION ALL SELECT 'confusion_matrix', CAST(count(*) AS BIGINT)
          FROM (SELECT DISTINCT label, prediction FROM pairs)
UNION ALL SELECT 'correct_rate', CAST(1 AS BIGINT)
"""
