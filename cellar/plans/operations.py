"""Operational reports: how fast deployed models score, and how wineries' grades move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.time import hours_between, utc_day, utc_month
from cellar.operators.dedup import distinct_samples, distinct_scorings, graded_samples
from cellar.sources import tables


def scoring_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version and UTC month of first scoring: hours from arrival to first score.

    The first successful scoring of each (version, sample) is a partial
    ``min`` aggregate; it is joined to the sample's arrival time and the
    delays are summarised per version and month. Samples unknown to the
    sample table are left out.
    """
    log = tables.score_log(spark, tables_dir).where(F.col("prediction").isNotNull())
    scorings = distinct_scorings(log, ["score_id", "sample_id", "model_version", "scored_at"])
    first = scorings.groupBy("model_version", "sample_id").agg(
        F.min("scored_at").alias("first_scored_at"))
    arrived = distinct_samples(tables.wine_samples(spark, tables_dir), ["sample_id", "received_at"])
    d = (first.join(arrived, "sample_id")
         .withColumn("hours", hours_between("first_scored_at", "received_at"))
         .withColumn("month", utc_month("first_scored_at")))
    return (d.groupBy("model_version", "month")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("hours").alias("mean_hours"),
                 F.max("hours").alias("max_hours")))


def winery_grade_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per winery and UTC quarter of measurement: mean label against the winery's overall mean.

    Graded samples are counted per (winery, quarter) in one aggregate; the
    winery-level mean is rolled up from those per-quarter sums, so no
    sample-level data is read twice.
    """
    g = graded_samples(tables.wine_samples(spark, tables_dir), ["winery_id", "measured_at"])
    quarter = F.trunc(utc_day("measured_at"), "quarter")
    per_q = (g.where(F.col("winery_id").isNotNull()).withColumn("quarter", quarter)
             .groupBy("winery_id", "quarter")
             .agg(F.count(F.lit(1)).alias("samples"), F.sum("label").alias("label_sum")))
    overall = per_q.groupBy("winery_id").agg(
        (F.sum("label_sum") / F.sum("samples")).alias("winery_mean"))
    return (per_q.join(overall, "winery_id")
            .select("winery_id", "quarter", "samples",
                    (F.col("label_sum") / F.col("samples")).alias("mean_label"), "winery_mean",
                    (F.col("label_sum") / F.col("samples") - F.col("winery_mean")).alias("shift")))


# The same results as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
SCORING_LATENCY_SQL = """
WITH s AS (SELECT DISTINCT score_id, sample_id, model_version, scored_at FROM score_log
           WHERE prediction IS NOT NULL),
f AS (SELECT model_version, sample_id, min(scored_at) AS first_scored_at FROM s GROUP BY 1, 2),
a AS (SELECT DISTINCT sample_id, received_at FROM wine_samples),
d AS (
  SELECT f.model_version,
         CAST(date_trunc('month', f.first_scored_at AT TIME ZONE 'UTC') AS DATE) AS month,
         (epoch_us(f.first_scored_at) - epoch_us(a.received_at)) / 3600000000.0 AS hours
  FROM f JOIN a USING (sample_id)
)
SELECT model_version, month, CAST(count(*) AS BIGINT) AS samples, avg(hours) AS mean_hours,
       max(hours) AS max_hours
FROM d GROUP BY 1, 2
"""

WINERY_GRADE_DRIFT_SQL = """
WITH g AS (
  SELECT winery_id, CAST(trunc(quality) AS INTEGER) AS label,
         CAST(date_trunc('quarter', measured_at AT TIME ZONE 'UTC') AS DATE) AS quarter
  FROM (SELECT DISTINCT * FROM wine_samples)
  WHERE isfinite(quality) AND quality >= 0 AND winery_id IS NOT NULL
), q AS (
  SELECT winery_id, quarter, count(*) AS samples, sum(label) AS label_sum FROM g GROUP BY 1, 2
), w AS (
  SELECT winery_id, sum(label_sum) / sum(samples) AS winery_mean FROM q GROUP BY 1
)
SELECT q.winery_id, q.quarter, CAST(q.samples AS BIGINT) AS samples,
       q.label_sum / q.samples AS mean_label, w.winery_mean,
       q.label_sum / q.samples - w.winery_mean AS shift
FROM q JOIN w USING (winery_id)
"""
