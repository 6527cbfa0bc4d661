"""Sample-table jobs: labels, counts, repeated deliveries, arrival delays.

All counts of distinct samples rely on the promise that rows sharing a
``sample_id`` are exact copies; deduplication is a partial aggregate on the
key (see :mod:`cellar.operators.dedup`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.grades import is_complete, truncated_label
from cellar.functions.text import strip_space
from cellar.functions.time import hours_between, utc_month
from cellar.operators.dedup import distinct_samples, graded_samples
from cellar.schema import MEASUREMENTS, SAMPLE_COLUMNS
from cellar.session import dataset_path
from cellar.sources import tables


def derive_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the sample table with its integer label (grade truncated)."""
    s = tables.wine_samples(spark, tables_dir, ["sample_id", "quality"])
    return s.select("sample_id", "quality", truncated_label("quality").alias("label"))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: all rows (repeats included) and distinct samples."""
    s = tables.wine_samples(spark, tables_dir, ["dataset", "sample_id"])
    per_sample = s.groupBy("dataset", "sample_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_sample.groupBy("dataset").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("samples"))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct samples per (dataset, label) and their share of the dataset.

    Samples without a finite grade form the row with a null label.
    """
    s = distinct_samples(tables.wine_samples(spark, tables_dir), ["sample_id", "dataset", "quality"])
    counts = (s.withColumn("label", truncated_label("quality"))
              .groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("samples")))
    per_dataset = Window.partitionBy("dataset")
    return counts.withColumn("share", F.col("samples") / F.sum("samples").over(per_dataset))


def dedup_samples(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the sample table with one row per sample_id and return it.

    Columns, NaN and nulls are kept unchanged; text is not normalised.
    """
    path = output_path or dataset_path(spark, tables_dir, "samples_dedup")
    out = distinct_samples(tables.wine_samples(spark, tables_dir), SAMPLE_COLUMNS)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*SAMPLE_COLUMNS)


def late_arrival_report(spark: SparkSession, tables_dir: str, late_hours: float = 48.0) -> DataFrame:
    """Per winery and UTC arrival month: samples, late ones (> 48 h) and worst delay."""
    s = distinct_samples(tables.wine_samples(spark, tables_dir),
                         ["sample_id", "winery_id", "measured_at", "received_at"])
    d = (s.withColumn("delay_h", hours_between("received_at", "measured_at"))
         .withColumn("month", utc_month("received_at")))
    return (d.groupBy("winery_id", "month")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count_if(F.col("delay_h") > late_hours).alias("late"),
                 F.max("delay_h").alias("max_delay_hours"))
            .select("winery_id", "month", "samples", "late",
                    (F.col("late") / F.col("samples")).alias("late_share"),
                    "max_delay_hours"))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per winery: delivered rows, distinct samples, repeats and the most copies.

    Copies are counted per (winery, sample) with a partial aggregate first,
    so a sample delivered very many times is reduced map-side.
    """
    s = tables.wine_samples(spark, tables_dir, ["winery_id", "sample_id"])
    per_sample = s.groupBy("winery_id", "sample_id").agg(F.count(F.lit(1)).alias("copies"))
    return (per_sample.groupBy("winery_id")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("samples"),
                 F.max("copies").alias("max_copies"))
            .select("winery_id", "rows", "samples",
                    (F.col("rows") - F.col("samples")).alias("repeats"), "max_copies"))


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: accuracy of always predicting the most frequent label."""
    g = graded_samples(tables.wine_samples(spark, tables_dir), ["dataset"])
    counts = g.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("c"))
    # Most frequent label, ties to the lower label: max of (count, -label).
    best = F.max(F.struct(F.col("c"), (-F.col("label")).alias("neg_label")))
    return (counts.groupBy("dataset")
            .agg(F.sum("c").alias("labelled"), best.alias("b"))
            .select("dataset", "labelled",
                    (-F.col("b.neg_label")).alias("majority_label"),
                    F.col("b.c").alias("majority_count"),
                    (F.col("b.c") / F.col("labelled")).alias("baseline_accuracy")))


def ordered_top_n(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First n distinct samples by grade (nulls first, NaN last), then sample_id."""
    s = distinct_samples(tables.wine_samples(spark, tables_dir), ["sample_id", "quality"])
    order = [F.col("quality").asc_nulls_first(), F.col("sample_id").asc()]
    first = s.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                        "sample_id", "quality")


def incomplete_by_winery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per winery: samples, those missing a measurement, and their share."""
    s = distinct_samples(tables.wine_samples(spark, tables_dir), ["sample_id", "winery_id", *MEASUREMENTS])
    per = (s.groupBy("winery_id")
           .agg(F.count(F.lit(1)).alias("samples"),
                F.count_if(~is_complete(MEASUREMENTS)).alias("incomplete")))
    names = tables.wineries(spark, tables_dir, ["winery_id", "winery_name"]).select(
        "winery_id", strip_space("winery_name").alias("winery_name"))
    return (per.join(names, "winery_id", "left")
            .select("winery_id", "winery_name", "samples", "incomplete",
                    (F.col("incomplete") / F.col("samples")).alias("share")))


# The same results as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
DISTINCT_SAMPLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM wine_samples)
"""

DERIVE_LABEL_SQL = """
SELECT sample_id, quality,
       CASE WHEN isfinite(quality) THEN CAST(trunc(quality) AS INTEGER) END AS label
FROM wine_samples
"""

ROW_COUNT_SQL = """
SELECT dataset, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT sample_id) AS BIGINT) AS samples
FROM wine_samples GROUP BY dataset
"""

CLASS_DISTRIBUTION_SQL = DISTINCT_SAMPLES_SQL + """
, c AS (
  SELECT dataset, CASE WHEN isfinite(quality) THEN CAST(trunc(quality) AS INTEGER) END AS label,
         count(*) AS samples
  FROM s GROUP BY 1, 2
)
SELECT dataset, label, CAST(samples AS BIGINT) AS samples,
       samples / sum(samples) OVER (PARTITION BY dataset) AS share
FROM c
"""

DEDUP_SAMPLES_SQL = "SELECT DISTINCT * FROM wine_samples"

LATE_ARRIVAL_REPORT_SQL = DISTINCT_SAMPLES_SQL + """
, d AS (
  SELECT winery_id, CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month,
         (epoch_us(received_at) - epoch_us(measured_at)) / 3600000000.0 AS delay_h
  FROM s
)
SELECT winery_id, month, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE delay_h > 48) AS BIGINT) AS late,
       count(*) FILTER (WHERE delay_h > 48) / count(*) AS late_share,
       max(delay_h) AS max_delay_hours
FROM d GROUP BY 1, 2
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH c AS (SELECT winery_id, sample_id, count(*) AS copies FROM wine_samples GROUP BY 1, 2)
SELECT winery_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS samples,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeats, CAST(max(copies) AS BIGINT) AS max_copies
FROM c GROUP BY winery_id
"""

MAJORITY_CLASS_BASELINE_SQL = DISTINCT_SAMPLES_SQL + """
, g AS (
  SELECT dataset, CAST(trunc(quality) AS INTEGER) AS label FROM s
  WHERE isfinite(quality) AND quality >= 0
), c AS (SELECT dataset, label, count(*) AS n FROM g GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, label ASC) AS rn,
         sum(n) OVER (PARTITION BY dataset) AS labelled
  FROM c
)
SELECT dataset, CAST(labelled AS BIGINT) AS labelled, label AS majority_label,
       CAST(n AS BIGINT) AS majority_count, n / labelled AS baseline_accuracy
FROM r WHERE rn = 1
"""

ORDERED_TOP_N_SQL = DISTINCT_SAMPLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY quality ASC NULLS FIRST, sample_id)
            AS INTEGER) AS rank, sample_id, quality
FROM s ORDER BY rank LIMIT 20
"""

INCOMPLETE_BY_WINERY_SQL = DISTINCT_SAMPLES_SQL + """
, c AS (
  SELECT winery_id, count(*) AS samples,
         count(*) FILTER (WHERE NOT (
           coalesce(NOT isnan(fixed_acidity), false) AND coalesce(NOT isnan(volatile_acidity), false)
           AND coalesce(NOT isnan(citric_acid), false) AND coalesce(NOT isnan(residual_sugar), false)
           AND coalesce(NOT isnan(chlorides), false) AND coalesce(NOT isnan(free_sulfur_dioxide), false)
           AND coalesce(NOT isnan(total_sulfur_dioxide), false) AND coalesce(NOT isnan(density), false)
           AND coalesce(NOT isnan(pH), false) AND coalesce(NOT isnan(sulphates), false)
           AND coalesce(NOT isnan(alcohol), false))) AS incomplete
  FROM s GROUP BY winery_id
)
SELECT c.winery_id, trim(w.winery_name, ' \t\n\r') AS winery_name, CAST(c.samples AS BIGINT) AS samples,
       CAST(c.incomplete AS BIGINT) AS incomplete, c.incomplete / c.samples AS share
FROM c LEFT JOIN wineries w ON w.winery_id = c.winery_id
"""
