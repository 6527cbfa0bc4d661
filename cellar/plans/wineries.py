"""Winery, region, vintage and lot reports, and approximate per-winery sketches.

Sample rows are aggregated per winery before the winery dimension (a small,
size-checked table) is joined, so the join never sees sample-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.grades import graded_label, is_graded
from cellar.functions.text import strip_space
from cellar.functions.time import hours_between
from cellar.operators.colors import with_color_group
from cellar.operators.dedup import distinct_samples, graded_samples
from cellar.sources import tables


def _clean_names(spark, tables_dir) -> DataFrame:
    return tables.wineries(spark, tables_dir, ["winery_id", "winery_name"]).select(
        "winery_id", strip_space("winery_name").alias("winery_name"))


def region_quality_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean label and graded samples by (country, region), country and in total.

    Labels are summed per winery first; the rollup runs on winery-level
    partial sums joined to the winery dimension.
    """
    g = graded_samples(tables.wine_samples(spark, tables_dir), ["winery_id"])
    per_winery = (g.where(F.col("winery_id").isNotNull()).groupBy("winery_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("label_sum")))
    geo = tables.wineries(spark, tables_dir, ["winery_id", "country", "region"])
    placed = per_winery.join(geo, "winery_id", "inner")
    rolled = (placed.rollup("country", "region")
              .agg(F.sum("n").alias("samples"), F.sum("label_sum").alias("label_sum"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "region").when(F.col("gid") == 1, "country")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "country", "region", "samples",
                         (F.col("label_sum") / F.col("samples")).alias("mean_label"))


def winery_quality_summary(spark: SparkSession, tables_dir: str, fine_label: int = 7) -> DataFrame:
    """Per winery: samples, graded, mean label, share of fine wines, measurement span."""
    s = distinct_samples(tables.wine_samples(spark, tables_dir),
                         ["sample_id", "winery_id", "quality", "measured_at"])
    label = graded_label("quality")
    per = (s.where(F.col("winery_id").isNotNull()).groupBy("winery_id")
           .agg(F.count(F.lit(1)).alias("samples"),
                F.count_if(is_graded("quality")).alias("graded"),
                F.avg(label).alias("mean_label"),
                F.count_if(label >= fine_label).alias("fine"),
                F.min("measured_at").alias("first_measured"),
                F.max("measured_at").alias("last_measured")))
    return (per.join(_clean_names(spark, tables_dir), "winery_id", "left")
            .select("winery_id", "winery_name", "samples", "graded", "mean_label",
                    F.try_divide(F.col("fine"), F.col("graded")).cast("double").alias("fine_share"),
                    "first_measured", "last_measured"))


def quality_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label statistics per normalised colour and vintage year."""
    samples = tables.wine_samples(spark, tables_dir)
    g = graded_samples(samples.where(F.col("vintage").isNotNull()), ["color", "vintage"])
    g = with_color_group(g, "color", vocabulary=samples.select("color"))
    return (g.groupBy("color_group", "vintage")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("label").alias("mean_label"),
                 F.stddev_samp("label").alias("std_label")))


def lot_quality_ranking(spark: SparkSession, tables_dir: str, n: int = 10,
                        min_samples: int = 5) -> DataFrame:
    """Per winery, the n lots with the best mean label among lots with enough samples.

    Lots are aggregated first; the per-winery ranking keeps only n rows per
    winery in each partition before the exchange (group limit).
    """
    g = graded_samples(tables.wine_samples(spark, tables_dir).where(
        F.col("winery_id").isNotNull() & F.col("lot_code").isNotNull()), ["winery_id", "lot_code"])
    lots = (g.groupBy("winery_id", "lot_code")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("label").alias("mean_label"))
            .where(F.col("samples") >= min_samples))
    w = Window.partitionBy("winery_id").orderBy(
        F.col("mean_label").desc(), F.col("samples").desc(), F.col("lot_code").asc())
    return (lots.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("winery_id", "rank", "lot_code", "samples", "mean_label"))


def approx_distinct_lots(spark: SparkSession, tables_dir: str, rsd: float = 0.02,
                         exact_below: int = 64) -> DataFrame:
    """Approximate distinct lots per winery, exact for small counts.

    A HyperLogLog++ sketch per winery (relative error ``rsd``) answers in one
    partial aggregate. Wineries whose estimate is small are then counted
    exactly: their (winery, lot) pairs are few by construction, so the
    second pass is cheap, and small counts come out exact.
    """
    rows = tables.wine_samples(spark, tables_dir, ["winery_id", "lot_code"]).where(
        F.col("winery_id").isNotNull() & F.col("lot_code").isNotNull())
    approx = rows.groupBy("winery_id").agg(F.approx_count_distinct("lot_code", rsd).alias("lots"))
    small = approx.where(F.col("lots") <= exact_below).select("winery_id")
    exact = (rows.join(small, "winery_id", "left_semi").distinct()
             .groupBy("winery_id").agg(F.count(F.lit(1)).alias("exact_lots")))
    return (approx.join(exact, "winery_id", "left")
            .select("winery_id", F.coalesce("exact_lots", "lots").cast("long").alias("lots")))


def approx_delay_percentiles(spark: SparkSession, tables_dir: str,
                             accuracy: int = 1_000) -> DataFrame:
    """Exact sample count and approximate median and 95th percentile delay per winery."""
    s = distinct_samples(tables.wine_samples(spark, tables_dir),
                         ["sample_id", "winery_id", "measured_at", "received_at"])
    d = s.where(F.col("winery_id").isNotNull()).withColumn(
        "delay_hours", hours_between("received_at", "measured_at"))
    agg = d.groupBy("winery_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_hours", [0.5, 0.95], accuracy).alias("p"))
    return agg.select("winery_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))


# The same results as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
_GRADED = """
WITH s AS (SELECT DISTINCT * FROM wine_samples),
g AS (SELECT *, CAST(trunc(quality) AS INTEGER) AS label FROM s
      WHERE isfinite(quality) AND quality >= 0)
"""

REGION_QUALITY_ROLLUP_SQL = _GRADED + """
, j AS (SELECT w.country, w.region, g.label FROM g JOIN wineries w ON w.winery_id = g.winery_id)
SELECT 'region' AS level, country, region, CAST(count(*) AS BIGINT) AS samples, avg(label) AS mean_label
FROM j GROUP BY country, region
UNION ALL
SELECT 'country', country, NULL, CAST(count(*) AS BIGINT), avg(label) FROM j GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, CAST(count(*) AS BIGINT), avg(label) FROM j
"""

WINERY_QUALITY_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM wine_samples WHERE winery_id IS NOT NULL),
t AS (
  SELECT winery_id, count(*) AS samples,
         count(*) FILTER (WHERE isfinite(quality) AND quality >= 0) AS graded,
         avg(CASE WHEN isfinite(quality) AND quality >= 0 THEN CAST(trunc(quality) AS INTEGER) END)
           AS mean_label,
         count(*) FILTER (WHERE isfinite(quality) AND quality >= 0 AND trunc(quality) >= 7) AS fine,
         min(measured_at) AS first_measured, max(measured_at) AS last_measured
  FROM s GROUP BY winery_id
)
SELECT t.winery_id, trim(w.winery_name, ' \t\n\r') AS winery_name, CAST(samples AS BIGINT) AS samples,
       CAST(graded AS BIGINT) AS graded, mean_label,
       CASE WHEN graded > 0 THEN fine / graded END AS fine_share, first_measured, last_measured
FROM t LEFT JOIN wineries w ON w.winery_id = t.winery_id
"""

LOT_QUALITY_RANKING_SQL = _GRADED + """
, lots AS (
  SELECT winery_id, lot_code, count(*) AS samples, avg(label) AS mean_label FROM g
  WHERE winery_id IS NOT NULL AND lot_code IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5
), r AS (
  SELECT *, row_number() OVER (PARTITION BY winery_id
                               ORDER BY mean_label DESC, samples DESC, lot_code ASC) AS rank
  FROM lots
)
SELECT winery_id, CAST(rank AS INTEGER) AS rank, lot_code, CAST(samples AS BIGINT) AS samples,
       mean_label FROM r WHERE rank <= 10
"""

QUALITY_BY_VINTAGE_SQL = _GRADED + """
SELECT lower(nfc_normalize(trim(color, ' \t\n\r'))) AS color_group, vintage,
       CAST(count(*) AS BIGINT) AS samples, avg(label) AS mean_label, stddev_samp(label) AS std_label
FROM g WHERE vintage IS NOT NULL GROUP BY 1, 2
"""
