"""Whether incoming samples still look like those the model was trained on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.time import utc_month
from cellar.operators.dedup import distinct_samples
from cellar.schema import MEASUREMENTS, TRAIN
from cellar.sources import tables

# Of the Kolmogorov-Smirnov test at the 5% level.
CRITICAL = 1.358


def running_share(counts: DataFrame, groups: list[str], count: str, output: str) -> DataFrame:
    """Share of each group's ``count`` at values up to each row's, and below it (``<output>_below``).

    Values lie in ranges (column ``range``). Sums run within a range, and each range
    starts with the total of those below it, so no group is sorted in one task.
    """
    below = (Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = counts.groupBy(*groups, "range").agg(F.sum(count).alias("_n")).select(
        *groups, "range", F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_below"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"))
    inside = Window.partitionBy(*groups, "range").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("_upto", F.sum(count).over(inside)).join(ranges, [*groups, "range"])
            .withColumn(output, F.try_divide(F.col("_below") + F.col("_upto"), F.col("_total")))
            .withColumn(f"{output}_below", F.try_divide(
                F.col("_below") + F.col("_upto") - F.col(count), F.col("_total")))
            .drop("_below", "_upto", "_total"))


def distribution_drift_test(spark: SparkSession, tables_dir: str, ranges: int = 200) -> DataFrame:
    """Kolmogorov-Smirnov test of each measurement, month by month, against the training samples.

    Equal values are counted first. The greatest distance to the training samples lies
    at a value of the month or just below one, so each month is compared at its own
    values only. ``ranges`` cuts every measurement into about as many parts of equal
    size, by approximate percentiles; this affects how work is spread, not the result.
    """
    samples = distinct_samples(tables.wine_samples(spark, tables_dir),
                               ["sample_id", "dataset", "measured_at", *MEASUREMENTS])
    month = F.when(F.col("dataset") != TRAIN, utc_month("measured_at"))
    counts = (samples.select(month.alias("month"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("feature"), F.nanvl(F.col(m), F.lit(None)).alias("value"))
        for m in MEASUREMENTS])))
        .groupBy("feature", "month", "value").agg(F.count(F.lit(1)).alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK))
    present = counts.where(F.col("value").isNotNull())
    cuts = present.groupBy("feature").agg(F.percentile_approx(
        "value", F.array(*[F.lit(i / ranges) for i in range(1, ranges)]), 10_000).alias("cuts"))
    ranged = present.join(F.broadcast(cuts), "feature").withColumn(  # one row per measurement
        "range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")

    training = running_share(
        ranged.groupBy("feature", "range", "value").agg(
            F.coalesce(F.sum(F.when(F.col("month").isNull(), F.col("n"))), F.lit(0)).alias("m")),
        ["feature"], "m", "trained").select("feature", "value", "trained", "trained_below")
    monitored = running_share(ranged.where(F.col("month").isNotNull()), ["feature", "month"], "n", "share")
    apart = F.greatest(F.abs(F.col("share") - F.col("trained")),
                       F.abs(F.col("share_below") - F.col("trained_below")))
    distances = monitored.join(training, ["feature", "value"]).groupBy("feature", "month").agg(
        F.max(apart).alias("distance"))

    values = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    sizes = counts.groupBy("feature", "month").agg(values.alias("n"))
    trained = sizes.where(F.col("month").isNull()).select("feature", F.col("n").alias("m"))
    n, m = F.col("n"), F.coalesce("m", F.lit(0))
    critical = F.when((n > 0) & (m > 0), CRITICAL * F.sqrt(F.try_divide(n + m, n * m.cast("double"))))
    return (sizes.where(F.col("month").isNotNull()).join(trained, "feature", "left")
            .join(distances, ["feature", "month"], "left")
            .select("month", "feature", "n", "distance", critical.alias("critical"),
                    (F.col("distance") > critical).alias("drifted")))


# The same result as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
DISTRIBUTION_DRIFT_TEST_SQL = f"""
WITH s AS (SELECT DISTINCT sample_id, dataset, measured_at, {', '.join(MEASUREMENTS)} FROM wine_samples),
v AS (""" + " UNION ALL ".join(f"""
  SELECT '{m}' AS feature, CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS x, CASE WHEN dataset <> 'train'
         THEN CAST(date_trunc('month', measured_at AT TIME ZONE 'UTC') AS DATE) END AS month FROM s"""
                          for m in MEASUREMENTS) + """),
months AS (SELECT feature, month, count(x) AS n FROM v WHERE month IS NOT NULL GROUP BY ALL),
trained AS (SELECT feature, count(x) AS m FROM v WHERE month IS NULL GROUP BY ALL),
points AS (SELECT DISTINCT feature, x FROM v WHERE x IS NOT NULL),
steps AS (
  SELECT p.feature, k.month, p.x, count(v.x) AS c
  FROM points p JOIN (SELECT DISTINCT feature, month FROM v) k USING (feature)
  LEFT JOIN v ON v.feature = p.feature AND v.x = p.x AND v.month IS NOT DISTINCT FROM k.month GROUP BY ALL),
shares AS (
  SELECT feature, month, x, sum(c) OVER (PARTITION BY feature, month ORDER BY x)
         / nullif(sum(c) OVER (PARTITION BY feature, month), 0) AS share FROM steps),
apart AS (
  SELECT a.feature, a.month, max(abs(a.share - t.share)) AS distance
  FROM shares a JOIN shares t ON a.feature = t.feature AND a.x = t.x AND t.month IS NULL
  WHERE a.month IS NOT NULL GROUP BY ALL)
SELECT month, feature, CAST(n AS BIGINT) AS n, distance,
       CASE WHEN n > 0 AND m > 0 THEN 1.358 * sqrt((n + m) / (CAST(n AS DOUBLE) * m)) END AS critical,
       distance > CASE WHEN n > 0 AND m > 0 THEN 1.358 * sqrt((n + m) / (CAST(n AS DOUBLE) * m)) END AS drifted
FROM months LEFT JOIN trained USING (feature) LEFT JOIN apart USING (feature, month)
"""
