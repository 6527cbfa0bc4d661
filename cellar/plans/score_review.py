"""Row-level reviews of the scoring log: listings, confidence and calibration.

Top-n listings use ordered limits (``TakeOrderedAndProject``) or a
``row_number`` filter, which Spark turns into a per-partition group limit
before the shuffle, so no model version is sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.time import utc_month
from cellar.functions.vectors import prob_at, top2_classes, top_probability
from cellar.operators.dedup import distinct_samples, distinct_scorings
from cellar.operators.pairs import scored_pairs, scorings_with_quality
from cellar.sources import tables


def project_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct scoring's actual grade beside the predicted grade."""
    df = scorings_with_quality(tables.score_log(spark, tables_dir),
                               tables.wine_samples(spark, tables_dir), ["prediction"])
    return df.select("score_id", "quality", "prediction")


def filter_correct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorings whose prediction equals the sample's integer label."""
    pairs = scored_pairs(tables.score_log(spark, tables_dir), tables.wine_samples(spark, tables_dir))
    return (pairs.where(F.col("prediction") == F.col("label").cast("double"))
            .select("score_id", "sample_id", "model_version", "label", "prediction"))


def sample_predictions(spark: SparkSession, tables_dir: str,
                       version: str = "forest-2025.11", n: int = 15) -> DataFrame:
    """First n scorings of a version by (scored_at, score_id), with quality.

    An ordered prefix for a spot check, not a random sample. The limit runs
    before the join, so only n rows meet the sample table.
    """
    log = tables.score_log(spark, tables_dir).where(F.col("model_version") == version)
    first = (distinct_scorings(log, ["score_id", "sample_id", "scored_at", "prediction"])
             .orderBy("scored_at", "score_id").limit(n))
    quality = distinct_samples(tables.wine_samples(spark, tables_dir), ["sample_id", "quality"])
    ranked = first.join(quality, "sample_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy("scored_at", "score_id")))
    return ranked.select("rank", "score_id", "quality", "prediction")


def latest_score_per_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent successful score per (sample, version) and how often it was scored.

    One grouped aggregate: a count of all distinct scorings and a max over
    (scored_at, score_id, ...) of the successful ones.
    """
    scorings = distinct_scorings(
        tables.score_log(spark, tables_dir),
        ["score_id", "sample_id", "model_version", "scored_at", "prediction"])
    ok = F.col("prediction").isNotNull()
    agg = (scorings.groupBy("sample_id", "model_version")
           .agg(F.count(F.lit(1)).alias("scorings"),
                F.max(F.when(ok, F.struct("scored_at", "score_id", "prediction"))).alias("m")))
    return agg.where(F.col("m").isNotNull()).select(
        "sample_id", "model_version", F.col("m.score_id").alias("score_id"),
        F.col("m.scored_at").alias("scored_at"), F.col("m.prediction").alias("prediction"),
        "scorings")


def low_confidence_scores(spark: SparkSession, tables_dir: str,
                          threshold: float = 0.4) -> DataFrame:
    """Scorings whose top class probability is below ``threshold``."""
    log = tables.score_log(spark, tables_dir).where(F.col("probability").isNotNull())
    scorings = distinct_scorings(
        log, ["score_id", "sample_id", "model_version", "prediction", "probability"])
    return (scorings.withColumn("confidence", top_probability("probability"))
            .where(F.col("confidence") < threshold)
            .select("score_id", "sample_id", "model_version", "prediction", "confidence"))


def top_misclassified(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per version, the n wrong predictions with the highest confidence."""
    pairs = scored_pairs(tables.score_log(spark, tables_dir), tables.wine_samples(spark, tables_dir),
                         ["probability"], require_probability=True)
    wrong = (pairs.where(~(F.col("prediction") == F.col("label").cast("double")))
             .withColumn("confidence", prob_at("probability", "prediction")))
    w = Window.partitionBy("model_version").orderBy(
        F.col("confidence").desc_nulls_last(), F.col("score_id").asc())
    return (wrong.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("model_version", "rank", "score_id", "label", "prediction", "confidence"))


def prediction_distribution_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of each predicted grade per model version."""
    log = tables.score_log(spark, tables_dir).where(F.col("prediction").isNotNull())
    scorings = distinct_scorings(log, ["score_id", "model_version", "scored_at", "prediction"])
    counts = (scorings.withColumn("month", utc_month("scored_at"))
              .groupBy("model_version", "month", "prediction")
              .agg(F.count(F.lit(1)).alias("n")))
    per_month = Window.partitionBy("model_version", "month")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_month)).select(
        "model_version", "month", "prediction", "n", "share")


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version and confidence decile: pairs, mean confidence and accuracy.

    Confidence is the probability of the predicted grade; 1.0 goes into bin 9.
    A prediction without a probability entry (NaN) has null confidence and
    forms a null bin, so no pair is dropped.
    """
    pairs = scored_pairs(tables.score_log(spark, tables_dir), tables.wine_samples(spark, tables_dir),
                         ["probability"], require_probability=True)
    conf = prob_at("probability", "prediction")
    binned = (pairs.withColumn("confidence", conf)
              .withColumn("bin", F.when(F.col("confidence").isNotNull(),
                                        F.least(F.floor(F.col("confidence") * 10),
                                                F.lit(9)).cast("int"))))
    hit = (F.col("prediction") == F.col("label").cast("double")).cast("double")
    return (binned.groupBy("model_version", "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"),
                 F.avg(hit).alias("accuracy")))


def log_loss_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean negative log probability of the true grade per model version."""
    pairs = scored_pairs(tables.score_log(spark, tables_dir), tables.wine_samples(spark, tables_dir),
                         ["probability"], require_prediction=False, require_probability=True)
    p = prob_at("probability", "label")
    loss = -F.ln(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(1e-15)))
    return (pairs.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss")))


def top2_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of pairs whose label is among the two most probable grades."""
    pairs = scored_pairs(tables.score_log(spark, tables_dir), tables.wine_samples(spark, tables_dir),
                         ["probability"], require_prediction=False, require_probability=True)
    hit = F.coalesce(F.array_contains(top2_classes("probability"), F.col("label")), F.lit(False))
    return (pairs.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(hit.cast("double")).alias("top2_accuracy")))


# The same results as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
SCORINGS_SQL = """
WITH samples AS (
  SELECT sample_id, any_value(quality) AS quality FROM wine_samples GROUP BY sample_id
), graded AS (
  SELECT sample_id, quality, CAST(trunc(quality) AS INTEGER) AS label
  FROM samples WHERE isfinite(quality) AND quality >= 0
), scorings AS (
  SELECT DISTINCT score_id, sample_id, model_version, scored_at, prediction, probability
  FROM score_log
), pairs AS (
  SELECT s.*, g.label, g.quality FROM scorings s JOIN graded g USING (sample_id)
)
"""

PROJECT_PREDICTIONS_SQL = SCORINGS_SQL + """
SELECT s.score_id, m.quality, s.prediction FROM scorings s LEFT JOIN samples m USING (sample_id)
"""

FILTER_CORRECT_SQL = SCORINGS_SQL + """
SELECT score_id, sample_id, model_version, label, prediction FROM pairs
WHERE prediction IS NOT NULL AND prediction = label
"""

SAMPLE_PREDICTIONS_SQL = SCORINGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY s.scored_at, s.score_id) AS INTEGER) AS rank,
       s.score_id, m.quality, s.prediction
FROM scorings s LEFT JOIN samples m USING (sample_id)
WHERE s.model_version = 'forest-2025.11'
ORDER BY s.scored_at, s.score_id LIMIT 15
"""

LATEST_SCORE_PER_SAMPLE_SQL = SCORINGS_SQL + """
, ok AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id, model_version
                               ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM scorings WHERE prediction IS NOT NULL
), cnt AS (
  SELECT sample_id, model_version, count(*) AS scorings FROM scorings GROUP BY 1, 2
)
SELECT ok.sample_id, ok.model_version, ok.score_id, ok.scored_at, ok.prediction,
       CAST(cnt.scorings AS BIGINT) AS scorings
FROM ok JOIN cnt USING (sample_id, model_version) WHERE rn = 1
"""

LOW_CONFIDENCE_SCORES_SQL = SCORINGS_SQL + """
SELECT score_id, sample_id, model_version, prediction, list_max(probability) AS confidence
FROM scorings WHERE probability IS NOT NULL AND list_max(probability) < 0.4
"""

_CONFIDENCE = """CASE WHEN isfinite(prediction) AND prediction >= 0 AND prediction = floor(prediction)
     THEN probability[CAST(prediction AS INTEGER) + 1] END"""

TOP_MISCLASSIFIED_SQL = SCORINGS_SQL + f"""
, wrong AS (
  SELECT model_version, score_id, label, prediction, {_CONFIDENCE} AS confidence
  FROM pairs WHERE prediction IS NOT NULL AND probability IS NOT NULL
    AND NOT (prediction = label)
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_version
                 ORDER BY confidence DESC NULLS LAST, score_id ASC) AS INTEGER) AS rank
  FROM wrong
)
SELECT model_version, rank, score_id, label, prediction, confidence FROM ranked WHERE rank <= 20
"""

PREDICTION_DISTRIBUTION_DRIFT_SQL = SCORINGS_SQL + """
, c AS (
  SELECT model_version, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month,
         prediction, count(*) AS n
  FROM scorings WHERE prediction IS NOT NULL GROUP BY 1, 2, 3
)
SELECT model_version, month, prediction, CAST(n AS BIGINT) AS n,
       n / sum(n) OVER (PARTITION BY model_version, month) AS share
FROM c
"""

CALIBRATION_BINS_SQL = SCORINGS_SQL + f"""
, p AS (
  SELECT *, {_CONFIDENCE} AS confidence FROM pairs
  WHERE prediction IS NOT NULL AND probability IS NOT NULL
)
SELECT model_version, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS n, avg(confidence) AS mean_confidence,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p GROUP BY 1, 2
"""

LOG_LOSS_BY_VERSION_SQL = SCORINGS_SQL + """
SELECT model_version, CAST(count(*) AS BIGINT) AS n,
       avg(-ln(greatest(coalesce(probability[label + 1], 0.0), 1e-15))) AS log_loss
FROM pairs WHERE probability IS NOT NULL GROUP BY model_version
"""

TOP2_ACCURACY_SQL = SCORINGS_SQL + """
, elems AS (
  SELECT score_id, label, unnest(probability) AS v,
         unnest(generate_series(0, len(probability) - 1)) AS idx
  FROM pairs WHERE probability IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY v DESC NULLS LAST, idx) AS rn
  FROM elems
), hits AS (
  SELECT score_id, max(CASE WHEN idx = label THEN 1.0 ELSE 0.0 END) AS hit
  FROM ranked WHERE rn <= 2 GROUP BY score_id
)
SELECT model_version, CAST(count(*) AS BIGINT) AS n, avg(coalesce(h.hit, 0.0)) AS top2_accuracy
FROM pairs p LEFT JOIN hits h USING (score_id)
WHERE p.probability IS NOT NULL GROUP BY model_version
"""
