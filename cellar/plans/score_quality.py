"""Quality of the deployed grade models, measured from the scoring log.

Every job here starts from the scored pairs (one per distinct scoring of a
graded sample, see :mod:`cellar.operators.pairs`) and reduces them through
the confusion cells, so each metric is one partial aggregate plus work on
cells. Jobs take ``(spark, tables_dir)``; parameters have the project's
defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.time import utc_day
from cellar.operators.classification import (
    class_counts, confusion_cells, metrics_of_pairs, per_class_metrics)
from cellar.operators.colors import with_color_group
from cellar.operators.dedup import distinct_scorings, graded_samples
from cellar.operators.pairs import scored_pairs
from cellar.session import dataset_path
from cellar.sources import tables
from cellar.functions.text import strip_space


def _pairs(spark, tables_dir, score_columns=None, sample_columns=None, **kw) -> DataFrame:
    return scored_pairs(tables.score_log(spark, tables_dir), tables.wine_samples(spark, tables_dir),
                        score_columns, sample_columns, **kw)


def _version_metrics(spark, tables_dir) -> DataFrame:
    return metrics_of_pairs(_pairs(spark, tables_dir), ["model_version"])


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per (model_version, label, prediction), long form, no zero cells."""
    return confusion_cells(_pairs(spark, tables_dir), ["model_version"])


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted F1 per model version (the tuning objective)."""
    return _version_metrics(spark, tables_dir).select("model_version", "n", "weighted_f1")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct pairs per model version."""
    return _version_metrics(spark, tables_dir).select("model_version", "n", "accuracy")


def weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted precision per model version; unpredicted classes count 0."""
    return _version_metrics(spark, tables_dir).select("model_version", "n", "weighted_precision")


def weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted recall per model version (equal to accuracy)."""
    return _version_metrics(spark, tables_dir).select("model_version", "n", "weighted_recall")


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, precision, recall and F1 of every grade per model version."""
    cells = confusion_cells(_pairs(spark, tables_dir), ["model_version"])
    return per_class_metrics(class_counts(cells, ["model_version"]), ["model_version"])


def correct_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct pairs, total pairs and percentage correct per model version.

    A version with scorings but no pair to grade has 0 of 0 and a null percentage.
    """
    pairs = _pairs(spark, tables_dir)
    hit = F.col("prediction") == F.col("label").cast("double")
    counts = pairs.groupBy("model_version").agg(
        F.count_if(hit).alias("correct"), F.count(F.lit(1)).alias("total"))
    return (tables.score_log(spark, tables_dir).select("model_version").distinct()
            .join(counts, "model_version", "left").fillna(0, ["correct", "total"])
            .select("model_version", "correct", "total",
                    F.try_divide(F.col("correct") * 100.0, F.col("total")).alias("percent")))


def metrics_by_winery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 per model version and submitting winery.

    Metrics are computed per winery id first; the winery dimension (a small,
    size-checked table) is joined to the aggregated rows only.
    """
    pairs = _pairs(spark, tables_dir, sample_columns=["winery_id"])
    groups = ["model_version", "winery_id"]
    m = metrics_of_pairs(pairs, groups)
    names = tables.wineries(spark, tables_dir, ["winery_id", "winery_name"]).select(
        "winery_id", strip_space("winery_name").alias("winery_name"))
    return (m.join(names, "winery_id", "left")
            .select("model_version", "winery_id", "winery_name", "n", "accuracy", "weighted_f1"))


def metrics_by_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 per model version and normalised colour."""
    samples = tables.wine_samples(spark, tables_dir)
    pairs = scored_pairs(tables.score_log(spark, tables_dir), samples, sample_columns=["color"])
    pairs = with_color_group(pairs, "color", vocabulary=samples.select("color"))
    m = metrics_of_pairs(pairs, ["model_version", "color_group"])
    return m.select("model_version", "color_group", "n", "accuracy", "weighted_f1")


def daily_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version and UTC day of scoring: scored, correct, accuracy, weighted F1."""
    pairs = _pairs(spark, tables_dir, score_columns=["scored_at"]).withColumn(
        "day", utc_day("scored_at"))
    m = metrics_of_pairs(pairs, ["model_version", "day"])
    return m.select("model_version", "day", F.col("n").alias("n_scored"),
                    F.col("correct").alias("n_correct"), "accuracy", "weighted_f1")


def model_monitoring_job(spark: SparkSession, tables_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """Write the daily monitoring table, partitioned by day, and return it.

    Partitions are overwritten dynamically, so rerunning a day replaces that
    day's rows and leaves days that the log no longer has alone. A day whose
    scorings have no graded sample any more is written as one row with
    ``n_scored`` 0, which replaces its earlier rows and is not returned.
    """
    path = output_path or dataset_path(spark, tables_dir, "model_monitoring")
    daily = daily_model_metrics(spark, tables_dir).persist()
    logged = tables.score_log(spark, tables_dir).select(utc_day("scored_at").alias("day")).distinct()
    empty = logged.join(daily.select("day"), "day", "left_anti").where("day is not null").withColumn(
        "n_scored", F.lit(0).cast("long"))
    try:
        # One file per day: the aggregated rows are few, so this exchange is cheap.
        (daily.unionByName(empty, allowMissingColumns=True).repartition("day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(path))
    finally:
        daily.unpersist()
    back = spark.read.parquet(path).where("n_scored > 0")
    return back.select("model_version", "day", "n_scored", "n_correct", "accuracy", "weighted_f1")


def latest_graded_scores(score_log: DataFrame, samples: DataFrame) -> DataFrame:
    """Latest successful scoring per (model_version, sample) of graded samples.

    Latest is the greatest (scored_at, score_id). It is a grouped max over a
    struct, a partial aggregate, so a sample scored very often is reduced
    map-side.
    """
    log = score_log.where(F.col("prediction").isNotNull())
    scorings = distinct_scorings(
        log, ["score_id", "sample_id", "model_version", "scored_at", "prediction"])
    latest = (scorings.groupBy("model_version", "sample_id")
              .agg(F.max(F.struct("scored_at", "score_id", "prediction")).alias("m"))
              .select("model_version", "sample_id", F.col("m.prediction").alias("prediction")))
    return latest.join(graded_samples(samples).select("sample_id", "label"), "sample_id")


def champion_challenger(spark: SparkSession, tables_dir: str,
                        challenger: str = "forest-2026.06-rc") -> DataFrame:
    """Each deployed version against the challenger on samples both scored.

    Both sides use each version's latest scoring per sample. The challenger's
    latest table has one row per sample, so the join is one-to-many on
    sample_id and emits one row per (version, common sample). Each common
    row then contributes one pair for the version and one for the
    challenger (a ``side`` column), so both sets of metrics come from a
    single confusion-cell aggregate.
    """
    log = tables.score_log(spark, tables_dir)
    latest = latest_graded_scores(log, tables.wine_samples(spark, tables_dir))
    chal = (latest.where(F.col("model_version") == challenger)
            .select("sample_id", F.col("prediction").alias("c_prediction")))
    common = latest.where(F.col("model_version") != challenger).join(chal, "sample_id")
    both = common.select(
        "model_version", "label",
        F.explode(F.array(F.struct(F.lit("own").alias("side"), F.col("prediction").alias("p")),
                          F.struct(F.lit("challenger").alias("side"),
                                   F.col("c_prediction").alias("p")))).alias("x"))
    pairs = both.select("model_version", "label", F.col("x.side").alias("side"),
                        F.col("x.p").alias("prediction"))
    m = metrics_of_pairs(pairs, ["model_version", "side"])

    def pick(side: str, col: str):
        return F.max(F.when(F.col("side") == side, F.col(col)))
    wide = m.groupBy("model_version").agg(
        pick("own", "n").alias("n"), pick("own", "accuracy").alias("accuracy"),
        pick("challenger", "accuracy").alias("challenger_accuracy"),
        pick("own", "weighted_f1").alias("weighted_f1"),
        pick("challenger", "weighted_f1").alias("challenger_f1"))
    versions = (log.select("model_version").distinct()
                .where(F.col("model_version") != challenger))
    joined = versions.join(wide, "model_version", "left")
    return joined.select(
        "model_version",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_common"),
        "accuracy", "challenger_accuracy", "weighted_f1", "challenger_f1",
        F.coalesce(F.col("challenger_f1") > F.col("weighted_f1"), F.lit(False))
        .alias("challenger_wins"))


# The same results as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
# Pairs: distinct scorings with a prediction, joined to distinct graded samples.
PAIRS_SQL = """
WITH samples AS (
  SELECT sample_id, any_value(quality) AS quality, any_value(winery_id) AS winery_id,
         any_value(color) AS color
  FROM wine_samples GROUP BY sample_id
), graded AS (
  SELECT sample_id, quality, winery_id, color, CAST(trunc(quality) AS INTEGER) AS label
  FROM samples WHERE isfinite(quality) AND quality >= 0
), scorings AS (
  SELECT score_id, any_value(sample_id) AS sample_id, any_value(model_version) AS model_version,
         any_value(scored_at) AS scored_at, any_value(prediction) AS prediction
  FROM score_log GROUP BY score_id
), pairs AS (
  SELECT s.score_id, s.sample_id, s.model_version, s.scored_at, s.prediction,
         g.label, g.quality, g.winery_id, g.color
  FROM scorings s JOIN graded g USING (sample_id)
  WHERE s.prediction IS NOT NULL
)
"""

CONFUSION_MATRIX_SQL = PAIRS_SQL + """
SELECT model_version, label, prediction, CAST(count(*) AS BIGINT) AS count
FROM pairs GROUP BY model_version, label, prediction
"""

# Per label c of a group: s (support), t (correct); per predicted class: p.
_GROUP_METRICS_SQL = """
, lab AS (
  SELECT {g}, label AS c, count(*) AS s, count(*) FILTER (WHERE prediction = label) AS t
  FROM pairs GROUP BY {g}, label
), prd AS (
  SELECT {g}, prediction AS c, count(*) AS p FROM pairs GROUP BY {g}, prediction
), m AS (
  SELECT {lg}, CAST(sum(lab.s) AS BIGINT) AS n, CAST(sum(lab.t) AS BIGINT) AS correct,
         sum(lab.s * 2.0 * lab.t / (lab.s + coalesce(prd.p, 0))) / sum(lab.s) AS weighted_f1,
         sum(CASE WHEN coalesce(prd.p, 0) > 0 THEN lab.s * lab.t / prd.p ELSE 0 END) / sum(lab.s)
           AS weighted_precision,
         sum(lab.t) / sum(lab.s) AS accuracy
  FROM lab LEFT JOIN prd ON {on} AND prd.c = lab.c
  GROUP BY {lg}
)
"""


def _metrics_sql(groups: list[str], source: str = "pairs") -> str:
    g = ", ".join(groups)
    lg = ", ".join(f"lab.{c}" for c in groups)
    on = " AND ".join(f"prd.{c} IS NOT DISTINCT FROM lab.{c}" for c in groups)
    return _GROUP_METRICS_SQL.format(g=g, lg=lg, on=on).replace("FROM pairs", f"FROM {source}")


WEIGHTED_F1_SQL = PAIRS_SQL + _metrics_sql(["model_version"]) + \
    "SELECT model_version, n, weighted_f1 FROM m"
ACCURACY_SQL = PAIRS_SQL + _metrics_sql(["model_version"]) + \
    "SELECT model_version, n, accuracy FROM m"
WEIGHTED_PRECISION_SQL = PAIRS_SQL + _metrics_sql(["model_version"]) + \
    "SELECT model_version, n, weighted_precision FROM m"
WEIGHTED_RECALL_SQL = PAIRS_SQL + _metrics_sql(["model_version"]) + \
    "SELECT model_version, n, accuracy AS weighted_recall FROM m"

PER_CLASS_METRICS_SQL = PAIRS_SQL + """
, classes AS (
  SELECT DISTINCT model_version, CAST(label AS DOUBLE) AS c FROM pairs
  UNION
  SELECT DISTINCT model_version, prediction AS c FROM pairs
  WHERE isfinite(prediction) AND prediction = floor(prediction)
), stats AS (
  SELECT k.model_version, k.c,
         count(p.score_id) FILTER (WHERE p.label = k.c) AS support,
         count(p.score_id) FILTER (WHERE p.prediction = k.c) AS predicted,
         count(p.score_id) FILTER (WHERE p.label = k.c AND p.prediction = k.c) AS correct
  FROM classes k JOIN pairs p ON p.model_version = k.model_version
       AND (p.label = k.c OR p.prediction = k.c)
  GROUP BY k.model_version, k.c
)
SELECT model_version, CAST(c AS INTEGER) AS class, CAST(support AS BIGINT) AS support,
       CAST(predicted AS BIGINT) AS predicted, CAST(correct AS BIGINT) AS correct,
       CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
       CASE WHEN support > 0 THEN correct / support END AS recall,
       2.0 * correct / (support + predicted) AS f1
FROM stats
"""

CORRECT_RATE_SQL = PAIRS_SQL + """
SELECT v.model_version, CAST(count(*) FILTER (WHERE p.prediction = p.label) AS BIGINT) AS correct,
       CAST(count(p.label) AS BIGINT) AS total,
       100.0 * count(*) FILTER (WHERE p.prediction = p.label) / nullif(count(p.label), 0) AS percent
FROM (SELECT DISTINCT model_version FROM score_log) v LEFT JOIN pairs p USING (model_version)
GROUP BY v.model_version
"""

METRICS_BY_WINERY_SQL = PAIRS_SQL + _metrics_sql(["model_version", "winery_id"]) + """
SELECT m.model_version, m.winery_id, trim(w.winery_name, ' \t\n\r') AS winery_name, m.n,
       m.accuracy, m.weighted_f1
FROM m LEFT JOIN wineries w ON w.winery_id = m.winery_id
"""

DAILY_MODEL_METRICS_SQL = PAIRS_SQL + """
, daily AS (SELECT *, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day FROM pairs)
""" + _metrics_sql(["model_version", "day"], "daily") + """
SELECT model_version, day, n AS n_scored, correct AS n_correct, accuracy, weighted_f1 FROM m
"""

CHAMPION_CHALLENGER_SQL = PAIRS_SQL + """
, latest AS (
  SELECT model_version, sample_id, label, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version, sample_id
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM pairs) WHERE rn = 1
), common AS (
  SELECT v.model_version, v.sample_id, v.label, v.prediction, c.prediction AS c_prediction
  FROM latest v JOIN latest c ON c.sample_id = v.sample_id
  WHERE c.model_version = 'forest-2026.06-rc' AND v.model_version <> 'forest-2026.06-rc'
), own_lab AS (
  SELECT model_version, label AS c, count(*) AS s,
         count(*) FILTER (WHERE prediction = label) AS t,
         count(*) FILTER (WHERE c_prediction = label) AS ct
  FROM common GROUP BY model_version, label
), own_prd AS (
  SELECT model_version, prediction AS c, count(*) AS p FROM common GROUP BY 1, 2
), chal_prd AS (
  SELECT model_version, c_prediction AS c, count(*) AS p FROM common GROUP BY 1, 2
), m AS (
  SELECT l.model_version, sum(l.s) AS n,
         sum(l.t) / sum(l.s) AS accuracy, sum(l.ct) / sum(l.s) AS challenger_accuracy,
         sum(l.s * 2.0 * l.t / (l.s + coalesce(o.p, 0))) / sum(l.s) AS weighted_f1,
         sum(l.s * 2.0 * l.ct / (l.s + coalesce(h.p, 0))) / sum(l.s) AS challenger_f1
  FROM own_lab l
  LEFT JOIN own_prd o ON o.model_version = l.model_version AND o.c = l.c
  LEFT JOIN chal_prd h ON h.model_version = l.model_version AND h.c = l.c
  GROUP BY l.model_version
), versions AS (
  SELECT DISTINCT model_version FROM score_log WHERE model_version <> 'forest-2026.06-rc'
)
SELECT v.model_version, CAST(coalesce(m.n, 0) AS BIGINT) AS n_common, m.accuracy,
       m.challenger_accuracy, m.weighted_f1, m.challenger_f1,
       coalesce(m.challenger_f1 > m.weighted_f1, false) AS challenger_wins
FROM versions v LEFT JOIN m USING (model_version)
"""

METRICS_BY_COLOR_SQL = PAIRS_SQL + """
, colored AS (SELECT *, lower(nfc_normalize(trim(color, ' \t\n\r'))) AS color_group FROM pairs)
""" + _metrics_sql(["model_version", "color_group"], "colored") + """
SELECT model_version, color_group, n, accuracy, weighted_f1 FROM m
"""
