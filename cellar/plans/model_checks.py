"""Checks of the grade model: leaked samples, agreement with the log, rare grades, splits."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.grades import is_complete
from cellar.ml.features import ASSEMBLED, assembler
from cellar.ml.forest import canonical_input, fit_grade_model, forest
from cellar.ml.scoring import score
from cellar.operators.dedup import distinct_samples, trainable_samples
from cellar.plans.modeling import saved_grade_model
from cellar.schema import MEASUREMENTS, QUALITY
from cellar.sources import tables

# Grades run from 0 to 9.
GRADES = 10


def dataset_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation samples whose measurements also occur in training or tuning data.

    One aggregate per set of measurements counts its samples by dataset;
    no samples are joined to each other, however many share their chemistry.
    """
    complete = tables.wine_samples(spark, tables_dir).where(is_complete())
    rows = distinct_samples(complete, ["sample_id", "dataset", *MEASUREMENTS])
    names = ["train", "validation", "test"]
    alike = rows.groupBy(*MEASUREMENTS).agg(
        *[F.count_if(F.col("dataset") == n).alias(n) for n in names])
    pairs = [("validation", "train"), ("test", "train"), ("test", "validation")]
    totals = alike.agg(F.array(*[
        F.struct(F.lit(a).alias("dataset"), F.lit(b).alias("seen_in"),
                 F.coalesce(F.sum(a), F.lit(0)).alias("samples"),
                 F.coalesce(F.sum(F.when(F.col(b) > 0, F.col(a))), F.lit(0)).alias("leaked"))
        for a, b in pairs]).alias("pairs"))
    return totals.select(F.inline("pairs")).withColumn(
        "leaked_share", F.try_divide(F.col("leaked"), F.col("samples")))


def scored_vs_logged(spark: SparkSession, tables_dir: str, version: str = "forest-2025.11",
                     model_path: str | None = None) -> DataFrame:
    """How often the saved model agrees with what ``version`` last logged for a sample."""
    model = saved_grade_model(spark, tables_dir, model_path)
    logged = (tables.score_log(spark, tables_dir)
              .where((F.col("model_version") == version) & F.col("prediction").isNotNull()
                     & ~F.isnan("prediction"))
              .groupBy("sample_id")
              .agg(F.max(F.struct("scored_at", "score_id", "prediction"))["prediction"]
                   .alias("logged_prediction")))
    complete = tables.wine_samples(spark, tables_dir).where(is_complete())
    rows = distinct_samples(complete, ["sample_id", *MEASUREMENTS]).join(logged, "sample_id")
    agrees = F.col("prediction") == F.col("logged_prediction")
    return (score(model, rows, ["logged_prediction"]).groupBy("logged_prediction")
            .agg(F.count(F.lit(1)).alias("samples"), F.count_if(agrees).alias("agreeing"))
            .withColumn("agreement", F.col("agreeing") / F.col("samples")))


def balanced_class_fit(spark: SparkSession, tables_dir: str, num_trees: int = 100,
                       max_depth: int = 8) -> DataFrame:
    """Per grade, recall and F1 of a plain forest and of one that weighs all grades alike."""
    samples = tables.wine_samples(spark, tables_dir).where(F.col(QUALITY) < GRADES)
    train = trainable_samples(samples, "train")
    val = trainable_samples(samples, "validation")
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    total = sum(sizes.values())
    balanced = {c: total / (len(sizes) * n) for c, n in sizes.items()}
    weights = spark.createDataFrame(list(balanced.items()), "label int, weight double")
    out = weights
    for name, class_weights in [("plain", None), ("balanced", balanced)]:
        model = fit_grade_model(train, num_trees, max_depth, class_weights=class_weights)
        # Each scored row counts once for its grade and once for its prediction.
        sides = score(model, val, ["label"]).select(F.inline(F.array(
            F.struct(F.col("label").alias("label"), F.lit(1).alias("s"), F.lit(0).alias("p"),
                     (F.col("prediction") == F.col("label")).cast("int").alias("t")),
            F.struct(F.col("prediction").cast("int").alias("label"), F.lit(0).alias("s"),
                     F.lit(1).alias("p"), F.lit(0).alias("t")))))
        counts = sides.groupBy("label").agg(*[F.sum(c).alias(f"{name}_{c}") for c in "spt"])
        out = out.join(counts, "label", "full")

    def count(c):
        return F.coalesce(F.col(c), F.lit(0))
    support = count("plain_s")
    return out.select(
        "label", "weight", support.alias("support"),
        *[F.try_divide(count(f"{n}_t"), support).alias(f"{n}_recall") for n in ("plain", "balanced")],
        *[F.try_divide(2 * count(f"{n}_t"), support + count(f"{n}_p")).alias(f"{n}_f1")
          for n in ("plain", "balanced")])


# Measurements and the factor that spreads each over whole levels from 0 to TOP_LEVEL.
COARSE = {"alcohol": 1, "fixed_acidity": 1, "volatile_acidity": 10}
TOP_LEVEL = 30


def stump_split_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split of three coarse measurements with its Gini impurity, and the one a tree chose.

    The tree may split nowhere: when no split lowers the impurity, or when
    both sides would predict the same grade and the learner prunes them.
    """
    rows = trainable_samples(
        tables.wine_samples(spark, tables_dir).where(F.col(QUALITY) < GRADES), "train")
    coarse = rows.select("sample_id", "label", *[
        F.floor(F.least(F.greatest(F.col(m) * factor, F.lit(0.0)), F.lit(float(TOP_LEVEL))))
        .cast("double").alias(m) for m, factor in COARSE.items()]).persist()
    try:
        # With the square of the bins above the row count the learner looks at
        # all rows, not a sample, when it lists the possible splits.
        bins = max(TOP_LEVEL + 2, math.isqrt(coarse.count()) + 1)
        stump = forest(1, 1, bootstrap=False, featureSubsetStrategy="all", maxBins=bins)
        model = Pipeline(stages=[assembler(list(COARSE)), stump.setFeaturesCol(ASSEMBLED)]).fit(
            canonical_input(coarse))
        tree = model.stages[-1].trees[0]
        chosen = F.lit(False)
        levels = (coarse.select("label", F.inline(F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(m).alias("feature"),
                     F.col(m).cast("int").alias("level")) for i, m in enumerate(COARSE)])))
            .groupBy("position", "feature", "level")
            .agg(*[F.count_if(F.col("label") == g).alias(f"n{g}") for g in range(GRADES)]))
        # At most 31 levels per feature from here on.
        levels = spark.createDataFrame(levels.collect(), levels.schema)
        if tree.depth == 1:
            split = tree._call_java("rootNode").split()
            at = split.threshold()
            below = Window.partitionBy("feature").orderBy("level").rowsBetween(1, 1)
            chosen = ((F.col("position") == split.featureIndex()) & (F.col("level") <= at)
                      & (F.max("level").over(below) > at))
    finally:
        coarse.unpersist()
    upto = Window.partitionBy("feature").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("feature").orderBy("level").rowsBetween(1, Window.unboundedFollowing)
    sides = levels.select(
        "feature", "level", chosen.alias("chosen"),
        *[F.array(*[F.sum(f"n{g}").over(w) for g in range(GRADES)]).alias(side)
          for side, w in [("left", upto), ("right", after)]]).where(F.col("right")[0].isNotNull())

    def size(side):
        return reduce(add, [F.col(side)[g] for g in range(GRADES)])

    def impurity(side):
        return 1 - reduce(add, [F.pow(F.col(side)[g] / size(side), F.lit(2)) for g in range(GRADES)])
    left, right = size("left"), size("right")
    gini = (left * impurity("left") + right * impurity("right")) / (left + right)
    return sides.select("feature", "level", left.alias("left_rows"), right.alias("right_rows"),
                        gini.alias("gini"), "chosen")


DATASET_LEAKAGE_SQL = f"""
WITH s AS (SELECT DISTINCT sample_id, dataset, {', '.join(f'{m} + 0.0 AS {m}' for m in MEASUREMENTS)}
           FROM wine_samples
           WHERE {' AND '.join(f'{m} IS NOT NULL AND NOT isnan({m})' for m in MEASUREMENTS)}),
pairs(dataset, seen_in) AS (VALUES ('validation', 'train'), ('test', 'train'), ('test', 'validation')),
hits AS (
  SELECT p.dataset, p.seen_in, s.sample_id,
         EXISTS (SELECT 1 FROM s AS o WHERE o.dataset = p.seen_in
                 AND {' AND '.join(f'o.{m} = s.{m}' for m in MEASUREMENTS)}) AS hit
  FROM pairs p JOIN s ON s.dataset = p.dataset)
SELECT p.dataset, p.seen_in, count(h.sample_id) AS samples, count(*) FILTER (WHERE h.hit) AS leaked,
       CASE WHEN count(h.sample_id) > 0
            THEN count(*) FILTER (WHERE h.hit) / count(h.sample_id) END AS leaked_share
FROM pairs p LEFT JOIN hits h USING (dataset, seen_in) GROUP BY 1, 2
"""
