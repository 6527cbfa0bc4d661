"""How far a deployed model version's scorings and its measured quality can be trusted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.grades import graded_label, is_graded
from cellar.functions.vectors import prob_at
from cellar.operators.classification import metrics_of_pairs
from cellar.operators.dedup import distinct_scorings
from cellar.operators.isotonic import apply_curves, fit_curves
from cellar.operators.pairs import scored_pairs
from cellar.schema import VALIDATION
from cellar.sources import tables

REDRAWS = 2000


def calibrated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scoring's confidence as the chance that its grade is right.

    The chance comes from how often the model version was right at such confidence
    on graded validation samples: a never-falling curve per version.
    """
    confidence = prob_at("probability", "prediction")
    log = tables.score_log(spark, tables_dir)
    scorings = distinct_scorings(
        log.select("score_id", "sample_id", "model_version", "prediction", confidence.alias("confidence"))
        .where(F.col("confidence").isNotNull() & ~F.isnan("confidence")),
        ["score_id", "sample_id", "model_version", "prediction", "confidence"])
    validation = (tables.wine_samples(spark, tables_dir)
                  .where((F.col("dataset") == VALIDATION) & is_graded("quality"))
                  .select("sample_id", graded_label("quality").alias("label")).distinct())
    right = (F.col("prediction") == F.col("label").cast("double")).cast("int")
    curves = fit_curves(scorings.join(validation, "sample_id").withColumn("right", right),
                        "model_version", "confidence", "right")
    return scorings.select("score_id", "model_version", "confidence",
                           apply_curves(curves, F.col("model_version"), F.col("confidence"))
                           .alias("calibrated"))


def redrawn_f1(pairs: DataFrame, redraws: int = REDRAWS, seed: int = 42) -> DataFrame:
    """Weighted ``f1`` of ``redraws`` random redraws of each version's samples.

    Samples that were graded and predicted alike count as one kind, however many
    there are, so the work doesn't grow with the table. How often a redraw takes
    samples of a kind follows a Poisson law around their number, independently for
    each kind. Its total varies a little, which cancels out in the F1, and so tasks
    can draw without knowing of each other. The same pairs and seed give the same
    redraws.
    """
    of_sample = (pairs.groupBy("model_version", "sample_id", "label", "prediction").count()
                 .groupBy("model_version", "sample_id", "label")
                 .agg(F.array_sort(F.collect_list(F.struct("prediction", "count"))).alias("kind")))
    kinds = of_sample.groupBy("model_version", "label", "kind").agg(F.count(F.lit(1)).alias("samples")).select(
        "model_version", "label", "samples", F.col("kind.prediction").alias("predictions"),
        F.col("kind.count").alias("counts"), F.xxhash64("model_version", "label", "kind").alias("key"))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # By version and class: support, predicted and correct counts of every redraw.
        sums: dict[tuple[str, float], np.ndarray] = {}
        for batch in batches:
            for r in batch.itertuples():
                rng = np.random.default_rng([seed, r.key % 2 ** 64])
                drawn = rng.poisson(r.samples, redraws)
                own = float(r.label)
                for c, n in [(own, None), *zip(r.predictions, r.counts)]:
                    at = sums.setdefault((r.model_version, c), np.zeros((3, redraws), np.int64))
                    if n is None:
                        at[0] += drawn * int(sum(r.counts))
                    else:
                        at[1] += drawn * int(n)
                        at[2] += drawn * int(n) * (c == own)
        for (version, c), (s, p, t) in sums.items():
            yield pd.DataFrame({"model_version": version, "redraw": np.arange(redraws), "class": c,
                                "support": s, "predicted": p, "correct": t})

    counts = kinds.mapInPandas(draw, "model_version string, redraw int, class double, support long, "
                                     "predicted long, correct long")
    s, p, t = (F.sum(c) for c in ("support", "predicted", "correct"))
    by_class = counts.groupBy("model_version", "redraw", "class").agg(
        s.alias("s"), F.when(s > 0, 2.0 * s * t / (s + p)).otherwise(0.0).alias("f1"))
    return (by_class.groupBy("model_version", "redraw")
            .agg(F.try_divide(F.sum("f1"), F.sum("s")).alias("f1")))


def f1_confidence_intervals(spark: SparkSession, tables_dir: str, redraws: int = REDRAWS,
                            seed: int = 42) -> DataFrame:
    """Weighted F1 of each model version with its 95% bootstrap interval.

    Samples are redrawn, not pairs, since the scorings of one sample depend on
    each other.
    """
    pairs = scored_pairs(tables.score_log(spark, tables_dir), tables.wine_samples(spark, tables_dir)).select(
        "model_version", "sample_id", "label", "prediction").persist()
    samples = (pairs.select("model_version", "sample_id").distinct()
               .groupBy("model_version").agg(F.count(F.lit(1)).alias("samples")))
    # Least and greatest of the middle 95%; rounding must not take them out of [0, 1].
    bounds = redrawn_f1(pairs, redraws, seed).groupBy("model_version").agg(
        *[F.least(F.lit(1.0), F.percentile("f1", F.lit(q))).alias(name)
          for name, q in (("lower", 0.025), ("upper", 0.975))])
    exact = metrics_of_pairs(pairs, ["model_version"]).select("model_version", "n", "weighted_f1")
    return samples.join(exact, "model_version").join(bounds, "model_version").select(
        "model_version", "samples", "n", "weighted_f1", "lower", "upper")
