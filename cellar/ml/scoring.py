"""Scoring samples with a fitted grade model, and evaluating the scores.

Scoring is a narrow ``transform``: the model's stages run as JVM
expressions inside each task, with no shuffle. Model outputs (class votes
and probabilities) are returned as ARRAY<DOUBLE> with index = grade.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.grades import is_complete
from cellar.operators.classification import metrics_of_pairs
from cellar.schema import MEASUREMENTS


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Votes, probabilities and predicted grade for complete rows of ``df``."""
    out = model.transform(df)
    cols = list(keep if keep is not None else ["sample_id"])
    return out.select(*cols, vector_to_array(F.col("rawPrediction")).alias("votes"),
                      vector_to_array(F.col("probability")).alias("probability"),
                      F.col("prediction"))


def score_any(model: PipelineModel, df: DataFrame, keep: list[str] | None = None,
              features: list[str] | None = None) -> DataFrame:
    """Score every row in one pass; rows with a missing feature get nulls.

    Incomplete rows are fed to the model with placeholder values (the
    assembler rejects null and NaN) and their outputs are then nulled, so
    the input is read once and no row is dropped. ``valid`` tells them apart.
    """
    feats = list(features or MEASUREMENTS)
    valid = is_complete(feats)
    filled = df.withColumn("valid", valid)
    for f in feats:
        filled = filled.withColumn(f, F.when(F.col("valid"), F.col(f)).otherwise(F.lit(0.0)))
    cols = list(keep if keep is not None else ["sample_id"])
    scored = score(model, filled, [*cols, "valid"])
    ok = F.col("valid")
    return scored.select(*cols, "valid",
                         F.when(ok, F.col("votes")).alias("votes"),
                         F.when(ok, F.col("probability")).alias("probability"),
                         F.when(ok, F.col("prediction")).alias("prediction"))


def evaluate(scored: DataFrame, label: str = "label") -> dict:
    """n, accuracy and the weighted metrics of scored labelled rows (one small row)."""
    m = metrics_of_pairs(scored.select(F.col(label).alias("label"), "prediction"))
    row = m.first()
    if row is None:
        return {"n": 0, "correct": 0, "accuracy": None, "weighted_precision": None,
                "weighted_recall": None, "weighted_f1": None}
    return row.asDict()
