"""Scored pairs: each scoring of the log beside its sample's true label.

A pair is one distinct ``score_id`` whose sample (one row per sample_id)
has a usable grade. Both sides are deduplicated with hash aggregates on
their full rows (retried writes and repeated deliveries are exact copies),
so a sample with very many scorings or copies is spread over tasks while
it is deduplicated. Both sides then reach the join straight from a shuffle
on ``sample_id``, which lets adaptive execution split the partition of a
sample that was scored very often (the other side has one row per sample,
replicated to the split tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.grades import graded_label, is_graded
from cellar.operators.dedup import distinct_scorings


def scored_pairs(score_log: DataFrame, samples: DataFrame,
                 score_columns: list[str] | None = None,
                 sample_columns: list[str] | None = None,
                 require_prediction: bool = True,
                 require_probability: bool = False) -> DataFrame:
    """Distinct scorings of graded samples with ``label``.

    ``score_columns`` are kept from the log (``score_id``, ``sample_id``,
    ``model_version`` and ``prediction`` always are); ``sample_columns`` are
    added from the sample. Scorings of unknown or ungraded samples drop out.
    """
    keep = list(dict.fromkeys(
        ["score_id", "sample_id", "model_version", "prediction", *(score_columns or [])]))
    log = score_log
    if require_prediction:
        log = log.where(F.col("prediction").isNotNull())
    if require_probability:
        log = log.where(F.col("probability").isNotNull())
    scorings = distinct_scorings(log, keep)
    cols = list(dict.fromkeys(["sample_id", "quality", *(sample_columns or [])]))
    # A hash distinct (not a per-key aggregate) keeps both join inputs plain
    # shuffles on sample_id, which adaptive execution needs in order to split
    # the partition of a sample that was scored very often.
    labelled = (samples.where(is_graded("quality")).select(*cols).distinct()
                .withColumn("label", graded_label("quality")))
    return scorings.join(labelled, "sample_id", "inner")


def scorings_with_quality(score_log: DataFrame, samples: DataFrame,
                          score_columns: list[str] | None = None) -> DataFrame:
    """Every distinct scoring with its sample's quality (null when unknown)."""
    keep = list(dict.fromkeys(["score_id", "sample_id", *(score_columns or [])]))
    scorings = distinct_scorings(score_log, keep)
    quality = samples.select("sample_id", "quality").distinct()
    return scorings.join(quality, "sample_id", "left")
