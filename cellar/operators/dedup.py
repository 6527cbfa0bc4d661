"""Removal of repeated deliveries.

Repeated rows of the sample table (same ``sample_id``), of the score log
(same ``score_id``) and of the correction feed (same ``correction_id``) are
exact copies, so keeping any one row per key is exact.

Both forms used here (``dropDuplicates(key)`` and ``distinct()``) plan a
partial aggregate before the shuffle, so a key with very many copies
collapses to at most one row per map task before it is exchanged; a hot
copy group never lands whole in one task. ``dropDuplicates(key)`` leaves
the output hash-partitioned on the key, which a following join or
aggregate on the same key reuses without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions.grades import graded_label, is_complete, is_graded
from cellar.functions.text import normalise_op
from cellar.schema import MEASUREMENTS, QUALITY


_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def distinct_rows(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` with the given columns (all when None).

    When every other column is fixed-width, ``dropDuplicates(key)`` runs as
    a hash aggregate and leaves the rows partitioned on the key, which a
    following join on the key reuses. Text, array or struct columns would
    turn a per-key ``first`` into a sort-based aggregate; since rows sharing
    a key are exact copies, a hash ``distinct`` over the columns gives the
    same rows and is used instead.
    """
    if columns is not None:
        wanted = [key] + [c for c in columns if c != key]
        df = df.select(*wanted)
    others = [f for f in df.schema.fields if f.name != key]
    if all(isinstance(f.dataType, _FIXED_WIDTH) for f in others):
        return df.dropDuplicates([key])
    return df.distinct()


def distinct_samples(samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per sample_id."""
    return distinct_rows(samples, "sample_id", columns)


def graded_samples(samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct samples with a usable grade, plus their integer ``label``.

    A usable grade is finite and at least 0; the label is the grade
    truncated toward zero (5.5 gives 5).
    """
    cols = list(dict.fromkeys(["sample_id", QUALITY] + list(columns or [])))
    return (distinct_samples(samples.where(is_graded(QUALITY)), cols)
            .withColumn("label", graded_label(QUALITY)))


def trainable_samples(samples: DataFrame, dataset: str | None = None,
                      columns: list[str] | None = None,
                      features: list[str] | None = None) -> DataFrame:
    """Distinct graded samples with every feature present, with ``label``.

    These are the rows the classifier can be trained or evaluated on:
    quality finite and at least 0, all measurements non-null and not NaN.
    """
    feats = features or MEASUREMENTS
    df = samples
    if dataset is not None:
        df = df.where(F.col("dataset") == dataset)
    df = df.where(is_graded(QUALITY) & is_complete(feats))
    cols = list(dict.fromkeys(["sample_id", *feats, QUALITY, *(columns or [])]))
    return distinct_samples(df, cols).withColumn("label", graded_label(QUALITY))


def distinct_scorings(score_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per score_id (retried writes are copies).

    The model version is text, so this is a hash ``distinct`` over the
    chosen columns (see :func:`distinct_rows`); the next step, a join on
    sample_id, re-partitions the rows anyway.
    """
    return distinct_rows(score_log, "score_id", columns)


def distinct_corrections(corrections: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per correction_id with ``op`` trimmed and lower-cased."""
    return distinct_rows(corrections, "correction_id", columns).withColumn(
        "op", normalise_op("op"))
