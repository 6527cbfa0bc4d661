"""Confusion matrices and support-weighted classification metrics.

Everything is derived from one aggregate: the confusion cells
``(groups..., label, prediction) -> count``. The first aggregate runs a
partial (map-side) count, so no group or class is ever gathered in one
task; the later steps work on cells, whose number is bounded by
groups x classes x classes.

For a group with N pairs and each class c: s = pairs labelled c,
p = pairs predicted c, t = pairs both.

* accuracy            = sum t / N
* weighted precision  = sum (s/N) (t/p), t/p taken as 0 when p = 0
* weighted recall     = sum (s/N) (t/s) = accuracy
* weighted F1         = sum (s/N) 2t/(s+p)

Classes that are predicted but never true have s = 0 and add nothing.
Weighted F1 is not the harmonic mean of weighted precision and recall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_cells(pairs: DataFrame, groups: list[str] | None = None,
                    label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Count pairs per (groups..., label, prediction); zero cells are absent."""
    keys = [*(groups or []), label, prediction]
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def class_counts(cells: DataFrame, groups: list[str] | None = None,
                 label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per (groups..., class): support, predicted and correct counts.

    Each cell contributes to its label's class (support, correct) and to
    its prediction's class (predicted); both contributions come from one
    pass over the cells. ``class`` is DOUBLE so that labels and predictions
    share one key; a NaN prediction forms its own class with zero support.
    """
    g = list(groups or [])
    n = F.col("count")
    hit = F.when(F.col(label).cast("double") == F.col(prediction), n).otherwise(F.lit(0))
    zero = F.lit(0).cast("long")
    as_label = F.struct(F.col(label).cast("double").alias("class"), n.alias("support"),
                        zero.alias("predicted"), hit.cast("long").alias("correct"))
    as_pred = F.struct(F.col(prediction).cast("double").alias("class"), zero.alias("support"),
                       n.alias("predicted"), zero.alias("correct"))
    parts = cells.select(*g, F.explode(F.array(as_label, as_pred)).alias("_c")).select(*g, "_c.*")
    return (parts.groupBy(*g, "class")
            .agg(F.sum("support").alias("support"),
                 F.sum("predicted").alias("predicted"),
                 F.sum("correct").alias("correct")))


def weighted_metrics(counts: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Per group: n, correct, accuracy, weighted precision, recall and F1."""
    g = list(groups or [])
    s, p, t = F.col("support"), F.col("predicted"), F.col("correct")
    n = F.sum(s)
    f1_term = F.when(s > 0, s * 2.0 * t / (s + p)).otherwise(0.0)
    prec_term = F.when((s > 0) & (p > 0), s * t / p).otherwise(0.0)
    return (counts.groupBy(*g)
            .agg(n.alias("n"),
                 F.sum(t).alias("correct"),
                 F.sum(f1_term).alias("_f1"),
                 F.sum(prec_term).alias("_prec"))
            .where(F.col("n") > 0)
            .select(*g, "n", "correct",
                    F.try_divide(F.col("correct"), F.col("n")).alias("accuracy"),
                    F.try_divide(F.col("_prec"), F.col("n")).alias("weighted_precision"),
                    F.try_divide(F.col("correct"), F.col("n")).alias("weighted_recall"),
                    F.try_divide(F.col("_f1"), F.col("n")).alias("weighted_f1")))


def metrics_of_pairs(pairs: DataFrame, groups: list[str] | None = None,
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Weighted metrics straight from pairs, through the confusion cells."""
    cells = confusion_cells(pairs, groups, label, prediction)
    return weighted_metrics(class_counts(cells, groups, label, prediction), groups)


def per_class_metrics(counts: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Support, predicted, correct, precision, recall and F1 per integer class.

    Only whole-number classes are reported (a NaN prediction is no class).
    precision is 0 when the class is never predicted; recall is null when
    it never occurs as a label.
    """
    g = list(groups or [])
    s, p, t = F.col("support"), F.col("predicted"), F.col("correct")
    cls = F.col("class")
    whole = ~F.isnan(cls) & (cls == F.floor(cls))
    return (counts.where(whole)
            .select(*g, cls.cast("int").alias("class"),
                    s.alias("support"), p.alias("predicted"), t.alias("correct"),
                    F.when(p > 0, t / p).otherwise(0.0).alias("precision"),
                    F.when(s > 0, t / s).alias("recall"),
                    F.when(s + p > 0, 2.0 * t / (s + p)).alias("f1")))
