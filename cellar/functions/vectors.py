"""Expressions over class-probability lists (ARRAY<DOUBLE>, index = grade)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellar.functions.grades import grade_index


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prob_at(probability: str | Column, grade: str | Column) -> Column:
    """Probability entry of a grade; null when the grade has no entry."""
    idx = grade_index(grade)
    return F.try_element_at(_col(probability), idx + 1)


def top_probability(probability: str | Column) -> Column:
    """Largest element of a probability list (null for a null list)."""
    return F.array_max(_col(probability))


def top2_classes(probability: str | Column) -> Column:
    """Indexes of the two largest elements, ties to the lower index.

    Sorts (value desc, index asc) pairs of the list and takes the first two.
    The list is model-sized (one entry per grade), so this is a per-row
    expression, not a data-sized sort.
    """
    p = _col(probability)
    pairs = F.transform(p, lambda v, i: F.struct((-v).alias("neg"), i.alias("idx")))
    ordered = F.array_sort(pairs)
    return F.transform(F.slice(ordered, 1, 2), lambda s: s["idx"])


def argmax_class(probability: str | Column) -> Column:
    """Index of the largest element, ties to the lower index, as DOUBLE."""
    return F.element_at(top2_classes(probability), 1).cast("double")
