"""Column expressions for grades, labels and measurement completeness.

All expressions are built-in Spark SQL, so they stay inside whole-stage
code generation. Spark orders NaN above every number, so ``NaN >= 0`` is
true; every predicate below excludes NaN explicitly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellar.schema import MEASUREMENTS, QUALITY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = _col(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def is_graded(quality: str | Column = QUALITY) -> Column:
    """A usable grade: finite and at least 0."""
    q = _col(quality)
    return is_finite(q) & (q >= 0)


def truncated_label(quality: str | Column = QUALITY) -> Column:
    """The grade truncated toward zero to an integer; null unless finite.

    5.9 gives 5, 5.5 gives 5 and the sentinel -1 gives -1. NaN gives null,
    never 0 (a plain cast of NaN would fail under ANSI mode).
    """
    q = _col(quality)
    return F.when(is_finite(q), q.cast("int"))


def graded_label(quality: str | Column = QUALITY) -> Column:
    """The training label: truncated grade of a graded sample, else null."""
    q = _col(quality)
    return F.when(is_graded(q), q.cast("int"))


def is_complete(columns: list[str] | None = None) -> Column:
    """True when every given measurement is non-null and not NaN."""
    cols = columns or MEASUREMENTS
    return reduce(lambda a, b: a & b,
                  [F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in cols])


def grade_index(c: str | Column) -> Column:
    """A grade as a 0-based integer index, null unless it is a whole number >= 0.

    Used to look up a grade's entry in a probability list; a NaN or
    fractional prediction has no entry.
    """
    x = _col(c)
    return F.when(is_finite(x) & (x >= 0) & (x == F.floor(x)) & (x < 2**31 - 1),
                  x.cast("int"))
