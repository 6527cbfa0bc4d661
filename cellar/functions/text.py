"""Text clean-up expressions for free-typed laboratory fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim() removes only spaces; laboratory text also carries tabs,
# carriage returns, line feeds and non-breaking spaces.
_EDGE_SPACE = r"^[\s ]+|[\s ]+$"


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space of any kind."""
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(x, _EDGE_SPACE, "")


def normalise_op(c: str | Column = "op") -> Column:
    """Correction operation: trimmed of white space and lower-cased."""
    return F.lower(strip_space(c))
