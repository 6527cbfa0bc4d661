"""Colour groups: the lab's free-typed colour text, normalised.

Spark SQL has no Unicode normalisation function, so NFC runs in Python. It
runs only on the distinct raw colour strings (a handful of spellings), which
Spark finds with a partial aggregate; the small mapping is applied back as a
literal map lookup (or joined, when it is unexpectedly large). The per-row
work stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfc_lower_trim(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", v.strip()).lower()
    return values.map(one)


nfc_color = F.pandas_udf(_nfc_lower_trim, T.StringType())


def color_mapping(df: DataFrame, raw: str = "color") -> DataFrame:
    """Distinct raw colour strings and their normalised group."""
    return (df.select(F.col(raw).alias("_raw_color")).distinct()
            .withColumn("color_group", nfc_color(F.col("_raw_color"))))


# Most distinct raw spellings applied as a literal lookup; beyond this the
# mapping is joined instead.
MAX_LOOKUP_SPELLINGS = 10_000


def with_color_group(df: DataFrame, raw: str = "color",
                     vocabulary: DataFrame | None = None) -> DataFrame:
    """Add ``color_group``: trimmed, lower-cased, NFC colour; null stays null.

    ``vocabulary`` is a cheap DataFrame holding every raw colour of ``df`` in
    a column named ``raw`` (typically the scan of the sample table's colour
    column); it defaults to ``df`` itself. The distinct spellings are few, so
    the mapping is fetched (at most ``MAX_LOOKUP_SPELLINGS`` rows) and applied
    as a literal map lookup, a plain projection; a larger vocabulary is
    joined.
    """
    mapping = color_mapping(vocabulary if vocabulary is not None else df, raw)
    rows = mapping.limit(MAX_LOOKUP_SPELLINGS + 1).collect()
    if len(rows) <= MAX_LOOKUP_SPELLINGS:
        pairs = [x for r in rows if r["_raw_color"] is not None
                 for x in (F.lit(r["_raw_color"]), F.lit(r["color_group"]))]
        if not pairs:
            return df.withColumn("color_group", F.lit(None).cast("string"))
        lookup = F.create_map(*pairs)
        return df.withColumn("color_group", F.when(F.col(raw).isNotNull(),
                                                   F.element_at(lookup, F.col(raw))))
    cond: Column = df[raw].eqNullSafe(mapping["_raw_color"])
    return df.join(mapping, cond, "left").drop("_raw_color")
