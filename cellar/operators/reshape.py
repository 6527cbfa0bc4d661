"""Wide-aggregate-then-unpivot helpers.

Per-feature statistics are computed as one wide aggregate (one column per
feature and statistic) in a single pass over the rows, and only the small
aggregated result is unpivoted to one row per feature. Unpivoting the rows
first would multiply the shuffled data by the number of features.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wide_agg(df: DataFrame, groups: list[str], features: list[str],
             stats: dict[str, Callable[[Column], Column]],
             extra: list[Column] | None = None) -> DataFrame:
    """One aggregate pass: column ``<feature>__<stat>`` for every pair.

    ``extra`` aggregates (e.g. a row count) are computed in the same pass.
    """
    aggs = [fn(F.col(f)).alias(f"{f}__{name}") for f in features for name, fn in stats.items()]
    return df.groupBy(*groups).agg(*(extra or []), *aggs)


def unpivot_features(wide: DataFrame, groups: list[str], features: list[str],
                     stats: list[str], feature_col: str = "feature",
                     with_position: bool = False) -> DataFrame:
    """Turn ``<feature>__<stat>`` columns into one row per (groups, feature)."""
    items = []
    for pos, f in enumerate(features, start=1):
        fields = [F.lit(f).alias(feature_col)]
        if with_position:
            fields.insert(0, F.lit(pos).alias("position"))
        fields += [F.col(f"{f}__{s}").alias(s) for s in stats]
        items.append(F.struct(*fields))
    return wide.select(*groups, F.explode(F.array(*items)).alias("_u")).select(*groups, "_u.*")


def valid_value(c: Column) -> Column:
    """The value when it is non-null and not NaN, else null."""
    return F.when(~F.isnan(c), c)
