"""Calibration curves: never-falling functions of least squares, one per group."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Curve = tuple[np.ndarray, np.ndarray]


def fit_curves(points: DataFrame, group: str, x: str, y: str) -> dict[str, Curve]:
    """For each group the never-falling function of ``x`` that lies closest to ``y``.

    Rows with equal ``x`` are first reduced to their mean and weight, which changes
    no curve. MLlib then pools adjacent violators within ranges of ``x`` on the
    executors, and once more over the pools that are left. A curve has the ends of
    its level stretches and their heights.
    """
    reduced = (points.groupBy(group, x).agg(F.avg(F.col(y).cast("double")).alias("label"),
                                            F.count(F.lit(1)).cast("double").alias("weight"))
               .withColumnRenamed(x, "features").persist())
    learner = IsotonicRegression(weightCol="weight")
    try:
        groups = [r[group] for r in reduced.select(group).distinct().collect()]
        curves = {}
        for name in groups:
            model = learner.fit(reduced.where(F.col(group) == name))
            curves[name] = (model.boundaries.toArray(), model.predictions.toArray())
        return curves
    finally:
        reduced.unpersist()


def curve_values(curve: Curve, x: np.ndarray) -> np.ndarray:
    """The curve at ``x``: straight between its points, level beyond them, never falling."""
    at, height = curve
    # Rounding must not lift a value above the stretch that follows.
    above = height[np.minimum(np.searchsorted(at, x, "right"), len(at) - 1)]
    return np.minimum(np.interp(x, at, height), above)


def apply_curves(curves: dict[str, Curve], group: Column, x: Column) -> Column:
    """The value of each row's own curve; null for groups without one."""
    @F.pandas_udf("double")
    def value(groups: pd.Series, places: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=places.index, dtype=object)
        for name, rows in places.groupby(groups):
            if name in curves:
                out[rows.index] = curve_values(curves[name], rows.to_numpy())
        return out.where(out.notna(), None)
    return value(group, x)
