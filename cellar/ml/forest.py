"""The grade classifier: assembler, standardiser and random forest as one pipeline.

Defaults are the project's settings: 100 trees of depth 8, Gini impurity,
32 bins, ``auto`` feature subsets (ceil(sqrt(11)) = 4 candidates per node),
bootstrap at rate 1.0, at least one row per leaf, no minimum gain, seed 42,
no class weights. The class count is the largest label plus one.

The bootstrap and the bins' limits are drawn per partition, so the same seed
on a differently partitioned or ordered input gives a different forest.
:func:`canonical_input` fixes both: rows are hash-partitioned on their key
into a partition count derived only from the row count, and sorted within
partitions, so a fit depends on the rows alone.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame

from cellar.ml.features import FEATURES, assembler, fit_standardiser, standardiser
from cellar.ml.growing import Grown, grow_forest

FOREST_DEFAULTS = dict(
    numTrees=100, maxDepth=8, maxBins=32, impurity="gini", featureSubsetStrategy="auto",
    subsamplingRate=1.0, bootstrap=True, minInstancesPerNode=1, minInfoGain=0.0, seed=42,
)

# Execution settings that do not change the fitted forest: keep each row's
# current node between levels instead of re-walking the trees (checkpointed
# every 10 levels into the session's checkpoint folder).
FOREST_EXECUTION = dict(cacheNodeIds=True, checkpointInterval=10)

# Hyperparameters reported for a fitted forest, in this order.
REPORTED_PARAMS = ["numTrees", "maxDepth", "impurity", "maxBins", "seed", "featureSubsetStrategy",
                   "subsamplingRate", "minInstancesPerNode", "minInfoGain", "bootstrap"]


def forest(num_trees: int = 100, max_depth: int = 8, label: str = "label",
           **overrides) -> RandomForestClassifier:
    params = {**FOREST_DEFAULTS, **FOREST_EXECUTION, "numTrees": num_trees, "maxDepth": max_depth,
              **overrides}
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=label, **params)


def logistic_pipeline(features: list[str] | None = None, max_iter: int = 500,
                      tol: float = 1e-6) -> Pipeline:
    """Multinomial logistic regression without regularisation, on standardised features.

    L-BFGS runs until the relative change of the loss falls below ``tol``
    (or ``max_iter`` iterations).
    """
    lr = LogisticRegression(featuresCol=FEATURES, labelCol="label", family="multinomial",
                            regParam=0.0, elasticNetParam=0.0, maxIter=max_iter, tol=tol)
    return Pipeline(stages=[assembler(features), standardiser(), lr])


def canonical_input(df: DataFrame, key: str = "sample_id", rows: int | None = None,
                    rows_per_partition: int = 50_000, min_partitions: int = 8,
                    max_partitions: int = 10_000) -> DataFrame:
    """The rows hash-partitioned on ``key`` and sorted within partitions.

    The partition count depends only on the number of rows, so the same
    rows give the same layout however they were read. ``key`` must be
    unique (training rows are distinct samples).
    """
    n = rows if rows is not None else df.count()
    parts = min(max_partitions, max(min_partitions, math.ceil(n / rows_per_partition)))
    return df.repartition(parts, key).sortWithinPartitions(key)


def fit_grade_model(train: DataFrame, num_trees: int = 100, max_depth: int = 8,
                    features: list[str] | None = None, reproducible: bool = True,
                    class_weights: dict[int, float] | None = None, grown: Grown | None = None,
                    **overrides) -> PipelineModel:
    """Fit assembler, standardiser and forest in that order; with ``reproducible`` on the canonical layout.

    The standardiser and the forest pass over the rows several times, so the
    laid-out rows are kept until the fit ends. ``class_weights`` says how much a
    row of each grade counts, by default 1. ``grown`` lets fits to the same rows that
    differ in the number of trees alone share their trees.
    """
    data = canonical_input(train).persist(StorageLevel.MEMORY_AND_DISK) if reproducible else train
    try:
        assemble, scaler = fit_standardiser(data, features)
        rows = scaler.transform(assemble.transform(data))
        grown = grow_forest(rows, forest(num_trees, max_depth, **overrides), class_weights, grown)
        return PipelineModel([assemble, scaler, grown])
    finally:
        if reproducible:
            data.unpersist()


def forest_stage(model: PipelineModel):
    return model.stages[-1]
