"""Feature stages of the grade model: assemble, then standardise.

The assembler packs the measurements in the order given and rejects a row
with a null or NaN feature (``handleInvalid='error'``); callers select
complete rows first. The standardiser subtracts the training mean and
divides by the training sample deviation (divisor n - 1); a constant
feature maps to 0.0. Both are MLlib stages, so they run inside the fitted
pipeline on executors and are saved with the model.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.schema import MEASUREMENTS

ASSEMBLED = "assembled_features"
FEATURES = "features"


def assembler(features: list[str] | None = None) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features or MEASUREMENTS), outputCol=ASSEMBLED,
                           handleInvalid="error")


def standardiser() -> StandardScaler:
    return StandardScaler(inputCol=ASSEMBLED, outputCol=FEATURES, withMean=True, withStd=True)


def assemble(df: DataFrame, features: list[str] | None = None,
             output: str = "features") -> DataFrame:
    """Append the ordered feature list as ARRAY<DOUBLE> (complete rows only)."""
    vec = assembler(features).transform(df)
    return vec.withColumn(output, vector_to_array(F.col(ASSEMBLED))).drop(ASSEMBLED)


def fit_standardiser(df: DataFrame, features: list[str] | None = None):
    """Fit the standardiser on complete rows; returns (assembler, scaler model)."""
    asm = assembler(features)
    model = standardiser().fit(asm.transform(df))
    return asm, model


def standardise(df: DataFrame, asm: VectorAssembler, scaler_model,
                output: str = "scaled") -> DataFrame:
    """Apply a fitted standardiser; the result is ARRAY<DOUBLE> ``output``."""
    out = scaler_model.transform(asm.transform(df))
    return out.withColumn(output, vector_to_array(F.col(FEATURES))).drop(ASSEMBLED, FEATURES)
