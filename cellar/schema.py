"""Column names and declared schemas of the laboratory tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 laboratory measurements, in the order the delivered files and the
# sample table carry them. The classifier's feature vector uses this order.
MEASUREMENTS = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
]

QUALITY = "quality"

# Positional schema of a delivered delimited file: 11 measurements, then the grade.
DELIVERED_FIELDS = MEASUREMENTS + [QUALITY]

DELIVERED_SCHEMA = T.StructType(
    [T.StructField(name, T.DoubleType(), True) for name in DELIVERED_FIELDS]
)

SAMPLE_COLUMNS = [
    "sample_id",
    "winery_id",
    "lot_code",
    "color",
    "vintage",
    "dataset",
    "measured_at",
    "received_at",
    *MEASUREMENTS,
    QUALITY,
    "lab_note",
]

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("winery_id", T.LongType()),
        T.StructField("lot_code", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("vintage", T.IntegerType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("measured_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASUREMENTS],
        T.StructField(QUALITY, T.DoubleType()),
        T.StructField("lab_note", T.StringType()),
    ]
)

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
    ]
)

CORRECTION_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASUREMENTS],
        T.StructField(QUALITY, T.DoubleType()),
    ]
)

# Dataset names used by the sample table.
TRAIN, VALIDATION, TEST, UNLABELLED = "train", "validation", "test", "unlabelled"
