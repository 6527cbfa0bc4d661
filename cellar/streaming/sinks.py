"""Exactly-once micro-batch sinks for Structured Streaming jobs.

Append-only results use Spark's file sink, whose metadata log makes each
micro-batch's files visible exactly once. Results that change over time
(running counts, per-key winners) are written by ``foreachBatch`` into a
folder per batch id, replacing that folder when a batch is replayed after a
restart, so a replay never duplicates rows. Readers take the newest row per
key across batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(output_path: str, extra: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function writing each batch to ``<output>/batch_id=<id>``."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch_id={batch_id}")
        if extra is not None:
            extra(df, batch_id)
    return write


def read_batches(spark: SparkSession, output_path: str) -> DataFrame:
    """All rows written by :func:`batch_writer`, with their ``batch_id``."""
    return spark.read.parquet(output_path)


def latest_per_key(spark: SparkSession, output_path: str, keys: list[str]) -> DataFrame:
    """The row of each key from the newest batch that updated it."""
    rows = read_batches(spark, output_path)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
            .drop("_rn", "batch_id"))


def latest_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The rows of the newest batch (for complete-mode results)."""
    rows = read_batches(spark, output_path)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == last).drop("batch_id")
