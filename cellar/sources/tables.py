"""Readers of the laboratory's Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``. Readers select only the
columns a job needs, so Parquet column pruning and filter push-down reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def wine_samples(spark, tables_dir, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "wine_samples", columns)


def score_log(spark, tables_dir, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "score_log", columns)


def sample_corrections(spark, tables_dir, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "sample_corrections", columns)


def sample_lines(spark, tables_dir, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "sample_lines", columns)


def wineries(spark, tables_dir, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "wineries", columns)
