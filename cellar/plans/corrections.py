"""Jobs over the correction feed: merge, history, as-of view, orphans, grade moves."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.grades import graded_label
from cellar.operators.corrections import (
    corrected_samples, orphans, sample_versions, samples_known_at, winning_corrections)
from cellar.operators.dedup import distinct_samples
from cellar.schema import MEASUREMENTS, SAMPLE_COLUMNS
from cellar.session import dataset_path
from cellar.sources import tables

DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def apply_corrections(spark: SparkSession, tables_dir: str,
                      output_path: str | None = None) -> DataFrame:
    """Write the sample table with the correction feed merged in, and return it.

    The merged table is rewritten whole at ``output_path``; the result only
    depends on the inputs, so a rerun after a stop writes the same table.
    """
    path = output_path or dataset_path(spark, tables_dir, "samples_corrected")
    merged = corrected_samples(tables.wine_samples(spark, tables_dir),
                               tables.sample_corrections(spark, tables_dir))
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*SAMPLE_COLUMNS, "corrected")


def sample_history(spark: SparkSession, tables_dir: str,
                   output_path: str | None = None) -> DataFrame:
    """Write every sample's version history with validity intervals, and return it."""
    path = output_path or dataset_path(spark, tables_dir, "sample_history")
    hist = sample_versions(tables.wine_samples(spark, tables_dir),
                           tables.sample_corrections(spark, tables_dir))
    hist.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def samples_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The sample table as it was known at ``as_of``."""
    return samples_known_at(tables.wine_samples(spark, tables_dir),
                            tables.sample_corrections(spark, tables_dir), as_of)


def orphan_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections naming a sample_id the sample table does not have."""
    return orphans(tables.sample_corrections(spark, tables_dir),
                   tables.wine_samples(spark, tables_dir))


def grade_change_after_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of original label against corrected label, for samples upserted."""
    base = distinct_samples(tables.wine_samples(spark, tables_dir), ["sample_id", "quality"])
    winners = winning_corrections(tables.sample_corrections(spark, tables_dir))
    ups = winners.where(F.col("op") == "upsert").select(
        "sample_id", F.col("quality").alias("new_quality"))
    moved = base.join(ups, "sample_id", "inner")
    return (moved.select(graded_label("quality").alias("old_label"),
                         graded_label("new_quality").alias("new_label"))
            .groupBy("old_label", "new_label").agg(F.count(F.lit(1)).alias("samples")))


# The same results as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
_M = ", ".join(MEASUREMENTS)

WINNERS_SQL = f"""
WITH base AS (SELECT DISTINCT * FROM wine_samples),
c AS (
  SELECT DISTINCT correction_id, sample_id, lower(trim(op, ' \t\n\r')) AS op, changed_at,
         loaded_at, {_M}, quality
  FROM sample_corrections
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id
                                 ORDER BY changed_at DESC, correction_id DESC) AS rn
    FROM c) WHERE rn = 1
)
"""

_PICK = ",\n  ".join(
    f"CASE WHEN w.op = 'upsert' THEN w.{m} ELSE b.{m} END AS {m}" for m in MEASUREMENTS + ["quality"])

APPLY_CORRECTIONS_SQL = WINNERS_SQL + f"""
SELECT coalesce(b.sample_id, w.sample_id) AS sample_id, b.winery_id, b.lot_code, b.color, b.vintage,
  b.dataset, b.measured_at, b.received_at,
  {_PICK},
  b.lab_note, w.sample_id IS NOT NULL AS corrected
FROM base b FULL OUTER JOIN w ON b.sample_id = w.sample_id
WHERE w.op IS NULL OR w.op <> 'delete'
"""

SAMPLE_HISTORY_SQL = WINNERS_SQL + f"""
, v AS (
  SELECT sample_id, 0 AS kind, CAST(NULL AS BIGINT) AS correction_id, measured_at AS valid_from,
         false AS deleted, quality, [{_M}] AS measurements
  FROM base
  UNION ALL
  SELECT c.sample_id, 1, c.correction_id, c.changed_at, c.op = 'delete',
         CASE WHEN c.op = 'delete' THEN NULL ELSE c.quality END,
         CASE WHEN c.op = 'delete' THEN NULL ELSE [{', '.join('c.' + m for m in MEASUREMENTS)}] END
  FROM c WHERE c.sample_id IN (SELECT sample_id FROM base)
)
SELECT sample_id,
       CAST(row_number() OVER (PARTITION BY sample_id ORDER BY kind, valid_from, correction_id) - 1
            AS INTEGER) AS version,
       correction_id, valid_from,
       lead(valid_from) OVER (PARTITION BY sample_id ORDER BY kind, valid_from, correction_id)
         AS valid_to,
       deleted, quality, measurements
FROM v
"""

SAMPLES_AS_OF_SQL = f"""
WITH base AS (SELECT DISTINCT * FROM wine_samples
              WHERE received_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
c AS (
  SELECT DISTINCT correction_id, sample_id, lower(trim(op, ' \t\n\r')) AS op, changed_at, {_M}, quality
  FROM sample_corrections
  WHERE changed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id
                                 ORDER BY changed_at DESC, correction_id DESC) AS rn
    FROM c) WHERE rn = 1
), m AS (
  SELECT b.sample_id, {_PICK}, w.sample_id IS NOT NULL AS corrected
  FROM base b LEFT JOIN w ON b.sample_id = w.sample_id
  WHERE w.op IS NULL OR w.op <> 'delete'
)
SELECT sample_id, quality, [{_M}] AS measurements, corrected FROM m
"""

ORPHAN_CORRECTIONS_SQL = """
SELECT DISTINCT correction_id, sample_id, lower(trim(op, ' \t\n\r')) AS op, changed_at
FROM sample_corrections
WHERE sample_id NOT IN (SELECT sample_id FROM wine_samples)
"""

GRADE_CHANGE_AFTER_CORRECTION_SQL = WINNERS_SQL + """
SELECT CASE WHEN isfinite(b.quality) AND b.quality >= 0 THEN CAST(trunc(b.quality) AS INTEGER) END
         AS old_label,
       CASE WHEN isfinite(w.quality) AND w.quality >= 0 THEN CAST(trunc(w.quality) AS INTEGER) END
         AS new_label,
       CAST(count(*) AS BIGINT) AS samples
FROM base b JOIN w ON w.sample_id = b.sample_id
WHERE w.op = 'upsert'
GROUP BY 1, 2
"""
