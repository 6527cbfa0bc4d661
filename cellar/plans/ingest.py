"""Ingest of delivered sample files and validation of sample records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.grades import is_finite
from cellar.operators.reshape import valid_value
from cellar.schema import DELIVERED_FIELDS, MEASUREMENTS, SAMPLE_COLUMNS
from cellar.session import dataset_path, path_exists
from cellar.sources import tables
from cellar.sources.delimited import classify_lines, is_clean, parse_lines

INGEST_COLUMNS = ["file_name", "line_no", "field_count", *DELIVERED_FIELDS]


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines as rows of the declared 12-double schema, headers skipped."""
    return parse_lines(tables.sample_lines(spark, tables_dir), keep_lineage=False)


def ingest_lines(spark: SparkSession, lines: DataFrame, output_path: str,
                 quarantine_path: str) -> DataFrame:
    """Parse a line table and add files not seen before to the parsed and quarantine tables.

    Files already present in the parsed table are skipped, so rerunning on
    the same files adds no rows. New files form one batch, numbered after those
    the parsed table holds. Quarantined lines (field count other than 12 or any
    unparsable field) are written first, then the parsed rows, each to
    ``batch=<number>`` replacing that folder: a run after a failure between or
    during the writes has the same number, also when more files have arrived
    since, and so replaces what the failed one left.
    """
    parsed = parse_lines(lines)
    batch, started = 0, path_exists(spark, output_path)
    if started:
        table = spark.read.parquet(output_path)
        batch = (table.agg(F.max("batch")).first()[0] or 0) + 1
        parsed = parsed.join(table.select("file_name").distinct(), "file_name", "left_anti")
    parsed = parsed.select(*INGEST_COLUMNS)
    if not started or not parsed.isEmpty():
        parsed.where(~is_clean(parsed)).write.mode("overwrite").parquet(
            f"{quarantine_path.rstrip('/')}/batch={batch}")
        parsed.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch={batch}")
    return spark.read.parquet(output_path).select(*INGEST_COLUMNS)


def ingest_sample_files(spark: SparkSession, tables_dir: str,
                        output_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Parse the delivered lines into typed rows with file and line lineage."""
    out = output_path or dataset_path(spark, tables_dir, "ingested_samples")
    quarantine = quarantine_path or dataset_path(spark, tables_dir, "ingest_quarantine")
    return ingest_lines(spark, tables.sample_lines(spark, tables_dir), out, quarantine)


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, blank lines, rows, clean and partial rows."""
    lines = tables.sample_lines(spark, tables_dir)
    kinds = classify_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank"))
    parsed = parse_lines(lines)
    rows = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_clean(parsed)).alias("clean"))
    j = kinds.join(rows, "file_name", "left")
    r = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("clean"), F.lit(0)).cast("long")
    return j.select("file_name", "lines", "blank", r.alias("rows"), c.alias("clean"),
                    (r - c).alias("partial"), F.try_divide(c, r).cast("double").alias("clean_share"))


# Validation rules, in the order their reasons are reported.
REASONS = ["duplicate", "missing_measurement", "out_of_range", "bad_label"]


_COPY_CHUNK = 100_000


def validation_reasons(samples: DataFrame, spread_partitions: int | None = None,
                       copy_chunk: int = _COPY_CHUNK) -> DataFrame:
    """Each whole sample row with ``valid`` and its broken rules; repeated rows kept.

    Rows sharing a sample_id are identical, so the table is first reduced to
    (row, copies) with a partial aggregate, and each row is then emitted
    ``copies`` times, all but one flagged 'duplicate'. No sample's copies
    are sorted or gathered in memory: a row with more than ``copy_chunk``
    copies is emitted in chunks spread round-robin over ``spread_partitions``
    (default: the session's shuffle partitions).
    """
    keys = samples.columns
    per_row = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    # A row with very many copies is cut into chunks that are spread
    # round-robin over tasks before the copies are emitted, so no single task
    # writes out a hot sample; ordinary rows are emitted where they are.
    chunk = F.lit(copy_chunk)
    small = per_row.where(F.col("copies") <= chunk).select(
        *keys, F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("k"))
    starts = per_row.where(F.col("copies") > chunk).select(*keys, "copies", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / chunk).cast("long"))).alias("c"))
    parts = spread_partitions or int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = starts.repartition(parts)
    first = F.col("c") * chunk + 1
    last = F.least((F.col("c") + 1) * chunk, F.col("copies"))
    big = starts.select(*keys, F.explode(F.sequence(first, last)).alias("k"))
    expanded = small.unionByName(big)
    # Range rules look at present values only; a NaN is a missing measurement.
    missing = F.lit(False)
    negative = F.lit(False)
    for m in MEASUREMENTS:
        missing = missing | F.col(m).isNull() | F.isnan(F.col(m))
        negative = negative | F.coalesce(valid_value(F.col(m)) < 0, F.lit(False))
    density, ph = valid_value(F.col("density")), valid_value(F.col("pH"))
    out_of_range = (F.coalesce(negative, F.lit(False))
                    | F.coalesce((density < 0.98) | (density > 1.01), F.lit(False))
                    | F.coalesce((ph < 2) | (ph > 5), F.lit(False)))
    q = F.col("quality")
    bad_label = (F.col("dataset") != "unlabelled") & ~(is_finite(q) & (q >= 0) & (q < 10))
    flags = [F.col("k") > 1, missing, out_of_range, F.coalesce(bad_label, F.lit(False))]
    reasons = F.filter(F.array(*[F.when(f, F.lit(r)) for f, r in zip(flags, REASONS)]),
                       lambda x: x.isNotNull())
    return expanded.select(*keys, (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def validate_samples(spark: SparkSession, tables_dir: str, clean_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Split sample records into a clean table and a quarantine with reasons.

    The checked rows are computed once and written whole; the quarantine
    (invalid rows with their reasons), the reason counts and the clean table
    (valid rows) are filtered from that written table. Returns one checked row
    per sample row, repeats included.
    """
    samples = tables.wine_samples(spark, tables_dir)
    base = dataset_path(spark, tables_dir, "validation")
    quarantine = quarantine_path or os.path.join(base, "quarantine")
    clean = clean_path or os.path.join(base, "clean")
    validation_reasons(samples).write.mode("overwrite").parquet(os.path.join(base, "checked"))
    checked = spark.read.parquet(os.path.join(base, "checked"))
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine)
    (spark.read.parquet(quarantine).select(F.explode("reasons").alias("reason"))
     .groupBy("reason").count().write.mode("overwrite").parquet(os.path.join(base, "reason_counts")))
    checked.where("valid").select(*SAMPLE_COLUMNS).write.mode("overwrite").parquet(clean)
    return checked.select("sample_id", "dataset", "valid", "reasons")


# The same results as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _field_sql(i: int) -> str:
    f = f"trim(f[{i}], ' \t')"
    return f"CASE WHEN regexp_full_match({f}, '{_NUM}') THEN TRY_CAST({f} AS DOUBLE) END"


PARSED_LINES_SQL = """
WITH l AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, '\\r$', ''), ';') AS f
  FROM sample_lines
  WHERE line_no <> 1 AND regexp_replace(line, '[ \\t\\r]', '', 'g') <> ''
), p AS (
  SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS field_count,
""" + ",\n".join(f"    {_field_sql(i + 1)} AS {name}" for i, name in enumerate(DELIVERED_FIELDS)) + """
  FROM l
)
"""

CSV_SCAN_SQL = PARSED_LINES_SQL + "SELECT " + ", ".join(DELIVERED_FIELDS) + " FROM p"

INGEST_SAMPLE_FILES_SQL = PARSED_LINES_SQL + "SELECT * FROM p"

FILE_INGEST_SUMMARY_SQL = PARSED_LINES_SQL + """
, k AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE line_no <> 1 AND regexp_replace(line, '[ \\t\\r]', '', 'g') = '')
           AS blank
  FROM sample_lines GROUP BY file_name
), r AS (
  SELECT file_name, count(*) AS rows,
         count(*) FILTER (WHERE field_count = 12 AND """ + " AND ".join(
    f"{n} IS NOT NULL" for n in DELIVERED_FIELDS) + """) AS clean
  FROM p GROUP BY file_name
)
SELECT k.file_name, CAST(k.lines AS BIGINT) AS lines, CAST(k.blank AS BIGINT) AS blank,
       CAST(coalesce(r.rows, 0) AS BIGINT) AS rows, CAST(coalesce(r.clean, 0) AS BIGINT) AS clean,
       CAST(coalesce(r.rows, 0) - coalesce(r.clean, 0) AS BIGINT) AS partial,
       CASE WHEN coalesce(r.rows, 0) > 0 THEN r.clean / r.rows END AS clean_share
FROM k LEFT JOIN r USING (file_name)
"""

_MISSING = " OR ".join(f"{m} IS NULL OR isnan({m})" for m in MEASUREMENTS)
_NEGATIVE = " OR ".join(f"(NOT isnan({m}) AND {m} < 0)" for m in MEASUREMENTS)

VALIDATE_SAMPLES_SQL = f"""
WITH r AS (
  SELECT sample_id, dataset, {", ".join(MEASUREMENTS)}, quality,
         row_number() OVER (PARTITION BY sample_id) AS k
  FROM wine_samples
), f AS (
  SELECT sample_id, dataset,
    list_filter([
      CASE WHEN k > 1 THEN 'duplicate' END,
      CASE WHEN {_MISSING} THEN 'missing_measurement' END,
      CASE WHEN coalesce({_NEGATIVE}, false) OR coalesce(NOT isnan(density) AND (density < 0.98 OR density > 1.01), false)
                OR coalesce(NOT isnan(pH) AND (pH < 2 OR pH > 5), false) THEN 'out_of_range' END,
      CASE WHEN dataset <> 'unlabelled' AND NOT coalesce(isfinite(quality) AND quality >= 0
                AND quality < 10, false) THEN 'bad_label' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM r
)
SELECT sample_id, dataset, len(reasons) = 0 AS valid, reasons FROM f
"""
