"""Delivered ``;``-delimited sample files, parsed by position.

Laboratories deliver text files whose first line is a header in any
spelling, quoting or case, sometimes after a byte-order mark, followed by
lines of 11 measurements and the grade. Header names never matter: fields
bind by position to the declared schema (:data:`cellar.schema.DELIVERED_SCHEMA`).

Parsing rules, all built-in Spark expressions:

* line 1 of every file is the header and yields no row;
* a line that is empty after removing spaces, tabs and carriage returns
  yields no row;
* every other line yields one row: one trailing carriage return is dropped,
  the line is split on ``;``, and fields bind by position; missing fields
  are null and fields past the 12th are ignored;
* a field, trimmed of spaces and tabs, becomes a DOUBLE when it is an
  optionally signed decimal number with ``.`` as point and an optional
  exponent; anything else (``''``, ``NA``, ``7,4``, header words) is null.

A line table has columns ``file_name``, ``line_no`` (1-based) and ``line``.
:func:`read_delivered_files` builds it from files on storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.schema import DELIVERED_FIELDS

# An optionally signed decimal number with '.' as point and optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The characters such a number is made of. A string of only these characters
# that casts to DOUBLE is exactly a match of NUMBER_PATTERN: the cast rejects
# every other arrangement, and the Java-only forms it would accept (``1d``,
# ``Infinity``, ``NaN``, hex) need other characters.
NUMBER_CHARS = "0123456789+-.eE"

FIELD_SEPARATOR = ";"


def parse_field(raw: Column) -> Column:
    """A delivered field as DOUBLE, or null when it is not a plain number.

    Built from a character-set check and ``try_cast``, with no regular
    expression per field.
    """
    trimmed = F.trim(raw, F.lit(" \t"))
    plain = F.translate(trimmed, NUMBER_CHARS, "") == F.lit("")
    return F.when(plain, trimmed.try_cast("double"))


def is_blank(line: Column) -> Column:
    """True for a line that is empty after removing spaces, tabs and CRs."""
    return F.translate(line, " \t\r", "") == F.lit("")


def split_fields(line: Column) -> Column:
    """The line without one trailing CR, split on ';' (empty fields kept)."""
    body = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.split(body, FIELD_SEPARATOR, -1)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``: 'header' (line 1), 'blank' or 'row'."""
    kind = (F.when(F.col("line_no") == 1, "header")
            .when(is_blank(F.col("line")), "blank").otherwise("row"))
    return lines.withColumn("kind", kind)


def parse_lines(lines: DataFrame, keep_lineage: bool = True) -> DataFrame:
    """Typed sample rows from a line table, one per non-header, non-blank line.

    With ``keep_lineage`` the rows carry ``file_name``, ``line_no`` and
    ``field_count`` before the 12 value columns.
    """
    rows = classify_lines(lines).where(F.col("kind") == "row")
    fields = split_fields(F.col("line"))
    values = [parse_field(F.try_element_at(fields, F.lit(i + 1))).alias(name)
              for i, name in enumerate(DELIVERED_FIELDS)]
    if keep_lineage:
        return rows.select("file_name", "line_no", F.size(fields).alias("field_count"), *values)
    return rows.select(*values)


def is_clean(parsed: DataFrame) -> Column:
    """A parsed row with exactly 12 fields that all parsed as numbers."""
    cond = F.col("field_count") == len(DELIVERED_FIELDS)
    for name in DELIVERED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """A line table (file_name, line_no, line) from delivered files under ``path``.

    Files are read as text split only on line feeds, so carriage returns
    stay in the line as delivered. Large files are split into blocks read
    by different tasks; a line's number is its position within its block
    plus the line count of the file's earlier blocks, which comes from a
    per-block aggregate (one row per block). No file is held whole by one task.
    """
    raw = (spark.read.text(path, lineSep="\n")
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("pos"),
                   F.col("value").alias("line")))
    blocks = raw.groupBy("file_name", "block").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = raw.join(blocks.select("file_name", "block", "first_pos", "before"),
                        ["file_name", "block"])
    return numbered.select(
        "file_name", (F.col("pos") - F.col("first_pos") + F.col("before") + 1).alias("line_no"),
        "line")
