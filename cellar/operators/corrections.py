"""Merging the correction feed into the sample table.

Per sample the winning correction is the one with the latest ``changed_at``,
ties to the larger ``correction_id``; arrival order (``loaded_at``) does not
matter, so a late correction with an older ``changed_at`` never overrides a
newer one and applying the same feed twice changes nothing.

The winner is a grouped max over a struct ordered by (changed_at,
correction_id), a partial aggregate: a sample with very many corrections is
reduced map-side. The winners and the deduplicated base are both
hash-partitioned on ``sample_id``, so the merge join adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.operators.dedup import distinct_corrections, distinct_samples
from cellar.schema import MEASUREMENTS, QUALITY, SAMPLE_COLUMNS

VALUE_COLUMNS = MEASUREMENTS + [QUALITY]


def winning_corrections(corrections: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per sample_id: its winning correction (op normalised)."""
    c = corrections if deduplicated else distinct_corrections(
        corrections, ["correction_id", "sample_id", "op", "changed_at", *VALUE_COLUMNS])
    best = F.max(F.struct("changed_at", "correction_id", "op", *VALUE_COLUMNS)).alias("w")
    return c.groupBy("sample_id").agg(best).select("sample_id", "w.*")


def apply_winners(base: DataFrame, winners: DataFrame,
                  columns: list[str] | None = None, insert_unknown: bool = True) -> DataFrame:
    """Apply winning corrections to a base with one row per sample_id.

    A winning delete removes the sample; a winning upsert replaces quality
    and the 11 measurements (nulls included) and keeps the other columns; an
    upsert of an unknown sample inserts a row with only those values (unless
    ``insert_unknown`` is false). Adds ``corrected``: true when a correction
    applied.
    """
    cols = columns or SAMPLE_COLUMNS
    w = winners.select("sample_id", F.col("op").alias("_op"),
                       *[F.col(c).alias(f"_w_{c}") for c in VALUE_COLUMNS])
    j = base.join(w, "sample_id", "full_outer" if insert_unknown else "left")
    upsert = F.col("_op") == "upsert"
    out = []
    for c in cols:
        if c == "sample_id":
            out.append(F.col("sample_id"))
        elif c in VALUE_COLUMNS:
            out.append(F.when(upsert, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out.append(F.col("_op").isNotNull().alias("corrected"))
    return j.where(F.col("_op").isNull() | (F.col("_op") != "delete")).select(*out)


def corrected_samples(samples: DataFrame, corrections: DataFrame) -> DataFrame:
    """The sample table (one row per sample_id) with the correction feed applied."""
    base = distinct_samples(samples, SAMPLE_COLUMNS)
    return apply_winners(base, winning_corrections(corrections))


# What a table that corrections are merged into keeps of each sample's winning one.
WINNER_COLUMNS = ["changed_at", "correction_id", "deleted"]


def correctable(samples: DataFrame) -> DataFrame:
    """The sample table (one row per sample_id), ready for :func:`merge_newer`."""
    return distinct_samples(samples, SAMPLE_COLUMNS).select(
        "*", F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("correction_id"), F.lit(False).alias("deleted"))


def merge_newer(table: DataFrame, winners: DataFrame) -> DataFrame:
    """``table`` after those ``winners`` that are newer than what each sample has.

    A deleted sample stays as a marked row, so that an older upsert arriving later
    doesn't bring it back. Merging the same winners again changes nothing.
    """
    w = winners.select("sample_id", F.struct("changed_at", "correction_id").alias("_at"),
                       F.struct("op", *VALUE_COLUMNS).alias("_new"))
    newer = F.col("_at").isNotNull() & (F.col("correction_id").isNull() | (
        F.col("_at") > F.struct("changed_at", "correction_id")))
    upsert = newer & (F.col("_new.op") == "upsert")
    changed = {"changed_at": F.when(newer, F.col("_at.changed_at")).otherwise(F.col("changed_at")),
               "correction_id": F.when(newer, F.col("_at.correction_id")).otherwise(F.col("correction_id")),
               "deleted": F.when(newer, F.col("_new.op") == "delete").otherwise(F.col("deleted")),
               **{c: F.when(upsert, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in VALUE_COLUMNS}}
    return table.join(w, "sample_id", "full_outer").select(
        *[changed.get(c, F.col(c)).alias(c) for c in table.columns])


def surviving_samples(table: DataFrame) -> DataFrame:
    """The samples of a merged table that aren't deleted, with ``corrected``."""
    return table.where(~F.col("deleted")).select(
        *SAMPLE_COLUMNS, F.col("correction_id").isNotNull().alias("corrected"))


_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600_000_000


def sample_versions(samples: DataFrame, corrections: DataFrame) -> DataFrame:
    """Version history per sample: the original record, then each correction.

    Version 0 is the original (valid from measured_at); versions 1.. are the
    sample's corrections in (changed_at, correction_id) order, valid from
    changed_at. valid_to is the next version's valid_from. Corrections of
    unknown samples are left out.

    Ranking is hierarchical so that a sample with very many corrections is
    never sorted in one task: per sample, hour groups get a running offset
    (a window over at most the hours of the data's span); per (sample, hour),
    second groups get a running offset (at most 3,600 rows); corrections are
    numbered within (sample, second), where only exact ties on the second
    meet.
    """
    base = distinct_samples(samples, ["sample_id", "measured_at", *VALUE_COLUMNS])
    measurements = F.array(*[F.col(m) for m in MEASUREMENTS])
    c = distinct_corrections(corrections, ["correction_id", "sample_id", "op", "changed_at",
                                           *VALUE_COLUMNS])
    micros = F.unix_micros("changed_at")
    c = (c.join(base.select("sample_id"), "sample_id", "left_semi")
         .withColumn("second", F.floor(micros / F.lit(_MICROS_PER_SECOND)))
         .withColumn("hour", F.floor(micros / F.lit(_MICROS_PER_HOUR))))

    def running(df, part, order):
        w = Window.partitionBy(*part).orderBy(order)
        return (df.withColumn("offset", F.coalesce(F.sum("n").over(
                    w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .withColumn("next_from", F.lead("first_from").over(w)))

    seconds = c.groupBy("sample_id", "hour", "second").agg(
        F.count(F.lit(1)).alias("n"), F.min("changed_at").alias("first_from"))
    hours = seconds.groupBy("sample_id", "hour").agg(
        F.sum("n").alias("n"), F.min("first_from").alias("first_from"))
    hours = running(hours, ["sample_id"], "hour").select(
        "sample_id", "hour", F.col("offset").alias("hour_offset"),
        F.col("next_from").alias("next_hour_from"))
    seconds = (running(seconds, ["sample_id", "hour"], "second")
               .join(hours, ["sample_id", "hour"])
               .select("sample_id", "second",
                       (F.col("hour_offset") + F.col("offset")).alias("offset"),
                       F.coalesce("next_from", "next_hour_from").alias("next_from")))

    in_second = Window.partitionBy("sample_id", "second").orderBy("changed_at", "correction_id")
    ranked = (c.withColumn("rn", F.row_number().over(in_second))
              .withColumn("next_local", F.lead("changed_at").over(in_second))
              .join(seconds, ["sample_id", "second"]))
    deleted = F.col("op") == "delete"
    versions = ranked.select(
        "sample_id", (F.col("offset") + F.col("rn")).cast("int").alias("version"),
        "correction_id", F.col("changed_at").alias("valid_from"),
        F.coalesce("next_local", "next_from").alias("valid_to"),
        deleted.alias("deleted"),
        F.when(~deleted, F.col(QUALITY)).alias("quality"),
        F.when(~deleted, measurements).alias("measurements"))

    first = c.groupBy("sample_id").agg(F.min("changed_at").alias("valid_to"))
    originals = base.join(first, "sample_id", "left").select(
        "sample_id", F.lit(0).alias("version"), F.lit(None).cast("long").alias("correction_id"),
        F.col("measured_at").alias("valid_from"), "valid_to", F.lit(False).alias("deleted"),
        F.col(QUALITY).alias("quality"), measurements.alias("measurements"))
    return originals.unionByName(versions)


def samples_known_at(samples: DataFrame, corrections: DataFrame, as_of) -> DataFrame:
    """The sample table as known at ``as_of`` (a timestamp literal or Column).

    Samples received by then, with the corrections that had both taken effect
    and arrived by then; corrections of samples not yet received are ignored.
    """
    t = F.lit(as_of) if not hasattr(as_of, "alias") else as_of
    base = distinct_samples(samples.where(F.col("received_at") <= t),
                            ["sample_id", *VALUE_COLUMNS])
    c = distinct_corrections(
        corrections.where((F.col("changed_at") <= t) & (F.col("loaded_at") <= t)),
        ["correction_id", "sample_id", "op", "changed_at", *VALUE_COLUMNS])
    winners = winning_corrections(c, deduplicated=True)
    merged = apply_winners(base, winners, ["sample_id", *VALUE_COLUMNS], insert_unknown=False)
    return merged.select("sample_id", QUALITY,
                         F.array(*[F.col(m) for m in MEASUREMENTS]).alias("measurements"),
                         "corrected")


def orphans(corrections: DataFrame, samples: DataFrame) -> DataFrame:
    """Distinct corrections (op normalised) whose sample_id no sample row has.

    Known samples are taken once per delivery (sample_id, received_at),
    which copies share, so both sides reach the anti-join straight from a
    shuffle on sample_id and adaptive execution can split the partition of
    a sample with very many corrections.
    """
    c = distinct_corrections(corrections, ["correction_id", "sample_id", "op", "changed_at"])
    known = samples.select("sample_id", "received_at").distinct().select("sample_id")
    return c.join(known, "sample_id", "left_anti").select(
        "correction_id", "sample_id", "op", "changed_at")
