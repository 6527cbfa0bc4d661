"""Correction history ranking and streaming jobs, on small tables built here.

All sample and correction rows below are made up for these tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cellar.operators.corrections import (
    correctable, corrected_samples, merge_newer, sample_versions, surviving_samples,
    winning_corrections)
from cellar.schema import CORRECTION_SCHEMA, MEASUREMENTS, SAMPLE_SCHEMA

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _sample(i, received, quality=5.0):
    return (i, 1, "L1-2024-001", "red", 2024, "train", T0, received,
            *([1.0] * len(MEASUREMENTS)), quality, None)


def _correction(cid, sid, op, changed, loaded, quality):
    return (cid, sid, op, changed, loaded, None, *([2.0] * len(MEASUREMENTS)), quality)


def test_versions_match_brute_force(spark):
    samples = spark.createDataFrame([_sample(1, T0), _sample(1, T0), _sample(2, T0)], SAMPLE_SCHEMA)
    minute = timedelta(minutes=1)
    hour = timedelta(hours=1)
    changes = [(10, T0 + 5 * minute), (11, T0 + 5 * minute), (12, T0 + hour + minute),
               (13, T0 + 3 * hour), (14, T0 + 3 * hour + minute), (15, T0 + 30 * minute),
               (16, T0 + 2 * minute)]
    rows = [_correction(cid, 1, " Upsert", at, at, float(cid)) for cid, at in changes]
    rows.append(_correction(20, 1, "DELETE ", T0 + 4 * hour, T0 + 4 * hour, None))
    rows.append(_correction(21, 99, "upsert", T0, T0, 7.0))
    got = {(r["sample_id"], r["version"]): r for r in
           sample_versions(samples, spark.createDataFrame(rows, CORRECTION_SCHEMA)).collect()}

    ordered = sorted(changes + [(20, T0 + 4 * hour)], key=lambda c: (c[1], c[0]))
    assert got[(1, 0)]["valid_to"] == ordered[0][1].replace(tzinfo=None)
    for v, (cid, at) in enumerate(ordered, start=1):
        r = got[(1, v)]
        assert r["correction_id"] == cid
        nxt = ordered[v][1].replace(tzinfo=None) if v < len(ordered) else None
        assert r["valid_to"] == nxt
        assert r["deleted"] == (cid == 20)
    assert (2, 0) in got and got[(2, 0)]["valid_to"] is None
    assert not any(k[0] == 99 for k in got)
    assert len(got) == 1 + len(ordered) + 1


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_merge_in_two_parts_equals_one(spark):
    """The second part arrives in any order and repeats some of the first."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    samples = spark.read.parquet(f"{folder}/wine_samples.parquet")
    feed = spark.read.parquet(f"{folder}/sample_corrections.parquet")
    part = F.pmod(F.xxhash64("correction_id"), F.lit(3))
    table = correctable(samples)
    for some in (feed.where(part < 2), feed.where(part > 0)):
        table = merge_newer(table, winning_corrections(some))
    merged = surviving_samples(table)
    want = corrected_samples(samples, feed).select(*merged.columns)
    assert merged.exceptAll(want).isEmpty() and want.exceptAll(merged).isEmpty()
