"""Column expressions and approximate sketches, against brute-force answers."""

from __future__ import annotations

import hashlib
import math
import os
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from cellar.functions.grades import graded_label, truncated_label
from cellar.functions.time import hours_between, utc_day, utc_hour, utc_month
from cellar.functions.vectors import argmax_class, prob_at, top2_classes
from cellar.ml.tuning import hash_fold
from cellar.operators.colors import with_color_group
from cellar.plans import chemistry, wineries


def test_labels_truncate_and_reject_nan(spark):
    df = spark.createDataFrame([(5.9,), (5.5,), (-1.0,), (float("nan"),), (None,), (0.4,)], "q double")
    got = df.select(truncated_label("q").alias("t"), graded_label("q").alias("g")).collect()
    assert [r["t"] for r in got] == [5, 5, -1, None, None, 0]
    assert [r["g"] for r in got] == [5, 5, None, None, None, 0]


def test_color_groups(spark):
    # Colour spellings as a lab might type them; made up for this test.
    df = spark.createDataFrame([(" RED",), ("red",), ("Ros\u00e9",), ("Rose\u0301",), ("\twhite ",), (None,)],
                               "color string")
    got = [r["color_group"] for r in with_color_group(df).orderBy("color").collect()]
    assert sorted(g for g in got if g is not None) == ["red", "red", "rosé", "rosé", "white"]
    assert got.count(None) == 1


def test_probability_lookups(spark):
    df = spark.createDataFrame(
        [([0.1, 0.4, 0.4, 0.1], 2.0, 1), ([0.5, 0.2, 0.3], float("nan"), 5), ([0.2, 0.2, 0.6], 1.5, 0)],
        "p array<double>, pred double, label int")
    got = df.select(top2_classes("p").alias("t"), argmax_class("p").alias("a"),
                    prob_at("p", "pred").alias("c"), prob_at("p", "label").alias("l")).collect()
    assert list(got[0]["t"]) == [1, 2] and got[0]["a"] == 1.0 and got[0]["c"] == 0.4
    assert got[1]["c"] is None and got[1]["l"] is None
    assert got[2]["c"] is None and got[2]["l"] == 0.2


def test_utc_buckets(spark):
    ts = datetime(2025, 3, 31, 23, 30, 15, tzinfo=timezone.utc)
    later = datetime(2025, 4, 2, 23, 30, 15, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts, later)], "a timestamp, b timestamp")
    r = df.select(utc_day("a").alias("d"), utc_month("a").alias("m"), utc_hour("a").alias("h"),
                  hours_between("b", "a").alias("x")).first()
    assert str(r["d"]) == "2025-03-31" and str(r["m"]) == "2025-03-01"
    assert r["h"] == datetime(2025, 3, 31, 23, 0)
    assert r["x"] == 48.0


def test_hash_fold_matches_md5(spark):
    ids = [1, 42, 10000193084, 987654321012]
    got = {r["id"]: r["f"] for r in spark.createDataFrame([(i,) for i in ids], "id bigint")
           .select("id", hash_fold("id", 3, "42").alias("f")).collect()}
    for i in ids:
        want = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 3
        assert got[i] == want


def _exact(sql: str, folder: str):
    con = duckdb.connect()
    for t in ["wine_samples"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_lots(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(_exact("SELECT winery_id, count(DISTINCT lot_code) FROM wine_samples "
                        "WHERE winery_id IS NOT NULL AND lot_code IS NOT NULL GROUP BY 1", folder))
    got = {r["winery_id"]: r["lots"] for r in wineries.approx_distinct_lots(spark, folder).collect()}
    assert set(got) == set(exact)
    for w, n in exact.items():
        if n <= 20:
            assert got[w] == n
        else:
            assert abs(got[w] - n) <= 0.1 * n


def test_approx_delay_percentiles_rank_error(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    delays = {}
    for w, d in _exact("SELECT winery_id, (epoch_us(received_at) - epoch_us(measured_at)) / 3.6e9 "
                       "FROM (SELECT DISTINCT * FROM wine_samples) WHERE winery_id IS NOT NULL", folder):
        delays.setdefault(w, []).append(d)
    for r in wineries.approx_delay_percentiles(spark, folder).collect():
        values = sorted(delays[r["winery_id"]])
        n = len(values)
        assert r["n"] == n
        for q, v in [(0.5, r["p50"]), (0.95, r["p95"])]:
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - 1 <= q * n + 0.01 * n + 1 and hi + 1 >= q * n - 0.01 * n - 1


def test_approx_feature_quantiles_rank_error(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = chemistry.approx_feature_quantiles(spark, folder).where(F.col("feature") == "alcohol").collect()
    rows = _exact("SELECT lower(nfc_normalize(trim(color, ' \t\n\r'))), alcohol FROM "
                  "(SELECT DISTINCT * FROM wine_samples) WHERE alcohol IS NOT NULL AND NOT isnan(alcohol)",
                  folder)
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for r in out:
        values = sorted(by_group.get(r["color_group"], []))
        n = len(values)
        assert r["n"] == n
        if n == 0:
            continue
        rank_lo = sum(1 for x in values if x < r["value"])
        rank_hi = sum(1 for x in values if x <= r["value"])
        target = r["q"] * n
        assert rank_lo - 0.01 * n - 1 <= target <= rank_hi + 0.01 * n + 1
        assert not math.isnan(r["value"])
