"""Parsing of delivered delimited lines, on small line tables built here."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cellar.plans.ingest import ingest_lines, validate_samples, validation_reasons
from cellar.sources.delimited import (
    NUMBER_PATTERN, classify_lines, is_clean, parse_field, parse_lines, read_delivered_files)
from cellar.sources.tables import wine_samples

# Delivered lines and sample rows below are made up for these tests.
GOOD = "6.1;0.35;0.5;2.25;0.04;20;80;0.995;3.25;0.45;10.5;6"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parse_rules(spark):
    rows = [
        ("a.csv", 1, "﻿fixed acidity;volatile acidity;...;quality\r"),
        ("a.csv", 2, GOOD + "\r"),
        ("a.csv", 3, " \t\r"),
        ("a.csv", 4, "7,4;NA;n/a;?;-; 1.5 ;\t2e1;+.5;5.;1.0e-2;1d;6"),
        ("a.csv", 5, "1;2;3;4;5;6;7;8;9;10;11"),
        ("a.csv", 6, GOOD + ";extra"),
        ("a.csv", 7, "fixed acidity;volatile acidity;a;b;c;d;e;f;g;h;i;quality"),
        ("a.csv", 8, GOOD + "\r"),
        ("b.csv", 1, GOOD),
        ("b.csv", 2, ""),
    ]
    parsed = {r["line_no"]: r for r in parse_lines(_lines(spark, rows)).collect()
              if r["file_name"] == "a.csv"}
    assert sorted(parsed) == [2, 4, 5, 6, 7, 8]
    assert parsed[2]["quality"] == 6.0 and parsed[2]["fixed_acidity"] == 6.1
    odd = parsed[4]
    assert odd["fixed_acidity"] is None and odd["volatile_acidity"] is None
    assert odd["citric_acid"] is None and odd["residual_sugar"] is None and odd["chlorides"] is None
    assert odd["free_sulfur_dioxide"] == 1.5 and odd["total_sulfur_dioxide"] == 20.0
    assert odd["density"] == 0.5 and odd["pH"] == 5.0 and odd["sulphates"] == 0.01
    assert odd["alcohol"] is None and odd["quality"] == 6.0
    assert parsed[5]["field_count"] == 11 and parsed[5]["quality"] is None
    assert parsed[6]["field_count"] == 13 and parsed[6]["quality"] == 6.0
    assert all(parsed[7][c] is None for c in ["fixed_acidity", "quality"])
    assert parsed[8]["alcohol"] == 10.5
    kinds = {(r["file_name"], r["line_no"]): r["kind"] for r in classify_lines(_lines(spark, rows)).collect()}
    assert kinds[("a.csv", 3)] == "blank" and kinds[("b.csv", 1)] == "header"


def test_clean_rows(spark):
    rows = [("f", 1, "h"), ("f", 2, GOOD), ("f", 3, GOOD + ";x"), ("f", 4, "1;2")]
    parsed = parse_lines(_lines(spark, rows))
    clean = {r["line_no"]: r["ok"] for r in parsed.select("line_no", is_clean(parsed).alias("ok")).collect()}
    assert clean == {2: True, 3: False, 4: False}


def test_ingest_rerun_adds_nothing(spark):
    folder = tempfile.mkdtemp(prefix="cellar-ingest-")
    rows = [("f", 1, "h"), ("f", 2, GOOD), ("f", 3, "1;2"), ("g", 1, "h"), ("g", 2, GOOD)]
    out, quarantine = os.path.join(folder, "out"), os.path.join(folder, "q")
    first = ingest_lines(spark, _lines(spark, rows), out, quarantine).count()
    second = ingest_lines(spark, _lines(spark, rows), out, quarantine).count()
    assert first == second == 3
    assert spark.read.parquet(quarantine).count() == 1


def test_stopped_ingest_quarantines_lines_once(spark, monkeypatch, tmp_path):
    out, quarantine = str(tmp_path / "out"), str(tmp_path / "q")
    rows = [("f", 1, "h"), ("f", 2, "1;2")]
    ingest_lines(spark, _lines(spark, [("e", 1, "h"), ("e", 2, GOOD)]), out, quarantine)
    write, calls = DataFrameWriter.parquet, []

    def stop_at_second(self, path, *args, **kwargs):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "parquet", stop_at_second)
        with pytest.raises(RuntimeError):
            ingest_lines(spark, _lines(spark, rows), out, quarantine)
    more = rows + [("g", 1, "h"), ("g", 2, "3;4")]
    assert ingest_lines(spark, _lines(spark, more), out, quarantine).count() == 3
    assert sorted(r.file_name for r in spark.read.parquet(quarantine).collect()) == ["f", "g"]


def test_read_delivered_files_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="cellar-files-")
    with open(os.path.join(folder, "x.csv"), "w", newline="") as fh:
        fh.write("header\r\n" + GOOD + "\r\n\r\n" + GOOD + "\r\n")
    lines = read_delivered_files(spark, folder).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4]
    assert lines[2]["line"] == "\r"
    assert parse_lines(read_delivered_files(spark, folder)).count() == 2


def test_line_numbers_across_file_blocks(spark):
    folder = tempfile.mkdtemp(prefix="cellar-blocks-")
    lines = ["header\r"] + [f"{i};{GOOD}\r" for i in range(200)] + ["", " \t"]
    with open(os.path.join(folder, "big.csv"), "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "small.csv"), "w", newline="") as fh:
        fh.write("h\n" + GOOD + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_delivered_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    big = sorted((r["line_no"], r["line"]) for r in got if r["file_name"].endswith("big.csv"))
    assert big == list(enumerate(lines, start=1))
    small = sorted(r["line_no"] for r in got if r["file_name"].endswith("small.csv"))
    assert small == [1, 2]


def test_validation_reasons_keep_every_row(spark):
    cols = ("sample_id bigint, dataset string, fixed_acidity double, volatile_acidity double, "
            "citric_acid double, residual_sugar double, chlorides double, free_sulfur_dioxide double, "
            "total_sulfur_dioxide double, density double, pH double, sulphates double, alcohol double, "
            "quality double")
    ok = [6.1, 0.35, 0.5, 2.25, 0.04, 20.0, 80.0, 0.995, 3.25, 0.45, 10.5]
    rows = [
        (1, "train", *ok, 5.0), (1, "train", *ok, 5.0), (1, "train", *ok, 5.0),
        (2, "train", *ok[:10], float("nan"), 5.5),
        (3, "test", *ok[:7], 997.8, *ok[8:], -1.0),
        (4, "unlabelled", *ok, None),
        (5, "validation", *ok[:8], 0.0, *ok[9:], 10.0),
    ]
    got = validation_reasons(spark.createDataFrame(rows, cols)).collect()
    assert len(got) == 7
    # A chunk of 2 forces the path that spreads a hot sample's copies over tasks.
    spread = validation_reasons(spark.createDataFrame(rows, cols), 4, copy_chunk=2).collect()
    assert sorted((r["sample_id"], list(r["reasons"])) for r in spread) == sorted(
        (r["sample_id"], list(r["reasons"])) for r in got)
    by_id = {}
    for r in got:
        by_id.setdefault(r["sample_id"], []).append(list(r["reasons"]))
    assert sorted(by_id[1]) == [[], ["duplicate"], ["duplicate"]]
    assert by_id[2] == [["missing_measurement"]]
    assert by_id[3] == [["out_of_range", "bad_label"]]
    assert by_id[4] == [[]]
    assert by_id[5] == [["out_of_range", "bad_label"]]


def test_field_rule_matches_decimal_pattern(spark):
    # Random field texts over digits, signs, points, exponents, spaces and
    # letters of Java-only number forms; compared with the decimal pattern.
    texts = st.text(alphabet="0123456789+-.eE \tdfxINa", max_size=8)
    samples = []

    @settings(max_examples=4000, derandomize=True)
    @given(texts)
    def collect(t):
        samples.append(t)
    collect()

    df = spark.createDataFrame([(t,) for t in samples], "raw string")
    got = [r["v"] for r in df.select(parse_field(F.col("raw")).alias("v")).collect()]
    for t, v in zip(samples, got):
        core = t.strip(" \t")
        want = float(core) if re.fullmatch(NUMBER_PATTERN, core) else None
        assert v == want, (t, v, want)


def test_quarantine_and_clean_table_hold_whole_rows(spark, sf001, tmp_path):
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    checked = validate_samples(spark, sf001, clean, quarantine)
    samples = wine_samples(spark, sf001)
    kept = spark.read.parquet(clean).select(*samples.columns)
    held = spark.read.parquet(quarantine)
    assert held.count() == checked.where("not valid").count() > 0
    assert held.where("size(reasons) = 0").count() == 0
    both = kept.unionByName(held.select(*samples.columns))
    assert both.exceptAll(samples).count() == samples.exceptAll(both).count() == 0
