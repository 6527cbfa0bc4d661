"""Calibration curves and bootstrap intervals against plain versions, on made-up scorings."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import numpy as np
import pytest

from cellar.plans import score_confidence
from cellar.schema import MEASUREMENTS, SAMPLE_SCHEMA, SCORE_LOG_SCHEMA

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _tables(spark, path, samples, scorings):
    rows = [(i, 1, None, "red", 2024, dataset, T0, T0, *[1.0] * len(MEASUREMENTS), quality, None)
            for i, (dataset, quality) in samples.items()]
    spark.createDataFrame([*rows, *rows[:9]], SAMPLE_SCHEMA).write.parquet(f"{path}/wine_samples.parquet")
    log = [(i, sample, version, T0, prediction, probability)
           for i, (sample, version, prediction, probability) in enumerate(scorings)]
    spark.createDataFrame([*log, *log[:9]], SCORE_LOG_SCHEMA).repartition(3).write.parquet(
        f"{path}/score_log.parquet")
    return str(path)


def _curve(points):
    """Adjacent violators pooled one by one: (confidence, height) in order."""
    blocks = []
    for x in sorted({x for x, _ in points}):
        own = [y for at, y in points if at == x]
        blocks.append([[x], sum(own), len(own)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            xs, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + xs, blocks[-1][1] + total, blocks[-1][2] + n]
    return [(x, total / n) for xs, total, n in blocks for x in xs]


def test_calibrated_scores_follow_the_pooled_curve(spark, tmp_path):
    rng = random.Random(1)
    samples = {i: (rng.choice(["validation", "test"]), rng.choice([0.0, 1.5, float("nan"), None]))
               for i in range(300)}
    scorings = []
    for i in range(900):
        p = round(rng.random(), 2)
        scorings.append((rng.randrange(320), rng.choice(["a", "b"]), float(p < 0.5), [1 - p, p]))
    scorings += [(1, "new", 1.0, [0.25, 0.75]), (1, "a", 7.0, [0.5, 0.5]), (1, "a", None, [1.0]),
                 (1, "a", 0.0, None), (1, "a", 0.0, [float("nan"), 0.0]), (1, "a", float("nan"), [1.0])]
    found = {r.score_id: r for r in score_confidence.calibrated_scores(
        spark, _tables(spark, tmp_path, samples, scorings)).collect()}
    assert set(found) == set(range(901)) and found[900].calibrated is None
    for version in "ab":
        points = {i: (p[int(g)], float(g == int(samples[s][1])))
                  for i, (s, v, g, p) in enumerate(scorings[:900]) if v == version and s in samples
                  and samples[s][0] == "validation" and samples[s][1] in (0.0, 1.5)}
        xs, ys = zip(*_curve([*points.values()]))
        own = sorted((r for r in found.values() if r.model_version == version),
                     key=lambda r: r.confidence)
        assert [r.calibrated for r in own] == pytest.approx(
            np.interp([r.confidence for r in own], xs, ys), abs=1e-12)
        assert all(a.calibrated <= b.calibrated for a, b in zip(own, own[1:]))
        assert sum(found[i].calibrated for i in points) == pytest.approx(sum(y for _, y in points.values()))


def _f1(s, p, t):
    return sum(2 * a * c / (a + b) for a, b, c in zip(s, p, t) if a) / sum(s)


def test_intervals_match_redrawing_samples_one_by_one(spark, tmp_path):
    rng = random.Random(2)
    samples = {i: ("test", float(rng.choice([4, 5, 5, 6]))) for i in range(400)}
    scorings = []
    for version, hit, n in (("good", 0.8, 150), ("poor", 0.4, 400), ("sure", 1.0, 3)):
        for i in range(n):
            for _ in range(1 + i % 3 * 2):
                grade = samples[i][1] if rng.random() < hit else float(rng.choice([4, 5, 6, 7]))
                scorings.append((i, version, grade, None))
    found = {r.model_version: r for r in score_confidence.f1_confidence_intervals(
        spark, _tables(spark, tmp_path, samples, scorings)).collect()}
    assert tuple(found["sure"])[1:] == (3, 9, 1.0, 1.0, 1.0)
    draws = np.random.default_rng(3)
    for version, n in (("good", 150), ("poor", 400)):
        # By sample and class: support, predicted, correct.
        counts = np.zeros((n, 3, 10))
        for i, v, grade, _ in scorings:
            if v == version:
                true = int(samples[i][1])
                counts[i, 0, true] += 1
                counts[i, 1, int(grade)] += 1
                counts[i, 2, true] += grade == true
        redrawn = [_f1(*counts[draws.integers(0, n, n)].sum(0)) for _ in range(20_000)]
        low, high = np.quantile(redrawn, [0.025, 0.975])
        r = found[version]
        assert (r.samples, r.n) == (n, counts[:, 0].sum())
        assert r.weighted_f1 == pytest.approx(_f1(*counts.sum(0)))
        assert abs(r.lower - low) < (high - low) / 10 and abs(r.upper - high) < (high - low) / 10
