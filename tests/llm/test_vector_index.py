"""The vector index against brute force."""

import random

from cellar.llm import vector_index


def test_neighbours_are_exact_and_mostly_found(spark):
    rng = random.Random(1)
    vectors = {i: [rng.gauss(0, 1) for _ in range(8)] for i in range(600)}
    vectors[7] = vectors[8] = vectors[9]
    odd = [(1000, None), (1001, [0.0] * 8), (1020, [float("nan")] * 8), (1040, [None] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_index.search(table, "vec_id % 20 = 0", k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for q, ranks in found.items():
        score = {i: sum(a * b for a, b in zip(vectors[q], v)) for i, v in vectors.items() if i != q}
        best = sorted(score, key=lambda i: (-score[i], i))[:5]
        assert sorted(ranks) == [1, 2, 3, 4, 5]
        assert all(abs(score[i] - s) < 1e-9 for i, s in ranks.values())
        hits += len(set(best) & {i for i, _ in ranks.values()})
    assert hits >= 0.9 * 5 * len(found)


def test_no_usable_vector_gives_no_rows(spark):
    table = spark.createDataFrame([(20, None)], "vec_id long, embedding array<float>")
    assert vector_index.search(table, "vec_id % 20 = 0").count() == 0
