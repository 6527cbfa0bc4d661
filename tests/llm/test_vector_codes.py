"""Vector codes against comparing every part with every entry, on made-up vectors."""

import hashlib
import math
import random

import numpy as np

from cellar.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error int"


def _plain(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and digest in plain Python."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = {i: nearest(cut[i][p], book)[1] for i in cut}
            for k in range(len(book)):
                own = [cut[i][p] for i in cut if near[i] == k]
                if own:
                    book[k] = [sum(c) // len(own) for c in zip(*own)]
    last = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    numbers = ",".join(str(x) for book in books for e in book for x in e)
    return ({i: "".join(f"{k:02x}" for _, k in v) for i, v in last.items()},
            {i: sum(d for d, _ in v) for i, v in last.items()},
            hashlib.sha256(numbers.encode()).hexdigest())


def test_codes_equal_plain_k_means(spark, tmp_path):
    rng = random.Random(4)
    middles = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(7)]
    vectors = {3 * i: [float(np.float32(m + rng.gauss(0, 0.1))) for m in rng.choice(middles)]
               for i in range(700)}
    vectors[9] = vectors[6] = vectors[3]  # equal entries at the start
    label = {i: (None, 0, 1)[i % 4 % 3] for i in vectors}
    rows = [(i, v, label[i], "x", 1) for i, v in vectors.items()]
    odd = [None, [], [float("nan")] * 16, [1.0, None] * 8, [float("-inf")] + [0.0] * 15]
    rows += [(-1 - i, v, 0, None, None) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.compress_embeddings(spark, str(tmp_path)).collect()
    codes, errors, digest = _plain(vectors)
    assert {r.vec_id: r.code for r in found} == codes and len(found) == len(codes)
    assert {r.vec_id: r.error for r in found} == errors
    assert {r.codebooks_sha256 for r in found} == {digest}
    total = {x: sum(e for i, e in errors.items() if label[i] == x) for x in (None, 0, 1)}
    assert all(r.label_error == total[label[r.vec_id]] for r in found)


def test_balls_and_rings_change_no_result():
    rng = np.random.default_rng(2)
    for _ in range(60):
        # Few distinct values give many ties.
        parts, entries = rng.integers(-4, 5, (200, 3)), rng.integers(-4, 5, (9, 3))
        want = vector_codes.nearest_entries(parts, entries)
        got = vector_codes.nearest_entries(parts, entries, rng.integers(0, 9, 200))
        assert all(np.array_equal(a, b) for a, b in zip(want, got))


def test_few_short_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.25, 1.0], None, "", 0), (2, [0.5], 3, "", 0)], SCHEMA)
    coded, books = vector_codes.compress(few)
    assert books.shape == (8, 2, 1)
    assert {r.vec_id: (bytes(r.codes)[:3], r.error) for r in coded.collect()} == {
        1: (b"\0\0\0", 0), 2: (b"\0\1\1", 0)}
    assert vector_codes.compress(few.where("vec_id > 5"))[0].count() == 0
