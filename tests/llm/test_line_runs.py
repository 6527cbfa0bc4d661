"""Repeated line runs, on texts made up for the tests."""

import random

import numpy as np

from cellar.llm import line_runs


def test_a_run_goes_whole_when_its_first_part_also_occurs_elsewhere(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [passage + "\nonly here", passage + "\na short line", "new\n" + passage + "\na short line",
             "a short line\n" + passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(docs).collect()}
    assert found == {0: texts[0], 1: "a short line", 2: "new", 3: "a short line"}


def test_every_line_of_a_run_lies_in_a_window_within_it():
    rng = random.Random(2)
    for _ in range(200):
        upto = np.cumsum([0] + [rng.choice([0, 1, 3, 8, 12]) for _ in range(12)])
        windows = line_runs.windows(upto, 10)
        assert all(upto[b] - upto[a] >= 10 for a, b in windows)
        for start in range(12):
            for stop in range(start + 1, 13):
                if upto[stop] - upto[start] >= 10:
                    held = {i for a, b in windows if start <= a and b <= stop for i in range(a, b)}
                    assert held == set(range(start, stop))


def _plain(texts, run_words):
    """Lines in a run of ``run_words`` words that occurs earlier, found by trying all runs."""
    lines = [(t or "").split("\n") for t in texts]
    seen, out = {}, []
    for doc, own in enumerate(lines):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                seen.setdefault(tuple(own[a:b]), (doc, a))
    for doc, own in enumerate(lines):
        gone = set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[a:b]) >= run_words and seen[tuple(own[a:b])] != (doc, a):
                    gone.update(range(a, b))
        out.append("\n".join(x for i, x in enumerate(own) if i not in gone))
    return out


def test_random_runs_equal_trying_all(spark):
    rng = random.Random(4)
    some = ["", "one", "two words", "a b c d", "e f g h i j k l m n o p", " \t", "x y"]
    texts = ["\n".join(rng.choices(some, k=rng.randrange(14))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "r", 3) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lines string, removed_lines int").repartition(4)
    found = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(docs, run_words=10).collect()}
    assert [found[i] for i in range(60)] == _plain(texts, 10)


def test_very_many_equal_lines_take_linear_work(spark):
    text = "the same line\n" * 100_000 + "last"
    docs = spark.createDataFrame([(1, text), (None, text), (1, "\n" * 100_000)], "doc_id long, text string")
    found = {(r.doc_id, r.removed_lines): r.text for r in line_runs.drop_repeated_runs(docs).collect()}
    assert found == {(1, 99_999): "the same line\nlast", (None, 100_001): "", (1, 0): "\n" * 100_000}
