"""Rows with a null or repeated ``doc_id``, made up for the tests."""

import random
from collections import Counter

import corpus_pipeline
from cellar.llm import repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _rows():
    """Clean texts: each with its own doc_id, then two without and two that share one."""
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(100)) for _ in range(44)]
    ids = [*range(40), None, None, 50, 50]
    return [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)]


def test_stages_keep_rows_without_an_id_and_one_of_equal_rows(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows + [rows[3]] * 3 + [rows[40]], SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, "")
    assert Counter(r.text for r in good.collect()) == Counter(r.text for r in docs.collect())
    for name in ("line dedup", "n-gram Jaccard join"):
        once = stages[name](spark, docs, "").select("doc_id", "text").collect()
        assert sorted(r.text for r in once) == sorted(r[1] for r in rows)
        assert {r.text: r.doc_id for r in once} == {r[1]: r[0] for r in rows}
    mixed = stages["source mixing"](spark, docs, "")
    assert mixed.columns == docs.columns
    # A mix takes one and a half times the words, and no row more than twice.
    times = Counter(r.text for r in mixed.collect())
    assert sum(times.values()) == 72 and times[rows[3][1]] <= 8 and times[rows[40][1]] <= 4


def test_equal_rows_repeat_each_other(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows + [rows[3], rows[40]], SCHEMA)
    found = repeats.cut_repeats(docs).collect()
    assert len(found) == 46
    assert Counter(r.doc_id for r in found if r.spans) == {3: 2, None: 2}
