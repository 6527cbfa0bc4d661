"""Passages just below, at and above the length that counts as repeated, made up for the test."""

import random
from collections import Counter

from cellar.llm import repeats


def test_passages_around_400_bytes(spark):
    rng = random.Random(12)

    def text(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))

    texts = []
    for size in (399, 400, 401, 700):
        passage = text(size)
        texts += [f"{text(150)}<{passage}>{text(90)}", f"{text(40)}[{passage}]{text(230)}"]
    texts.append(text(900))
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: bytes(r.kept).decode() for r in repeats.cut_repeats(docs).collect()}
    for i, t in enumerate(texts):
        gone = {j for s in range(len(t) - 399) if seen[t[s:s + 400]] > 1 for j in range(s, s + 400)}
        assert found[i] == "".join(c for j, c in enumerate(t) if j not in gone)
        assert len(gone) == (0, 0, 400, 400, 401, 401, 700, 700, 0)[i]
