"""Collocations against counting every sequence, on made-up texts."""

import random
import re
from collections import Counter

import pyarrow as pa

from cellar.llm import phrases

WORDS = ["new", "York", "CITY", "of", "the", "a", "été", "x-ray", "In", "ſo", " ", "don't", "#"]
ENDS = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "! ", " ;", "\r\n"]


def _plain(rows, min_count, top):
    found, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                found.setdefault(lang, Counter()).update(zip(*[words[i:] for i in range(k)]))
    rows = []
    for lang, f in found.items():
        kept = []
        for p, a in f.items():
            longer = [n for q, n in f.items() if len(q) > len(p) and n >= min_count
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if len(p) > 1 and a >= min_count and not any(100 * n >= 50 * a for n in longer):
                score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s)
                 for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(rows)


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["en", "fr", None, "und"]),
             "".join(w + rng.choice(ENDS) for w in rng.choices(WORDS, range(1, 14), k=rng.randrange(90))))
            for _ in range(220)]
    rows += [("en", None), (None, ""), ("de", "two words"), ("fr", " \n.. ,"), *rows[:40]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "lang string, text string, phrase string, n int").repartition(3)
    want = _plain(rows, 10, 25)
    assert len(want) == 75
    for limits in ({}, {"burst": 10, "capacity": 60}):
        found = phrases.collocations(docs, top=25, **limits)
        assert sorted(map(tuple, found.collect())) == want


def test_long_texts_are_counted_in_steps(monkeypatch):
    text = "".join(w + e for w, e in zip(random.Random(6).choices("abcdefgh", k=3000),
                                         random.Random(7).choices([" ", " ", " ", " ", ". "], k=3000)))
    batch = pa.RecordBatch.from_pydict({"lang": [b"en", b"fr"], "text": [text.encode(), b"a b c"]})
    want = Counter({("en", ""): 3000, ("fr", ""): 3})
    for lang, t in (("en", text), ("fr", "a b c")):
        for piece in t.split("."):
            for k in (1, 2, 3):
                want.update((lang, " ".join(p)) for p in zip(*[piece.split()[i:] for i in range(k)]))
    monkeypatch.setattr(phrases, "SLICE_BYTES", 900)
    monkeypatch.setattr(phrases, "STEP_WORDS", 7)
    for burst, capacity in ((3, 5), (20, 100), (10 ** 6, 10 ** 6)):
        counts, found = phrases.TaskCounts([1, 2, 3], None, burst, capacity), Counter()
        rows = [r for part in phrases._slices(batch) for r in counts.add(*part)]
        for r in [*rows, *counts.finish()]:
            for lang, phrase, n in zip(*(c.to_pylist() for c in r.columns)):
                found[lang, phrase] += n
        assert found == want


def test_scores_beyond_64_bits_and_ties(spark):
    big = 3_000_000_000_000
    counts = spark.createDataFrame(
        [("en", "a b c", big), ("en", "a", big + 1), ("en", "b c", big + 1), ("en", "a b", big + 1),
         ("en", "b", 2 * big), ("en", "c", big + 1)], "lang string, phrase string, n long")
    found = {r.phrase: r for r in phrases.scored_phrases(counts).collect()}
    assert (found["a b c"].score, found["a b c"].l) == (1000000 * big ** 2 // (big + 1) ** 2, big + 1)
    assert found["a b"].score == 1000000 * (big + 1) ** 2 // ((big + 1) * 2 * big)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
