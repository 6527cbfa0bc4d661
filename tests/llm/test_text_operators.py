"""Text operators against brute force on small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.llm import (
    jaccard, lattice, licenses, line_runs, mixing, packing, quality, repeats, sharding)

WORDS = [a + b for a in ("ba", "le", "mi", "no", "tu", "sa", "re") for b in ("ka", "do", "", "s", "n,")]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Plain, null, empty, blank, short, equal, near-equal, repetitive and long texts."""
    rng = random.Random(3)
    plain = [_text(rng, 90) for _ in range(12)]
    near = plain[0].split()
    near[40] = "changed"
    passage = _text(rng, 120)
    return [*plain, None, "", " \n\t", "two words", plain[1], plain[1], " ".join(near),
            plain[2] + "\n" + passage, passage + "\n" + plain[3], "same line here\n" * 80,
            _text(rng, 6000), "É ünï " * 50, plain[4] + "\nReleased under the MIT License."]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns whose names the operators use themselves."""
    rows = [(i, t, (None, "a", "b")[i % 3], 7, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, size long, words string, n long"
    ).repartition(3).cache()


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_jaccard_groups_equal_brute_force(docs, texts):
    found = _by_id(jaccard.alike_documents(docs))
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_repeated_bytes_equal_brute_force(docs, texts):
    found = _by_id(repeats.cut_repeats(docs))
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 400] for t in raw for i in range(len(t) - 399))
    for doc_id, t in enumerate(raw):
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        assert bytes(found[doc_id].kept) == bytes(b for b, g in zip(t, gone) if not g)


def test_later_line_runs_go_and_first_ones_stay(docs, texts):
    found = _by_id(line_runs.drop_repeated_runs(docs))
    assert found[12].text is None and found[13].text == ""
    assert found[1].text == texts[1] and found[16].text == found[17].text == ""
    passage = texts[19].split("\n")[1]
    assert found[19].text == texts[19] and found[20].text == texts[3 + 17].split("\n")[1] != passage \
        or found[20].text == ""
    assert found[0].source is None and found[1].words == "x"


def test_packing_is_an_exact_round_trip(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_table(docs, file, capacity=256).collect()
    filled: dict[int, list] = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    gaps: list[int] = []  # best fit one by one, longest first
    for length in sorted((r.length for r in rows), reverse=True):
        fitting = [g for g in gaps if g >= length]
        gaps.append((fitting and gaps.pop(gaps.index(min(fitting))) or 256) - length)
    assert len(filled) == len(gaps)
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *range(len(ids) % 256 or 256, len(ids), 256)]
        for r in own:
            part = ids[r.start:r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))


@pytest.mark.parametrize("room", [0, 5_000, 10**9])
def test_parts_are_encoded_like_whole_texts(monkeypatch, room):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", room)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, parts = Tokenizer.from_file(file), packing.PartEncoder(file)
    rng = random.Random(3)
    bits = ["a", "b's", "12", "!", "\u00e9", "\U0001f600", "<|endoftext|>", "<|endof", "text|>", "\x01",
            "\x1c", "\x85", "\u00a0", "\u3000", "\u200b", "\n", "\r", "\t", " ", " ", " ", "  ", "word"]
    for text in ["", "a<|endoftext|>b", *("".join(rng.choices(bits, k=rng.randrange(40)))
                                           for _ in range(3000))]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert parts.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_quality_counts_equal_brute_force(docs, texts):
    found = _by_id(quality.text_features(docs))
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_rules_learn_to_reject_symbol_texts(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, 100)) for i in range(60)]
    rows += [(100 + i, _text(rng, 100).replace(" ", "### ")) for i in range(6)]
    kept = _by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(r.kept == (i < 100) for i, r in kept.items())


def test_shards_are_gapless_and_rebalancing_moves_few_slots(docs, tmp_path):
    rows = sharding.assign_shards(
        docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size")),
        ["doc_id"], "size", 4, str(tmp_path / "map")).collect()
    for shard in range(4):
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    loads = {s: 100 + s % 7 for s in range(1000)}
    old = sharding.balanced_map(loads, 8)
    new = sharding.rebalanced_map(old, loads, 9)
    assert sum(old[s] != new[s] for s in loads) < 150
    sizes = Counter()
    for slot, shard in new.items():
        sizes[shard] += loads[slot]
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(9)
    rows = [(i, "abc"[i % 3] if i % 10 else None, rng.choice([0, None, 40, 50, 60])) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    once, again = (sorted(mixing.mix(t, mixing.repeating_weights).collect())
                   for t in (table, table.repartition(5)))
    assert once == again
    taken = Counter()
    for r in once:
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for r in once:
        assert abs(taken[r.source] - r.target) <= 60


def test_lattice_sums_over_all_segmentations():
    scores = {b"a": -1.0, b"b": -2.0, b"ab": -2.5, b"ba": -3.0}

    def total(word):
        if not word:
            return 1.0
        return sum(2.718281828459045 ** scores[p] * total(word[len(p):])
                   for p in scores if word.startswith(p))

    import math
    assert abs(lattice.forward(b"abba", scores, max(map(len, scores)))[-1] - math.log(total(b"abba"))) < 1e-12


def test_scores_count_tokens_and_give_null_texts_the_end(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = _by_id(lattice.score_texts(docs, "doc_id % 4 = 3", file))
    assert [found[i].n_tokens for i in range(len(texts))] == [
        len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) + 1 for t in texts]
    assert found[12].score == found[13].score == found[14].score < 0


def test_rows_without_id_are_learned_from(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(None, "one two"), (1, "two"), (2, "three")], "doc_id long, text string")
    found = _by_id(lattice.score_texts(docs, "doc_id = 2", rank_file))
    assert {r.train_tokens for r in found.values()} == {5}
    assert [found[i].held_out for i in (None, 1, 2)] == [False, False, True]
    assert [found[i].n_known for i in (None, 1, 2)] == [3, 2, 1]


def test_licenses_are_found_where_they_are(spark, docs, texts):
    found = licenses.find_licenses(docs, licenses.license_notices(spark)).collect()
    assert [(r.doc_id, r.license, r.containment) for r in found] == [(len(texts) - 1, "MIT", 1.0)]


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, source string, size long")
    token_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (
            jaccard.alike_documents(none), repeats.cut_repeats(none), line_runs.drop_repeated_runs(none),
            packing.pack_table(none, token_file), quality.judge_documents(none),
            mixing.mix(none, mixing.repeating_weights), lattice.score_texts(none, "false", rank_file),
            licenses.find_licenses(none, licenses.license_notices(spark)),
            sharding.assign_shards(none, ["doc_id"], "size", 3, str(tmp_path / "map"))):
        assert result.count() == 0


def test_edited_copies_are_joined_over_several_blocks(spark, monkeypatch):
    # Each copy changes a little of the one before, so far ends are alike through others only.
    rng = random.Random(11)
    words, chain = _text(rng, 120).split(), []
    for i in range(30):
        words[4 * i] = f"edit{i}"
        chain.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate(chain + [_text(rng, 120) for _ in range(5)])]
    rng.shuffle(rows)
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 500)
    found = _by_id(jaccard.alike_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].component_id for i in range(35)] == [0] * 30 + list(range(30, 35))


def test_joined_up_follows_chains_of_links():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 500, 10, 20, 510, 900)]
    assert jaccard.joined_up(sets).tolist() == [0, 1, 0, 0, 1, 5]


def test_long_texts_of_distinct_words_repeat_nothing(spark):
    """So long that the hashes packed with places are short enough to collide."""
    long = spark.range(1).select(F.col("id").alias("doc_id"), F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(3_000_000)), lambda i: F.hex(i)), " ").alias("text"))
    assert quality.text_features(long).first().n_repeat_words == 0


def test_unequal_appeal_shows_in_the_mix(spark):
    """Of 4000 equal documents in a source, those with three times the appeal come more often."""
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(10).alias("size"),
        F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("appeal"))
    taken = mixing.mix(rows, mixing.repeating_weights, share=0.25)
    found = {r.even: r.n for r in taken.where("copies > 0").groupBy(
        (F.col("doc_id") % 2 == 0).alias("even")).agg(F.count("*").alias("n")).collect()}
    assert sum(found.values()) == 1000 and abs(found[True] - 750) < 60
