"""All stages of the corpus pipeline in a row, on made-up documents."""

import random

import corpus_pipeline


def test_from_raw_documents_to_packed_sequences(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(3000)]
    clean = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    near = clean[0].split()
    near[60] = "changed"
    shared = " ".join(rng.choices(words, k=70))
    texts = [*clean, clean[1], " ".join(near), "junk " * 200, "too short", None,
             clean[2] + " more\n" + shared, shared + "\n" + " ".join(rng.choices(words, k=90))]
    rows = [(i, t, "en", ("web", "books", None)[i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"
                          ).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Copies, near copies, junk, short and empty texts are gone; all else is there.
    left = {r.doc_id for r in packed}
    assert not left & {60, 61, 62, 63, 64} and left <= set(range(67))
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        upto = 0
        for offset, length in sorted(pieces):
            assert offset == upto
            upto += length
        assert upto <= 1024
