"""Large groups of short texts that share a phrase, made up for the tests."""

from pyspark.sql import functions as F

from cellar.llm import jaccard


def test_many_short_texts_are_compared_in_small_blocks(spark, monkeypatch):
    seen = []
    links_within = jaccard.links_within

    def watched(groups, contents):
        seen.append(groups.groupBy("hub").agg(
            F.count("*").alias("sets"), F.first("blocks").alias("blocks")).collect())
        return links_within(groups, contents)

    monkeypatch.setattr(jaccard, "links_within", watched)
    rows = [(i, f"thank you for your order {i // 2 * 2}" + " again" * (i % 2)) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard.alike_documents(docs).collect()
    assert len(found) == 9000 and all(r.component_id == r.doc_id for r in found)
    hubs = seen[0]
    assert max(r.sets for r in hubs) > 4000
    assert all(r.sets <= 3000 * r.blocks for r in hubs)
