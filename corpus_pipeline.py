"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before has written, so a lost executor or a
restarted job goes on from the last finished stage's files. Decisions reach the
texts where they lie wherever a rule per row or a small table can say them. Stages
that join tell rows apart by keys of their own, as ``doc_id`` may be null or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import jaccard, line_runs, mixing, packing, quality
from cellar.llm.tables import (
    ROW_KEY, by_row_key, documents, may_be_among, stored, with_row_keys)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules together find good."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return quality.judge_documents(rows, keep=["document"]).where("kept").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without line runs that occur earlier; whole copies, left without words, go."""
    cut = line_runs.drop_repeated_runs(docs)
    return (cut.where((F.col("removed_lines") == 0) | F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    keyed = with_row_keys(docs)
    later = stored(jaccard.alike_documents(by_row_key(keyed)).where("doc_id <> component_id")
                   .select(F.col("doc_id").alias(ROW_KEY)), "later-copies")
    rows = keyed.withColumn("may_go", may_be_among(later))
    kept = rows.where("may_go").join(later, ROW_KEY, "left_anti")
    return rows.where("not may_go").unionByName(kept).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each copy a row."""
    docs = with_row_keys(docs)
    columns = [c for c in docs.columns if c != ROW_KEY]
    sized = mixing.document_words(docs.select(
        F.col(ROW_KEY).alias("doc_id"), "source", "text", F.struct(*columns).alias("document")),
        keep=["document"])
    rule = mixing.mixing_rule(stored(sized.drop("document"), "words"), mixing.repeating_weights)
    return (mixing.with_copies(sized, rule)
            .select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select("document.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.pack_table(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
