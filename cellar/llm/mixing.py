"""Mixing sources to target weights with Pareto order sampling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.tables import WORD_PATTERN, documents, stored

RANK_BINS = 4096


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                  max_copies: float) -> dict[str | None, float]:
    """Share ``total`` by weight; what exceeds ``max_copies`` of a source is shared anew."""
    targets = {s: 0.0 for s in sizes}
    capped: set[str | None] = set()
    while True:
        open_ = [s for s in sizes if s not in capped]
        left = total - sum(targets[s] for s in capped)
        weight = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] = left * weights[s] / weight
        over = [s for s in open_ if targets[s] > max_copies * sizes[s]]
        if not over:
            return targets
        for s in over:
            targets[s] = float(max_copies * sizes[s])
        capped.update(over)


def _ranked(rows: DataFrame, rule: DataFrame, seed: int) -> DataFrame:
    """``rows`` with their source's line of ``rule``, their Pareto rank and its bin."""
    appeal = F.col("appeal").cast("double") if "appeal" in rows.columns else F.lit(1.0)
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(2 ** 53)
    p = F.least(F.greatest(F.col("fraction") * appeal / F.col("mean_appeal"), F.lit(1e-9)),
                F.lit(1 - 1e-9))
    rank = F.col("pareto_rank")
    return (rows.join(F.broadcast(rule), F.col("source").eqNullSafe(F.col("rule_source")))
            .withColumn("pareto_rank", (u / (1 - u)) / (p / (1 - p)))
            .withColumn("bin", F.floor(rank / (1 + rank) * RANK_BINS).cast("int")))


def mixing_rule(rows: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]],
                share: float = 1.5, max_copies: int = 2, seed: int = 42) -> DataFrame:
    """One row per source that says which of its documents a mix takes, and how often.

    ``rows`` has ``doc_id``, ``source``, ``size`` and optionally ``appeal``, a
    positive number by which documents of a source differ in their chance to be
    drawn. ``weigh`` gives each source's weight. Every document is taken whole
    as often as its source's target covers the source. For the rest, documents
    rank by random odds u/(1-u) over inclusion odds p/(1-p), and the lowest
    ranks are taken until their words meet the rest of the target to within
    half a document: up to the rule's ``last``.

    Only one sum per source reaches the driver. Ranks are first summed in fixed
    bins; documents are ordered one by one only in the bin where a source's
    target is met, so that no source, however large, is sorted in one task.
    """
    spark = rows.sparkSession
    appeal = F.col("appeal").cast("double") if "appeal" in rows.columns else F.lit(1.0)
    rows = rows.withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    sums = rows.groupBy("source").agg(
        F.sum("size").alias("n"), F.sum(appeal * F.col("size")).alias("a")).collect()
    sizes = {r.source: r.n for r in sums}
    targets = share_targets(sizes, weigh(list(sizes)), share * sum(sizes.values()), max_copies)
    plan = []
    for r in sums:
        whole = min(max_copies, int(targets[r.source] // r.n)) if r.n else 0
        rest = targets[r.source] - whole * r.n if r.n else 0.0
        plan.append((r.source, r.n, targets[r.source], whole, rest,
                     rest / r.n if r.n else 0.0, r.a / r.n if r.n else 1.0))
    plans = spark.createDataFrame(
        plan, "rule_source string, source_size long, target double, whole int, rest double, "
              "fraction double, mean_appeal double")  # one row per source

    ranked = _ranked(rows, plans, seed)
    in_order = Window.partitionBy("source").orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # At most RANK_BINS rows per source.
    bins = (ranked.groupBy("source", "bin")
            .agg(F.sum("size").alias("bin_size"), F.first("rest").alias("rest"))
            .withColumn("upto", F.sum("bin_size").over(in_order)))
    cuts = (bins.where(F.col("upto") > F.col("rest")).groupBy("source")
            .agg(F.min(F.struct("bin", (F.col("upto") - F.col("bin_size")).alias("before"))).alias("c"))
            .select(F.col("source").alias("cut_source"), F.col("c.bin").alias("cut_bin"),
                    F.col("c.before").alias("before")))
    by_rank = Window.partitionBy("source").orderBy("pareto_rank", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    taken_before = F.col("before") + F.sum("size").over(by_rank) - F.col("size") / 2
    lasts = (ranked.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("cut_source"))
                         & (F.col("bin") == F.col("cut_bin")))
             .withColumn("taken_before", taken_before)
             .where(F.col("taken_before") <= F.col("rest"))
             .groupBy("source").agg(F.max(F.struct("pareto_rank", "doc_id", "size")).alias("last"))
             .withColumnRenamed("source", "last_source"))
    return stored(plans.join(cuts, F.col("rule_source").eqNullSafe(F.col("cut_source")), "left")
                  .join(lasts, F.col("rule_source").eqNullSafe(F.col("last_source")), "left")
                  .drop("cut_source", "last_source", "before"), "mixing-rule")


def with_copies(rows: DataFrame, rule: DataFrame, seed: int = 42) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies``, decided row by row.

    The random number comes from ``doc_id`` and ``seed``, so reruns agree. Null
    sources form one source; documents of size 0 or null may have copies, which
    hold no words. Rows that share a ``doc_id`` are ranked by size next.
    """
    size = F.coalesce("size", F.lit(0)).cast("long")
    place = F.struct("pareto_rank", "doc_id", "size")
    extra = (F.when(F.col("rest") <= 0, 0)
             .when(F.col("cut_bin").isNull() | (F.col("bin") < F.col("cut_bin")), 1)
             .when((F.col("bin") == F.col("cut_bin")) & F.coalesce(place <= F.col("last"), F.lit(False)), 1)
             .otherwise(0))
    return (_ranked(rows.withColumn("size", size), rule, seed)
            .withColumn("copies", F.col("whole") + extra)
            .select(*[c for c in rows.columns if c not in ("source_size", "target", "copies")],
                    "source_size", "target", "copies"))


def mix(rows: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]],
        share: float = 1.5, max_copies: int = 2, seed: int = 42) -> DataFrame:
    """How many copies of each document a mix takes; see :func:`mixing_rule`."""
    columns = [c for c in ("doc_id", "source", "size", "appeal") if c in rows.columns]
    rows = rows.select(*columns)
    rule = mixing_rule(rows, weigh, share, max_copies, seed)
    return with_copies(rows, rule, seed).withColumn("taken", F.col("copies") * F.col("size"))


def repeating_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 5, 2, 1, 5, 2, 1, ... for the sources by code point, the null source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(ordered)}


def document_words(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words) of each document, and the columns in ``keep``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    return docs.select("doc_id", "source", size.cast("long").alias("size"), *keep)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words a mix of one and a half corpus sizes takes from every document."""
    rows = stored(document_words(documents(spark, tables_dir)), "words")
    return mix(rows, repeating_weights).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
