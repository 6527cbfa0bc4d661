"""Hot samples are split across tasks in the score-log join and the orphan anti-join."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellar.operators.classification import metrics_of_pairs
from cellar.operators.corrections import orphans
from cellar.operators.pairs import scored_pairs
from cellar.schema import CORRECTION_SCHEMA

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def test_hot_sample_is_split(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        # Made-up scoring log: sample 7 is scored 300,000 times, 20,000 others once.
        log = spark.range(0, 320_000).select(
            F.col("id").alias("score_id"),
            F.when(F.col("id") < 300_000, F.lit(7)).otherwise(F.col("id")).alias("sample_id"),
            F.lit("v1").alias("model_version"), F.floor(F.rand(3) * 10).alias("prediction"))
        samples = spark.range(0, 320_001).select(F.col("id").alias("sample_id"),
                                                 F.lit(5.0).alias("quality"))
        df = metrics_of_pairs(scored_pairs(log, samples), ["model_version"])
        row = df.collect()[0]
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert row["n"] == 320_000
    assert "skew=true" in plan


def test_sample_with_many_corrections_is_split(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        # Made-up correction feed: sample 7 has 300,000 corrections, 20,000
        # unknown samples one each.
        cols = [f.name for f in CORRECTION_SCHEMA.fields]
        feed = spark.range(0, 320_000).select(
            F.col("id").alias("correction_id"),
            F.when(F.col("id") < 300_000, F.lit(7)).otherwise(F.col("id") + 10**9).alias("sample_id"),
            F.lit("upsert").alias("op"),
            F.timestamp_seconds(F.col("id")).alias("changed_at"),
            F.timestamp_seconds(F.col("id")).alias("loaded_at"),
            F.lit(None).cast("string").alias("reason"),
            *[F.rand(5).alias(c) for c in cols[6:]])
        samples = spark.range(0, 1000).select(F.col("id").alias("sample_id"),
                                              F.timestamp_seconds(F.lit(0)).alias("received_at"))
        df = orphans(feed, samples)
        n = len(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert n == 20_000
    assert "skew=true" in plan
