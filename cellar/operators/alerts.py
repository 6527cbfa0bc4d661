"""Alerts on model versions whose latest scorings are wrong too often.

An alert is open while the share of right grades among a version's latest scorings
lies below a floor. One version may make most scorings, so its log is never ordered
in one task: scorings are numbered by a distributed sort, cut into blocks by number,
and each block also sees the last scorings before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Scorings of a version that one task looks through.
BLOCK_SCORINGS = 100_000

ORDER = ["model_version", "is_new", "scored_at", "score_id"]


def in_order(scorings: DataFrame) -> DataFrame:
    """Scorings sorted over all tasks by version, earlier batches first, with a growing ``row``.

    Write the result before using ``row``: a task that runs again may number anew.
    """
    return (scorings.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
            .withColumn("row", F.monotonically_increasing_id()))


def with_places(ordered: DataFrame) -> DataFrame:
    """Number each version's scorings from 0 as ``place``, given those of :func:`in_order`."""
    # The upper bits of a row's number name the task that gave it.
    rows = ordered.withColumn("task", F.shiftright("row", 33))
    before = (Window.partitionBy("model_version").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    runs = rows.groupBy("model_version", "task").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    starts = runs.select("model_version", "task", (
        F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_row")).alias("shift"))
    # Sorted rows give at most one run per task and one per version.
    return (rows.join(F.broadcast(starts), ["model_version", "task"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift"))


def latest_scorings(placed: DataFrame, window: int) -> DataFrame:
    """The last ``window`` scorings of each version."""
    ends = placed.groupBy("model_version").agg(F.max("place").alias("end"))
    return placed.join(F.broadcast(ends), "model_version").where(
        F.col("place") > F.col("end") - window).drop("end", "place")


def accuracy_alerts(placed: DataFrame, open_alerts: DataFrame, window: int,
                    floor: float) -> DataFrame:
    """Alerts that are open or were during the scorings with ``is_new``.

    ``placed`` holds each version's scorings (``correct`` or not) by ``place``, the
    latest ``window`` ones of earlier batches included. ``open_alerts`` are those that
    earlier batches left open; they come back, closed or not. A version with fewer
    than ``window`` scorings has no recent accuracy and no alert.
    """
    size = max(window, BLOCK_SCORINGS)
    own = F.floor(F.col("place") / size)
    late = F.col("place") % size >= size - window
    inside = Window.partitionBy("model_version", "block").orderBy("place")
    latest = inside.rowsBetween(1 - window, 0)
    recent = F.when(F.count(F.lit(1)).over(latest) == window,
                    F.sum(F.col("correct").cast("long")).over(latest) / window)
    judged = (placed.withColumn("own_block", own)
              .withColumn("block", F.explode(F.when(late, F.array(own, own + 1)).otherwise(F.array(own))))
              .withColumn("recent", recent)
              .withColumn("low", F.coalesce(F.col("recent") < floor, F.lit(False)))
              .withColumn("was_low", F.lag("low", 1, False).over(inside))
              .where("is_new and block = own_block and (low or was_low)"))
    opens = F.col("low") & ~F.col("was_low")
    # Alert 0 of a block was open before the block began.
    parts = (judged.withColumn("alert", F.sum(opens.cast("long")).over(inside))
             .groupBy("model_version", "block", "alert").agg(
                 F.min(F.when(opens, F.struct("score_id", F.col("scored_at").alias("opened_at"))))
                 .alias("opening"),
                 F.max(F.when(~F.col("low"), F.col("scored_at"))).alias("closed_at"),
                 F.min(F.when(F.col("low"), F.col("recent"))).alias("lowest")))
    earlier = open_alerts.select(
        "model_version", F.lit(-1).cast("long").alias("block"), F.lit(0).cast("long").alias("alert"),
        F.struct("score_id", "opened_at").alias("opening"), "closed_at", "lowest")
    # From here on there is one row per alert and block.
    so_far = Window.partitionBy("model_version").orderBy("block", "alert")
    return (parts.unionByName(earlier)
            .withColumn("opening", F.last("opening", ignorenulls=True).over(so_far))
            .groupBy("model_version", "opening")
            .agg(F.max("closed_at").alias("closed_at"), F.min("lowest").alias("lowest"))
            .select("model_version", "opening.score_id", "opening.opened_at", "closed_at", "lowest"))
