"""Spreading records over shards through a fixed number of virtual slots.

A record's slot depends on its key alone; a small versioned table says which
shard each slot belongs to. Rebalancing edits that table: only the records of
the slots it moves change shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.tables import documents, stored
from cellar.session import fresh_path

SLOTS = 8192
SLOT_MAP_SCHEMA = "virtual_slot int, shard int, bytes long, rows long, first_place long"


def virtual_slot(*key: Column, n_slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(n_slots)).cast("int")


def balanced_map(slot_bytes: dict[int, int], n_shards: int) -> dict[int, int]:
    """Slot to shard, heaviest slots first, each to the lightest shard so far."""
    shards = [(0, s) for s in range(n_shards)]
    placed = {}
    for slot in sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s)):
        load, shard = heapq.heappop(shards)
        placed[slot] = shard
        heapq.heappush(shards, (load + slot_bytes[slot], shard))
    return placed


def rebalanced_map(current: dict[int, int], slot_bytes: dict[int, int], n_shards: int,
                   tolerance: float = 0.02) -> dict[int, int]:
    """Edit a slot map for changed loads or another shard count, moving few slots.

    Slots of shards that no longer exist move first; then the fullest shard
    gives slots to the emptiest until every shard is within ``tolerance`` of
    the mean or no single move helps.
    """
    edited, loads = {}, [0] * n_shards
    members: list[set[int]] = [set() for _ in range(n_shards)]

    def put(slot: int, shard: int) -> None:
        edited[slot] = shard
        loads[shard] += slot_bytes[slot]
        members[shard].add(slot)

    homeless = []
    for slot in slot_bytes:
        shard = current.get(slot)
        if shard is None or shard >= n_shards:
            homeless.append(slot)
        else:
            put(slot, shard)
    for slot in sorted(homeless, key=lambda s: (-slot_bytes[s], s)):
        put(slot, loads.index(min(loads)))
    mean = sum(loads) / n_shards
    while True:
        high, low = loads.index(max(loads)), loads.index(min(loads))
        if loads[high] <= mean * (1 + tolerance) and loads[low] >= mean * (1 - tolerance):
            return edited
        gap = loads[high] - loads[low]
        fitting = [s for s in members[high] if 0 < slot_bytes[s] < gap]
        if not fitting:
            return edited
        slot = min(fitting, key=lambda s: (abs(gap / 2 - slot_bytes[s]), s))
        members[high].remove(slot)
        loads[high] -= slot_bytes[slot]
        put(slot, low)


def write_slot_map(spark: SparkSession, path: str, version: int, placed: dict[int, int],
                   slot_bytes: dict[int, int], slot_rows: dict[int, int]) -> DataFrame:
    """Store one version of the map; earlier versions stay readable beside it.

    ``first_place`` is the place within the shard of the slot's first record.
    """
    rows, taken = [], {}
    for slot in sorted(placed):
        shard = placed[slot]
        first = taken.get(shard, 0)
        rows.append((slot, shard, slot_bytes[slot], slot_rows[slot], first))
        taken[shard] = first + slot_rows[slot]
    table = f"{path}/version={version}"
    spark.createDataFrame(rows, SLOT_MAP_SCHEMA).coalesce(1).write.parquet(table)
    return spark.read.schema(SLOT_MAP_SCHEMA).parquet(table)


def read_slot_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    table = spark.read.schema(SLOT_MAP_SCHEMA).parquet(f"{path}/version={version}")
    return {r.virtual_slot: r.shard for r in table.collect()}


def assign_shards(records: DataFrame, key: list[str], size: str, n_shards: int,
                  map_path: str, previous_version: int | None = None,
                  n_slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``place`` (gapless in each shard) to records.

    Slot loads are summed by Spark; the driver sees at most ``n_slots`` sums.
    With ``previous_version`` the stored map is edited instead of made anew.
    ``key`` should tell records apart: rows with equal keys share a slot. Null
    keys are keys like any other, null sizes count as 0, and an empty table
    gives an empty result with an empty map.
    """
    spark = records.sparkSession
    slotted = records.withColumn("virtual_slot", virtual_slot(*[F.col(k) for k in key],
                                                              n_slots=n_slots))
    sums = (slotted.groupBy("virtual_slot")
            .agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.count("*").alias("rows"))
            .collect())
    slot_bytes = {r.virtual_slot: r.bytes for r in sums}
    slot_rows = {r.virtual_slot: r.rows for r in sums}
    if previous_version is None:
        placed = balanced_map(slot_bytes, n_shards)
    else:
        placed = rebalanced_map(read_slot_map(spark, map_path, previous_version),
                                slot_bytes, n_shards)
    slot_map = write_slot_map(spark, map_path, (previous_version or 0) + 1, placed,
                              slot_bytes, slot_rows)
    order = Window.partitionBy("virtual_slot").orderBy(*key, size)
    # The map has one row per slot, so its size is bounded by n_slots.
    return (slotted.withColumn("place_in_slot", F.row_number().over(order) - 1)
            .join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_place")),
                  "virtual_slot")
            .withColumn("place", F.col("first_place") + F.col("place_in_slot"))
            .drop("place_in_slot", "first_place"))


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 24) -> DataFrame:
    """Documents in shards of near equal bytes (text as UTF-8 plus an 8-byte id)."""
    text = F.col("text").cast("binary")
    sized = documents(spark, tables_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    placed = assign_shards(stored(sized, "sized"), ["doc_id", "text_crc32"], "size", n_shards,
                           fresh_path(spark, "llm", "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")
