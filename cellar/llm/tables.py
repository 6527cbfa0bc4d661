"""Reading the corpus tables and cutting long lineages."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import fresh_path

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

ROW_KEY = "row_key"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and work
    that several of them need is done once.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` that tells all rows apart and keeps their order by ``doc_id``.

    The key is ``doc_id`` itself where that is never null and never repeated.
    Otherwise rows are numbered, those without a ``doc_id`` last, and written,
    so that every later step reads the same numbers. Tables that have keys
    already keep them.
    """
    if ROW_KEY in docs.columns:
        return docs
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        return docs.withColumn(ROW_KEY, F.col("doc_id"))
    # Rows with one doc_id are spread by their text, and equal ones at random.
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.rand(0))
    return stored(ordered.withColumn(ROW_KEY, F.monotonically_increasing_id()), "row-keys")


def by_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with their row keys in place of ``doc_id``."""
    return docs.withColumn("doc_id", F.col(ROW_KEY)).drop(ROW_KEY)


# Places of a bit table (16 MB), whatever it is filled with.
BIT_PLACES = 1 << 27


def bit_table(places: DataFrame) -> np.ndarray:
    """A table of ``BIT_PLACES`` bits, eight to a byte, with those of column ``place`` set.

    It tells what was surely never put in; anything else may share a bit by chance,
    the more often the more bits are set. Its size is the same for every input.
    """
    # Spark's bitmaps number places from 1; each holds 4096 bytes of the table.
    place = F.col("place") + 1
    bitmaps = places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(BIT_PLACES // 8, np.uint8)
    for r in bitmaps.collect():
        end = r.bucket * len(r.bits)
        table[end - len(r.bits):end] = np.frombuffer(r.bits, np.uint8)
    return table


def bits_at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bits at ``places`` are set."""
    places = places.astype(np.int64)
    return table[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0


def may_be_among(keys: DataFrame) -> Column:
    """False for nearly all rows whose ``row_key`` is not in ``keys``, true for all others.

    With it, only rows that a join can concern need to be shuffled for the join.
    """
    place = F.pmod(F.xxhash64(ROW_KEY), F.lit(BIT_PLACES))
    bits = keys.sparkSession.sparkContext.broadcast(bit_table(keys.select(place.alias("place"))))

    @F.pandas_udf("boolean")
    def look_up(places: pd.Series) -> pd.Series:
        return pd.Series(bits_at(bits.value, places.to_numpy()))
    return look_up(place)
