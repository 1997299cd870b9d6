"""Deal documents into shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone (Lamping and
Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014): there is no
ring table to keep, and when one shard is appended only the rows that now belong
to it move. Inside a shard every row gets a slot, numbered without gaps.

Defined cases: rows with a NULL key share one shard, as do rows that repeat a
key; a NULL text counts as no bytes; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.sources.tables import read_table

# Slots are numbered in this many pieces per shard, so that no task sorts a whole shard.
PIECES_PER_SHARD = 4096

SHARDS = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    bucket = np.zeros(len(state), dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        bucket[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        span = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[moving] = ((bucket[moving] + 1) * (float(1 << 31) / span)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return bucket


def shard_of(key: Column, shards: int) -> Column:
    """Shard column of any key column; the key is hashed by its value first."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(dtype=np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, key: str, shards: int, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``docs`` with its shard and a gapless slot (from 0) within the shard.

    Rows are ordered inside a shard by pieces cut from a hash of the whole row, so
    rows that repeat one key spread over many pieces. Only one count per piece is
    summed up across a shard.
    """
    columns = docs.columns
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in columns]) if columns else F.lit(0)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"),
        shard_of(F.col(f"`{key}`"), shards).alias("shard_"),
        spread.alias("order_"),
    ).withColumn("piece_", F.pmod("order_", F.lit(PIECES_PER_SHARD)).cast("int"))
    piece = Window.partitionBy("shard_", "piece_")
    numbered = rows.withColumn("within_", F.row_number().over(piece.orderBy("order_")) - 1)
    sizes = rows.groupBy("shard_", "piece_").agg(F.count(F.lit(1)).alias("n_"))
    before = Window.partitionBy("shard_").orderBy("piece_").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard_", "piece_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("offset_"))
    return numbered.join(offsets, ["shard_", "piece_"]).select(
        *[F.col("doc")[c].alias(c) for c in columns if c not in (shard, slot)],
        F.col("shard_").alias(shard),
        (F.col("offset_") + F.col("within_")).cast("long").alias(slot),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of 16, its slot there, and its shard if a 17th is appended."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
