"""Shards by jump consistent hashing: the key and the number of shards decide, without a table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewash.session import reliable_checkpoint

SLOT_GROUP_ROWS = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key.  With one more shard, keys move only into that one.

    Each key jumps ahead through ever larger shard counts; its last jump below ``shards`` counts.
    """
    keys = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = np.minimum((shard[moving] + 1) * (2.0**31 / draw), shards)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column; null keys share one shard."""

    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return shard(F.xxhash64(key.cast("string")))


def numbered_in_shards(rows: DataFrame, order: list[str], shard_col: str = "shard") -> DataFrame:
    """``rows`` with a column ``slot``: 0, 1, 2, ... within each shard, in a fixed order.

    A shard may hold a large part of all rows, so it is numbered in groups of about
    ``SLOT_GROUP_ROWS`` that many tasks share; the groups' sizes tell where each begins.
    """
    rows = reliable_checkpoint(rows)
    groups = max(1, -(-rows.count() // SLOT_GROUP_ROWS)) * 8
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = rows.groupBy(shard_col, "_group").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(shard_col).orderBy("_group")) - F.col("_n")
    starts = reliable_checkpoint(sizes.select(shard_col, "_group", before.alias("_start")))
    within = F.row_number().over(Window.partitionBy(shard_col, "_group").orderBy(*order)) - 1
    rows = rows.withColumn("_at", within).join(starts, [shard_col, "_group"])
    return rows.withColumn("slot", F.col("_start") + F.col("_at")).drop("_group", "_start", "_at")


def write_shards(rows: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write each shard as a folder of Parquet files; a large shard is written by several tasks."""
    rows.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(path)
