"""Shards for training data by jump consistent hashing.

A document's shard follows from its id and the number of shards alone, without
a table of what lies where. When a shard is appended, just the share of
documents that it needs moves, and only into the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flightmart.llm.tables import stored, text_of


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key.

    A key walks through growing numbers of shards at which it would move. A
    linear congruential generator, seeded by the key, says how far each step
    goes; the last place before ``shards`` counts.
    """
    state = keys.astype(np.uint64)
    place, reach = np.zeros(len(state), np.int64), np.zeros(len(state))
    walking = np.arange(len(state))
    while len(walking):
        place[walking] = reach[walking]
        state[walking] = state[walking] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[walking] >> np.uint64(33)).astype(float) + 1
        reach[walking] = np.floor((place[walking] + 1) * (2.0**31 / draw))
        walking = walking[reach[walking] < shards]
    return place


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0 on, of a stable key."""

    @pandas_udf("int")
    def jumped(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy().view(np.uint64), shards).astype(np.int32))

    return jumped(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and place of every row of ``docs`` (doc_id, text; others are ignored).

    Returns doc_id, size (UTF-8 bytes of the text, and one for its end),
    text_crc32, law (always ``key``), shard, slot (the row's number in its
    shard, from 0 on without gaps) and grown_shard, where the row would lie
    with one more shard. Within a shard, rows of equal texts lie together. A null
    text counts as empty; rows with equal or null ids share a shard.
    """
    text = F.encode(text_of(), "UTF-8")
    rows = stored(docs.select("doc_id", text.alias("bytes")).select(
        "doc_id", (F.length("bytes") + F.lit(1)).cast("long").alias("size"), F.crc32("bytes").alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    ), "shards")
    # Ranges hold part of a shard or several; a row's number in its range, less where its shard starts there, and the
    # rows in earlier ranges make its slot. No window holds a shard.
    order = ["shard", "text_crc32", "size", "doc_id"]
    ranged = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "shard-ranges")
    runs = sorted(ranged.groupBy("shard", "range").agg(F.min("at"), F.count("*")).collect())  # shards + ranges at most
    starts, before, last = [], 0, None
    for shard, part, at, n in runs:
        before = before if shard == last else 0
        starts.append((shard, part, at - before))
        before, last = before + n, shard
    start = docs.sparkSession.createDataFrame(starts, "shard int, range int, start bigint")
    return ranged.join(F.broadcast(start), ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("at") - F.col("start")).alias("slot"),
        "grown_shard")
