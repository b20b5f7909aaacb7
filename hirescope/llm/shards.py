"""Reproducible shuffles of a table into shards, with places that can be computed.

Rows are numbered in the order of their ids.  A Feistel network turns a row number into another one below the
next power of four; numbers beyond the table are sent through it again (cycle walking) until they fall inside.
This is a permutation of the row numbers that needs no table: the shard and slot of any row, and the row in any
slot, follow from the number of rows, the number of shards and the seed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.ordering import ordered_ids
from hirescope.llm.carried import packed, unpacked

ROUNDS = 6


def scrambled(half: np.ndarray, key: np.uint64) -> np.ndarray:
    """A hash of 64-bit numbers."""
    mixed = (half ^ key) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def permuted(numbers: np.ndarray, count: int, seed: int, back: bool = False) -> np.ndarray:
    """Where a shuffle of ``count`` rows puts the rows ``numbers`` (from 0), or with ``back`` which rows stand there."""
    bits = np.uint64(max(1, -(-(count - 1).bit_length() // 2)))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)

    def network(values: np.ndarray) -> np.ndarray:
        left, right = values >> bits, values & mask
        for key in reversed(keys) if back else keys:
            if back:
                left, right = right ^ scrambled(left, key) & mask, left
            else:
                left, right = right, left ^ scrambled(right, key) & mask
        return left << bits | right

    places = network(np.asarray(numbers, np.uint64))
    while (outside := places >= count).any():
        places[outside] = network(places[outside])
    return places.astype(np.int64)


def rows_in(shard: int, slots: np.ndarray, count: int, shards: int, seed: int = 0) -> np.ndarray:
    """The row numbers (from 0, in the order of the ids) that stand in these slots of a shard."""
    return permuted(np.asarray(slots) * shards + shard, count, seed, back=True)


def deal_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``docs`` with a random ``shard`` (from 0) and ``slot`` (from 0, without gaps) for every row.

    The sizes of shards differ by one row at most.  The same doc_ids, ``shards`` and ``seed`` always give the same
    places, however the table is stored.  Rows with equal or null doc_ids are told apart by their content; whole
    copies may swap places.  All rows and columns are kept, but for columns named shard or slot, which are replaced.
    Select the columns that you need first: they are all sorted by doc_id once.
    """
    docs = docs.drop("shard", "slot")
    rows = packed(docs, "doc_id").withColumn("content", F.xxhash64("carried"))
    numbered = ordered_ids(rows, ["doc_id", "content"], "number", start=0)
    count = numbered.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, seed))

    placed = numbered.withColumn("place", place("number"))
    return placed.select(*unpacked(docs.columns, "doc_id"), (F.col("place") % shards).cast("int").alias("shard"),
                         F.call_function("div", F.col("place"), F.lit(shards)).alias("slot"))


def write_shards(dealt: DataFrame, folder: str) -> None:
    """Write a dealt table as ``folder``/shard=N/, the part files of a shard in the order of their slots."""
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
