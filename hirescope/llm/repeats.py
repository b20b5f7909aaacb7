"""Find strings that stand at more than one place of a corpus, given hashes of the places."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hirescope.llm.rolling import merged

#: Slots of the filter that keeps unaffected texts out of a join: its size never depends on the data.
SLOTS = 1 << 20

#: A place is packed into one number: its start, its size, and in the last bit whether its key occurs again.
PLACES = [StructField("key", LongType()), StructField("doc_id", LongType()), StructField("place", LongType())]
NO_PLACES = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def _settle(doc_ids: np.ndarray, owner: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
            groups: np.ndarray) -> dict[str, np.ndarray]:
    """The rows that one batch sends: one for each distinct key, and merged spans of its further places."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    spans = []
    for doc in np.unique(owner[again]):
        own = slice(*np.searchsorted(owner, [doc, doc + 1]))
        a, b = merged(starts[own][again[own]], sizes[own][again[own]])
        spans.append((np.full(len(a), doc_ids[doc]), a, b - a))
    doc, start, size = (np.concatenate([s[i] for s in spans] or [np.zeros(0, np.int64)]) for i in range(3))
    # Settled spans get keys of their own, which spread them evenly.
    own_keys = (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (start.astype(np.uint64) << np.uint64(7))
    return {"key": np.concatenate([keys[first], own_keys]).view(np.int64),
            "doc_id": np.concatenate([doc_ids[owner[first]], doc]),
            "place": np.concatenate([starts[first] << 32 | sizes[first] << 1 | (counts > 1), start << 32 | size << 1 | 1]),
            "group": np.concatenate([groups[first], own_keys]).view(np.int64)}


def repeated_places(texts: DataFrame, hashes: Callable[..., tuple[np.ndarray, ...]], grouped: bool = False) -> DataFrame:
    """(doc_id, spans) with the places, packed, whose key occurs at another place too.

    ``texts`` has the columns doc_id and text, and maybe spans.  ``hashes`` takes a text as bytes, and the
    spans, and returns the key, start and size of each place.  Places whose key repeats within a batch of
    rows are settled there, and one row tells the other batches.  So a string in a third of all documents
    sends a row for each batch, not for each document.

    With ``grouped``, ``hashes`` also returns a group for each place, and the result has a second list, open:
    one place for each distinct key of every group with several keys.  Places in such a group can be
    equal in part, so the caller must look at them more closely.
    """
    schema = StructType(PLACES + [StructField("group", LongType())] * grouped)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc_id, *hashes((text or "").encode(), *spans))
                     for doc_id, text, *spans in zip(*(c.to_pylist() for c in batch.columns))]
            if found := [f for f in found if len(f[1])]:
                owner = np.repeat(np.arange(len(found)), [len(f[1]) for f in found])
                keys, starts, sizes, groups = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3, -1))
                doc_ids = np.array([f[0] for f in found], np.int64)
                rows = _settle(doc_ids, owner, keys, starts, sizes, groups if grouped else keys)
                yield from pa.table({name: rows[name] for name in schema.names}).to_batches(max_chunksize=100_000)

    places, twice = texts.mapInArrow(run, schema), F.col("place").bitwiseAND(F.lit(1)) == 1
    if not grouped:
        counted = places.withColumn("n", F.count("*").over(Window.partitionBy("key")))
        return counted.where(twice | (F.col("n") > 1)).groupBy("doc_id").agg(F.collect_list("place").alias("spans"))
    group = Window.partitionBy("group")
    follows = F.lag("key").over(group.orderBy("key")).eqNullSafe(F.col("key"))
    precedes = F.lead("key").over(group.orderBy("key")).eqNullSafe(F.col("key"))
    several = F.min("key").over(group) != F.max("key").over(group)
    judged = places.select("doc_id", "place", (twice | follows | precedes).alias("settled"),
                           (several & ~follows).alias("open"))
    return judged.where("settled OR open").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("settled"), F.col("place"))).alias("spans"),
        F.collect_list(F.when(F.col("open"), F.col("place"))).alias("open"))


def with_spans(docs: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that may have spans, joined with these, and all others.

    Only the first part is shuffled.  Documents are told apart by a slot of their id, one of ``SLOTS``, so the
    broadcast side has a fixed bound; a document that only shares a slot is joined and gets null spans.
    """
    def slot(doc_id: str):
        return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS)).cast("int")

    slots = F.broadcast(found.select(slot("doc_id").alias("slot")).distinct())
    marked = docs.withColumn("slot", slot("doc_id"))
    near = marked.join(slots, "slot", "left_semi").drop("slot")
    return near.join(found, "doc_id", "left"), marked.join(slots, "slot", "left_anti").drop("slot")


def covered(spans: list[int] | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of what is covered by windows that start in packed spans."""
    packed = np.array(spans or (), np.int64)
    return merged(packed >> 32, ((packed & 0xFFFFFFFF) >> 1) + window - 1)
