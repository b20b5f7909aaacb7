"""Remove byte strings that stand elsewhere in the corpus too.

A suffix of the corpus is repeated when another suffix agrees with it over ``window`` bytes.  In suffix
order such suffixes are neighbours.  Only this agreement matters, not the order of different suffixes, so
equal prefixes are brought together by hash, which Spark spreads over the cluster, instead of by sorting
the whole corpus.  Most suffixes are settled in blocks: cut points that depend on nearby bytes alone divide a
text, equal texts are divided alike, and one hash over a block and the ``window`` bytes after it stands
for all suffixes of the block.  Where blocks agree only in part, each of their suffixes is compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from hirescope.llm.arrow import map_rows
from hirescope.llm.repeats import NO_PLACES, covered, repeated_places, with_spans
from hirescope.llm.rolling import BYTE_VALUES, positions, prefix_sums, range_hashes
from hirescope.session import checkpoint_root

#: Cut points are chosen by the hashes of this many bytes.
CUT_BYTES = 16


def text_sums(data: bytes) -> np.ndarray:
    return prefix_sums(BYTE_VALUES[np.frombuffer(data, np.uint8)])


def least_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each value and those after it, ``reach`` in all, where there are so many."""
    size = 1
    while 2 * size <= reach:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (reach - size)], values[reach - size:])


def blocks(data: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Key, start, size and group of blocks that together hold every start of a full window.

    The cut point of a window is where the hash is least in its first quarter; starts with one cut point form
    a block.  Each of these windows holds the bytes after the cut point up to three quarters of a window:
    their hash is the group.  As cut points depend on bytes inside the window alone, equal windows have equal groups.
    """
    last, reach = len(data) - window, window // 4
    if last < 0:
        return *NO_PLACES, NO_PLACES[0]
    sums, every = text_sums(data), np.arange(last + reach)
    ranks = range_hashes(sums, every, every + CUT_BYTES) >> np.uint64(32) << np.uint64(32) | every.astype(np.uint64)
    cuts = (least_ahead(ranks, reach) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], cuts[1:] != cuts[:-1]]))
    ends = np.append(starts[1:], last + 1)
    groups = range_hashes(sums, cuts[starts], cuts[starts] + window - reach)
    return range_hashes(sums, starts, ends - 1 + window), starts, ends - starts, groups


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """Drop every byte covered by a string of ``window`` bytes that also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (the removed runs) and kept, the other bytes of the UTF-8
    text end to end.  All copies go, the first one included, and strings are judged on the input.
    Matches never cross documents.  Texts that are null, empty or shorter than ``window`` lose nothing.  doc_id
    must be unique: repeated rows are copies of each other.  ``window`` must be at least 80.
    """
    if window < 5 * CUT_BYTES:
        raise ValueError(f"window must be at least {5 * CUT_BYTES}")
    checkpoint_root(docs.sparkSession)

    def windows(data: bytes, spans: list | None):
        if not spans:
            return NO_PLACES
        at = positions(*covered(spans, 1))
        return range_hashes(text_sums(data), at, at + window), at, np.ones(len(at), np.int64)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = repeated_places(docs, lambda data: blocks(data, window), grouped=True).checkpoint()
    unsure = found.where(F.size("open") > 0).select("doc_id", F.col("open").alias("spans"))
    near, _ = with_spans(docs, unsure)
    single = repeated_places(near, windows)
    spans = found.select("doc_id", "spans").union(single).groupBy("doc_id").agg(
        F.flatten(F.collect_list("spans")).alias("spans")).where(F.size("spans") > 0).checkpoint()
    near, rest = with_spans(docs, spans)
    schema = StructType([*(StructField(name, LongType()) for name in ("doc_id", "n_bytes", "n_removed", "n_spans")),
                         StructField("kept", BinaryType())])

    def start():
        def row(doc_id, text, spans):
            data = (text or "").encode()
            starts, stops = covered(spans, window)
            kept = b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)]))
            yield doc_id, len(data), len(data) - len(kept), len(starts), kept
        return row

    every = near.unionByName(rest, allowMissingColumns=True)
    return map_rows(every, ["doc_id", "text", "spans"], schema, start)
