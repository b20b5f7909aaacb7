"""Near-copies of documents by SimHash, found through bit counts of fingerprint segments.

Two fingerprints that differ in d bits have bit counts per segment whose Manhattan distance is at most
d.  So the counts are a coarse map of the fingerprints: whoever has no other fingerprint near it on the
map has no near-copy.  The map is joined through grid cells, and the pairs in reach are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hirescope.llm.arrow import map_rows
from hirescope.llm.components import connected_components

#: Shingles whose bits are counted at once.
BLOCK = 100_000
#: Fingerprints of one grid cell that are compared with each other.
CROWD = 64


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    Words end at ASCII white space and A-Z count as lower case.  Each shingle, repeats included, votes
    with its XXH64 (seed 42); a bit is set if more than half of the shingles have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = (words[i:] for i in range(min(words_per_shingle, len(words))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in zip(*rows)], ">u8")
    votes = sum(np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                for i in range(0, len(hashes), BLOCK))
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def sorted_segments(fingerprint: Column) -> Column:
    """The fingerprint with the bits of each two-bit segment in order, so that it holds only their counts.

    The bits that differ between two such numbers are the Manhattan distance between the counts.
    """
    low, shifted = F.lit(0x5555555555555555), F.shiftrightunsigned(fingerprint, 1)
    return fingerprint.bitwiseOR(shifted).bitwiseAND(low).bitwiseOR(
        F.shiftleft(fingerprint.bitwiseAND(shifted).bitwiseAND(low), 1))


def grid_cells(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, grid, cell) of the cells that each fingerprint lies in, one in each grid.

    With the segments in ``max_bits + 3`` groups, the counts of a pair in reach are equal in at least three whole groups.
    There is a grid for every three groups, and their counts name a cell, so the pair shares one.
    """
    groups = [sum(3 << 2 * i for i in range(32) if i % (max_bits + 3) == g) for g in range(max_bits + 3)]
    masks = [sum(kept) for kept in combinations(groups, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    counts = sorted_segments(F.col("fingerprint"))
    return fingerprints.select("fingerprint", F.posexplode(
        F.array(*(counts.bitwiseAND(F.lit(m)) for m in signed))).alias("grid", "cell"))


def crowded_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between fingerprints in reach, however many of them there are, without pairing them.

    Each is sent to all numbers one bit away and to itself.  Two that are two bits apart meet at one of these, where no
    more than 65 can meet.
    """
    steps = [0] + [1 << i for i in range(63)] + [-(1 << 63)]
    meeting = fingerprints.select("fingerprint", F.explode(F.array(*map(F.lit, steps))).alias("step")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("at"))
    if max_bits == 1:  # at a number between two fingerprints these are two bits apart: only the number itself links
        own = fingerprints.select(F.col("fingerprint").alias("at"))
        return meeting.join(own, "at").select(F.col("fingerprint").alias("a"), F.col("at").alias("b")).where("a != b")
    met = meeting.groupBy("at").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b")


def fingerprint_links(fingerprints: DataFrame, max_bits: int, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that join every two distinct fingerprints at most ``max_bits`` (1 or 2) bits apart.

    ``fingerprints`` has one column, ``fingerprint``, without repeats.  Those alone in all their grid cells have no
    near-copy.  The others are joined within cells: a pair goes on if its Manhattan distance is in reach, and is a link if
    its bits are too.  A cell of more than ``crowd`` fingerprints is not joined; ``crowded_links`` finds its links.
    """
    cells, grids = grid_cells(fingerprints, max_bits), comb(max_bits + 3, 3)
    alone = (cells.groupBy("grid", "cell").agg(F.count("*").alias("n"), F.min("fingerprint").alias("fingerprint"))
             .where("n = 1").groupBy("fingerprint").count().where(F.col("count") == grids))
    near = grid_cells(fingerprints.join(alone, "fingerprint", "left_anti").checkpoint(), max_bits)
    sizes = near.groupBy("grid", "cell").count()
    joined = near.join(sizes.where(F.col("count").between(2, crowd)), ["grid", "cell"], "left_semi")
    pairs = joined.withColumnRenamed("fingerprint", "a").join(
        joined.withColumnRenamed("fingerprint", "b"), ["grid", "cell"]).where("a < b")
    manhattan = F.bit_count(sorted_segments(F.col("a")).bitwiseXOR(sorted_segments(F.col("b"))))
    links = pairs.where(manhattan <= max_bits).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    crowded = near.join(sizes.where(F.col("count") > crowd), ["grid", "cell"], "left_semi").select("fingerprint").distinct()
    return links.select("a", "b").union(crowded_links(crowded, max_bits).select("a", "b")).distinct()


def near_copies(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-copy group of every document.

    Returns doc_id, fingerprint (signed long) and component_id, the smallest doc_id reachable over links
    between fingerprints at most ``max_bits`` bits apart: one row per input row.  Null texts and texts
    without words share the fingerprint 0 and are linked like any others.  Exact copies share a
    fingerprint, so a group of copies of any size is one node of the link table.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    schema = StructType([StructField("doc_id", LongType()), StructField("fingerprint", LongType())])

    def start():
        return lambda doc_id, text: ((doc_id, fingerprint(text, words_per_shingle)),)

    marked = map_rows(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id", "text"], schema, start)
    marked = marked.checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    links = fingerprint_links(first.select("fingerprint"), max_bits)
    ends = first.select(F.col("fingerprint").alias("a"), F.col("first").alias("first_a"))
    links = links.join(ends, "a").join(ends.toDF("b", "first_b"), "b").select(
        F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    groups = connected_components(links)
    named = first.join(groups, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without their near-copies: of each group the document with the smallest doc_id stays.

    Documents with a null doc_id come after all others, so one of them stays only where its group has no doc_id.
    """
    stand_in = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), stand_in).alias("doc_id"), "text")
    kept = near_copies(named, words_per_shingle, max_bits).where("doc_id = component_id").select(
        F.col("doc_id").alias("kept_id")).distinct().checkpoint()
    nameless = docs.where(F.col("doc_id").isNull()).dropDuplicates(["text"])
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi").unionByName(
        nameless.join(kept, stand_in == kept["kept_id"], "left_semi"))
