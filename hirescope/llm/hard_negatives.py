"""Hard negatives for contrastive training, by exact inner products of packed whole numbers.

A training example needs an anchor, a positive (a similar row of the same label) and negatives: rows of other
labels that look nearly as similar as the positive.  Scores are inner products of whole numbers.  The components
of several rows stand in separate fields of one wide integer, so one multiplication with a component of the
anchor serves all of them, and the fields of the sum are the exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Anchors and other rows that meet in one task, and anchors scored at once.
ANCHOR_ROWS, ITEM_ROWS, SCORED_AT_ONCE = 5_000, 20_000, 128


def products(anchors: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The inner product of every anchor (a row of the result) with every item, for tables of whole numbers."""
    def longest(rows: np.ndarray) -> float:
        return float(np.sqrt((rows.astype(float) ** 2).sum(axis=1).max()))

    limit = int(1.000001 * longest(anchors) * longest(items)) + 1  # no score is further from 0
    width = (2 * limit).bit_length()
    # Machine integers drop what exceeds 64 bits, which leaves the fields right; Python's have no end.
    fields, wide = (64 // width, np.int64) if width < 64 else (1, object)
    lowest = items.min()
    lifted = np.zeros((-(-len(items) // fields) * fields, items.shape[1]), wide)
    lifted[:len(items)] = items.astype(wide) - lowest
    packed = lifted[::fields]
    for field in range(1, fields):
        packed = packed + (lifted[field::fields] << width * field)
    anchors = anchors.astype(wide)
    # Take back what lifting added, and lift the scores themselves, so that no field borrows from the next.
    shift = (limit + lowest * anchors.sum(axis=1)) * sum(1 << width * field for field in range(fields))
    sums = anchors @ packed.T + shift[:, None]
    scores = np.empty((len(anchors), len(lifted)), wide)
    for field in range(fields):
        scores[:, field::fields] = (sums >> width * field & (1 << width) - 1) - limit
    return scores[:, :len(items)]


def first(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k highest scores as (id, score); equal scores go to the smaller id."""
    if len(ids) > k:
        good = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[good], scores[good]
    order = np.lexsort((ids, -scores))[:k]
    return list(zip(ids[order].tolist(), scores[order].tolist()))


def scored(anchors: pd.DataFrame, items: pd.DataFrame, same_label: bool) -> Iterator[tuple]:
    """Every anchor with the ids and scores of all items of its own label, or of all others."""
    for label, alike in anchors.groupby("label"):
        partners = items[(items["label"] == label) == same_label]
        if len(partners):
            ids, vectors = partners["vec_id"].to_numpy(), np.stack(partners["vector"])
            for start in range(0, len(alike), SCORED_AT_ONCE):
                part = alike.iloc[start:start + SCORED_AT_ONCE]
                for anchor, scores in zip(part.itertuples(), products(np.stack(part["vector"]), vectors)):
                    other = ids != anchor.vec_id
                    yield anchor, ids[other], scores[other]


def in_blocks(anchors: DataFrame, items: DataFrame, answer: Callable[[pd.DataFrame, pd.DataFrame], Iterator[tuple]],
              schema: str) -> DataFrame:
    """Let every block of anchors meet every block of items in a task of its own.

    Blocks are cut by a hash of vec_id, so no label and no group of equal vectors can fill one.
    """
    anchor_blocks, item_blocks = (max(1, -(-table.count() // size))
                                  for table, size in ((anchors, ANCHOR_ROWS), (items, ITEM_ROWS)))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int):
        return table.select("*", F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")).alias(other)
                            ).groupBy("dims", "anchor_block", "item_block")

    names = [field.split()[0] for field in schema.split(", ")]

    def meet(anchor_rows: pd.DataFrame, item_rows: pd.DataFrame) -> pd.DataFrame:
        found = answer(anchor_rows.drop_duplicates("vec_id"), item_rows.drop_duplicates("vec_id"))
        return pd.DataFrame(found, columns=names)

    return dealt(anchors, "anchor_block", anchor_blocks, "item_block", item_blocks).cogroup(
        dealt(items, "item_block", item_blocks, "anchor_block", anchor_blocks)).applyInPandas(meet, schema)


def best(found: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor for each of its positives.

    Both tables have vec_id, label and vector (whole numbers); other columns are ignored.  An anchor's positives are
    the ``positives`` rows of its label with the highest inner product.  The negatives of a positive are the first
    ``negatives`` rows of other labels that score no more than it does and at least ``least_percent`` of it, so a
    positive below zero has none.  Equal scores go to the smaller vec_id.  Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.

    A row is no partner of itself, and copies of a row (equal vec_id) count once.  Rows with a null vec_id, label,
    vector or component take no part; vectors of different lengths never meet.  Scores must fit a long.
    """
    def usable(table: DataFrame) -> DataFrame:
        # New names for the columns keep those of the two tables apart where one is cut from the other.
        rows = table.select(F.col("vec_id").alias("vec_id"), F.col("label").alias("label"),
                            F.col("vector").cast("array<long>").alias("vector"))
        return rows.where("vec_id is not null and label is not null and size(vector) > 0"
                          " and forall(vector, x -> x is not null)")

    def nearest(anchor_rows: pd.DataFrame, item_rows: pd.DataFrame) -> Iterator[tuple]:
        for anchor, ids, scores in scored(anchor_rows, item_rows, same_label=True):
            yield from ((anchor.vec_id, *found) for found in first(ids, scores, positives))

    def just_below(anchor_rows: pd.DataFrame, item_rows: pd.DataFrame) -> Iterator[tuple]:
        for anchor, ids, scores in scored(anchor_rows, item_rows, same_label=False):
            for positive in anchor.positives:
                top = positive["score"]
                near = (scores <= top) & (scores >= -(-least_percent * top // 100))
                for negative_id, score in first(ids[near], scores[near], negatives):
                    yield anchor.vec_id, positive["vec_id"], negative_id, top, score

    items, asked = usable(vectors), usable(anchors)
    alike = best(in_blocks(asked, items, nearest, "anchor_id long, vec_id long, score long"),
                 ["anchor_id"], "score", "vec_id", positives)
    lists = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = in_blocks(asked.join(lists, "vec_id"), items, just_below,
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
