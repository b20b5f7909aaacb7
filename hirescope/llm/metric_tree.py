"""Exact search for the largest inner products with M-trees.

An M-tree holds items in pages.  Every page has a routing item, a covering radius around it, and the
distance of each entry from it.  The search opens pages best first.  The triangle inequality bounds the
distance of an entry from stored distances alone, so most are never computed.  One more coordinate that
gives all items the same length turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE, FAN_OUT = 2_000, 8
#: Items in one tree, and queries that meet it in one task.
TREE_ROWS, QUERY_ROWS = 20_000, 2_000


@dataclass
class Page:
    router: np.ndarray
    items: np.ndarray  # row numbers, of a leaf only
    apart: np.ndarray  # distance of each entry from the router
    children: list["Page"] = field(default_factory=list)
    routers: np.ndarray | None = None  # of the children; in a leaf, its items
    radii: np.ndarray | None = None


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def build(points: np.ndarray, rows: np.ndarray, router: np.ndarray) -> Page:
    apart = distances(points[rows], router)
    if len(rows) > PAGE:
        chosen = np.linspace(0, len(rows) - 1, FAN_OUT).astype(int)
        away = np.stack([distances(points[rows], points[row]) for row in rows[chosen]])
        owner, nearest = away.argmin(axis=0), away.min(axis=0)
        used = np.unique(owner)
        if len(used) > 1:  # else all items are equal, or nearly so
            children = [build(points, rows[owner == i], points[rows[chosen[i]]]) for i in used]
            return Page(router, rows[:0], apart[chosen[used]], children, points[rows[chosen[used]]],
                        np.array([nearest[owner == i].max() for i in used]))
    return Page(router, rows, apart, routers=points[rows])


def search(tree: Page, ids: np.ndarray, own: int, query: np.ndarray, k: int, length: float) -> list[tuple[float, int]]:
    """The k best (score, id) for one query; equal scores go to the smaller id."""
    target, square = np.append(query, 0.0), float(query @ query) + length
    slack = 1e-6 * (1 + np.sqrt(square))  # for rounding: a bound must fail clearly before anything is skipped
    best: list[tuple[float, int]] = []
    reach = np.inf
    start = float(distances(tree.router[None], target)[0])
    queue = [(0.0, 0, start, tree)]
    pushed = 0
    while queue:
        bound, _, away, page = heapq.heappop(queue)
        if bound > reach:
            break
        near = np.abs(page.apart - away)
        if page.children:
            close = np.flatnonzero(near - page.radii <= reach)
            for i, exact in zip(close, distances(page.routers[close], target).tolist()):
                low = exact - page.radii[i]
                if low <= reach:
                    pushed += 1
                    heapq.heappush(queue, (max(low, bound), pushed, exact, page.children[i]))
            continue
        wanted = (near <= reach) & (ids[page.items] != own)
        if wanted.any():
            if 2 * wanted.sum() > len(wanted):  # copying most of a page costs more than the products it saves
                rows, scores = page.items[wanted], (page.routers @ target)[wanted]
            else:
                rows, scores = page.items[wanted], page.routers[wanted] @ target
            if len(rows) > k:  # no more than the k best and their equals can matter
                good = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[good], scores[good]
            best += zip((-scores).tolist(), ids[rows].tolist())
            best = heapq.nsmallest(k, best)
            if len(best) == k:
                reach = np.sqrt(max(0.0, square + 2 * best[-1][0])) + slack
    return [(-score, found) for score, found in best]


def finite(vector: str) -> Column:
    """Whether a vector has neither null nor NaN nor infinite components; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the largest inner product for every query.

    Both tables have vec_id and vector.  Returns query_id, rank (from 1), vec_id and score; equal scores go to
    the smaller vec_id, and an item with the query's own vec_id is no answer.  Vectors that are null or
    hold a null or non-finite component take no part; vectors of different sizes never meet.  Items are
    spread over trees of about ``TREE_ROWS`` and queries over blocks of about ``QUERY_ROWS``; each block meets
    each tree in a task of its own.  Scores are exact while they are whole numbers below 2**53.
    """
    def usable(table: DataFrame) -> DataFrame:
        return table.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(finite("vector"))

    items, asked = usable(vectors), usable(queries)
    trees = max(1, -(-items.count() // TREE_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.select("*", F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")).alias(other))

    def answer(asked_rows: pd.DataFrame, item_rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked_rows) and len(item_rows):
            ids, rows = item_rows["vec_id"].to_numpy(), np.stack(item_rows["vector"]).astype(float)
            squares = (rows ** 2).sum(axis=1)
            length = float(squares.max())
            points = np.column_stack([rows, np.sqrt(length - squares)])
            tree = build(points, np.arange(len(ids)), points.mean(axis=0))
            for query_id, query in zip(asked_rows["vec_id"], asked_rows["vector"]):
                found = search(tree, ids, query_id, np.asarray(query, float), k, length)
                out += [(query_id, vec_id, score) for score, vec_id in found]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["dims", "tree", "block"]
    found = dealt(asked, "block", blocks, "tree", trees).groupBy(*keys).cogroup(
        dealt(items, "tree", trees, "block", blocks).groupBy(*keys)).applyInPandas(
        answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
