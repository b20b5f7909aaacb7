"""Deduplication of the posting store.

Two rules decide what is stored:

* Versions (insert-if-absent).  In load order, a payload is a duplicate when an earlier stored
  row has the same hash and, if the payload has a URL, the same URL.  This has a closed form: a
  payload with a URL is kept iff it is the first of its (hash, url) group and no stored row has
  that pair; one without a URL is kept iff it is the first of its hash group and no stored row
  has that hash.  Both are group minima plus anti-joins -- no iteration, no global order.

* Jobs (two keys).  In raw-id order a row is accepted unless its URL or its fingerprint already
  belongs to a job or to an earlier accepted row; rejected rows claim nothing.  One parallel step
  accepts every row that is the first of both its keys and drops the rows that it beats.  That
  settles almost all rows, and those around a key that many rows share.  What is left are chains,
  where each row waits for the one before it.  As soon as they fit in one task, which is checked, one pass
  in id order settles them, however long they are; while they don't, the parallel step is repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import is_blank, non_blank
from hirescope.session import work_dir

log = logging.getLogger(__name__)

#: Contested rows that one task settles: three numbers each, so some 100 MB.
TASK_ROWS = 1_000_000


def first_versions(candidates: DataFrame, stored: DataFrame | None = None, order: str = "ord",
                   hash_col: str = "hash", url_col: str = "url") -> DataFrame:
    """Candidates an insert-if-absent load in ``order`` would store.

    ``candidates`` needs ``order`` (unique), ``hash_col`` and ``url_col``; ``stored`` needs the
    hash and url of rows already stored (they come before every candidate).
    """
    blank = candidates.filter(is_blank(F.col(url_col)))
    with_url = candidates.filter(non_blank(F.col(url_col)))
    first_by_hash = candidates.groupBy(hash_col).agg(F.min(order).alias(order))
    first_by_pair = with_url.groupBy(hash_col, url_col).agg(F.min(order).alias(order))
    keep_blank = blank.join(first_by_hash, [hash_col, order], "left_semi")
    keep_url = with_url.join(first_by_pair, [hash_col, url_col, order], "left_semi")
    if stored is not None:
        keep_blank = keep_blank.join(stored.select(hash_col).filter(F.col(hash_col).isNotNull()), hash_col, "left_anti")
        stored_pairs = stored.select(hash_col, url_col).filter(F.col(hash_col).isNotNull() & F.col(url_col).isNotNull())
        keep_url = keep_url.join(stored_pairs, [hash_col, url_col], "left_anti")
    return keep_blank.unionByName(keep_url)


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The two-key rule, row by row in id order."""
    taken: tuple[set, set] = (set(), set())
    for batch in batches:
        accepted = []
        for order, *keys in zip(*(batch[c] for c in batch.columns)):
            if not any(key in seen for key, seen in zip(keys, taken)):
                accepted.append(order)
                for key, seen in zip(keys, taken):
                    seen.add(key)
        yield pd.DataFrame({"order": accepted}, dtype="int64")


def accept_in_order(candidates: DataFrame, claimed_urls: DataFrame | None = None,
                    claimed_keys: DataFrame | None = None, order: str = "id", url_col: str = "url",
                    key_col: str = "fp") -> DataFrame:
    """Rows the sequential two-key rule accepts, as rows of one column, ``order``.

    ``claimed_urls`` / ``claimed_keys`` are the URLs and fingerprints already owned by stored jobs.
    """
    spark = candidates.sparkSession
    folder, steps = work_dir(spark, "job-keys"), 0

    def stored(rows: DataFrame) -> DataFrame:
        # A written table, unlike a checkpoint, tells the planner its size, however many steps came before.
        nonlocal steps
        steps += 1
        rows.write.parquet(f"{folder}/{steps}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{steps}")

    def with_first(rows: DataFrame) -> DataFrame:
        """The first row of each row's URL and of its fingerprint, which stand for those keys from here on."""
        firsts = rows
        for name in ("url", "key"):
            firsts = firsts.join(rows.groupBy(name).agg(F.min("order").alias(f"first_{name}")), name)
        return stored(firsts.select("order", F.col("first_url").alias("url"), F.col("first_key").alias("key")))

    remaining = candidates.select(F.col(order).alias("order"), F.col(url_col).alias("url"), F.col(key_col).alias("key"))
    for name, claimed, own in (("url", claimed_urls, url_col), ("key", claimed_keys, key_col)):
        if claimed is not None:
            remaining = remaining.join(claimed.select(F.col(own).alias(name)).where(F.col(name).isNotNull()), name, "left_anti")

    remaining = stored(remaining)  # each step reads its rows several times, and keys can be costly to compute
    accepted = None
    while True:
        remaining = with_first(remaining)
        first_of_both = (F.col("order") == F.col("url")) & (F.col("order") == F.col("key"))
        winners = remaining.where(first_of_both).select("order")
        accepted = winners if accepted is None else accepted.union(winners)
        remaining = remaining.where(~first_of_both)
        for name in ("url", "key"):
            remaining = remaining.join(winners.select(F.col("order").alias(name)), name, "left_anti")
        remaining = stored(remaining.select("order", "url", "key"))
        count = remaining.count()
        if count <= TASK_ROWS:
            break
    log.info("settled job keys in %d parallel steps and %d rows one by one", steps // 2, count)
    if count:
        accepted = accepted.union(remaining.coalesce(1).sortWithinPartitions("order").mapInPandas(_settle, "order long"))
    return accepted.withColumnRenamed("order", order)
