"""How long boards list their postings, told from landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.ordering import ordered_ids
from hirescope.functions.text import non_blank


def listing_lifetimes(postings: DataFrame, pages: DataFrame, jobs: DataFrame) -> DataFrame:
    """When each board first and last listed a posting, and how many fetches have lacked it since.

    ``postings`` are the boards' postings (source, batch_id, url), ``pages`` the landed pages that they stand on.  A
    fetch is a batch with at least one posting, so that an error answer does not make every posting look gone.  A
    posting with ``fetches_since`` 0 is still listed.  ``job_id`` is the first job with exactly its URL.
    """
    listed = postings.select("source", "batch_id", "url").where(non_blank(F.col("url"))).distinct()
    times = pages.groupBy("source", "batch_id").agg(F.min("landed_at").alias("time"))
    fetches = listed.select("source", "batch_id").distinct().join(times, ["source", "batch_id"])
    fetches = ordered_ids(fetches, ["source", "time", "batch_id"], "number")
    latest = fetches.groupBy("source").agg(F.max("number").alias("latest"))
    seen = listed.join(fetches, ["source", "batch_id"]).groupBy("source", "url").agg(
        F.min("time").alias("first_seen"), F.max(F.struct("number", "time")).alias("last"),
        F.count("*").alias("fetches_seen"))
    job_ids = jobs.groupBy("url").agg(F.min("id").alias("job_id"))
    return seen.join(latest, "source").join(job_ids, "url", "left").select(
        "source", "url", "first_seen", F.col("last.time").alias("last_seen"), "fetches_seen",
        (F.col("latest") - F.col("last.number")).alias("fetches_since"), "job_id")
