"""Ingest of landed board batches into the posting store.

Batches are ingested in landing order (earliest landed_at, then batch_id) and each must see the
stores as earlier batches left them.  All three store steps are prefix-consistent in the global
payload order: insert-if-absent keeps a payload iff no earlier payload or stored row matches it,
the two-key job rule accepts a raw row iff no lower-id row claimed its keys, and tagging is a set
difference.  So one set-based pass over every pending batch, with ids that follow batch order,
ends in exactly the stores that batch-by-batch runs would leave, and each batch's counts are
recovered by attributing every inserted row to the batch that produced it (backlog found by the
job and tag passes goes to the first batch of a known board, whose run would have picked it up).  This keeps the
work parallel however many batches are pending.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.ordering import ordered_ids
from hirescope.plans.etl import build_jobs, feed_payload_rows, load_new_versions, tag_jobs
from hirescope.sources.landed import NORMALIZERS, Normalizer, canonical, missing_keys
from hirescope.sources.store import Store
from hirescope.sources.tables import unique_pages


class IngestInterrupted(RuntimeError):
    """Raised when an ingest is deliberately stopped between two writes."""


def landed_batches(pages: DataFrame) -> DataFrame:
    """(batch_id, source, first_landed_at, batch_ord): batches in landing order."""
    batches = unique_pages(pages).groupBy("batch_id").agg(
        F.min("source").alias("source"), F.min("landed_at").alias("first_landed_at"))
    return ordered_ids(batches, ["first_landed_at", "batch_id"], "batch_ord")


def landed_payloads(pages: DataFrame, search: str | None = None, limit: int | None = 100,
                    normalizers: dict[str, Normalizer] = NORMALIZERS) -> DataFrame:
    """Every batch's payloads (its board's normalizer output) numbered ``pos`` from 0 in page,
    item_pos order, with the ', '-joined ``missing`` required keys ('' when valid)."""
    parts = [canonical(fn(pages, search, limit)) for fn in normalizers.values()]
    feed = parts[0]
    for part in parts[1:]:
        feed = feed.unionByName(part)
    w = Window.partitionBy("batch_id").orderBy("page", "item_pos")
    feed = feed.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
    return feed.withColumn("missing", missing_keys(("source", F.col("source")), ("url", F.col("url")),
                                                   ("title", F.col("title"))))


def payload_warnings(payloads: DataFrame) -> DataFrame:
    """(batch_id, pos, missing, warning) for each payload missing a required key."""
    return payloads.filter(F.col("missing") != "").select(
        "batch_id", "pos", "missing",
        F.concat(F.lit("["), F.col("source"), F.lit("] Payload "), F.col("pos").cast("string"),
                 F.lit(": Missing required keys: "), F.col("missing")).alias("warning"))


def _payload_json() -> Column:
    fields = ("source", "external_id", "url", "title", "company", "location", "description", "posted_at", "tags",
              "job_type", "category", "remote", "content_hash")
    return F.to_json(F.struct(*[F.col(c) for c in fields]))


def _now() -> Column:
    return F.lit(dt.datetime.now(dt.timezone.utc))


def _run_state(batches: DataFrame, state_seq: int, status: Column, **more: Column) -> DataFrame:
    """Events of one state, all at the present time; ``batches`` tells when and how the runs were started."""
    shown = ("run_id", "source", "search", "run_limit", "environment", "started_at")
    return batches.select(*shown, F.lit(state_seq).alias("state_seq"), _now().alias("event_at"), status.alias("status"),
                          *(value.alias(name) for name, value in more.items()))


def ingest_landed(store: Store, pages: DataFrame, skill_terms: DataFrame, environment: str = "production",
                  search: str | None = None, limit: int | None = 100, ingested_at=None,
                  stop_after: str | None = None, normalizers: dict[str, Normalizer] | None = None,
                  lenient_dates: bool = False) -> DataFrame:
    """Ingest every landed batch in landing order; one row per batch with its run's counts.

    ``normalizers`` adds boards to the built-in ones; see ``ingest_batches`` for the runs and the other parameters.
    """
    registry = NORMALIZERS | (normalizers or {})

    def payloads() -> DataFrame:
        return landed_payloads(pages, search, limit, registry).withColumn("payload_json", _payload_json()) \
            .withColumnRenamed("content_hash", "hash")

    found = ingest_batches(store, landed_batches(pages), payloads, ["page", "item_pos"], list(registry), skill_terms,
                           environment, search, limit, ingested_at, stop_after, lenient_dates)
    return found.drop("error")


#: Takes a board's feed payloads and returns them in canonical form.
FeedReader = Callable[[DataFrame], DataFrame]


def ingest_feed_boards(store: Store, lines: DataFrame, skill_terms: DataFrame, boards: dict[str, FeedReader | None],
                       environment: str = "production", ingested_at=None, only: str | None = None) -> DataFrame:
    """Ingest feed lines board by board, in the order of the boards' names; one row per board with its run's counts.

    ``boards`` adds boards to the built-in ones, each with a function that brings its payloads into canonical form, or
    None where they already are.  The run of any other board fails and stores nothing.  ``only`` ingests the lines
    of one board, and raises ValueError after recording the failed run if nobody knows that board.
    """
    rows = feed_payload_rows(lines)
    if only is not None:
        rows = rows.where(F.col("source") == only)
    batches = ordered_ids(rows.select("source").distinct(), ["source"], "batch_ord").withColumn("batch_id", F.col("batch_ord"))
    known = [*NORMALIZERS, *boards]

    def payloads() -> DataFrame:
        read = {name: reader for name, reader in boards.items() if reader is not None}
        out = rows.where(F.col("source").isin(known) & ~F.col("source").isin(list(read)))
        for name, reader in read.items():
            out = out.unionByName(reader(rows.where(F.col("source") == name)))
        # Places in a batch come from one global order, so a board with most of the lines is no single task.
        placed = ordered_ids(out, ["source", "file_name", "line_no"], "place").join(batches.select("source", "batch_id"), "source")
        first = placed.groupBy("batch_id").agg(F.min("place").alias("first"))
        missing = missing_keys(("source", F.col("source")), ("url", F.col("url")), ("title", F.col("title")))
        return placed.join(first, "batch_id").withColumn("pos", (F.col("place") - F.col("first")).cast("int")) \
            .withColumn("missing", missing)

    found = ingest_batches(store, batches, payloads, ["file_name", "line_no"], known, skill_terms, environment,
                           ingested_at=ingested_at)
    if only is not None and only not in known:
        raise ValueError(f"Unknown source: {only}")
    return found.drop("batch_id")


def ingest_batches(store: Store, batches: DataFrame, read_payloads: Callable[[], DataFrame], order_cols: list[str],
                   known: list[str], skill_terms: DataFrame, environment: str = "production",
                   search: str | None = None, limit: int | None = None, ingested_at=None, stop_after: str | None = None,
                   lenient_dates: bool = False) -> DataFrame:
    """Ingest ``batches`` (batch_id, source, batch_ord) in that order; one row per batch with its run's counts.

    ``read_payloads`` gives the payloads of the ``known`` boards, each with its batch_id, its ``pos`` in the batch and
    the ``missing`` required keys.  Records a 'running' event per batch before the work and a final one after it (run ids
    above the stored ones, in batch order), so a killed ingest leaves runs that are still running.  On failure the
    runs are recorded as 'failed' with the error, then it is raised.  The run of an unknown board fails with all counts 0;
    the others go on.  ``lenient_dates`` also reads datetimes and epochs as posting dates.
    ``stop_after`` ('raw' or 'jobs') stops between writes, to exercise recovery.
    """
    run_base = store.read("run_events").select(F.coalesce(F.max("run_id"), F.lit(0))).scalar()
    batches = batches.select(
        "*", (run_base + F.col("batch_ord")).alias("run_id"), F.lit(search if search else None).cast("string").alias("search"),
        F.lit(limit).cast("int").alias("run_limit"), F.lit(environment).alias("environment"), _now().alias("started_at"),
        F.coalesce(F.col("source").isin(known), F.lit(False)).alias("known")).checkpoint()
    store.append("run_events", _run_state(batches, 1, F.lit("running")))

    try:
        counts = _ingest_known(store, batches.where("known"), read_payloads, order_cols, skill_terms, environment,
                               ingested_at, stop_after, lenient_dates)
    except IngestInterrupted:
        raise
    except Exception as exc:
        store.append("run_events", _run_state(batches, 2, F.lit("failed"), finished_at=_now(),
                                              error=F.lit(f"{type(exc).__name__}: {exc}")))
        raise
    ended = batches.join(counts, "batch_id", "left").withColumns(
        {"status": F.when(F.col("known"), "success").otherwise("failed"),
         "error": F.when(~F.col("known"), F.concat(F.lit("Unknown source: "), F.coalesce("source", F.lit("none")))),
         **{name: F.coalesce(name, F.lit(0).cast("long")) for name in COUNTS},
         "warning_count": F.coalesce("warning_count", F.lit(0))})
    found = {name: F.col(name) for name in COUNTS}
    store.append("run_events", _run_state(ended, 2, F.col("status"), finished_at=_now(), **found,
                                          warnings=F.col("warnings"), error=F.col("error")))
    return ended.select("batch_id", "source", "status", *COUNTS, "warning_count", "error")


COUNTS = ("fetched", "inserted_raw", "inserted_jobs", "inserted_skills")


def _ingest_known(store: Store, batches: DataFrame, read_payloads: Callable[[], DataFrame], order_cols: list[str],
                  skill_terms: DataFrame, environment: str, ingested_at, stop_after: str | None,
                  lenient_dates: bool) -> DataFrame:
    """Ingest the batches of known boards; their counts and warnings, where there are any."""
    first_batch = batches.agg(F.min_by("batch_id", "batch_ord")).first()[0]
    if first_batch is None:
        return batches.select("batch_id", *(F.lit(0).cast("long").alias(name) for name in COUNTS),
                              F.lit(None).cast("array<string>").alias("warnings"), F.lit(0).alias("warning_count"))
    payloads = read_payloads().join(batches.select("batch_id", "batch_ord"), "batch_id").checkpoint()
    valid = payloads.filter(F.col("missing") == "")
    inserted = load_new_versions(store, valid, ["batch_ord", *order_cols], environment, ingested_at, seq_col="pos")
    if stop_after == "raw":
        raise IngestInterrupted("stopped after the raw write")
    new_jobs = build_jobs(store, lenient_dates).new_jobs
    if stop_after == "jobs":
        raise IngestInterrupted("stopped after the job write")
    new_pairs = tag_jobs(store, skill_terms)

    raw_batch = inserted.select("id", F.col("batch_id").alias("raw_batch"))
    job_batch = new_jobs.select("id").join(raw_batch, "id", "left").select(
        F.col("id").alias("job_id"), F.coalesce("raw_batch", F.lit(first_batch)).alias("batch_id"))
    pair_batch = new_pairs.select("job_id").join(job_batch, "job_id", "left").select(
        F.coalesce(F.col("batch_id"), F.lit(first_batch)).alias("batch_id"))
    # One row for everything that is counted, so that all counts take one aggregation.
    counted = [df.select("batch_id", F.lit(name).alias("what"))
               for name, df in zip(COUNTS, (valid, inserted, job_batch, pair_batch))]
    rows = counted[0]
    for part in counted[1:]:
        rows = rows.unionByName(part)
    counts = rows.groupBy("batch_id").agg(*(F.count_if(F.col("what") == name).alias(name) for name in COUNTS))
    # A batch's warnings are bounded by its own payloads.
    warn_lists = payload_warnings(payloads).groupBy("batch_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "warning"))), lambda s: s["warning"]).alias("warnings"),
        F.count(F.lit(1)).cast("int").alias("warning_count"))
    return counts.join(warn_lists, "batch_id", "full").checkpoint()


def load_landed_raw_only(store: Store, pages: DataFrame, environment: str = "production", ingested_at=None,
                         limit: int | None = 100) -> DataFrame:
    """Load landed remotive responses into the raw store only (no validation, no jobs, no tags).

    Stored versions are compared by the content hash that they came with, if any.
    Returns one row per inserted payload: batch_id, item_pos, url, title, content_hash,
    environment, ingested_at.
    """
    remotive = pages.filter(F.col("source") == "remotive")
    batches = landed_batches(remotive).select("batch_id", "batch_ord")
    payloads = canonical(NORMALIZERS["remotive"](remotive, None, limit)).join(batches, "batch_id") \
        .withColumn("pos", F.row_number().over(Window.partitionBy("batch_id").orderBy("page", "item_pos")) - 1)
    payloads = payloads.withColumn("payload_json", _payload_json()).withColumn("hash", F.lit(None).cast("string"))
    inserted = load_new_versions(store, payloads.drop("content_hash"), ["batch_ord", "page", "item_pos"],
                                 environment, ingested_at, seq_col="pos",
                                 keys=store.read("posting_versions").select("id", F.col("content_hash").alias("hash"), "url"))
    return inserted.select("batch_id", "item_pos", "url", "title", F.col("hash").alias("content_hash"),
                           F.lit(environment).alias("environment"), "ingested_at")

