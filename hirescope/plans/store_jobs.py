"""Jobs that write a posting store.

The input tables stay read-only: each job opens a new store in a fresh folder under the
session's checkpoint directory, layered over the input folder, and appends only there.
Every job is safe to rerun on its own output (the second run appends nothing).
"""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.plans import etl
from hirescope.plans.ingest import IngestInterrupted, ingest_feed_boards, ingest_landed, load_landed_raw_only
from hirescope.session import work_dir
from hirescope.sources.store import JOB_TABLES, STORE_TABLES, Store
from hirescope.sources.tables import read_table

log = logging.getLogger(__name__)


def open_store(spark: SparkSession, tables_dir: str, name: str) -> Store:
    return Store.open(spark, work_dir(spark, name), base_dir=tables_dir)


def feed_load_raw_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                      ingested_at=None) -> DataFrame:
    """Load the JSONL feed into a raw store over the given tables; the inserted lines."""
    store = open_store(spark, tables_dir, "feed-load")
    return etl.feed_load_raw(store, read_table(spark, tables_dir, "feed_lines"), environment, ingested_at)


def raw_to_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New jobs from the stored raw versions, appended to a job store over the given tables."""
    store = open_store(spark, tables_dir, "raw-to-jobs")
    build = etl.build_jobs(store)
    log.warning("set aside %d postings without a title", build.null_titles.count())
    return build.new_jobs.select(*etl.JOB_COLUMNS)


def tag_untagged_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-dictionary skill pairs not yet stored, appended to a skill store."""
    store = open_store(spark, tables_dir, "tag-jobs")
    return etl.tag_jobs(store, read_table(spark, tables_dir, "skill_terms"))


def retag_extended_dictionary_job(spark: SparkSession, tables_dir: str, dictionary: str = "extended") -> DataFrame:
    """Pairs the extended dictionary finds that are not stored yet, appended to a skill store."""
    store = open_store(spark, tables_dir, "retag")
    return etl.tag_jobs(store, read_table(spark, tables_dir, "skill_terms"), dictionary)


def reprocess_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reprocessing pass over a store layered on the given tables; one row of counts."""
    store = open_store(spark, tables_dir, "reprocess")
    return etl.reprocess(store, read_table(spark, tables_dir, "skill_terms"))


def feed_etl_run_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                     ingested_at=None) -> DataFrame:
    """The JSONL feed through raw load, job dedup and tagging; one row of counts."""
    store = open_store(spark, tables_dir, "feed-etl")
    return etl.feed_etl_run(store, read_table(spark, tables_dir, "feed_lines"),
                            read_table(spark, tables_dir, "skill_terms"), environment, ingested_at)


def landed_ingest_runs_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                           search: str | None = None, limit: int | None = 100) -> DataFrame:
    """Every landed batch ingested in landing order, one run per batch."""
    store = open_store(spark, tables_dir, "landed-ingest")
    return ingest_landed(store, read_table(spark, tables_dir, "landed_pages"),
                         read_table(spark, tables_dir, "skill_terms"), environment, search, limit)


def refresh_edited_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored jobs that their boards edited later, brought up to date in a copy of the job store."""
    store = Store.open(spark, work_dir(spark, "refresh"), base_dir=tables_dir, own_jobs=True)
    for name in JOB_TABLES:
        store.append(name, read_table(spark, tables_dir, name))
    return etl.refresh_edited_jobs(store, read_table(spark, tables_dir, "skill_terms"))


def redate_job_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job store written anew with dates read from datetimes and epochs too."""
    target = Store.open(spark, work_dir(spark, "redated"), base_dir=tables_dir, own_jobs=True)
    return etl.redate_job_store(open_store(spark, tables_dir, "undated"), target)


def withdraw_ingest_job(spark: SparkSession, tables_dir: str, source: str = "remotive", environment: str = "production",
                        date_from="2025-10-06", date_to="2025-10-12") -> DataFrame:
    """A copy of the stores without a board's faulty ingest; the jobs that went and came."""
    target = Store.open(spark, work_dir(spark, "withdrawn"))
    return etl.withdraw_ingest(open_store(spark, tables_dir, "faulty"), target, read_table(spark, tables_dir, "skill_terms"),
                               source, environment, date_from, date_to)


def split_environments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A store for each environment, written from the shared raw store; the jobs of all."""
    tables = (read_table(spark, tables_dir, name) for name in ("posting_versions", "run_events", "skill_terms"))
    return etl.split_environments(*tables, work_dir(spark, "environments"))


def added_board_ingest_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                           boards: tuple[str, ...] = ("partner_feed", "referral")) -> DataFrame:
    """Feed lines ingested board by board, with boards of the caller's own; one run per board."""
    store = open_store(spark, tables_dir, "added-boards")
    return ingest_feed_boards(store, read_table(spark, tables_dir, "feed_lines"), read_table(spark, tables_dir, "skill_terms"),
                              dict.fromkeys(boards), environment)


def landed_raw_only_load_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                             ingested_at=None, limit: int | None = 100) -> DataFrame:
    """Landed remotive responses loaded into the raw store only."""
    store = open_store(spark, tables_dir, "raw-only")
    return load_landed_raw_only(store, read_table(spark, tables_dir, "landed_pages"), environment, ingested_at,
                                limit)


def backfill_environment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw versions and run events with their missing environment filled, written anew."""
    out = work_dir(spark, "backfill")
    return etl.backfill_environment(read_table(spark, tables_dir, "posting_versions"),
                                    read_table(spark, tables_dir, "run_events"), out)


BACKFILL_ENVIRONMENT_SQL = """
select 'posting_versions' as table_name, id as row_id, source,
       coalesce(environment, case when source = 'sample' then 'test' else 'production' end) as environment
from posting_versions
union all
select 'run_events' as table_name, run_id as row_id, source,
       coalesce(environment, case when source = 'sample' then 'test' else 'production' end) as environment
from run_events
"""


def store_summary(store: Store) -> DataFrame:
    """Row count and an order-free content checksum of each data table of a store."""
    parts = []
    for name in STORE_TABLES[:3]:
        df = store.read(name)
        parts.append(df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                               F.sum(F.pmod(F.xxhash64(*df.columns), F.lit(2147483647))).cast("string").alias("checksum")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_restart_job(spark: SparkSession, tables_dir: str, stop_after: str = "raw") -> DataFrame:
    """Stop a landed ingest between writes, resume it, and compare the stores with an
    uninterrupted ingest: one row per table with both summaries and whether they are equal."""
    pages = read_table(spark, tables_dir, "landed_pages")
    terms = read_table(spark, tables_dir, "skill_terms")
    when = etl.next_ingest_slot(read_table(spark, tables_dir, "posting_versions"))
    clean = open_store(spark, tables_dir, "ingest-clean")
    ingest_landed(clean, pages, terms, ingested_at=when).collect()
    resumed = open_store(spark, tables_dir, "ingest-resumed")
    try:
        ingest_landed(resumed, pages, terms, ingested_at=when, stop_after=stop_after)
    except IngestInterrupted:
        pass
    ingest_landed(resumed, pages, terms, ingested_at=when).collect()
    a = store_summary(clean).withColumnRenamed("rows", "rows_uninterrupted").withColumnRenamed("checksum", "sum_a")
    b = store_summary(resumed).withColumnRenamed("rows", "rows_resumed").withColumnRenamed("checksum", "sum_b")
    return a.join(b, "table_name").select("table_name", "rows_uninterrupted", "rows_resumed",
                                          ((F.col("rows_uninterrupted") == F.col("rows_resumed"))
                                           & (F.col("sum_a") == F.col("sum_b"))).alias("equal"))


