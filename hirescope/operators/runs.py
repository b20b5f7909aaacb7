"""Ingest-run monitoring from the run-event log.

A run is stored as one event per state it reaches (1 running, 2 final).  Its current state is
the event with the highest state_seq, taken with ``max_by`` in one aggregate with map-side
partial aggregation (no window, no sort of the whole log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.dates import bucket
from hirescope.sources.tables import unique_events, unique_versions

RUN_COLUMNS = ("source", "search", "run_limit", "environment", "status", "started_at", "finished_at", "fetched",
               "inserted_raw", "inserted_jobs", "inserted_skills", "warnings", "error")
_COUNTS = ("fetched", "inserted_raw", "inserted_jobs", "inserted_skills")
NO_ERROR_MESSAGE = "No error message recorded"


def current_run_status(events: DataFrame) -> DataFrame:
    """One row per run_id from its latest event; '' search and empty warnings read as null,
    and a run still running has null finished_at and counts."""
    latest = (events.groupBy("run_id")
              .agg(F.max_by(F.struct(*RUN_COLUMNS), F.col("state_seq")).alias("e"))
              .select("run_id", "e.*"))
    running = F.col("status") == "running"
    cols = []
    for name in RUN_COLUMNS:
        col = F.col(name)
        if name == "search":
            col = F.when(col != "", col)
        elif name == "warnings":
            col = F.when(F.size(col) > 0, col)
        elif name == "finished_at" or name in _COUNTS:
            col = F.when(~running, col)
        cols.append(col.alias(name))
    return latest.select("run_id", *cols)


def _duration_s():
    return (F.unix_micros(F.col("finished_at")) - F.unix_micros(F.col("started_at"))) / F.lit(1_000_000.0)


def recent_runs(events: DataFrame, environment: str = "production", n: int = 20) -> DataFrame:
    """The latest ``n`` runs of an environment (by start time, then run id) for monitoring."""
    runs = current_run_status(events).filter(F.col("environment") == environment)
    top = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(n)
    return top.select(
        "run_id", "status", "source", F.coalesce("search", F.lit("")).alias("search"), "started_at",
        _duration_s().cast("double").alias("duration_s"), "fetched", "inserted_jobs", "inserted_skills",
        F.coalesce(F.size("warnings"), F.lit(0)).cast("int").alias("warning_count"),
        "error", "warnings")


def run_issues(events: DataFrame, environment: str = "production", n: int = 20) -> DataFrame:
    """Errors of failed runs and every warning, among the latest ``n`` runs of an environment."""
    recent = recent_runs(events, environment, n)
    errors = recent.filter(F.col("status") == "failed").select(
        "run_id", "source", "started_at", F.lit("error").alias("kind"), F.lit(0).alias("pos"),
        F.when((F.col("error").isNull()) | (F.col("error") == ""), F.lit(NO_ERROR_MESSAGE))
        .otherwise(F.col("error")).alias("message"))
    warnings = recent.select("run_id", "source", "started_at", F.posexplode("warnings").alias("pos", "message")) \
        .select("run_id", "source", "started_at", F.lit("warning").alias("kind"), F.col("pos").cast("int"), "message")
    return errors.unionByName(warnings)


def source_run_health(events: DataFrame) -> DataFrame:
    """Per board and environment: how runs ended, what successful runs brought in, warnings and
    mean duration of finished runs."""
    runs = current_run_status(events)
    ok = F.col("status") == "success"

    def ok_sum(name):
        return F.coalesce(F.sum(F.when(ok, F.col(name))), F.lit(0)).cast("long").alias(name)

    return runs.groupBy("source", "environment").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "running").alias("running"),
        ok_sum("fetched"), ok_sum("inserted_raw"), ok_sum("inserted_jobs"),
        F.coalesce(F.sum(F.size(F.coalesce("warnings", F.array().cast("array<string>")))), F.lit(0))
        .cast("long").alias("warnings"),
        F.avg(F.when(F.col("finished_at").isNotNull(), _duration_s())).alias("mean_duration_s"),
    ).select("source", "environment", F.col("runs").cast("long"), F.col("succeeded").cast("long"),
             F.col("failed").cast("long"), F.col("running").cast("long"), "fetched", "inserted_raw",
             "inserted_jobs", "warnings", F.col("mean_duration_s").cast("double"))


def run_throughput_trend(events: DataFrame, granularity: str = "day") -> DataFrame:
    """Per board, environment and start-time bucket, what successful runs brought in: runs,
    fetched, inserted raw versions, jobs and skill pairs, warnings, and the share of fetched
    postings that became new jobs (null when nothing was fetched).  A drop in a board's
    numbers from one bucket to the next flags a source regression."""
    runs = current_run_status(events).filter(F.col("status") == "success")
    runs = runs.withColumn("bucket", bucket(F.col("started_at"), granularity))

    def total(name):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)

    out = runs.groupBy("source", "environment", "bucket").agg(
        F.count(F.lit(1)).cast("long").alias("runs"), total("fetched"), total("inserted_raw"), total("inserted_jobs"),
        total("inserted_skills"),
        F.coalesce(F.sum(F.size(F.coalesce("warnings", F.array().cast("array<string>")))), F.lit(0))
        .cast("long").alias("warnings"))
    return out.withColumn("job_yield", F.when(F.col("fetched") > 0,
                                              F.col("inserted_jobs") / F.col("fetched")).cast("double"))


def environment_audit(versions: DataFrame, events: DataFrame, current_environment: str = "production") -> DataFrame:
    """Rows per table and environment with one verdict: 'ok' when every raw version and run is
    production, else 'error' for a production store and 'warning' elsewhere."""
    raw = unique_versions(versions.select("id", "environment")).groupBy("environment").count() \
        .select(F.lit("posting_versions").alias("table_name"), "environment", F.col("count").alias("n"))
    runs = current_run_status(events).groupBy("environment").count() \
        .select(F.lit("run_events").alias("table_name"), "environment", F.col("count").alias("n"))
    counts = raw.unionByName(runs)
    # One row per (table, environment): the grand check runs over a handful of rows.
    bad = counts.select(F.count_if(F.coalesce(F.col("environment") != "production", F.lit(True)))).scalar()
    verdict = (F.when(bad == 0, F.lit("ok"))
               .when(F.lit(current_environment == "production"), F.lit("error")).otherwise(F.lit("warning")))
    return counts.select("table_name", "environment", F.col("n").cast("long"), verdict.alias("verdict"))
