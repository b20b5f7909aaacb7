"""Checks of the keys, references and required values that files alone do not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _repeated(df: DataFrame, *key: str) -> DataFrame:
    """Rows beyond the first of each key; keys with a null are left out."""
    return df.select(*key).dropna().groupBy(*key).count().select(F.sum(F.col("count") - 1).alias("violations"))


def _rows(df: DataFrame) -> DataFrame:
    return df.select(F.count(F.lit(1)).alias("violations"))


def store_integrity(versions: DataFrame, jobs: DataFrame, skills: DataFrame, events: DataFrame) -> DataFrame:
    """(table_name, check_name, violations): one row per check, also where nothing is wrong.

    Rows count as stored, exact copies included.  Each check scans its own key columns only and is summed
    map-side, so a key that holds a third of all rows is one counter per task.
    """
    job_ids = jobs.select(F.col("id").alias("job_id"))
    checks = [
        ("posting_versions", "repeated_id", _repeated(versions, "id")),
        ("posting_versions", "null_environment", _rows(versions.filter(F.col("environment").isNull()))),
        ("posting_jobs", "repeated_id", _repeated(jobs, "id")),
        ("posting_jobs", "repeated_url", _repeated(jobs, "url")),
        ("posting_jobs", "repeated_hash", _repeated(jobs, "hash")),
        ("posting_skills", "repeated_pair", _repeated(skills, "job_id", "skill")),
        ("posting_skills", "missing_job", _rows(skills.join(job_ids, "job_id", "left_anti"))),
        ("run_events", "repeated_state", _repeated(events, "run_id", "state_seq")),
        ("run_events", "null_environment", _rows(events.filter(F.col("environment").isNull()))),
    ]
    out = None
    for table, check, found in checks:
        row = found.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                           F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out
