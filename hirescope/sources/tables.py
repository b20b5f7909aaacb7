"""Schemas of the posting store and readers for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_S, _L, _I, _D, _T, _B = StringType(), LongType(), IntegerType(), DateType(), TimestampType(), BooleanType()
_TAGS = ArrayType(StringType())


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POSTING_VERSIONS = _schema(
    ("id", _L), ("ingested_at", _T), ("ingest_date", _D), ("environment", _S), ("seq", _L), ("source", _S),
    ("external_id", _S), ("url", _S), ("title", _S), ("company", _S), ("location", _S), ("description", _S),
    ("posted_at", _S), ("tags", _TAGS), ("job_type", _S), ("category", _S), ("remote", _B),
    ("content_hash", _S), ("payload_json", _S))
POSTING_JOBS = _schema(
    ("id", _L), ("title", _S), ("company", _S), ("location", _S), ("url", _S), ("posted_at", _D),
    ("description", _S), ("hash", _S))
POSTING_SKILLS = _schema(("job_id", _L), ("skill", _S))
RUN_EVENTS = _schema(
    ("run_id", _L), ("state_seq", _I), ("event_at", _T), ("source", _S), ("search", _S), ("run_limit", _I),
    ("environment", _S), ("status", _S), ("started_at", _T), ("finished_at", _T), ("fetched", _L),
    ("inserted_raw", _L), ("inserted_jobs", _L), ("inserted_skills", _L), ("warnings", _TAGS), ("error", _S))
LANDED_PAGES = _schema(("batch_id", _L), ("source", _S), ("page", _I), ("landed_at", _T), ("body", _S))
FEED_LINES = _schema(("file_name", _S), ("line_no", _L), ("line", _S))
SKILL_TERMS = _schema(("dictionary", _S), ("skill", _S), ("term", _S))
VERSION_KEYS = _schema(("id", _L), ("hash", _S), ("url", _S))
PROGRESS = _schema(("step", _S), ("upto", _L))

SCHEMAS: dict[str, StructType] = {
    "posting_versions": POSTING_VERSIONS,
    "posting_jobs": POSTING_JOBS,
    "posting_skills": POSTING_SKILLS,
    "run_events": RUN_EVENTS,
    "landed_pages": LANDED_PAGES,
    "feed_lines": FEED_LINES,
    "skill_terms": SKILL_TERMS,
    "version_keys": VERSION_KEYS,
    "progress": PROGRESS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder laid out as ``<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def unique_versions(versions: DataFrame) -> DataFrame:
    """Raw versions with repeated ids collapsed.

    Rows equal in id are whole copies, so the distinct rows of any projection holding ``id`` are
    one per id.  ``distinct`` plans a hash aggregate (no sort, unlike first-value buffers) and
    keeps every column a grouping key, so later filters still reach the scan.
    """
    return versions.distinct()


def unique_events(events: DataFrame) -> DataFrame:
    """Run events delivered twice collapse to one: rows equal in run_id and state_seq are whole
    copies (see ``unique_versions``)."""
    return events.distinct()


def unique_pages(pages: DataFrame) -> DataFrame:
    """Landed pages landed twice collapse to one: rows equal in batch_id and page are whole copies
    (see ``unique_versions``)."""
    return pages.distinct()


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast a frame to a table schema, filling absent columns with nulls."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
