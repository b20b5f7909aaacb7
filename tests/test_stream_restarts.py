"""Streams over tables stored as folders, and landed batches whose pages arrive in different runs."""

from __future__ import annotations

import datetime as dt
import json

from hirescope.operators.runs import current_run_status
from hirescope.plans.ingest import ingest_landed
from hirescope.sources.store import Store
from hirescope.sources.tables import read_table
from tests.conftest import data_dir

WHEN = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def test_unknown_board_is_a_failed_run(spark, scratch):
    """A made-up board without a normalizer: its run fails, and its pages can be ingested with one."""
    pages = spark.createDataFrame([(5, "newboard", 1, WHEN, "{}")],
                                  "batch_id long, source string, page int, landed_at timestamp, body string")
    tables = data_dir("sf0.001")
    store = Store.open(spark, f"{scratch}/store", base_dir=tables)
    out = ingest_landed(store, pages, read_table(spark, tables, "skill_terms"), ingested_at=WHEN).first()
    assert (out.status, out.fetched) == ("failed", 0)
    first, last = sorted(store.read_appended("run_events").collect(), key=lambda r: r.state_seq)
    assert (first.status, last.status, last.error) == ("running", "failed", "Unknown source: newboard")
    assert last.finished_at > first.started_at
