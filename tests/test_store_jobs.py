"""Store-writing jobs: results against sequential statements, reruns that add nothing, recovery."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.plans import etl
from hirescope.plans.ingest import IngestInterrupted, ingest_landed, landed_batches, load_landed_raw_only
from hirescope.plans.store_jobs import store_summary
from hirescope.sources.feed import feed_quarantine
from hirescope.sources.store import Store
from hirescope.sources.tables import read_table
from tests.conftest import data_dir

WHEN = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def _store(spark, scratch, name, scale="sf0.01"):
    return Store.open(spark, f"{scratch}/{name}", base_dir=data_dir(scale))


# Made-up feed lines, some of them broken, with what becomes of each.
FEED = [
    ('{"source": "sample", "url": "https://a.example/1", "title": "Baker"}', "loaded"),
    ('{"title": "Baker", "url": "https://a.example/1", "source": "sample"}', "stored already"),
    ('{"source": "sample", "url": "https://a.example/2", "title": "Baker"} trailing', "bad_json"),
    ('{"source": "sample", "url": "https://a.example/3"}{"source": "sample"}', "bad_json"),
    ('{"source": "sample", "url": "https://a.example/4"}, {"source": "sample"}', "bad_json"),
    ('{"source": "sample"}, "value": {"source": "sample", "url": "https://a.example/7"}', "bad_json"),
    ('{"source": "sample"}, "_read_to_the_end": true} more', "bad_json"),
    ('{"source": "sample"}], "more": [1', "bad_json"),
    ("{'source': 'sample', 'url': 'https://a.example/5'}", "bad_json"),
    ('{"source": "sample", "url": "https://a.exam', "bad_json"),
    ('[{"source": "sample"}]', "bad_json"),
    ('{"source": "", "url": "https://a.example/6"}', "missing_source"),
    ("   ", "skipped"),
    ('  {"source": "sample", "url": null, "title": null, "tags": ["a", "b"]}  ', "loaded"),
]


def test_feed_load_takes_whole_objects_once(spark, scratch):
    lines = spark.createDataFrame([("f.jsonl", i, line) for i, (line, _) in enumerate(FEED)],
                                  "file_name string, line_no long, line string")
    store = _store(spark, scratch, "feed")
    loaded = etl.feed_load_raw(store, lines, "production", WHEN).collect()
    assert sorted(r.line_no for r in loaded) == [i for i, (_, fate) in enumerate(FEED) if fate == "loaded"]
    aside = {r.line_no: r.reason for r in feed_quarantine(lines).collect()}
    assert aside == {i: fate for i, (_, fate) in enumerate(FEED) if fate in ("bad_json", "missing_source")}
    base_max = read_table(spark, data_dir("sf0.01"), "posting_versions").agg(F.max("id")).first()[0]
    assert sorted(r.id for r in store.read_appended("posting_versions").collect()) == [base_max + 1, base_max + 2]
    assert etl.feed_load_raw(store, lines, "production", WHEN).count() == 0


def test_lenient_dates_reach_the_job_store(spark, scratch):
    """A made-up posting with a datetime gets a date on request only."""
    line = '{"source": "sample", "url": "https://a.example/1", "title": "Baker", "posted_at": "2025-03-04T23:30:00Z"}'
    lines = spark.createDataFrame([("f.jsonl", 1, line)], "file_name string, line_no long, line string")
    terms = spark.createDataFrame([("default", "oven", "oven")], "dictionary string, skill string, term string")
    for lenient, day in ((False, None), (True, dt.date(2025, 3, 4))):
        store = Store.open(spark, f"{scratch}/dates-{lenient}")
        etl.feed_etl_run(store, lines, terms, "production", WHEN, lenient_dates=lenient).collect()
        assert [r.posted_at for r in store.read("posting_jobs").collect()] == [day]


def test_reprocess_then_rerun_adds_nothing(spark, scratch):
    store = _store(spark, scratch, "reprocess")
    terms = read_table(spark, data_dir("sf0.01"), "skill_terms")
    first = etl.reprocess(store, terms).first()
    assert first.inserted_jobs > 0 and first.inserted_skills > 0
    second = etl.reprocess(store, terms).first()
    assert (second.inserted_jobs, second.inserted_skills) == (0, 0)
    jobs = store.read("posting_jobs")
    assert jobs.count() == jobs.select("id").distinct().count() == jobs.select("url").distinct().count()
    pairs = store.read("posting_skills")
    assert pairs.count() == pairs.distinct().count()


def test_feed_etl_run_replay_is_a_no_op(spark, scratch):
    store = _store(spark, scratch, "feed-etl")
    tables = data_dir("sf0.01")
    lines, terms = read_table(spark, tables, "feed_lines"), read_table(spark, tables, "skill_terms")
    first = etl.feed_etl_run(store, lines, terms, "production", WHEN).first()
    assert first.inserted_raw > 0
    again = etl.feed_etl_run(store, lines, terms, "production", WHEN).first()
    assert tuple(again) == (0, 0, 0)


def test_set_based_ingest_equals_batch_by_batch(spark, scratch):
    tables = data_dir("sf0.01")
    pages = read_table(spark, tables, "landed_pages")
    terms = read_table(spark, tables, "skill_terms")
    together = _store(spark, scratch, "together")
    result = {r.batch_id: r for r in ingest_landed(together, pages, terms, ingested_at=WHEN).collect()}
    one_by_one = _store(spark, scratch, "one-by-one")
    order = [r.batch_id for r in landed_batches(pages).orderBy("batch_ord").collect()]
    for batch in order:
        (row,) = ingest_landed(one_by_one, pages.filter(F.col("batch_id") == batch), terms, ingested_at=WHEN).collect()
        assert tuple(row) == tuple(result[batch]), batch
    assert sorted(store_summary(together).collect()) == sorted(store_summary(one_by_one).collect())
    events = one_by_one.read_appended("run_events")
    assert events.count() == 2 * len(order)
    replay = ingest_landed(one_by_one, pages, terms, ingested_at=WHEN).collect()
    assert all((r.inserted_raw, r.inserted_jobs, r.inserted_skills) == (0, 0, 0) for r in replay)


def test_interrupted_ingest_resumes_to_the_same_stores(spark, scratch):
    tables = data_dir("sf0.01")
    pages = read_table(spark, tables, "landed_pages")
    terms = read_table(spark, tables, "skill_terms")
    clean = _store(spark, scratch, "clean")
    ingest_landed(clean, pages, terms, ingested_at=WHEN).collect()
    for stop in ("raw", "jobs"):
        resumed = _store(spark, scratch, f"resumed-{stop}")
        with pytest.raises(IngestInterrupted):
            ingest_landed(resumed, pages, terms, ingested_at=WHEN, stop_after=stop)
        ingest_landed(resumed, pages, terms, ingested_at=WHEN).collect()
        assert sorted(store_summary(clean).collect()) == sorted(store_summary(resumed).collect())


def test_failed_ingest_records_failed_runs(spark, scratch):
    tables = data_dir("sf0.001")
    store = Store.open(spark, f"{scratch}/failing", base_dir=tables)
    pages = read_table(spark, tables, "landed_pages")
    bad_terms = spark.createDataFrame([("default", "x", "(")], "dictionary string, skill string, term string")
    broken = bad_terms.select(F.raise_error(F.lit("dictionary unavailable")).cast("string").alias("dictionary"),
                              "skill", "term")
    with pytest.raises(Exception):
        ingest_landed(store, pages, broken, ingested_at=WHEN)
    finals = store.read_appended("run_events").filter(F.col("state_seq") == 2).collect()
    assert finals and all(r.status == "failed" and "dictionary unavailable" in r.error for r in finals)


def test_raw_only_load_then_reprocess(spark, scratch):
    tables = data_dir("sf0.01")
    store = _store(spark, scratch, "raw-only")
    pages = read_table(spark, tables, "landed_pages")
    loaded = load_landed_raw_only(store, pages, "production", WHEN).count()
    assert loaded > 0
    assert store.read_appended("posting_jobs").count() == 0
    assert load_landed_raw_only(store, pages, "production", WHEN).count() == 0
    counts = etl.reprocess(store, read_table(spark, tables, "skill_terms")).first()
    assert counts.inserted_jobs > 0


def test_run_keeps_every_warning(spark, scratch):
    """A made-up remotive response with 1,200 untitled items and one good item: the run records
    all 1,200 warnings in item order, and one fetched posting."""
    import json

    from hirescope.sources.tables import LANDED_PAGES
    items = [{"id": i, "url": f"https://example.test/jobs/{i}", "title": ""} for i in range(1200)]
    items.append({"id": 1200, "url": "https://example.test/jobs/ok", "title": "Data engineer"})
    body = json.dumps({"jobs": items})
    pages = spark.createDataFrame([(990001, "remotive", 1, WHEN.replace(tzinfo=None), body)], LANDED_PAGES)
    store = _store(spark, scratch, "many-warnings", "sf0.001")
    out = ingest_landed(store, pages, read_table(spark, data_dir("sf0.001"), "skill_terms"), limit=None,
                        ingested_at=WHEN).collect()
    assert [(r.fetched, r.warning_count) for r in out] == [(1, 1200)]
    final = store.read_appended("run_events").filter(F.col("state_seq") == 2).collect()
    assert len(final) == 1 and len(final[0].warnings) == 1200
    assert final[0].warnings[0] == "[remotive] Payload 0: Missing required keys: title"
    assert final[0].warnings[-1] == "[remotive] Payload 1199: Missing required keys: title"
