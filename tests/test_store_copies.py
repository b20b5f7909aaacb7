"""Stores written anew: without a faulty ingest, or one for each environment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirescope.plans import etl
from hirescope.sources.store import Store
from hirescope.sources.tables import read_table
from tests.conftest import data_dir

TERMS = [("default", "python", "python"), ("default", "sql", "sql"), ("other", "go", "go")]
# Made-up versions: (id, source, environment, day of September, url, title, description).
VERSIONS = [
    (1, "a", "production", 1, "u1", "Cook", "python"), (2, "a", "production", 3, "u2", "Chef", "go"),
    (3, "b", "production", 3, "u3", "Chef", "SQL or python"),  # a cross-post of 2
    (4, "b", "production", 4, "u2", "Baker", "sql"),  # an edit at the URL of 2
    (5, "a", "test", 3, "u5", "Nurse", "sql"), (6, "a", None, 3, "u1", "Clerk", "sql"),
    (7, "sample", None, 5, "u1", "Cook", "python"), (8, "a", "production", 3, None, "Smith", "sql"),
    (8, "a", "production", 3, None, "Smith", "sql"), (9, "b", "production", 5, "u9", None, "sql"),
    (10, "a", "production", 5, "u1", "Waiter", "go")]
JOBS = [(1, "u1", "Cook", "python"), (2, "u2", "Chef", "go"), (5, "u5", "Nurse", "sql")]


def _store(spark, root) -> tuple[Store, object]:
    store = Store.open(spark, root)
    versions = spark.createDataFrame(VERSIONS, "id long, source string, environment string, day int, url string, title string, description string")
    store.append("posting_versions", versions.withColumn("ingested_at", F.make_timestamp(*map(F.lit, (2025, 9)), "day", *map(F.lit, (23, 0, 0))))
                 .withColumn("posted_at", F.lit("2025-09-01")))
    jobs = spark.createDataFrame(JOBS, "id long, url string, title string, description string")
    keyed = etl.raw_to_jobs(store.read("posting_versions"), store.read("posting_jobs")).new_jobs.select("id", "hash", "posted_at")
    store.append("posting_jobs", jobs.join(keyed, "id"))
    store.append("posting_skills", spark.createDataFrame([(1, "python"), (2, "z"), (2, "Z"), (5, "sql")], "job_id long, skill string"))
    events = [(1, "a", "production"), (2, "a", None), (3, "sample", None), (4, "x", "odd/name=é")]
    store.append("run_events", spark.createDataFrame(events, "run_id long, source string, environment string"))
    return store, spark.createDataFrame(TERMS, "dictionary string, skill string, term string")


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_withdrawn_ingest_frees_what_it_had_blocked(spark, scratch):
    store, terms = _store(spark, f"{scratch}/faulty")
    target, again = (Store.open(spark, f"{scratch}/{name}") for name in ("clean", "again"))
    scope = (terms, "a", "production", "2025-09-02", "2025-09-03")
    found = _rows(etl.withdraw_ingest(store, target, *scope), "id", "action", "url", "skills")
    assert found == [(2, "removed", "u2", ["Z", "z"]), (3, "added", "u3", ["python", "sql"]), (4, "added", "u2", ["sql"])]
    assert _rows(target.read("posting_versions"), "id") == [(1,), (10,), (3,), (4,), (5,), (6,), (7,), (9,)]
    assert _rows(target.read("posting_jobs"), "id") == [(1,), (3,), (4,), (5,)]
    assert _rows(target.read("posting_skills"), "job_id", "skill") == [
        (1, "python"), (3, "python"), (3, "sql"), (4, "sql"), (5, "sql")]
    assert target.read("run_events").count() == 4
    assert etl.withdraw_ingest(target, again, *scope).isEmpty()
    # The withdrawn payload is new again, and its URL is taken by now.
    lines = [("f", 1, '{"source": "a", "url": "u2", "title": "Chef", "description": "go", "posted_at": "2025-09-01"}')]
    feed = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert etl.feed_load_raw(store, feed).isEmpty() and etl.feed_load_raw(target, feed).count() == 1
    assert etl.build_jobs(target).new_jobs.isEmpty()


def test_environments_get_stores_of_their_own(spark, scratch):
    store, terms = _store(spark, f"{scratch}/shared")
    root = f"{scratch}/split"
    found = etl.split_environments(store.read("posting_versions"), store.read("run_events"), terms, root)
    # 6 has the URL of 1 in the same environment, so it is none; 7 has it in another one.
    jobs = {"production": [(1, ["python"]), (2, [])], "test": [(5, ["sql"]), (7, ["python"])]}
    assert _rows(found, "environment", "id", "skills") == sorted(((e, *job) for e, own in jobs.items() for job in own), key=repr)
    stores = {name: etl.environment_store(spark, root, name) for name in ("production", "test", "odd/name=é")}
    assert {name: len(_rows(s.read("posting_versions"), "id")) for name, s in stores.items()} == {"production": 9, "test": 2, "odd/name=é": 0}
    assert {name: _rows(s.read("run_events"), "run_id") for name, s in stores.items()} == {
        "production": [(1,), (2,)], "test": [(3,)], "odd/name=é": [(4,)]}
    for name, own in jobs.items():
        assert _rows(stores[name].read("posting_jobs"), "id") == [(i,) for i, _ in own]
        assert _rows(stores[name].read("posting_skills"), "job_id", "skill") == [(i, s) for i, skills in own for s in skills]
        assert etl.build_jobs(stores[name]).new_jobs.isEmpty()


def test_split_equals_one_build_per_environment(spark, scratch):
    versions, events, terms = (read_table(spark, data_dir("odd"), n) for n in ("posting_versions", "run_events", "skill_terms"))
    found = _rows(etl.split_environments(versions, events, terms, f"{scratch}/odd"), "environment", "id", "hash")
    filled, none = etl.with_environment(versions), Store.open(spark, f"{scratch}/none").read("posting_jobs")
    names = [r[0] for r in filled.select("environment").distinct().collect()]
    alone = [(name, *row) for name in names
             for row in _rows(etl.raw_to_jobs(filled.where(F.col("environment") == name), none).new_jobs, "id", "hash")]
    assert found == sorted(alone, key=repr) and len(names) > 1
