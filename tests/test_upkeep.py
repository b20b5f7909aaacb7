"""Corrections of stored jobs, boards that the caller adds, and loads that look at new rows only."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirescope.operators.tagging import new_skill_pairs
from hirescope.operators.upkeep import skill_candidates
from hirescope.plans import etl
from hirescope.plans.ingest import ingest_feed_boards
from hirescope.sources.store import Store
from hirescope.sources.tables import read_table
from tests import models
from tests.conftest import data_dir

WHEN = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2025, 9, 1)
TERMS = [("default", "python", "python"), ("default", "sql", "sql"), ("default", "k8s", "kubernetes"), ("other", "go", "go")]

# Made-up postings: (id, url, title, company, location, description, posted_at).
VERSIONS = [
    (1, "u1", "Cook", "A", "Bern", "python and sql", "2025-09-01"), (5, "u1", "Chef", "A", "Bern", "SQL, kubernetes", "n/a"),
    (5, "u1", "Chef", "A", "Bern", "SQL, kubernetes", "n/a"), (6, "u1", None, "A", "Bern", "python", "2025-09-09"),
    (2, "u2", "Baker", None, "Rome", None, "2025-09-01T23:30:00-02:00"), (3, "u3", "Baker", "", "Rome ", "go", "1756780000"),
    (4, "", "Smith", "B", None, "python", "2025-09-01"), (7, "", "Smith", "B", None, "sql", "2025-09-02"),
    (250_000, "u8", "Nurse", "C", "Oslo", "python", "20250902"), (250_001, "u8", "Nurse", "C", "Oslo", "python", "20250903")]
JOBS = [(1, "u1", "Cook", "A", "Bern", "python and sql", DAY), (2, "u2", "Baker", None, "Rome", None, None),
        (3, "u3", "Baker", "", "Rome ", "go", None), (4, "", "Smith", "B", None, "python", DAY),
        (250_000, "u8", "Nurse", "C", "Oslo", "python", dt.date(2025, 9, 2))]
SKILLS = [(1, "python"), (1, "sql"), (1, "go"), (3, "go"), (2, "go"), (2, "sql"), (250_000, "python")]


def _store(spark, root) -> tuple[Store, object]:
    store = Store.open(spark, root, own_jobs=True)
    names = "id long, url string, title string, company string, location string, description string, posted_at "
    store.append("posting_versions", spark.createDataFrame(VERSIONS, names + "string"))
    store.append("posting_jobs", spark.createDataFrame(JOBS, names + "date").withColumn("hash", F.concat(F.lit("h"), "id")))
    store.append("posting_skills", spark.createDataFrame(SKILLS, "job_id long, skill string"))
    return store, spark.createDataFrame(TERMS, "dictionary string, skill string, term string")


def test_edited_jobs_are_refreshed_once(spark, scratch):
    store, terms = _store(spark, f"{scratch}/refresh")
    before = {r.id: r for r in store.read("posting_jobs").collect()}
    changes = {r.id: r for r in etl.refresh_edited_jobs(store, terms).collect()}
    assert {i: tuple(r)[1:] for i, r in changes.items()} == {
        1: ("Chef", "A", "Bern", DAY, "SQL, kubernetes", ["k8s"], ["python"]),
        250_000: ("Nurse", "C", "Oslo", dt.date(2025, 9, 3), "python", [], [])}
    after = {r.id: r for r in store.read("posting_jobs").collect()}
    assert after.keys() == before.keys() and all(after[i] == before[i] for i in (2, 3, 4))
    assert (after[1].title, after[1].url, after[1].hash) == ("Chef", "u1", "h1")
    pairs = sorted(map(tuple, store.read("posting_skills").collect()))
    assert pairs == sorted([(1, "sql"), (1, "go"), (1, "k8s"), *SKILLS[3:]])
    assert etl.refresh_edited_jobs(store, terms).isEmpty()


def test_corrections_leave_other_ranges_alone(spark, scratch):
    store, _ = _store(spark, f"{scratch}/ranges")

    def files():
        rows = spark.read.parquet(store.path("posting_skills")).select("range", "version").distinct().collect()
        return {number: {r[1] for r in rows if r[0] == number} for number in (0, 2)}

    assert files() == {0: {0}, 2: {0}}
    store.correct("posting_skills", spark.createDataFrame([(250_000,)], "id long"), store.read("posting_skills").limit(0))
    assert files() == {0: {0}, 2: {0, 1}}
    assert sorted(map(tuple, store.read("posting_skills").collect())) == sorted(SKILLS[:-1])
    store.append("posting_skills", spark.createDataFrame(SKILLS[-1:], "job_id long, skill string"))
    assert sorted(map(tuple, store.read("posting_skills").collect())) == sorted(SKILLS)
    with pytest.raises(ValueError, match="own_jobs"):
        Store(spark, store.root).correct("posting_jobs", store.read("posting_jobs"), store.read("posting_jobs"))


def test_redated_jobs_merge_with_their_skills(spark, scratch):
    store, terms = _store(spark, f"{scratch}/strict")
    target = Store.open(spark, f"{scratch}/lenient", own_jobs=True)
    found = {r.id: r for r in etl.redate_job_store(store, target).collect()}
    # 23:30 at -02:00 and the epoch are both on 2 September; the company is null or '' and the place has a space.
    second = dt.date(2025, 9, 2)
    assert {i: (r.posted_at, r.kept_id) for i, r in found.items()} == {
        1: (DAY, 1), 2: (second, 2), 3: (second, 2), 4: (DAY, 4), 250_000: (second, 250_000)}
    assert sorted((r.id, r.posted_at, r.hash) for r in target.read("posting_jobs").collect()) == sorted(
        (i, found[i].posted_at, found[i].hash) for i in (1, 2, 4, 250_000))
    assert sorted(map(tuple, target.read("posting_skills").collect())) == sorted(
        [(1, "python"), (1, "sql"), (1, "go"), (2, "go"), (2, "sql"), (250_000, "python")])
    again = Store.open(spark, f"{scratch}/again", own_jobs=True)
    target.append("posting_versions", store.read("posting_versions"))
    assert all((r.id, r.posted_at, r.hash) == (r.kept_id, found[r.id].posted_at, found[r.id].hash)
               for r in etl.redate_job_store(target, again).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_skill_candidates_equal_model(spark, scale):
    jobs, versions, terms = (read_table(spark, data_dir(scale), n) for n in ("posting_jobs", "posting_versions", "skill_terms"))
    by_url, tagged = {j.url: j for j in jobs.collect()}, defaultdict(set)
    base = {}
    for v in versions.where("environment = 'production'").collect():
        if v.url in by_url:
            job = by_url[v.url]
            base[job.id] = job.description
            for tag in v.tags or []:
                if tag and tag.strip():
                    tagged[tag.strip().lower()].add(job.id)
    for t in terms.where("dictionary = 'default'").collect():
        tagged.pop(t.skill, None), tagged.pop(t.term, None)
    dictionary, named = {tag: [tag] for tag in tagged}, defaultdict(int)
    for text in base.values():
        for tag in models.skills_named(text, dictionary):
            named[tag] += 1
    found = {r.tag: (r.tagged_jobs, r.named_jobs) for r in skill_candidates(jobs, versions, terms).collect()}
    assert found == {tag: (len(ids), named[tag]) for tag, ids in tagged.items()} and found


# Made-up feed lines of two known boards, one added board and one that nobody knows.
BOARDS = [("remotive", "r1", "Cook", "python"), ("zeta", "z1", "Smith", "sql"), ("partner", "p1", "Baker", "sql"),
          ("partner", "p1", "Baker", "sql"), ("partner", "", "Nobody", "sql"), ("partner", "p2", "Cook", "go"), ("arbeitnow", "a1", None, "")]


def test_boards_are_ingested_in_the_order_of_their_names(spark, scratch):
    lines = [json.dumps(dict(zip(("source", "url", "title", "description"), row))) for row in BOARDS] + ["broken"]
    feed = spark.createDataFrame([("f.jsonl", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    terms = spark.createDataFrame(TERMS, "dictionary string, skill string, term string")
    store = Store.open(spark, f"{scratch}/boards")
    store.append("posting_versions", spark.createDataFrame([(9, "old", "Older", "python sql")], "id long, url string, title string, description string"))

    def ingest(**more):
        boards = {"partner": lambda rows: rows.withColumn("company", F.lit("Partner"))}
        return sorted(tuple(r) for r in ingest_feed_boards(store, feed, terms, boards, ingested_at=WHEN, **more).collect())

    with pytest.raises(ValueError, match="Unknown source: zeta"):
        ingest(only="zeta")
    assert store.read("posting_jobs").isEmpty()  # a failed run is not credited with older postings either
    assert [(r.status, r.error) for r in store.read("run_events").orderBy("state_seq").collect()] == [
        ("running", None), ("failed", "Unknown source: zeta")]
    assert ingest() == [("arbeitnow", "success", 0, 0, 1, 2, 1, None), ("partner", "success", 3, 2, 2, 1, 1, None),
                        ("remotive", "success", 1, 1, 1, 1, 0, None), ("zeta", "failed", 0, 0, 0, 0, 0, "Unknown source: zeta")]
    assert {r.company for r in store.read("posting_jobs").where("url like 'p%'").collect()} == {"Partner"}
    assert all(r[3:6] == (0, 0, 0) for r in ingest())


def test_later_loads_look_at_new_rows_only(spark, scratch):
    tables = data_dir("sf0.01")
    lines, terms = read_table(spark, tables, "feed_lines"), read_table(spark, tables, "skill_terms")
    store = Store.open(spark, f"{scratch}/steps", base_dir=tables)
    etl.feed_etl_run(store, lines.where("line_no % 2 = 0"), terms, ingested_at=WHEN).collect()
    last = store.read("posting_versions").agg(F.max("id")).first()[0]
    etl.feed_etl_run(store, lines, terms, ingested_at=WHEN).collect()
    rows, newest = store.unseen("posting_versions", "version_keys")
    assert rows.count() == newest - last > 0  # the keys of the last load are added by the next one
    assert store.unseen("posting_versions", "jobs")[0].isEmpty()
    # Looking at everything again finds nothing that was missed.
    jobs = store.read("posting_jobs")
    assert etl.raw_to_jobs(store.read("posting_versions"), jobs).new_jobs.isEmpty()
    assert new_skill_pairs(jobs, store.read("posting_skills"), terms).isEmpty()
    # A changed dictionary is applied to all jobs.
    more = terms.unionByName(spark.createDataFrame([("default", "the", "the")], terms.schema))
    assert etl.tag_jobs(store, more).where("skill = 'the'").count() > 0
