"""Whole-table jobs against row-by-row Python statements, on the sample tables and odd copies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hirescope.functions.dates import posted_date
from hirescope.functions.hashing import fingerprint
from hirescope.operators import dedup
from hirescope.plans.etl import raw_to_jobs
from hirescope.sources.tables import read_table
from tests.conftest import data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("lenient", [False, True])
@pytest.mark.parametrize("scale", SCALES)
def test_new_jobs_hold_every_free_key_once(spark, scale, lenient):
    """Accepted versions share no URL or fingerprint, and each rejected one has a claim before it."""
    versions = read_table(spark, data_dir(scale), "posting_versions")
    jobs = read_table(spark, data_dir(scale), "posting_jobs")
    build = raw_to_jobs(versions, jobs, lenient_dates=lenient)
    accepted = {r["id"]: r for r in _rows(build.new_jobs)}
    claims = {("url", j["url"]): -1 for j in _rows(jobs)} | {("hash", j["hash"]): -1 for j in _rows(jobs)}
    for i in sorted(accepted):
        for key in (("url", accepted[i]["url"]), ("hash", accepted[i]["hash"])):
            assert key not in claims
            claims[key] = i
    day = posted_date(F.col("posted_at"), lenient)
    keyed = versions.where("url != '' AND title IS NOT NULL").select(
        "id", "url", day.alias("day"), fingerprint(F.col("title"), F.col("company"), F.col("location"), day).alias("hash"))
    for r in keyed.collect():
        if r.id in accepted:
            assert (accepted[r.id]["hash"], accepted[r.id]["posted_at"]) == (r.hash, r.day)
        else:
            assert min(claims.get(("url", r.url), r.id), claims.get(("hash", r.hash), r.id)) < r.id
    assert build.null_titles.count() == versions.where("title IS NULL AND url != ''").select("id").distinct().count()


def _accepted_one_by_one(rows):
    urls, keys, out = set(), set(), []
    for i, url, key in sorted(rows):
        if url not in urls and key not in keys:
            urls.add(url)
            keys.add(key)
            out.append(i)
    return out


@pytest.mark.parametrize("task_rows", [1_000_000, 0])
def test_two_key_dedup_equals_one_row_at_a_time(spark, monkeypatch, task_rows):
    # Made-up rows: short and long chains, keys that a third of all rows share, and random ones.
    monkeypatch.setattr(dedup, "TASK_ROWS", task_rows)
    draw = random.Random(task_rows)
    cases = [
        [(1, "u1", "h1"), (2, "u1", "h2"), (3, "u2", "h2")],
        [(1, "u1", "h1"), (2, "u2", "h1"), (3, "u2", "h2")],
        [(i, f"u{(i + 1) // 2}", f"h{i // 2}") for i in range(1, 10_000 if task_rows else 14)],
        [(i, draw.choice(["hot", f"u{draw.randrange(90)}"]), draw.choice([f"h{draw.randrange(150)}", f"h{i}"]))
         for i in range(300)],
    ]
    for rows in cases:
        df = spark.createDataFrame(rows, "id long, url string, fp string").repartition(3)
        assert sorted(r.id for r in dedup.accept_in_order(df).collect()) == _accepted_one_by_one(rows)


def test_stored_jobs_claim_their_keys_first(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], "id long, url string, fp string")
    stored = spark.createDataFrame([("a", None), (None, "z")], "url string, fp string")
    assert [r.id for r in dedup.accept_in_order(rows, stored.select("url"), stored.select("fp")).collect()] == [2]
    assert not dedup.accept_in_order(rows.limit(0)).collect()
