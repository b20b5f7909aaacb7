"""Edits, lifetimes and demand of postings, on made-up rows with written-out results."""

from __future__ import annotations

import datetime as dt

from hirescope.operators.analytics import skill_demand_shift
from hirescope.operators.listings import listing_lifetimes


def _day(number: int) -> dt.datetime:
    return dt.datetime(2025, 9, number)


def test_lifetimes_count_fetches_with_postings_only(spark):
    postings = spark.createDataFrame(
        [("a", 1, "u"), ("a", 1, "u"), ("a", 1, "v"), ("a", 3, "u"), ("a", 4, "w"), ("a", 2, ""), ("b", 1, "u"), ("b", 5, None)],
        "source string, batch_id long, url string")
    pages = spark.createDataFrame(
        [("a", 1, 1, _day(2)), ("a", 1, 2, _day(1)), ("a", 2, 1, _day(3)), ("a", 3, 1, _day(5)), ("a", 4, 1, _day(4)),
         ("b", 1, 1, _day(9)), ("b", 5, 1, _day(10))], "source string, batch_id long, page int, landed_at timestamp")
    jobs = spark.createDataFrame([(9, "u"), (8, "u"), (7, "V")], "id long, url string")
    found = {(r.source, r.url): tuple(r)[2:] for r in listing_lifetimes(postings, pages, jobs).collect()}
    assert found == {("a", "u"): (_day(1), _day(5), 2, 0, 8), ("a", "v"): (_day(1), _day(1), 1, 2, None),
                     ("a", "w"): (_day(4), _day(4), 1, 1, None), ("b", "u"): (_day(9), _day(9), 1, 0, 8)}


def test_demand_shift_compares_shares_of_two_periods(spark):
    jobs = spark.createDataFrame(
        [(1, "u1", _day(10).date()), (2, "u2", None), (3, "u3", _day(5).date()), (4, "u4", _day(1).date()), (5, "u5", _day(11).date()),
         (6, "u6", _day(9).date())], "id long, url string, posted_at date")
    versions = spark.createDataFrame(
        [(i, f"u{i}", "s", "production" if i < 6 else "test", _day(10)) for i in range(1, 7)] + [(7, "u2", "s", "production", _day(6))],
        "id long, url string, source string, environment string, ingested_at timestamp")
    skills = spark.createDataFrame([(1, "sql"), (2, "sql"), (3, "go"), (4, "old"), (5, "new"), (6, "sql")], "job_id long, skill string")

    def shift(**more):
        return {r.skill: tuple(r)[1:] for r in skill_demand_shift(skills, jobs, versions, **more).collect()}

    # Days 8 to 10 against days 5 to 7: job 2 counts on its first ingest day, job 5 lies after the last day.
    assert shift(days=3) == {"sql": (1, 1, 1.0, 0.5, 2.0), "go": (0, 1, 0.0, 0.5, 0.0)}
    assert shift(days=1) == {"sql": (1, 0, 1.0, None, None)}
    assert shift(days=1, as_of="2025-09-11") == {"new": (1, 0, 1.0, 0.0, None), "sql": (0, 1, 0.0, 1.0, 0.0)}
    assert shift(environment="nowhere") == {}
