"""Column expressions against their plain-Python statements, on made-up values (including odd ones)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from hirescope.functions.dates import bucket_6h, bucket_day, bucket_week, iso_date, posted_date, resolve_grain
from hirescope.functions.hashing import VERSION_HASH_KEYS, fingerprint, url_key16, version_hash, version_hash_of_object
from hirescope.functions.once import computed_once
from hirescope.functions.skills import named_skills
from hirescope.functions.text import clean_board_description, display_text, ilike_contains, preview
from hirescope.operators.filters import location_predicate
from tests import models

DATES = ["2026-01-10", "20260110", "2026-W02-6", "2026-01-10T08:00:00", "2026-1-5", "2026-02-30", "0000-01-01",
         "1700000000", "n/a", "", None, " 2026-01-10", "2020-W53-7", "2021-W53-1", "2024-02-29", "9999-12-31",
         "2026-W00-1", "2026-W02-8", "2026-01-10 ", "2026-01-10\n", "2026-W02-6\n", "9999-W52-6"]


def test_iso_date_matches_model(spark):
    df = spark.createDataFrame([(s,) for s in DATES], "s string")
    got = {r.s: r.d for r in df.select("s", iso_date(F.col("s")).alias("d")).collect()}
    for s in DATES:
        assert got[s] == models.iso_date(s), s
    assert got["2026-W02-6"] == dt.date(2026, 1, 10)


LENIENT_DATES = DATES + ["2026-01-10T23:30:00-02:00", "2026-01-10T00:30:00+01:00", "2026-01-10 08:00",
                         "2026-01-10T08:00:00.123456789Z", "2026-02-30T08:00:00", "1701011200", "1701011200.75",
                         "170101120", "99999999999999", "2026-01-10T25:00:00", "2026-01-10T23:30-02:00", "2026-01-10 08:00Z", "17010112000", "2026-01-10T08:00:00+0100", "12345"]


def test_lenient_posted_dates_match_model(spark):
    df = spark.createDataFrame([(s,) for s in LENIENT_DATES], "s string")
    got = {r.s: r.d for r in df.select("s", posted_date(F.col("s"), lenient=True).alias("d")).collect()}
    for s in LENIENT_DATES:
        assert got[s] == models.lenient_date(s), s
    assert got["2026-01-10T23:30:00-02:00"] == dt.date(2026, 1, 11)
    assert got["1701011200"] == dt.date(2023, 11, 26)
    strict = {r.s: r.d for r in df.select("s", posted_date(F.col("s")).alias("d")).collect()}
    assert all(strict[s] == models.iso_date(s) for s in LENIENT_DATES)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up values beside the way they stand in compact JSON.
IN_JSON = {"plain": '"plain"', 'He said "hi" \\ there': r'"He said \"hi\" \\ there"', "tab\there\nnew": r'"tab\there\nnew"',
           "ctrl\x01\x1f\x0b end": r'"ctrl\u0001\u001f\u000b end"', "Zürich ☕ 😀": '"Zürich ☕ 😀"', None: "null", "": '""'}


def test_version_hash_is_the_digest_of_compact_json(spark):
    df = spark.createDataFrame([(t,) for t in IN_JSON], "t string")
    none, t = F.lit(None).cast("string"), F.col("t")
    for r in df.select("t", version_hash(F.lit("board"), none, t, F.lit("T"), F.lit("Co"), none, t, F.lit("")).alias("h")).collect():
        shown = IN_JSON[r.t]
        assert r.h == _sha256(f'{{"company":"Co","description":{shown},"external_id":null,"location":null,'
                              f'"posted_at":"","source":"board","title":"T","url":{shown}}}'), repr(r.t)


@pytest.mark.parametrize("url", [12, 12.0, 12.5, -3.0, "12", True, None, 10 ** 20, ["a", 1], "\u000b é"])
def test_feed_hash_keeps_the_types_of_values(spark, url):
    line = json.dumps({"url": url, "source": "s"})
    values = F.from_json(F.lit(line), "map<string,variant>")
    expected = json.dumps({key: {"url": url, "source": "s"}.get(key) for key in VERSION_HASH_KEYS}, separators=(",", ":"),
                          ensure_ascii=False)
    assert spark.range(1).select(version_hash_of_object(values)).first()[0] == _sha256(expected)


def test_a_costly_value_is_computed_once_for_each_row(spark):
    # Random numbers differ each time they are computed.
    same = computed_once(F.rand(), lambda x: F.when(x >= 0, x).otherwise(-x) == x)
    assert all(r[0] for r in spark.range(50).select(same).collect())


def test_feed_hash_reads_an_object_once(spark):
    values = F.from_json(F.col("line"), "map<string,variant>")
    hashed = spark.createDataFrame([("{}",)], "line string").select(version_hash_of_object(values))
    assert str(hashed._jdf.queryExecution().analyzed()).count("from_json") <= 2  # the value, and the name of the column


def test_fingerprints_have_known_digests(spark):
    known = {("  Eng\t", "ACME", "Berlin", "2026-01-10"): "eng|acme|berlin|2026-01-10",
             ("Eng", " acme ", " berlin", "20260110"): "eng|acme|berlin|2026-01-10",
             ("Chef de Café", None, None, "n/a"): "chef de café|||", ("", "", "", None): "|||"}
    df = spark.createDataFrame(list(known), "t string, c string, l string, p string")
    for r in df.select("*", fingerprint(F.col("t"), F.col("c"), F.col("l"), iso_date(F.col("p"))).alias("fp")).collect():
        assert r.fp == _sha256(known[r.t, r.c, r.l, r.p])
    key = spark.createDataFrame([("https://jobs.example/1",)], "u string").select(url_key16(F.col("u"))).first()[0]
    assert key == hashlib.md5(b"https://jobs.example/1").hexdigest()[:16]


def test_cleaning_and_display_text(spark):
    known = {"<p>a<b>c</b> &amp;lt; &nbsp;x&copy</p>": "a c  &lt;  x©", "  padded ": "padded", None: "", "": "",
             "&#65;&#x42;&amp": "AB&", "a<b>c</b> &amp;lt;": "a c  &lt;"}
    df = spark.createDataFrame([(t,) for t in known], "t string")
    out = df.select("t", clean_board_description(F.col("t")).alias("clean"), display_text(F.col("t")).alias("disp"),
                    preview(display_text(F.col("t")), 5).alias("pre")).collect()
    for r in out:
        assert r.clean == known[r.t], repr(r.t)
        assert r.disp == models.display_text(r.t), repr(r.t)
        assert r.pre == (r.disp if len(r.disp) <= 5 else r.disp[:5] + "...")


def test_buckets_are_utc_floors(spark):
    ts = [dt.datetime(2026, 1, 15, h, 30, tzinfo=dt.timezone.utc) for h in (1, 7, 13, 19)] + \
         [dt.datetime(2026, 1, 18, 23, 59, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    out = df.select(bucket_6h(F.col("ts")).alias("h"), bucket_day(F.col("ts")).alias("d"),
                    bucket_week(F.col("ts")).alias("w")).collect()
    assert [r.h.hour for r in out[:4]] == [0, 6, 12, 18]
    assert {r.d for r in out[:4]} == {dt.datetime(2026, 1, 15)}
    assert out[4].w == dt.datetime(2026, 1, 12)
    assert resolve_grain("auto", dt.date(2026, 1, 1), dt.date(2026, 1, 8)) == "6h"
    assert resolve_grain("auto", dt.date(2026, 1, 1), dt.date(2026, 1, 9)) == "day"
    assert resolve_grain("auto", dt.date(2026, 1, 1), dt.date(2026, 3, 2)) == "day"
    assert resolve_grain("auto", dt.date(2026, 1, 1), dt.date(2026, 3, 3)) == "week"
    assert resolve_grain("auto", None, dt.date(2026, 3, 3)) == "6h"


DICTIONARY = {"python": ["python"], "sql": ["sql"], "postgres": ["postgres", "postgresql"], "ci": ["ci", "continuous integration"],
              "scikit-learn": ["scikit-learn", "scikit learn", "sklearn"], "aws": ["aws", "amazon web services"]}


def test_whole_word_skills(spark):
    texts = ["PostgreSQL and MySQL", "python3 Pythonic", "CI/CD", "Python, SQL!", "use scikit learn",
             "<a href='https://x/aws?ref=1'>", "ciência", "sql_server", "Amazon  Web Services", None, "AWS²"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", named_skills(F.col("t"), DICTIONARY).alias("s")).collect()
    for r in out:
        assert set(r.s) == models.skills_named(r.t, DICTIONARY), repr(r.t)
    got = {r.t: set(r.s) for r in out}
    assert got["PostgreSQL and MySQL"] == {"postgres"}
    assert got["python3 Pythonic"] == set()
    assert got["CI/CD"] == {"ci"}


def test_ilike_and_us_location(spark):
    locs = ["Australia", "Berlin, DE", "Berlin, Germany", "Austin, TX", None, "REMOTE - usa", "a\\b", "50%_off"]
    df = spark.createDataFrame([(x,) for x in locs], "location string")
    us = {r.location for r in df.filter(location_predicate("us")).collect()}
    assert us == {"Australia", "Berlin, DE", "Austin, TX", "REMOTE - usa"}
    assert [r.location for r in df.filter(ilike_contains(F.col("location"), "a\\b")).collect()] == ["a\\b"]
    assert [r.location for r in df.filter(ilike_contains(F.col("location"), "0%_o")).collect()] == ["50%_off"]
    assert {r.location for r in df.filter(ilike_contains(F.col("location"), "BERLIN")).collect()} == \
        {"Berlin, DE", "Berlin, Germany"}
    own = {"dach": ["%germany%", "%, de"]}
    assert {r.location for r in df.filter(location_predicate(" DACH ", aliases=own)).collect()} == \
        {"Berlin, DE", "Berlin, Germany"}
    # Without its alias "us" is a plain substring.
    assert {r.location for r in df.filter(location_predicate("us", aliases=own)).collect()} == \
        {"Australia", "Austin, TX", "REMOTE - usa"}
