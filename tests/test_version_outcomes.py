"""What becomes of stored versions, and the hash of feed lines, on made-up rows."""

from __future__ import annotations

import hashlib
import json

from hirescope.plans.etl import feed_payload_rows, version_outcomes
from hirescope.sources.tables import POSTING_JOBS, POSTING_VERSIONS


def table(spark, schema, rows):
    return spark.createDataFrame([{f.name: row.get(f.name) for f in schema.fields} for row in rows], schema)


def test_every_version_has_one_outcome(spark):
    """Baker and Cook are made-up postings; version 4 loses to 3, so its URL is still free for 6."""
    versions = [(1, "u1", "Baker"), (2, "u1", "Baker II"), (3, "u3", "Cook"), (3, "u3", "Cook"), (4, "u4", " COOK "),
                (5, "", "Smith"), (6, "u4", "Miller"), (7, "u7", None), (8, None, None), (9, "u4", "Tailor"), (10, " ", "Potter")]
    rows = table(spark, POSTING_VERSIONS, [{"id": i, "url": url, "title": title, "source": "s"} for i, url, title in versions])
    jobs = table(spark, POSTING_JOBS, [{"id": 1, "url": "u1", "title": "Baker", "hash": "h"}])
    outcomes, null_titles = version_outcomes(rows, jobs)
    assert sorted((r.id, r.outcome, r.job_id) for r in outcomes.collect()) == [
        (1, "stored", 1), (2, "url_taken", 1), (3, "new", 3), (4, "fingerprint_taken", 3), (5, "no_url", None),
        (6, "new", 6), (7, "no_title", None), (8, "no_url", None), (9, "url_taken", 6), (10, "new", 10)]
    assert [r.id for r in null_titles.collect()] == [7]


def test_feed_hash_keeps_json_types(spark):
    lines = [{"source": "s", "external_id": 12}, {"source": "s", "external_id": "12"}, {"source": "s", "title": 1.5},
             {"source": "s", "title": "é\x0b/\"", "company": {"b": [1, None], "a": True}}]
    df = spark.createDataFrame([("f", i, json.dumps(line)) for i, line in enumerate(lines)],
                               "file_name string, line_no long, line string")
    keys = ("company", "description", "external_id", "location", "posted_at", "source", "title", "url")
    for r in feed_payload_rows(df).collect():
        fields = {key: lines[r.line_no].get(key) for key in keys}
        text = json.dumps(fields, separators=(",", ":"), sort_keys=True, ensure_ascii=False)
        assert r.hash == hashlib.sha256(text.encode()).hexdigest()
