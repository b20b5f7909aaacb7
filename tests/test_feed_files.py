"""Reading JSONL feed files: an exact round trip of the feed table, odd files, strict loading."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from hirescope.plans import etl
from hirescope.sources.feed import read_feed_files, require_loadable
from hirescope.sources.store import Store
from tests.conftest import data_dir


@pytest.fixture()
def small_splits(spark):
    """Split files every 2 KB so each file spans several splits."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_table_round_trip(spark, small_splits, scale):
    rows = {(r["file_name"], r["line_no"]): r["line"]
            for r in pq.read_table(f"{data_dir(scale)}/feed_lines.parquet").to_pylist()}
    by_file = defaultdict(dict)
    for (name, no), line in rows.items():
        by_file[name][no] = line
    folder = tempfile.mkdtemp(prefix="hirescope-feed-")
    want = set()
    for name, lines in by_file.items():
        # Numbering is contiguous and no line holds a line break, so the file is exactly these lines.
        assert sorted(lines) == list(range(1, len(lines) + 1))
        assert not any("\n" in t or "\r" in t for t in lines.values())
        _write(folder, name, "".join(lines[i] + "\n" for i in range(1, len(lines) + 1)))
        want |= {(name, i, t) for i, t in lines.items()}
    got = read_feed_files(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert spark.read.option("recursiveFileLookup", "true").text(folder).rdd.getNumPartitions() > len(by_file)


def test_odd_files(spark, small_splits):
    folder = tempfile.mkdtemp(prefix="hirescope-feed-")
    long_file = "".join(f'{{"source": "sample", "url": "u{i}", "title": "T{i}"}}\n' for i in range(500))
    _write(folder, "a/long.jsonl", long_file)
    _write(folder, "a/b/no-final-newline.jsonl", '{"x": 1}\n\n  \n{"x": 2}')
    _write(folder, "empty.jsonl", "")
    _write(folder, "crlf.jsonl", '{"x": 1}\r\n{"x": 2}\r\n')
    _write(folder, "notes.txt", "not a feed\n")
    got = sorted(tuple(r) for r in read_feed_files(spark, folder).collect())
    want = sorted([("a/long.jsonl", i + 1, f'{{"source": "sample", "url": "u{i}", "title": "T{i}"}}') for i in range(500)]
                  + [("a/b/no-final-newline.jsonl", 1, '{"x": 1}'), ("a/b/no-final-newline.jsonl", 2, ""),
                     ("a/b/no-final-newline.jsonl", 3, "  "), ("a/b/no-final-newline.jsonl", 4, '{"x": 2}'),
                     ("crlf.jsonl", 1, '{"x": 1}'), ("crlf.jsonl", 2, '{"x": 2}')])
    assert got == want
    with pytest.raises(Exception):
        read_feed_files(spark, os.path.join(folder, "missing")).collect()


def test_strict_loading(spark, scratch):
    good = spark.createDataFrame([("f.jsonl", 1, '{"source": "sample", "url": "u", "title": "t"}'), ("f.jsonl", 2, " ")],
                                 "file_name string, line_no long, line string")
    assert [r.line_no for r in require_loadable(good).collect()] == [1]
    # A made-up broken line: not JSON.
    bad = good.unionByName(spark.createDataFrame([("f.jsonl", 3, "{oops")], good.schema))
    with pytest.raises(Exception, match="cannot load feed line f.jsonl:3"):
        require_loadable(bad).collect()
    store = Store.open(spark, f"{scratch}/strict", base_dir=data_dir("sf0.001"))
    with pytest.raises(Exception, match="bad_json"):
        etl.feed_load_raw(store, bad, strict=True)
    assert store.read_appended("posting_versions").count() == 0
