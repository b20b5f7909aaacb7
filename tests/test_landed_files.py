"""Reading landed response files: an exact round trip of the landed table, and the same postings."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from hirescope.sources.landed import NORMALIZERS, read_landed_files
from hirescope.sources.tables import read_table
from tests.conftest import data_dir


def _land(pages: list[dict]) -> str:
    folder = tempfile.mkdtemp(prefix="hirescope-landed-")
    for p in pages:
        path = os.path.join(folder, p["source"], str(p["batch_id"]), f"{p['page']}.json")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(p["body"])
        stamp = p["landed_at"].timestamp()
        os.utime(path, (stamp, stamp))
    return folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_table_round_trip(spark, scale):
    rows = pq.read_table(f"{data_dir(scale)}/landed_pages.parquet").to_pylist()
    pages = list({(r["batch_id"], r["page"]): r for r in rows}.values())
    folder = _land(pages)
    # A file outside the layout is skipped.
    with open(os.path.join(folder, "README.json"), "w") as f:
        f.write("{}")
    got = read_landed_files(spark, folder)
    want = {(p["batch_id"], p["source"], p["page"], p["landed_at"].replace(tzinfo=None), p["body"]) for p in pages}
    rows_got = [(r.batch_id, r.source, r.page, r.landed_at, r.body) for r in got.collect()]
    assert len(rows_got) == len(want) and set(rows_got) == want
    table = read_table(spark, data_dir(scale), "landed_pages")
    for board, normalize in NORMALIZERS.items():
        a, b = normalize(got, None, 100), normalize(table, None, 100)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), board
