"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("posting_versions", "posting_jobs", "posting_skills", "landed_pages", "feed_lines", "run_events",
          "skill_terms")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


class Approx(float):
    """A float that equals floats within a relative 1e-9 (so rows compare despite summation order)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return hash(round(self, 3))


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else Approx(value)
    if isinstance(value, decimal.Decimal):
        return Approx(float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(spark_rows, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in spark_rows)


def duck_rows(con, sql: str, columns) -> Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in idx) for row in cur.fetchall())


def assert_same(spark_df, con, sql: str) -> None:
    columns = spark_df.columns
    got = rows_of(spark_df.collect(), columns)
    want = duck_rows(con, sql, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
