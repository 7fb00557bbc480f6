"""Comparing a job's rows with its equivalent SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import Row


def normalize(v):
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duckdb_rows(data_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return [tuple(normalize(x) for x in r) for r in rel.fetchall()], [c for c in rel.columns]


def assert_same(spark_df, data_dir: str, sql: str, tables: list[str]) -> None:
    want, cols = duckdb_rows(data_dir, sql, tables)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns]
    got = [normalize(r) for r in spark_df.collect()]
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
