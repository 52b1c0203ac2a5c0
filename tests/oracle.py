"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("device", "ts_kv_dictionary", "ts_kv", "etl_meta", "meter_meta", "uploaded")


def normalise(value):
    """A hashable, comparable form of one cell."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    return value


def duckdb_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, Counter(tuple(normalise(v) for v in row) for row in cur.fetchall())


def spark_rows(frame) -> tuple[list[str], Counter]:
    return frame.columns, Counter(tuple(normalise(v) for v in row) for row in frame.collect())


def assert_same(frame, root: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(frame)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    missing = d_rows - s_rows
    extra = s_rows - d_rows
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
