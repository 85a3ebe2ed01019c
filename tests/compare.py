"""Helpers that compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

TABLES = ("web_events", "user_mapping", "channel_costs", "planned_spend")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def spark_rows(df, digits: int = 6) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    return rows_of(con.execute(sql).fetchall(), digits)


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
