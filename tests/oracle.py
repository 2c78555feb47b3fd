"""Compare a Spark job with a DuckDB statement of its expected result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("outlets", "daily_sales", "item_daily_units", "weather_feed")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.12e}")
    if isinstance(v, int):
        return float(v) if digits is not None else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6, ordered: bool = False):
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in expected]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
