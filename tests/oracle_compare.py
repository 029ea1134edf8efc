"""Run a job and its DuckDB statement over the same tables and compare the results as bags."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("title_basics", "title_ratings", "title_crew", "name_basics", "ratings_daily")


def duck_rows(sql: str, data_dir: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def normalized_bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, sql: str, data_dir: str, tables=TABLES):
    cols, expected = duck_rows(sql, data_dir, tables)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = normalized_bag(tuple(r) for r in df.collect())
    want = normalized_bag(expected)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
