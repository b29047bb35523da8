"""Shared test helpers: run reference SQL in DuckDB and compare row sets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("rain_obs", "temp_obs", "rain_batch", "temp_batch", "sst_lines", "release_sites",
          "case_records", "population")


def data_dir(scale: str) -> str:
    """Folder of one scale (e.g. 'sf0.01' or 'odd') below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized_rows(rows, digits: int = 6) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str) -> tuple[list, list]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, tables_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = sql_rows(tables_dir, sql)
    got = spark_rows(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    a, b = normalized_rows(got, digits), normalized_rows(expected, digits)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; "
                             f"missing {missing}; unexpected {extra}")
