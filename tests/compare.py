"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "realtime_data",
    "periodic_data",
    "engine_status",
    "sudden_acceleration",
    "collision",
    "warning_light",
]


def duck(data_dir: str, sql: str, views: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(cols, got, want, rel=1e-9):
    got = sorted(got, key=lambda r: repr(tuple((x is None, x) if not isinstance(x, float) else (False, round(x, 6)) for x in r)))
    want = sorted(want, key=lambda r: repr(tuple((x is None, x) if not isinstance(x, float) else (False, round(x, 6)) for x in r)))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, g, w)
            else:
                assert a == b, (c, g, w)
    return len(got)


def assert_equal(df, other, rel: float = 1e-9) -> int:
    """Two DataFrames hold the same columns and the same multiset of rows (numbers within ``rel``)."""
    (cols, got), (wcols, want) = spark_rows(df), spark_rows(other)
    assert wcols == cols, (wcols, cols)
    return same_rows(cols, got, want, rel)


def assert_same(df, data_dir: str, sql: str, rel: float = 1e-9, views: dict[str, str] | None = None) -> int:
    """Spark ``df`` and DuckDB ``sql`` hold the same multiset of rows (numbers within ``rel``). ``views`` adds
    views over Parquet folders to those of the sample tables."""
    cols, got = spark_rows(df)
    wcols, want = duck(data_dir, sql, views)
    assert wcols == cols, (wcols, cols)
    return same_rows(cols, got, want, rel)
