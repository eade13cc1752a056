"""Test helpers: DuckDB views of the tables and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("name_entries", "person_names", "name_corrections", "name_reviews", "name_sources")


def duck(tables_dir: str):
    """A DuckDB connection with each table of ``tables_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date, pd.Timestamp)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(cell(v) for v in rec) for rec in df.astype(object).itertuples(index=False, name=None)]


def _key(row):
    parts = []
    for v in row:
        if v is None:
            parts.append((0, 0.0, ""))
        elif isinstance(v, (bool, int, float)):
            parts.append((1, round(float(v), 6), ""))
        else:
            parts.append((2, 0.0, str(v)))
    return tuple(parts)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-6, ordered: bool = False):
    assert list(got.columns) == list(want.columns)
    a, b = rows_of(got), rows_of(want)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol), (ra, rb)
            else:
                assert x == y, (ra, rb)


def collect(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
