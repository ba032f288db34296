"""Comparing a Spark result with a reference SQL result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

from tests.conftest import PAYMENT_TABLES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PAYMENT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


class _Approx(float):
    """A float that compares equal to another within a relative tolerance of 1e-9 (hash ignores the value)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return repr(float(self))


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return _Approx(float(v))
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if pd.isna(v):
            return None
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _exact_part(row: tuple) -> tuple:
    return tuple(None if isinstance(v, _Approx) else v for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None)]


def _unmatched(rows: list[tuple], others: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Multiset difference both ways; non-float values match exactly, floats within tolerance."""
    buckets: dict[tuple, list[tuple]] = {}
    for r in others:
        buckets.setdefault(_exact_part(r), []).append(r)
    missing = []
    for r in rows:
        cands = buckets.get(_exact_part(r), [])
        for i, c in enumerate(cands):
            if c == r:
                cands.pop(i)
                break
        else:
            missing.append(r)
    extra = [r for cands in buckets.values() for r in cands]
    return missing, extra


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, name: str) -> None:
    assert list(actual.columns) == list(expected.columns), f"{name}: columns {list(actual.columns)} != {list(expected.columns)}"
    a, e = rows_of(actual), rows_of(expected)
    missing, extra = _unmatched(e, a)
    if missing or extra:
        raise AssertionError(f"{name}: {len(a)} rows vs {len(e)} expected; "
                             f"missing {missing[:3]}; unexpected {extra[:3]}")
