"""Result comparison helpers: multisets of rows with a tolerance for doubles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pandas as pd

from jobscope.sources import SOURCES


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table that exists in `tables_dir`."""
    import os

    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_pandas(df: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NA or x is pd.NaT) else _norm(x) for x in rec))
    return out


def rows_of_spark(rows: Iterable, columns: Sequence[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in rows]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9, ordered: bool = False):
    """Same multiset (or sequence) of rows; doubles equal within `tol`."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y)
        assert all(_close(p, q, tol) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
