"""Comparing a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from shelfcast.sources.tables import TABLE_NAMES


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v)) for v in row)


def close(a, b, rel: float = 1e-6, abs_: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, rel: float = 1e-6, abs_: float = 1e-6):
    """Unordered comparison with a float tolerance; reports the first difference."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        for c, a, b in zip(columns, x, y):
            assert close(a, b, rel, abs_), f"row {i} column {c}: spark={a!r} duckdb={b!r}\n{x}\n{y}"
