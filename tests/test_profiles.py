"""Profiles without equivalent SQL: sketch tolerances, table shapes and header names, against brute force."""

from __future__ import annotations

import duckdb
import numpy as np

from shelfcast.plans import exploration, profiling
from shelfcast.sources import tables


def _rank_ok(sorted_vals: np.ndarray, v: float, p: float, slack: float) -> bool:
    """Is ``v`` a value whose rank among the sorted values lies within ``slack`` of p * n?"""
    n = len(sorted_vals)
    lo = np.searchsorted(sorted_vals, v, side="left")
    hi = np.searchsorted(sorted_vals, v, side="right")
    return hi > lo and lo - slack <= p * n <= hi + slack


def test_approx_describe_within_tolerance(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r.table_name, r.column_name): r for r in profiling.approx_describe_at(spark, root).collect()}
    exact = {(r.table_name, r.column_name): r for r in profiling.describe_numeric_at(spark, root).collect()}
    assert got.keys() == exact.keys()
    con = duckdb.connect()
    for (t, c), row in got.items():
        vals = np.sort(np.array([v for (v,) in con.execute(
            f"SELECT {c}::DOUBLE FROM read_parquet('{root}/{t}.parquet') WHERE {c} IS NOT NULL").fetchall()]))
        assert row["count"] == exact[(t, c)]["count"] == len(vals)
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _rank_ok(vals, v, p, 0.01 * len(vals)), (t, c, p, v)
        distinct = len(np.unique(vals))
        assert abs(row.approx_distinct - distinct) <= 0.05 * distinct


def test_approx_store_type_box_within_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    approx = {r.type: r for r in exploration.approx_store_type_box_at(spark, root).collect()}
    exact = {r.type: r for r in exploration.store_type_box_at(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for t, row in approx.items():
        assert row.row_count == exact[t].row_count


def test_table_info_and_headers_match_schemas(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    info = profiling.table_info_at(spark, root).collect()
    con = duckdb.connect()
    for r in info:
        n, nn = con.execute(
            f"SELECT count(*), count({r.column_name}) FROM read_parquet('{root}/{r.table_name}.parquet')").fetchone()
        assert (r.row_count, r.non_null) == (n, nn)
        assert r.data_type == tables.RAW_SCHEMAS[r.table_name][r.column_name].dataType.simpleString()
    headers = tables.header_map(spark, root).collect()
    assert all(h.name == h.raw_name for h in headers)
    assert len(headers) == sum(len(s.fields) for s in tables.RAW_SCHEMAS.values())
