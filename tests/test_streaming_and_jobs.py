"""Streaming daily totals over arriving files, and the storing / exporting jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from shelfcast.plans.cleaning import clean_train
from shelfcast.plans.exploration import daily_total, daily_total_at
from shelfcast.sources.tables import MissingTablesError, RAW_SCHEMAS
from shelfcast.streaming.daily_total import read_daily_total, run_daily_total, streaming_daily_total_at

D = dt.date
SCHEMA = RAW_SCHEMAS["train"]


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_stream_handles_late_resent_and_null_rows_across_restarts(spark, tmp_path):
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    first = [(1, D(2022, 1, 1), 1, "A", 2.0, 0), (2, D(2022, 1, 2), 1, "A", 3.0, 0)]
    _rows(spark, first).write.parquet(f"{src}/part1")
    run_daily_total(spark, src, sink, ckpt)
    assert {r.date: r.sales for r in read_daily_total(spark, sink).collect()} == {D(2022, 1, 1): 2.0, D(2022, 1, 2): 3.0}
    # Second delivery: a late row for day 1, a re-sent copy, a restated cell and a row with a null.
    second = [(3, D(2022, 1, 1), 2, "B", 5.0, 1), (1, D(2022, 1, 1), 1, "A", 2.0, 0),
              (4, D(2022, 1, 2), 1, "A", 7.0, 0), (5, D(2022, 1, 3), 1, None, 9.0, 0)]
    _rows(spark, second).write.parquet(f"{src}/part2")
    run_daily_total(spark, src, sink, ckpt)
    got = {r.date: r.sales for r in read_daily_total(spark, sink).collect()}
    everything = _rows(spark, first + second)
    expected = {r.date: r.sales for r in daily_total(clean_train(everything)).collect()}
    assert got == expected == {D(2022, 1, 1): 7.0, D(2022, 1, 2): 10.0}
    # A rerun with no new files changes nothing.
    run_daily_total(spark, src, sink, ckpt)
    assert {r.date: r.sales for r in read_daily_total(spark, sink).collect()} == expected


def test_stream_reads_a_file_and_a_folder_of_parts(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    expected = sorted(map(tuple, daily_total_at(spark, root).collect()))
    parts = str(tmp_path / "parts")
    spark.read.parquet(f"{root}/train.parquet").repartition(5).write.parquet(f"{parts}/train.parquet")
    for source in (root, parts):
        found = sorted(map(tuple, streaming_daily_total_at(spark, source).collect()))
        assert [d for d, _ in found] == [d for d, _ in expected]
        assert [s for _, s in found] == pytest.approx([s for _, s in expected])
    with pytest.raises(MissingTablesError):
        streaming_daily_total_at(spark, str(tmp_path))
