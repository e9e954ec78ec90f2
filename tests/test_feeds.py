"""Deliveries in several files, stored problems, and windows of the backtest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfcast.plans.profiling import table_info_at
from shelfcast.plans.quarantine import quarantine
from shelfcast.sources.tables import read_raw


def test_csv_files_keep_their_own_column_order(spark, tmp_path):
    folder = tmp_path / "train.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("id,date,store_nbr,family,sales,onpromotion\n1,2022-01-01,3,A,2.5,9\n")
    (folder / "b c.csv").write_text("onpromotion, Store NBR ,id,family,date,sales\n9,3,2,A,2022-01-02,NA\n")
    (folder / "d.csv").write_text("id,date,store_nbr,family,sales,note\n4,2022-01-03,5,\"B, C\",1,new\n")
    rows = sorted(map(tuple, read_raw(spark, str(tmp_path), "train", "csv").collect()))
    day = dt.date(2022, 1, 1)
    assert rows == [(1, day, 3, "A", 2.5, 9, None), (2, day + dt.timedelta(1), 3, "A", None, 9, None), (4, day + dt.timedelta(2), 5, "B, C", 1.0, None, "new")]


def test_positions_are_those_delivered(spark, data_dir, tmp_path):
    for name in ("train", "stores", "holidays_events", "transactions", "oil", "test"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.select(*reversed(table.columns)).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.table_name, r.column_name): r.position for r in table_info_at(spark, str(tmp_path)).collect()}
    assert found["oil", "dcoilwtico"] == 1 and found["oil", "date"] == 2 and found["train", "id"] == 6


def test_quarantine_results_outlive_a_second_run(spark, data_dir, tmp_path):
    for name in ("train", "test", "stores"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").withColumn("feed", F.lit("x")).write.parquet(f"{tmp_path}/{name}.parquet")
    first = quarantine(spark, str(tmp_path), f"{tmp_path}/store")
    second = quarantine(spark, str(tmp_path), f"{tmp_path}/store")
    assert first.count() == second.count() > 0
    stored = [spark.read.parquet(f"{tmp_path}/store/{name}_quarantine") for name in ("train", "test")]
    assert "feed" in stored[0].columns and sum(table.count() for table in stored) == second.count()
