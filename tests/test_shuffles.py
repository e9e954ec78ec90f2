"""How often the sales rows are shuffled on their way to features, scores and problem lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_date
from shelfcast.operators import cleaning
from shelfcast.plans import baselines, features, quarantine
from shelfcast.sources.tables import read_raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_repeats_and_series_windows_share_one_shuffle(spark, root):
    assert plan(features.history_features_at(spark, root)).count("Exchange hashpartitioning(") == 1


def test_rows_of_long_series_stay_spread(spark, root):
    raw = read_raw(spark, root, "train")
    together, short = features.clean_series(raw)
    spread, fits = features.clean_series(raw, max_series_rows=3)
    assert short and not fits
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, spread.collect()))


def test_long_histories_are_dealt_into_shares_that_fit_into_memory(spark, root, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 500)
    found = plan(features.history_features_at(spark, root))
    assert found.count("REPARTITION_BY_NUM") == found.count("Exchange hashpartitioning(") == 1


def test_rows_that_are_looked_at_several_times_are_stored(spark, root):
    for result in (baselines.last_day_split_at(spark, root), baselines.baseline_comparison_at(spark, root), features.feature_table_build_at(spark, root)):
        assert "Window" not in plan(result) and "FileScan parquet" in plan(result)


def test_problems_are_found_in_one_pass(spark, root):
    stores = read_raw(spark, root, "stores")
    for name, day in (("train", F.col("date")), ("test", parse_iso_date("date"))):
        found = quarantine.problems(read_raw(spark, root, name), stores, day)
        assert plan(found).count("Union") == 0 and found.columns[-1] == "problem"
