"""Hand-worked cases for each cleaning, feature and scoring rule, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import add_calendar_features, parse_iso_date
from shelfcast.functions.numeric import promo_bin_index, promo_bin_label
from shelfcast.operators import stats
from shelfcast.operators.splits import last_day_split, time_split
from shelfcast.operators.windows import add_history_features, step_index
from shelfcast.plans import cleaning
from shelfcast.plans.exploration import effective_holidays
from shelfcast.plans.features import oil_lookup
from shelfcast.sources.tables import MissingTablesError, normalize_columns, read_all

D = dt.date


def test_missing_tables_are_all_named(spark, tmp_path):
    with pytest.raises(MissingTablesError) as err:
        read_all(spark, str(tmp_path), ("oil", "test"))
    assert err.value.missing == ["oil", "test"]


def test_header_normalisation_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "` Store Nbr ` int, `SALES` int")
    assert normalize_columns(df).columns == ["store_nbr", "sales"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `A B` int")
    with pytest.raises(ValueError):
        normalize_columns(clash)
    two_spaces = spark.createDataFrame([(1,)], "`a  b` int")
    assert normalize_columns(two_spaces).columns == ["a__b"]


def test_stores_deduplicated_before_trimming(spark):
    raw = spark.createDataFrame(
        [(1, "A", "S", "D", 1), (1, "A", "S", "D", 1), (1, "\tA ", "S", "D", 1)],
        "store_nbr bigint, city string, state string, type string, cluster int")
    rows = cleaning.clean_stores(raw).collect()
    assert len(rows) == 2 and {r.city for r in rows} == {"A"}


def test_lenient_test_dates(spark):
    # Made-up date texts covering the accepted layout and common bad values.
    texts = [" 2022-4-1 ", "2022-04-31", "2022-13-02", "04/07/2022", "NA", "", None, "2022-04-01"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_iso_date("s").alias("d")).collect()]
    assert got == [D(2022, 4, 1), None, None, None, None, None, None, D(2022, 4, 1)]


def test_train_rejects_null_rows_and_keeps_restatements(spark):
    raw = spark.createDataFrame(
        [(1, D(2022, 1, 1), 1, "A", 1.0, 0), (1, D(2022, 1, 1), 1, "A", 1.0, 0),
         (2, D(2022, 1, 1), 1, "A", 2.0, 0), (3, D(2022, 1, 1), 1, "A", None, 0)],
        "id bigint, date date, store_nbr bigint, family string, sales double, onpromotion int")
    assert sorted(r.id for r in cleaning.clean_train(raw).collect()) == [1, 2]


def test_effective_holidays(spark):
    raw = spark.createDataFrame(
        [(D(2022, 1, 1), "Holiday", False), (D(2022, 1, 2), "Holiday", True), (D(2022, 1, 3), "Work Day", False),
         (D(2022, 1, 4), None, False), (D(2022, 1, 5), " Holiday\t", None)],
        "date date, type string, transferred boolean")
    raw = raw.select("date", "type", F.lit("National").alias("locale"), F.lit("ALL").alias("locale_name"),
                     F.lit("x").alias("description"), "transferred")
    got = sorted(r.date for r in effective_holidays(cleaning.clean_holidays(raw)).collect())
    assert got == [D(2022, 1, 1), D(2022, 1, 4)]


def _oil(spark):
    return spark.createDataFrame(
        [(D(2022, 1, 1), None), (D(2022, 1, 2), 10.0), (D(2022, 1, 5), 16.0), (D(2022, 1, 6), None)],
        "date date, dcoilwtico double")


def test_oil_linear_and_step_fill(spark):
    linear = [r.dcoilwtico for r in cleaning.clean_oil(_oil(spark)).orderBy("date").collect()]
    step = [r.dcoilwtico for r in cleaning.oil_step_fill(_oil(spark)).orderBy("date").collect()]
    assert linear == pytest.approx([10, 10, 12, 14, 16, 16])
    assert step == [10, 10, 10, 10, 16, 16]


def test_oil_repeated_date_fails(spark):
    raw = spark.createDataFrame([(D(2022, 1, 1), 1.0), (D(2022, 1, 1), 2.0)], "date date, dcoilwtico double")
    with pytest.raises(Exception, match="repeats"):
        cleaning.clean_oil(raw).collect()


def test_oil_all_null_stays_null(spark):
    raw = spark.createDataFrame([(D(2022, 1, 1), None), (D(2022, 1, 3), None)], "date date, dcoilwtico double")
    assert [r.dcoilwtico for r in cleaning.clean_oil(raw).collect()] == [None, None, None]


def test_oil_lookup_carries_only_fact_dates(spark):
    oil = spark.createDataFrame([(D(2022, 1, 2), 10.0), (D(2022, 1, 3), 11.0)], "date date, dcoilwtico double")
    facts = spark.createDataFrame([(D(2022, 1, 1),), (D(2022, 1, 2),), (D(2022, 1, 5),)], "date date")
    got = [r.oil_price for r in oil_lookup(facts, oil).orderBy("date").collect()]
    assert got == [None, 10.0, 10.0]


def test_calendar_examples(spark):
    df = spark.createDataFrame([(D(2016, 1, 3),), (D(2016, 2, 29),), (None,)], "date date")
    rows = add_calendar_features(df).orderBy(F.col("date").asc_nulls_last()).collect()
    assert (rows[0].dayofweek, rows[0].weekofyear, rows[0].is_weekend, rows[0].year) == (6, 53, 1, 2016)
    assert (rows[1].dayofweek, rows[1].weekofyear, rows[1].is_month_end) == (0, 9, 1)
    assert rows[2].year is None and rows[2].is_weekend is None


def test_history_counts_rows_not_days(spark):
    # A 30-row series with an irregular calendar: gaps must not change the row-based features.
    dates = [D(2022, 1, 1) + dt.timedelta(days=i * 2 + (i % 3)) for i in range(30)]
    df = spark.createDataFrame([(i, 1, "A", d, float(i + 1)) for i, d in enumerate(dates)],
                               "id bigint, store_nbr bigint, family string, date date, sales double")
    hist = add_history_features(df, ["store_nbr", "family"], ["date", "id"], "sales")
    kept = hist.dropna().orderBy("date").collect()
    assert len(kept) == 2
    first = kept[0]
    assert (first.sales_lag_7, first.sales_lag_14, first.sales_lag_28) == (22.0, 15.0, 1.0)
    assert first.sales_roll_mean_7 == pytest.approx(25.0)
    assert first.sales_roll_mean_28 == pytest.approx(14.5)


def test_time_split_and_last_day_fallback(spark):
    days = spark.createDataFrame([(i, D(2022, 1, 1) + dt.timedelta(days=i)) for i in range(31)], "id bigint, date date")
    sides = {r.date: r.side for r in time_split(days, 30).collect()}
    assert sides[D(2022, 1, 1)] == "fit" and all(v == "validation" for k, v in sides.items() if k > D(2022, 1, 1))
    one_day = spark.createDataFrame([(1, D(2022, 1, 1)), (2, D(2022, 1, 1))], "id bigint, date date")
    assert sorted((r.id, r.side) for r in last_day_split(one_day).collect()) == [
        (1, "fit"), (1, "validation"), (2, "fit"), (2, "validation")]
    with pytest.raises(ValueError):
        last_day_split(one_day.where("id < 0"))


def test_steps_follow_observed_dates(spark):
    df = spark.createDataFrame([(D(2021, 12, 24),), (D(2021, 12, 26),)], "date date")
    assert [r.step for r in step_index(df, "date").orderBy("date").collect()] == [1, 2]


def test_promo_bins_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in (-1, 0, 5, 6, 50, 51)], "p int")
    got = [r.b for r in df.select(promo_bin_label(promo_bin_index("p")).alias("b")).collect()]
    assert got == [None, "0", "1-5", "6-20", "21-50", "50+"]


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    assert [r["count"] for r in stats.histogram(df, F.col("v"), 2).collect()] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = stats.histogram(const, F.col("v"), 2).collect()
    assert (rows[0].lower, rows[-1].upper, sum(r["count"] for r in rows)) == (2.5, 3.5, 2)


def test_pearson_complete_pairs_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, None)], "x double, y double")
    assert stats.pearson(df, "x", "y").collect()[0].pearson_r == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert stats.pearson(const, "x", "y").collect()[0].pearson_r is None


def test_box_stats(spark):
    df = spark.createDataFrame([("g", v) for v in (1.0, 2.0, 3.0, 10.0)], "g string, v double")
    row = stats.box_stats(df, "g", "v").collect()[0]
    assert (row.q1, row.median, row.q3) == (1.75, 2.5, 4.75)
    assert (row.whisker_low, row.whisker_high, row.row_count) == (1.0, 3.0, 4)


def test_long_series_split_matches_single_pass(spark, data_dir):
    # Treat every series as long (chunks of 40 rows) and compare with the one-task-per-series result.
    from shelfcast.plans.features import CleanInputs, history_rows

    inputs = CleanInputs.read(spark, f"{data_dir}/sf0.001")
    single = history_rows(inputs, max_series_rows=None)
    split = history_rows(inputs, max_series_rows=40)
    cols = single.columns
    assert split.columns == cols
    a = sorted(tuple(r) for r in single.collect())
    b = sorted(tuple(r) for r in split.collect())
    assert len(a) == len(b) and a == b


def test_exact_quantiles_by_selection_match_sorting(spark):
    # Many distinct values, heavy ties and nulls; a tiny band limit forces several narrowing rounds.
    rng = np.random.default_rng(5)
    vals = list(rng.normal(size=3000)) + [0.0] * 2500 + [None] * 50
    df = spark.createDataFrame([(float(v) if v is not None else None, float(i % 7)) for i, v in enumerate(vals)],
                               "x double, y double")
    got = stats.exact_quantiles(df, ["x", "y"], (0.25, 0.5, 0.75), band_limit=100, accuracy=50, distinct_limit=5)
    assert got == stats.exact_quantiles(df, ["x", "y"], (0.25, 0.5, 0.75), distinct_limit=10**9)
    for c, data in (("x", [v for v in vals if v is not None]), ("y", [float(i % 7) for i in range(len(vals))])):
        for p in (0.25, 0.5, 0.75):
            assert got[(c, p)] == pytest.approx(float(np.quantile(np.array(data), p)), abs=1e-12)


def test_series_cutoff_ignores_series_without_warm_up(spark):
    # Series A has 29 rows (its last row survives warm-up); series B has 28 rows and ends later.
    from shelfcast.operators.splits import cutoff_date
    from shelfcast.plans.features import series_cutoff

    start = D(2022, 1, 1)
    rows = [(i, 1, "A", start + dt.timedelta(days=i), 1.0) for i in range(29)]
    rows += [(100 + i, 2, "B", start + dt.timedelta(days=10 + i), 1.0) for i in range(28)]
    df = spark.createDataFrame(rows, "id bigint, store_nbr bigint, family string, date date, sales double")
    hist = add_history_features(df, ["store_nbr", "family"], ["date", "id"], "sales").dropna()
    by_windows = spark.range(1).select(cutoff_date(hist, 5)).collect()[0][0]
    by_counts = spark.range(1).select(series_cutoff(df, 5)).collect()[0][0]
    assert by_windows == by_counts == D(2022, 1, 29) - dt.timedelta(days=5)
