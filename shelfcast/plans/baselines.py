"""Holdout splits and baseline forecasts on the feature rows.

The seasonal naive forecast is the sales value 7 rows earlier in the series
and the moving average is the mean of the previous 28 rows; both are already
feature columns, so scoring them is a filter and one aggregate.  The
comparison protocol matches the boosted-tree job: row-level forecasts may use
actual sales inside the validation window through their lags, while the
national seasonal ARIMA forecasts it blind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import rmsle
from shelfcast.operators.splits import cutoff_date, last_day_split, time_split, validation_rows
from shelfcast.operators.windows import step_index
from shelfcast.plans.cleaning import CLEAN_TRAIN_SQL
from shelfcast.plans.exploration import DAILY_TOTAL_SQL, daily_total
from shelfcast.plans.features import FEATURE_ROWS_SQL, CleanInputs, build_features, feature_cutoff, history_rows
from shelfcast.session import store_columns

VALIDATION_DAYS = 30
ROW_LEVEL = "row (store x family)"
NATIONAL_LEVEL = "national daily total"
NAIVE_MODEL = "Naive (lag-7)"
MOVING_AVERAGE_MODEL = "28-day moving average"


def score(rows: DataFrame, model: str, level: str, pred: str, actual: str = "sales", count_name: str = "rows") -> DataFrame:
    """One row (model, level, rmsle, count); fails on empty input or invalid actuals."""
    return rows.agg(rmsle(actual, pred).alias("rmsle"), F.count(F.lit(1)).cast("bigint").alias(count_name)).select(
        F.lit(model).alias("model"), F.lit(level).alias("level"), "rmsle", count_name
    )


def naive_score(features: DataFrame, days: int = VALIDATION_DAYS, cutoff=None) -> DataFrame:
    return score(validation_rows(features, days, cutoff=cutoff), NAIVE_MODEL, ROW_LEVEL, "sales_lag_7")


def moving_average_score(features: DataFrame, days: int = VALIDATION_DAYS, cutoff=None) -> DataFrame:
    return score(validation_rows(features, days, cutoff=cutoff), MOVING_AVERAGE_MODEL, ROW_LEVEL, "sales_roll_mean_28")


def baseline_errors_by(features: DataFrame, by: str, days: int = VALIDATION_DAYS, cutoff=None) -> DataFrame:
    """Naive and moving-average RMSLE per group of validation rows."""
    val = validation_rows(features, days, cutoff=cutoff)
    return val.groupBy(by).agg(
        rmsle("sales", "sales_lag_7").alias("naive_rmsle"),
        rmsle("sales", "sales_roll_mean_28").alias("ma_rmsle"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def forecast_rollup(features: DataFrame, train: DataFrame, days: int = VALIDATION_DAYS, cutoff=None) -> DataFrame:
    """Naive row forecasts summed per validation date beside the actual national total."""
    pred = validation_rows(features, days, cutoff=cutoff).groupBy("date").agg(F.sum("sales_lag_7").cast("double").alias("predicted"))
    actual = daily_total(train).withColumnRenamed("sales", "actual")
    return pred.join(actual, on="date", how="inner").select("date", "predicted", "actual")


def forecast_step_dates(features: DataFrame, train: DataFrame, days: int = VALIDATION_DAYS, cutoff=None) -> DataFrame:
    """Steps 1, 2, ... paired by position with the national dates after the cutoff.

    Daily totals are one row per date, so numbering them in one window is
    bounded by the calendar.
    """
    cut = cutoff if cutoff is not None else cutoff_date(features, days)
    after = daily_total(train).where(F.col("date") > cut).withColumnRenamed("sales", "actual")
    return step_index(after, "date").select(F.col("step").cast("int"), "date", "actual")


def date_span(train: DataFrame, features: DataFrame, days: int = VALIDATION_DAYS, cutoff=None) -> DataFrame:
    """First and last date and row count of the history and of both split sides."""
    hist = train.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                     F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit("history").alias("scope"), "*")
    sides = time_split(features.select("date"), days, cutoff=cutoff).groupBy(F.col("side").alias("scope")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return hist.unionByName(sides)


# --- jobs of (spark, root) -------------------------------------------------
# Baselines only need the rows and history columns of the feature table, so
# they run on the lazy warm-up table: codes and scaling change no row.

def _rows(spark: SparkSession, root: str) -> tuple[CleanInputs, DataFrame, Column]:
    """Cleaned inputs, the lazy warm-up table and its cutoff (from a grouped count, not the windows)."""
    inputs = CleanInputs.read(spark, root)
    return inputs, history_rows(inputs), feature_cutoff(inputs, VALIDATION_DAYS)


def time_split_at(spark: SparkSession, root: str) -> DataFrame:
    _, feats, cut = _rows(spark, root)
    return time_split(feats.select("id", "date"), VALIDATION_DAYS, cutoff=cut).select("id", "date", "side", "cutoff")


def last_day_split_at(spark: SparkSession, root: str) -> DataFrame:
    # Stored, because the split looks at the rows several times.
    days = store_columns(history_rows(CleanInputs.read(spark, root)).select("id", "date"), "feature-days")
    return last_day_split(days).select("id", "date", "side")


def naive_forecast_score_at(spark: SparkSession, root: str) -> DataFrame:
    _, feats, cut = _rows(spark, root)
    return naive_score(feats, cutoff=cut)


def moving_average_score_at(spark: SparkSession, root: str) -> DataFrame:
    _, feats, cut = _rows(spark, root)
    return moving_average_score(feats, cutoff=cut)


def baseline_error_by_family_at(spark: SparkSession, root: str) -> DataFrame:
    _, feats, cut = _rows(spark, root)
    return baseline_errors_by(feats, "family", cutoff=cut)


def baseline_error_by_store_at(spark: SparkSession, root: str) -> DataFrame:
    _, feats, cut = _rows(spark, root)
    return baseline_errors_by(feats, "store_nbr", cutoff=cut)


def forecast_rollup_at(spark: SparkSession, root: str) -> DataFrame:
    inputs, feats, cut = _rows(spark, root)
    return forecast_rollup(feats, inputs.train, cutoff=cut)


def forecast_step_dates_at(spark: SparkSession, root: str) -> DataFrame:
    inputs, _, cut = _rows(spark, root)
    return forecast_step_dates(None, inputs.train, cutoff=cut)


def date_span_at(spark: SparkSession, root: str) -> DataFrame:
    inputs, feats, cut = _rows(spark, root)
    return date_span(inputs.train, feats, cutoff=cut)


# --- equivalent SQL (DuckDB dialect, raw tables as views) --------------------

_FEATURE_ROWS_SQL = FEATURE_ROWS_SQL
_CUTOFF_SQL = f"(SELECT max(date) - INTERVAL {VALIDATION_DAYS} DAY FROM ({_FEATURE_ROWS_SQL}))::DATE"
_VALIDATION_SQL = f"SELECT * FROM ({_FEATURE_ROWS_SQL}) WHERE date > {_CUTOFF_SQL}"


def _rmsle_sql(pred: str, actual: str = "sales") -> str:
    return f"sqrt(avg(power(ln(1 + CASE WHEN {pred} < 0 THEN 0 ELSE {pred} END) - ln(1 + {actual}), 2)))::DOUBLE"


TIME_SPLIT_SQL = f"""
SELECT id, date, CASE WHEN date <= {_CUTOFF_SQL} THEN 'fit' ELSE 'validation' END AS side, {_CUTOFF_SQL} AS cutoff
FROM ({_FEATURE_ROWS_SQL})
"""

NAIVE_FORECAST_SCORE_SQL = f"""
SELECT '{NAIVE_MODEL}' AS model, '{ROW_LEVEL}' AS level, {_rmsle_sql('sales_lag_7')} AS rmsle, count(*)::BIGINT AS rows
FROM ({_VALIDATION_SQL})
"""

MOVING_AVERAGE_SCORE_SQL = f"""
SELECT '{MOVING_AVERAGE_MODEL}' AS model, '{ROW_LEVEL}' AS level, {_rmsle_sql('sales_roll_mean_28')} AS rmsle,
       count(*)::BIGINT AS rows
FROM ({_VALIDATION_SQL})
"""


def _errors_by_sql(by: str) -> str:
    return f"""
SELECT {by}, {_rmsle_sql('sales_lag_7')} AS naive_rmsle, {_rmsle_sql('sales_roll_mean_28')} AS ma_rmsle,
       count(*)::BIGINT AS rows
FROM ({_VALIDATION_SQL}) GROUP BY {by}
"""


BASELINE_ERROR_BY_FAMILY_SQL = _errors_by_sql("family")
BASELINE_ERROR_BY_STORE_SQL = _errors_by_sql("store_nbr")

FORECAST_ROLLUP_SQL = f"""
SELECT p.date, p.predicted, d.sales AS actual
FROM (SELECT date, sum(sales_lag_7)::DOUBLE AS predicted FROM ({_VALIDATION_SQL}) GROUP BY date) p
JOIN ({DAILY_TOTAL_SQL}) d USING (date)
"""

FORECAST_STEP_DATES_SQL = f"""
SELECT (row_number() OVER (ORDER BY date))::INT AS step, date, sales AS actual
FROM ({DAILY_TOTAL_SQL}) WHERE date > {_CUTOFF_SQL}
"""

DATE_SPAN_SQL = f"""
SELECT 'history' AS scope, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS row_count
FROM ({CLEAN_TRAIN_SQL})
UNION ALL
SELECT CASE WHEN date <= {_CUTOFF_SQL} THEN 'fit' ELSE 'validation' END AS scope,
       min(date), max(date), count(*)::BIGINT FROM ({_FEATURE_ROWS_SQL}) GROUP BY 1
"""


def baseline_comparison_at(spark: SparkSession, root: str) -> DataFrame:
    """Naive and moving-average scores side by side; the validation rows are stored, so both take one pass over the history."""
    _, feats, cut = _rows(spark, root)
    held = validation_rows(feats, cutoff=cut).select("date", "sales", "sales_lag_7", "sales_roll_mean_28", cut.alias("cutoff"))
    held, cut = store_columns(held, "validation-rows"), F.col("cutoff")
    return naive_score(held, cutoff=cut).unionByName(moving_average_score(held, cutoff=cut)) \
        .select("model", "level", "rmsle", "rows")
