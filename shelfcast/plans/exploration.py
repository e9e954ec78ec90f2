"""Exploratory aggregates: national daily totals, seasonal profiles and driver effects.

Each function returns the table behind a chart, so it can be plotted, stored
or compared across runs.  National daily totals are bounded by the calendar
(one row per date), so the second-level statistics on them are cheap however
large the sales history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_name
from shelfcast.functions.numeric import promo_bin_index, promo_bin_label
from shelfcast.operators import stats
from shelfcast.operators.joins import flag_membership, join_small
from shelfcast.plans.cleaning import (
    CLEAN_HOLIDAYS_SQL,
    CLEAN_STORES_SQL,
    CLEAN_TRAIN_SQL,
    OIL_STEP_FILL_SQL,
    clean_holidays,
    clean_stores,
    clean_train,
    oil_step_fill,
)
from shelfcast.sources.tables import read_raw


def daily_total(train: DataFrame, value: str = "sales") -> DataFrame:
    """Sum of ``value`` per date over all rows; dates without rows are absent."""
    return train.groupBy("date").agg(F.sum(value).cast("double").alias(value))


def effective_holidays(holidays: DataFrame) -> DataFrame:
    """Distinct dates of events that are not transferred and not a 'Work Day'.

    Locale is ignored, so regional and local events count everywhere; a null
    type still counts (null-safe comparison).
    """
    kept = holidays.where(~F.col("transferred") & ~F.col("type").eqNullSafe("Work Day"))
    return kept.select("date").distinct()


def weekday_profile(train: DataFrame) -> DataFrame:
    """Mean row-level sales per weekday, Monday (0) to Sunday (6)."""
    # 2024-01-01 was a Monday: adding the weekday index gives a date with that day's name.
    out = train.groupBy(F.weekday("date").alias("day_index")).agg(F.avg("sales").cast("double").alias("average_sales"))
    return out.select(day_name(F.date_add(F.lit("2024-01-01").cast("date"), F.col("day_index"))).alias("day_name"), F.col("day_index").cast("int"), "average_sales").orderBy("day_index")


def month_profile(train: DataFrame) -> DataFrame:
    """Mean row-level sales per month number, pooled across years."""
    return train.groupBy(F.month("date").cast("int").alias("month")) \
        .agg(F.avg("sales").cast("double").alias("average_sales")).orderBy("month")


def promo_effect(train: DataFrame) -> DataFrame:
    """Mean sales per right-closed promotion bin; rows without a bin are left out."""
    binned = train.select(promo_bin_index("onpromotion").alias("bin_order"), "sales").where(F.col("bin_order").isNotNull())
    out = binned.groupBy("bin_order").agg(F.avg("sales").cast("double").alias("average_sales"))
    return out.select(promo_bin_label("bin_order").alias("promo_bin"), F.col("bin_order").cast("int"), "average_sales") \
        .orderBy("bin_order")


def daily_totals_with_holiday_flag(train: DataFrame, holidays: DataFrame) -> DataFrame:
    """Daily totals with ``is_holiday`` (boolean) from the effective holiday dates."""
    flagged = flag_membership(daily_total(train), effective_holidays(holidays), "date", "is_holiday")
    return flagged.withColumn("is_holiday", F.col("is_holiday") == 1)


def holiday_effect(train: DataFrame, holidays: DataFrame, exact: bool = True) -> DataFrame:
    """Mean, median and number of daily totals, holidays against regular days."""
    return stats.group_summary(daily_totals_with_holiday_flag(train, holidays), "is_holiday", "sales", exact)


def holiday_box(train: DataFrame, holidays: DataFrame) -> DataFrame:
    """Box-plot statistics of daily totals, holidays against regular days."""
    return stats.box_stats(daily_totals_with_holiday_flag(train, holidays), "is_holiday", "sales", count_name="day_count")


def store_type_box(train: DataFrame, stores: DataFrame, exact: bool = True) -> DataFrame:
    """Box-plot statistics of row-level sales per store type.

    Store attributes are left-joined; a store listed twice repeats its rows,
    and rows without a type (unknown stores included) are left out.
    """
    joined = join_small(train.select("store_nbr", "sales"), stores.select("store_nbr", "type"), on="store_nbr", how="left")
    return stats.box_stats(joined, "type", "sales", exact=exact)


def daily_sales_oil(train: DataFrame, oil_raw: DataFrame) -> DataFrame:
    """National daily sales beside the step-filled oil price of the same day (null outside its range)."""
    return join_small(daily_total(train), oil_step_fill(oil_raw), on="date", how="left") \
        .select("date", "sales", "dcoilwtico")


def oil_correlation(train: DataFrame, oil_raw: DataFrame) -> DataFrame:
    """Pearson r of national daily sales and step-filled oil price over complete pairs."""
    return stats.pearson(daily_sales_oil(train, oil_raw), "sales", "dcoilwtico")


def _train(spark: SparkSession, root: str) -> DataFrame:
    return clean_train(read_raw(spark, root, "train"), ("date", "store_nbr", "sales", "onpromotion"))


def _holidays(spark: SparkSession, root: str) -> DataFrame:
    return clean_holidays(read_raw(spark, root, "holidays_events"))


def daily_total_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_total(_train(spark, root))


def effective_holidays_at(spark: SparkSession, root: str) -> DataFrame:
    return effective_holidays(_holidays(spark, root))


def weekday_profile_at(spark: SparkSession, root: str) -> DataFrame:
    return weekday_profile(_train(spark, root))


def month_profile_at(spark: SparkSession, root: str) -> DataFrame:
    return month_profile(_train(spark, root))


def promo_effect_at(spark: SparkSession, root: str) -> DataFrame:
    return promo_effect(_train(spark, root))


def holiday_effect_at(spark: SparkSession, root: str) -> DataFrame:
    return holiday_effect(_train(spark, root), _holidays(spark, root))


def approx_holiday_effect_at(spark: SparkSession, root: str) -> DataFrame:
    return holiday_effect(_train(spark, root), _holidays(spark, root), exact=False)


def holiday_box_at(spark: SparkSession, root: str) -> DataFrame:
    return holiday_box(_train(spark, root), _holidays(spark, root))


def store_type_box_at(spark: SparkSession, root: str) -> DataFrame:
    return store_type_box(_train(spark, root), clean_stores(read_raw(spark, root, "stores")))


def approx_store_type_box_at(spark: SparkSession, root: str) -> DataFrame:
    return store_type_box(_train(spark, root), clean_stores(read_raw(spark, root, "stores")), exact=False)


def daily_sales_oil_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales_oil(_train(spark, root), read_raw(spark, root, "oil"))


def oil_correlation_at(spark: SparkSession, root: str) -> DataFrame:
    return oil_correlation(_train(spark, root), read_raw(spark, root, "oil"))


# --- equivalent SQL (DuckDB dialect, raw tables as views) --------------------

EFFECTIVE_HOLIDAYS_SQL = f"""
SELECT DISTINCT date FROM ({CLEAN_HOLIDAYS_SQL})
WHERE NOT transferred AND type IS DISTINCT FROM 'Work Day'
"""

DAILY_TOTAL_SQL = f"SELECT date, sum(sales)::DOUBLE AS sales FROM ({CLEAN_TRAIN_SQL}) GROUP BY date"

WEEKDAY_PROFILE_SQL = f"""
SELECT dayname(date) AS day_name, (isodow(date) - 1)::INT AS day_index, avg(sales)::DOUBLE AS average_sales
FROM ({CLEAN_TRAIN_SQL}) GROUP BY 1, 2 ORDER BY 2
"""

MONTH_PROFILE_SQL = f"""
SELECT month(date)::INT AS month, avg(sales)::DOUBLE AS average_sales FROM ({CLEAN_TRAIN_SQL}) GROUP BY 1 ORDER BY 1
"""

PROMO_EFFECT_SQL = f"""
WITH b AS (SELECT sales, CASE WHEN onpromotion < 0 THEN NULL WHEN onpromotion <= 0 THEN 0 WHEN onpromotion <= 5 THEN 1
                              WHEN onpromotion <= 20 THEN 2 WHEN onpromotion <= 50 THEN 3 ELSE 4 END AS bin_order
           FROM ({CLEAN_TRAIN_SQL}))
SELECT ['0', '1-5', '6-20', '21-50', '50+'][bin_order + 1] AS promo_bin, bin_order::INT AS bin_order,
       avg(sales)::DOUBLE AS average_sales
FROM b WHERE bin_order IS NOT NULL GROUP BY bin_order ORDER BY bin_order
"""

_FLAGGED_DAILY_SQL = f"""
SELECT d.date, d.sales, (h.date IS NOT NULL) AS is_holiday
FROM ({DAILY_TOTAL_SQL}) d LEFT JOIN ({EFFECTIVE_HOLIDAYS_SQL}) h USING (date)
"""

HOLIDAY_EFFECT_SQL = f"""
SELECT is_holiday, avg(sales)::DOUBLE AS mean_sales, quantile_cont(sales, 0.5)::DOUBLE AS median_sales,
       count(*)::BIGINT AS day_count
FROM ({_FLAGGED_DAILY_SQL}) GROUP BY is_holiday
"""


def _box_sql(source: str, by: str, value: str, count_name: str) -> str:
    return f"""
WITH d AS (SELECT {by} AS g, {value} AS v FROM ({source}) WHERE {by} IS NOT NULL AND {value} IS NOT NULL),
q AS (SELECT g, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
             count(*) AS n FROM d GROUP BY g)
SELECT q.g AS {by}, q1::DOUBLE AS q1, median::DOUBLE AS median, q3::DOUBLE AS q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END)::DOUBLE AS whisker_low,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END)::DOUBLE AS whisker_high,
       n::BIGINT AS {count_name}
FROM q JOIN d USING (g) GROUP BY q.g, q1, median, q3, n
"""


HOLIDAY_BOX_SQL = _box_sql(_FLAGGED_DAILY_SQL, "is_holiday", "sales", "day_count")

STORE_TYPE_BOX_SQL = _box_sql(
    f"SELECT s.type, t.sales FROM ({CLEAN_TRAIN_SQL}) t LEFT JOIN ({CLEAN_STORES_SQL}) s USING (store_nbr)",
    "type", "sales", "row_count",
)

DAILY_SALES_OIL_SQL = f"""
SELECT d.date, d.sales, o.dcoilwtico FROM ({DAILY_TOTAL_SQL}) d LEFT JOIN ({OIL_STEP_FILL_SQL}) o USING (date)
"""

OIL_CORRELATION_SQL = f"""
SELECT (CASE WHEN count(*) >= 2 AND stddev_samp(sales) > 0 AND stddev_samp(dcoilwtico) > 0
             THEN covar_samp(sales, dcoilwtico) / (stddev_samp(sales) * stddev_samp(dcoilwtico)) END)::DOUBLE AS pearson_r,
       count(*)::BIGINT AS pair_count
FROM ({DAILY_SALES_OIL_SQL}) WHERE sales IS NOT NULL AND dcoilwtico IS NOT NULL
"""
