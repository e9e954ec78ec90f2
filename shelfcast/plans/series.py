"""Sales of each store and family as a series: gap-free days, and stretches without sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.windows import fill_days, series_window
from shelfcast.plans.cleaning import CLEAN_TRAIN_SQL, clean_train
from shelfcast.plans.features import ROLLING_MEANS_SQL, rolling_means_at
from shelfcast.sources.tables import read_raw

SERIES = ("store_nbr", "family")


def zero_runs(history: DataFrame) -> DataFrame:
    """Longest stretches of consecutive rows with sales 0, each with the mean sales of the 28 rows before it.

    Rows without sales that follow the same number of rows with sales belong
    together, so runs are found within the sorting of the series.
    """
    w = series_window(SERIES, ("date", "id"))
    placed = history.select("*", F.count_if(F.col("sales") != 0).over(w).alias("sold_before"), F.lead("id").over(w).isNull().alias("last"))
    first = F.min(F.struct("date", "id", "sales_roll_mean_28"))
    runs = placed.where("sales = 0").groupBy(*SERIES, "sold_before").agg(
        first.alias("first"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows"), F.max("last").alias("ongoing"))
    return runs.select(*SERIES, F.col("first.id").alias("first_id"), F.col("first.date").alias("first_date"), "last_date", "rows", "ongoing",
                       F.col("first.sales_roll_mean_28").alias("usual_sales"))


def daily_series_build_at(spark: SparkSession, root: str) -> DataFrame:
    """Every day of every series, from its own first to its own last; missing days lie on the line between their neighbours."""
    sales = clean_train(read_raw(spark, root, "train"), ("store_nbr", "family", "date", "sales"))
    return fill_days(sales, SERIES, "date", "sales", newest="id")


def zero_sales_runs_at(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a store sold nothing of a family, to tell sold-out products from slow ones."""
    return zero_runs(rolling_means_at(spark, root))


# Equivalent SQL (DuckDB dialect, raw tables as views).

DAILY_SERIES_SQL = f"""
WITH given AS (SELECT store_nbr, family, date, arg_max(sales, id) AS sales FROM ({CLEAN_TRAIN_SQL}) GROUP BY ALL),
     span AS (SELECT store_nbr, family, min(date) AS lo, max(date) AS hi FROM given GROUP BY ALL),
     day AS (SELECT store_nbr, family, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT day.store_nbr, day.family, day.date,
       CASE WHEN a.date = day.date THEN a.sales
            ELSE a.sales + (b.sales - a.sales) * (day.date - a.date) / (b.date - a.date) END AS sales,
       a.date <> day.date AS filled
FROM day ASOF JOIN given a ON day.store_nbr = a.store_nbr AND day.family = a.family AND day.date >= a.date
         ASOF JOIN given b ON day.store_nbr = b.store_nbr AND day.family = b.family AND day.date <= b.date
"""

ZERO_RUNS_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date, id) AS place,
           row_number() OVER (PARTITION BY store_nbr, family, sales = 0 ORDER BY date, id) AS own_place,
           count(*) OVER (PARTITION BY store_nbr, family) AS length
    FROM ({ROLLING_MEANS_SQL}))
SELECT store_nbr, family, arg_min(id, place) AS first_id, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       max(place) = max(length) AS ongoing, first(sales_roll_mean_28 ORDER BY place) AS usual_sales
FROM placed WHERE sales = 0 GROUP BY store_nbr, family, place - own_place
"""
