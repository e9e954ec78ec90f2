"""Sales of stores set beside their traffic and the events that apply to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import year_month
from shelfcast.plans.cleaning import (
    CLEAN_HOLIDAYS_SQL,
    CLEAN_STORES_SQL,
    CLEAN_TRAIN_SQL,
    CLEAN_TRANSACTIONS_SQL,
    clean_holidays,
    clean_stores,
    clean_train,
    clean_transactions,
)
from shelfcast.sources.tables import read_raw


def store_days(train: DataFrame) -> DataFrame:
    """Sales per date and store."""
    return train.groupBy("date", "store_nbr").agg(F.sum("sales").alias("sales"))


def sales_per_ticket(train: DataFrame, transactions: DataFrame) -> DataFrame:
    """Units sold per customer ticket, per store and month, over days with both sales rows and a ticket count."""
    both = store_days(train).join(transactions.where("transactions IS NOT NULL"), ["date", "store_nbr"])
    return both.groupBy("store_nbr", year_month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("sales").alias("sales"), F.sum("transactions").alias("transactions")).withColumn(
        "sales_per_ticket", F.col("sales") / F.nullif(F.col("transactions"), F.lit(0)))


def event_uplift(train: DataFrame, stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per event, sales of the stores it applies to against the same stores' sales a week earlier.

    Store-days are summed once per area (country, state, city) and date, so
    events only look their area up.
    """
    days = store_days(train)
    earlier = days.select(F.date_add("date", 7).alias("date"), "store_nbr", F.col("sales").alias("before"))
    pairs = days.join(earlier, ["date", "store_nbr"])
    areas = stores.select("store_nbr", F.lit("Regional").alias("locale"), F.col("state").alias("area")).union(
        stores.select("store_nbr", F.lit("Local"), "city")).distinct()
    everywhere = pairs.select("date", "store_nbr", "sales", "before", F.lit("National").alias("locale"), F.lit("").alias("area"))
    placed = everywhere.unionByName(pairs.join(areas, "store_nbr"))
    sums = placed.groupBy("date", "locale", "area").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("sales").alias("sales"), F.sum("before").alias("sales_week_before"))
    events = holidays.where(~F.col("transferred") & ~F.col("type").eqNullSafe("Work Day")).select(
        "date", "locale", "locale_name", "description").distinct()
    area = F.when(F.col("locale") == "National", "").otherwise(F.col("locale_name"))
    return events.withColumn("area", area).join(sums, ["date", "locale", "area"], "left").fillna(
        0, ["stores", "sales", "sales_week_before"]).select(
        "date", "locale", "locale_name", "description", "stores", "sales", "sales_week_before",
        (F.col("sales") / F.nullif(F.col("sales_week_before"), F.lit(0.0))).alias("uplift"))


def sales_per_ticket_at(spark: SparkSession, root: str) -> DataFrame:
    return sales_per_ticket(clean_train(read_raw(spark, root, "train"), ("date", "store_nbr", "sales")),
                            clean_transactions(read_raw(spark, root, "transactions")))


def event_uplift_at(spark: SparkSession, root: str) -> DataFrame:
    return event_uplift(clean_train(read_raw(spark, root, "train"), ("date", "store_nbr", "sales")), clean_stores(read_raw(spark, root, "stores")),
                        clean_holidays(read_raw(spark, root, "holidays_events")))


# Equivalent SQL (DuckDB dialect, raw tables as views).

SALES_PER_TICKET_SQL = f"""
WITH sold AS (SELECT date, store_nbr, sum(sales) AS sales FROM ({CLEAN_TRAIN_SQL}) GROUP BY ALL)
SELECT store_nbr, strftime(date, '%Y-%m') AS month, count(*) AS days, sum(sales)::DOUBLE AS sales,
       sum(transactions)::BIGINT AS transactions, sum(sales) / nullif(sum(transactions), 0) AS sales_per_ticket
FROM sold JOIN ({CLEAN_TRANSACTIONS_SQL}) USING (date, store_nbr)
WHERE transactions IS NOT NULL GROUP BY ALL
"""

EVENT_UPLIFT_SQL = f"""
WITH sold AS (SELECT date, store_nbr, sum(sales) AS sales FROM ({CLEAN_TRAIN_SQL}) GROUP BY ALL),
     event AS (SELECT DISTINCT date, locale, locale_name, description FROM ({CLEAN_HOLIDAYS_SQL})
               WHERE NOT transferred AND type IS DISTINCT FROM 'Work Day'),
     store AS ({CLEAN_STORES_SQL}),
     hit AS (SELECT event.*, now.store_nbr, now.sales, past.sales AS before
             FROM event JOIN sold now USING (date) JOIN sold past ON past.store_nbr = now.store_nbr AND past.date = now.date - 7
             WHERE locale = 'National'
                OR EXISTS (SELECT 1 FROM store WHERE store.store_nbr = now.store_nbr
                           AND (locale = 'Regional' AND state = locale_name OR locale = 'Local' AND city = locale_name)))
SELECT date, locale, locale_name, description, count(store_nbr) AS stores, coalesce(sum(sales), 0)::DOUBLE AS sales,
       coalesce(sum(before), 0)::DOUBLE AS sales_week_before, sum(sales) / nullif(sum(before), 0) AS uplift
FROM event LEFT JOIN hit USING (date, locale, locale_name, description) GROUP BY ALL
"""
