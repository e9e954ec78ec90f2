"""Monthly sales on every level of place and product, for dashboards that never read the sales rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import year_month
from shelfcast.operators.joins import join_small
from shelfcast.plans.cleaning import CLEAN_STORES_SQL, CLEAN_TRAIN_SQL, clean_stores, clean_train
from shelfcast.sources.tables import read_raw

PLACE = ("place_level", "state", "city", "store_nbr")


def places_of(state: Column, city: Column, store: Column) -> Column:
    """The nation, state, city and store that a listing of a store belongs to."""
    none, levels = F.lit(None), (("nation", ()), ("state", (state,)), ("city", (state, city)), ("store", (state, city, store)))
    return F.array(*[F.struct(F.lit(level).alias("place_level"), *[
        (own[i] if i < len(own) else none).cast(kind).alias(name) for i, (name, kind) in enumerate((("state", "string"), ("city", "string"), ("store_nbr", "long")))])
        for level, own in levels])


def sales_cube(train: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales, their promoted part and row counts per month, place and product.

    Rows are summed per month, store and family before they are copied to
    the levels.  A store listed in several cities counts once in every place
    that holds any of them; unlisted stores have neither state nor city.
    """
    monthly = train.groupBy(year_month("date").alias("month"), F.col("store_nbr").alias("store"), "family").agg(
        F.sum("sales").alias("sales"), F.sum(F.when(F.col("onpromotion") > 0, F.col("sales")).otherwise(0.0)).alias("promoted_sales"),
        F.count(F.lit(1)).alias("rows"))
    listed = stores.groupBy(F.col("store_nbr").alias("store")).agg(
        F.array_distinct(F.flatten(F.collect_set(places_of(F.col("state"), F.col("city"), F.col("store_nbr"))))).alias("places"))
    unlisted = places_of(F.lit(None), F.lit(None), F.col("store"))
    placed = join_small(monthly, listed, "store").withColumn("place", F.explode(F.coalesce("places", unlisted)))
    products = F.array(F.struct(F.lit("all").alias("product_level"), F.lit(None).cast("string").alias("family")),
                       F.struct(F.lit("family").alias("product_level"), F.col("family").alias("family")))
    return placed.withColumn("product", F.explode(products)).groupBy(
        "month", *[F.col(f"place.{c}").alias(c) for c in PLACE], F.col("product.product_level").alias("product_level"),
        F.col("product.family").alias("family")).agg(*[F.sum(c).alias(c) for c in ("sales", "promoted_sales", "rows")])


def sales_cube_at(spark: SparkSession, root: str) -> DataFrame:
    return sales_cube(clean_train(read_raw(spark, root, "train")), clean_stores(read_raw(spark, root, "stores")))


# Equivalent SQL (DuckDB dialect, raw tables as views).

SALES_CUBE_SQL = f"""
WITH sold AS (SELECT * FROM ({CLEAN_TRAIN_SQL})), store AS ({CLEAN_STORES_SQL}),
     listing AS (SELECT DISTINCT sold.store_nbr AS nbr, state, city FROM sold LEFT JOIN store USING (store_nbr)),
     place AS (SELECT DISTINCT nbr, 'nation' AS place_level, NULL AS state, NULL AS city, NULL::BIGINT AS store_nbr FROM listing
               UNION ALL SELECT DISTINCT nbr, 'state', state, NULL, NULL FROM listing
               UNION ALL SELECT DISTINCT nbr, 'city', state, city, NULL FROM listing
               UNION ALL SELECT DISTINCT nbr, 'store', state, city, nbr FROM listing),
     product AS (SELECT id, 'all' AS product_level, NULL AS family FROM sold UNION ALL SELECT id, 'family', family FROM sold)
SELECT strftime(date, '%Y-%m') AS month, place_level, place.state, place.city, place.store_nbr, product_level, product.family,
       sum(sales) AS sales, sum(CASE WHEN onpromotion > 0 THEN sales ELSE 0 END) AS promoted_sales, count(*) AS rows
FROM sold JOIN place ON nbr = sold.store_nbr JOIN product USING (id) GROUP BY ALL
"""
