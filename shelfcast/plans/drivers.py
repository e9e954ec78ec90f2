"""What moves sales: promotions, calendar, oil price and trend weighed together."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import add_calendar_features
from shelfcast.operators.joins import flag_membership, join_small
from shelfcast.plans.cleaning import CLEAN_TRAIN_SQL
from shelfcast.plans.exploration import EFFECTIVE_HOLIDAYS_SQL, effective_holidays
from shelfcast.plans.features import OIL_LOOKUP_SQL, SERIES_KEYS, CleanInputs, oil_lookup

DRIVERS = ("promotion", "holiday", "weekend", "month_start", "month_end", "oil_price", "trend")
# Drivers count as dependent when their correlation matrix has an eigenvalue this small.
DEPENDENT = 1e-9


def driver_rows(inputs: CleanInputs) -> DataFrame:
    """``log_sales`` and the drivers of every sales row whose date has an oil price.

    All drivers but promotion depend on the date alone, so one table of dates
    is joined.  The trend counts years of 365 days; where it starts doesn't
    matter, as each series has its own constant.
    """
    days = oil_lookup(inputs.train if inputs.train_dates is None else inputs.train_dates, inputs.oil).where("oil_price IS NOT NULL")
    days = flag_membership(add_calendar_features(days), effective_holidays(inputs.holidays), "date", "holiday")
    days = days.select("date", "holiday", F.col("is_weekend").alias("weekend"), F.col("is_month_start").alias("month_start"),
                       F.col("is_month_end").alias("month_end"), "oil_price", (F.unix_date("date") / 365).alias("trend"))
    rows = join_small(inputs.train, days, on="date", how="inner")
    return rows.select(*SERIES_KEYS, F.log1p("sales").alias("log_sales"), F.log1p("onpromotion").alias("promotion"), *DRIVERS[1:])


def products_within(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> tuple[int, int, np.ndarray]:
    """Number of rows and groups, and the summed products of ``columns``, each taken as distance from its group's mean.

    Covariances are combined before the shuffle, so a group of any size costs one small row per task.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n = F.count(F.lit(1))
    groups = rows.groupBy(*keys).agg(n.alias("n"), *[(F.covar_pop(columns[i], columns[j]) * n).alias(f"p{i}_{j}") for i, j in pairs])
    count, size, *sums = groups.agg(F.sum("n"), F.count(F.lit(1)), *[F.sum(f"p{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0.0
    return count or 0, size, products


def least_squares(products: np.ndarray, freedom: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Effects of all columns but the first on the first, with standard errors; None if they aren't determined."""
    scale = np.sqrt(products.diagonal()[1:])
    if freedom < 1 or not scale.all():
        return None
    correlations = products[1:, 1:] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < DEPENDENT:
        return None
    inverse = np.linalg.inv(correlations) / np.outer(scale, scale)
    effects = inverse @ products[1:, 0]
    left = max(products[0, 0] - effects @ products[1:, 0], 0.0)
    return effects, np.sqrt(left / freedom * inverse.diagonal())


def sales_drivers(rows: DataFrame) -> DataFrame:
    """Effect of each driver on ln(1 + sales), all others held equal, with a constant per store and family.

    Effects and errors are null when the rows can't tell the drivers apart.
    """
    count, series, products = products_within(rows, SERIES_KEYS, ("log_sales", *DRIVERS))
    found = least_squares(products, count - series - len(DRIVERS))
    effects, errors = [[None] * len(DRIVERS)] * 2 if found is None else [f.tolist() for f in found]
    return rows.sparkSession.createDataFrame([(d, e, s, count) for d, e, s in zip(DRIVERS, effects, errors)],
                                             "driver string, effect double, std_error double, rows long")


def sales_drivers_at(spark: SparkSession, root: str) -> DataFrame:
    return sales_drivers(driver_rows(CleanInputs.read(spark, root)))


# Rows of ``driver_rows`` (DuckDB dialect, raw tables as views).
DRIVER_ROWS_SQL = f"""
SELECT store_nbr, family, ln(1 + sales) AS log_sales, ln(1 + onpromotion) AS promotion,
       (date IN (SELECT date FROM ({EFFECTIVE_HOLIDAYS_SQL})))::INT AS holiday, (isodow(date) >= 6)::INT AS weekend,
       (day(date) = 1)::INT AS month_start, (date = last_day(date))::INT AS month_end, oil_price,
       (date - DATE '1970-01-01') / 365 AS trend
FROM ({CLEAN_TRAIN_SQL}) JOIN ({OIL_LOOKUP_SQL}) USING (date) WHERE oil_price IS NOT NULL
"""
