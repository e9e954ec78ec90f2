"""Time holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cutoff_date(df: DataFrame, days: int, date: str = "date") -> Column:
    """Latest date of ``df`` minus ``days``, as a scalar subquery (evaluated once)."""
    return df.select(F.date_sub(F.max(date), days).alias("cutoff")).scalar()


def time_split(df: DataFrame, days: int = 30, date: str = "date", cutoff: Column | None = None) -> DataFrame:
    """Tag rows 'fit' (date <= cutoff) or 'validation' (after), with the cutoff.

    The cutoff is computed once over the whole input (or passed in when a
    cheaper equivalent is known), so every row is split at the same day.
    """
    cut = cutoff if cutoff is not None else cutoff_date(df, days, date)
    return df.withColumn("cutoff", cut).withColumn(
        "side", F.when(F.col(date) <= F.col("cutoff"), F.lit("fit")).otherwise(F.lit("validation"))
    )


def fit_rows(df: DataFrame, days: int = 30, date: str = "date", cutoff: Column | None = None) -> DataFrame:
    return df.where(F.col(date) <= (cutoff if cutoff is not None else cutoff_date(df, days, date)))


def validation_rows(df: DataFrame, days: int = 30, date: str = "date", cutoff: Column | None = None) -> DataFrame:
    return df.where(F.col(date) > (cutoff if cutoff is not None else cutoff_date(df, days, date)))


def last_day_split(df: DataFrame, date: str = "date") -> DataFrame:
    """Hold out the latest date; if one side would be empty, both sides get every row.

    Rows appear once per side they belong to.  Empty input is an error,
    checked up front with a one-row probe.
    """
    if df.isEmpty():
        raise ValueError("last_day_split: empty input")
    span = df.agg(F.min(date).alias("lo"), F.max(date).alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    sides = (
        F.when(lo == hi, F.array(F.lit("fit"), F.lit("validation")))
        .when(F.col(date) == hi, F.array(F.lit("validation")))
        .otherwise(F.array(F.lit("fit")))
    )
    return df.withColumn("side", F.explode(sides))
