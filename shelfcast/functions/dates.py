"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.text import strip_whitespace

# Names of the eight calendar integers, in output order.
CALENDAR_COLUMNS = (
    "year", "month", "day", "dayofweek", "weekofyear",
    "is_weekend", "is_month_start", "is_month_end",
)

_ISO_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_iso_date(col: Column | str) -> Column:
    """Lenient ISO day: ``YYYY-M-D`` after trimming, or null.

    Blank, ``NA``, other layouts and impossible days such as 2022-04-31 give
    null instead of failing the job.
    """
    text = strip_whitespace(col)
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-M-d")).cast("date")


def calendar_columns(date: Column | str) -> list[Column]:
    """Year, month, day, weekday (Monday 0), ISO week, weekend, month start and end.

    ``weekofyear`` is the ISO 8601 week, so early January can report week 52
    or 53 while ``year`` stays the calendar year.
    """
    d = F.col(date) if isinstance(date, str) else date
    wd = F.weekday(d)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        wd.alias("dayofweek"),
        F.weekofyear(d).alias("weekofyear"),
        (wd >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        (d == F.last_day(d)).cast("int").alias("is_month_end"),
    ]


def add_calendar_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Append the eight calendar integers; null dates give null features."""
    return df.select("*", *calendar_columns(date))


def day_name(date: Column | str) -> Column:
    """Full English weekday name (``dayname`` would abbreviate)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "EEEE")


def year_month(date: Column | str) -> Column:
    """Zero-padded ``YYYY-MM`` text."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "yyyy-MM")
