"""Profiling the raw tables before any cleaning.

Each job covers the sales history, stores, oil, holidays and transactions
(the forecast days are not profiled) and returns one tidy table with a
``table_name`` column, so profiles of all tables can be compared side by side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import stats
from shelfcast.sources.tables import PROFILED_TABLES, read_all, read_raw, require_tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [f for f in frames if f is not None])


def _profiled(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_all(spark, root, PROFILED_TABLES)


def duplicate_count_at(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond the first copy of each distinct row, per raw table."""
    return _union([stats.duplicate_count(df, n) for n, df in _profiled(spark, root).items()])


def null_counts_at(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of each raw table; blank text is not null."""
    return _union([stats.null_counts(df, n) for n, df in _profiled(spark, root).items()])


def table_info_at(spark: SparkSession, root: str) -> DataFrame:
    """Columns with type and non-null count, and row counts, of each raw table."""
    require_tables(spark, root, PROFILED_TABLES)
    return _union([stats.table_info(read_raw(spark, root, n, as_delivered=True), n) for n in PROFILED_TABLES])


def describe_numeric_at(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary of every numeric column of the raw tables."""
    return _union([stats.describe_numeric(df, n) for n, df in _profiled(spark, root).items()])


def approx_describe_at(spark: SparkSession, root: str) -> DataFrame:
    """Numeric summary with sketched quartiles and distinct counts, for very large tables."""
    return _union([stats.describe_numeric(df, n, exact=False) for n, df in _profiled(spark, root).items()])


def describe_text_at(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct values, mode and its frequency of every text column of the raw tables."""
    return _union([stats.describe_text(df, n) for n, df in _profiled(spark, root).items()])


def value_counts_at(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each raw product family and each raw holiday type, most frequent first."""
    fam = stats.value_counts(read_raw(spark, root, "train"), "family")
    typ = stats.value_counts(read_raw(spark, root, "holidays_events"), "type")
    return fam.unionByName(typ).orderBy("column_name", F.desc("count"), "value")


def transactions_histogram_at(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of daily store transaction counts."""
    return stats.histogram(read_raw(spark, root, "transactions"), F.col("transactions").cast("double"), bins)


def log_sales_histogram_at(spark: SparkSession, root: str, bins: int = 40) -> DataFrame:
    """Equal-width bins of ln(1 + sales) over raw sales rows."""
    return stats.histogram(read_raw(spark, root, "train"), F.log1p(F.col("sales")), bins)


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in an explicit order (nulls last), numbered from 1.

    A top-k: each partition keeps its own first ``n`` before one small merge,
    so no full sort of the table happens.
    """
    ordered = [F.col(c).asc_nulls_last() for c in order]
    top = df.orderBy(*ordered).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("position"), *df.columns)


def preview_train_at(spark: SparkSession, root: str) -> DataFrame:
    """The first five raw sales rows by date, store, family and id."""
    return preview(read_raw(spark, root, "train"), ["date", "store_nbr", "family", "id"])


# --- equivalent SQL (DuckDB dialect, raw tables as views) --------------------

_PROFILED_COLUMNS = {
    "train": ("id", "date", "store_nbr", "family", "sales", "onpromotion"),
    "stores": ("store_nbr", "city", "state", "type", "cluster"),
    "oil": ("date", "dcoilwtico"),
    "holidays_events": ("date", "type", "locale", "locale_name", "description", "transferred"),
    "transactions": ("date", "store_nbr", "transactions"),
}
_NUMERIC_COLUMNS = {
    "train": ("id", "store_nbr", "sales", "onpromotion"),
    "stores": ("store_nbr", "cluster"),
    "oil": ("dcoilwtico",),
    "transactions": ("store_nbr", "transactions"),
}
_TEXT_COLUMNS = {
    "train": ("family",),
    "stores": ("city", "state", "type"),
    "holidays_events": ("type", "locale", "locale_name", "description"),
}

DUPLICATE_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS duplicate_rows"
    for t in _PROFILED_COLUMNS
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count FROM {t}"
    for t, cols in _PROFILED_COLUMNS.items() for c in cols
)

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean,
    stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS p25,
    quantile_cont({c}, 0.5)::DOUBLE AS p50, quantile_cont({c}, 0.75)::DOUBLE AS p75, max({c})::DOUBLE AS max FROM {t}"""
    for t, cols in _NUMERIC_COLUMNS.items() for c in cols
)

DESCRIBE_TEXT_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH f AS (SELECT {c} AS value, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY 1)
    SELECT '{t}' AS table_name, '{c}' AS column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS "unique",
    arg_min(value, (-n, value)) AS top, max(n)::BIGINT AS freq FROM f)"""
    for t, cols in _TEXT_COLUMNS.items() for c in cols
)

VALUE_COUNTS_SQL = """
SELECT 'family' AS column_name, family AS value, count(*)::BIGINT AS count FROM train WHERE family IS NOT NULL GROUP BY family
UNION ALL
SELECT 'type' AS column_name, type AS value, count(*)::BIGINT AS count FROM holidays_events WHERE type IS NOT NULL GROUP BY type
"""


def _histogram_sql(expr: str, table: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT ({expr})::DOUBLE AS v FROM {table} WHERE ({expr}) IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT least(floor((v - lo) / ((hi - lo) / {bins}))::INT, {bins - 1}) AS bin FROM v, r),
g AS (SELECT range::INT AS bin FROM range({bins}))
SELECT g.bin, (lo + g.bin * (hi - lo) / {bins})::DOUBLE AS lower, (lo + (g.bin + 1) * (hi - lo) / {bins})::DOUBLE AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS count
FROM g, r ORDER BY g.bin
"""


TRANSACTIONS_HISTOGRAM_SQL = _histogram_sql("transactions", "transactions", 10)
LOG_SALES_HISTOGRAM_SQL = _histogram_sql("ln(1 + sales)", "train", 40)

PREVIEW_TRAIN_SQL = """
SELECT (row_number() OVER (ORDER BY date NULLS LAST, store_nbr NULLS LAST, family NULLS LAST, id NULLS LAST))::INT AS position,
       id, date, store_nbr, family, sales, onpromotion
FROM (SELECT * FROM train ORDER BY date NULLS LAST, store_nbr NULLS LAST, family NULLS LAST, id NULLS LAST LIMIT 5)
"""
