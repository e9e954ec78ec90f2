"""Cleaning the six raw tables.

Each ``clean_*`` function maps a raw table to its cleaned form and is used by
every downstream job; the ``*_at`` functions read the raw table under a root
folder first.  Exact repeats are always judged on the raw values, before any
trimming, so rows differing only by padding both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_date
from shelfcast.operators.cleaning import (
    drop_exact_duplicates,
    drop_null_rows,
    fail_on_repeated_key,
    null_as_true,
    strip_columns,
)
from shelfcast.operators.windows import backward_fill, densify_dates, forward_fill, interpolate_linear
from shelfcast.sources.tables import TABLE_NAMES, read_all, read_raw

TRAIN_COLUMNS = ("id", "date", "store_nbr", "family", "sales", "onpromotion")
TEST_COLUMNS = ("id", "date", "store_nbr", "family", "onpromotion")
STORE_TEXT_COLUMNS = ("city", "state", "type")
HOLIDAY_TEXT_COLUMNS = ("type", "locale", "locale_name", "description")


def clean_train(raw: DataFrame, columns: tuple[str, ...] = TRAIN_COLUMNS) -> DataFrame:
    """Whole-row repeats removed, then every row with a null dropped; no trimming.

    Null rows are filtered before the de-duplication shuffle (the result is the
    same and the filter reaches the Parquet scan).  Rows with equal ids are
    copies, so a job that needs few ``columns`` shuffles only those and the id.
    """
    return drop_exact_duplicates(drop_null_rows(raw.select(*TRAIN_COLUMNS)).select(*dict.fromkeys(("id", *columns))))


def clean_test(raw: DataFrame) -> DataFrame:
    """Whole-row repeats removed; the date text is parsed leniently (bad text gives null)."""
    dedup = drop_exact_duplicates(raw.select(*TEST_COLUMNS))
    return dedup.select("id", parse_iso_date("date").alias("date"), "store_nbr", "family", "onpromotion")


def clean_stores(raw: DataFrame) -> DataFrame:
    """Repeats removed on raw values, then city, state and type stripped of padding."""
    return strip_columns(drop_exact_duplicates(raw), STORE_TEXT_COLUMNS)


def clean_holidays(raw: DataFrame) -> DataFrame:
    """Repeats removed on raw values, text padding stripped, missing ``transferred`` read as true."""
    return null_as_true(strip_columns(drop_exact_duplicates(raw), HOLIDAY_TEXT_COLUMNS), "transferred")


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Only whole-row repeats are removed."""
    return drop_exact_duplicates(raw)


def oil_calendar(raw: DataFrame) -> DataFrame:
    """Daily calendar of the oil feed, first to last delivered date; gaps hold null.

    Fails at execution if a date still occurs twice after removing exact
    repeats, since a day can have only one price.
    """
    dedup = fail_on_repeated_key(drop_exact_duplicates(raw.select("date", "dcoilwtico")), ["date"], "oil")
    return densify_dates(dedup, "date", ["dcoilwtico"])


def clean_oil(raw: DataFrame) -> DataFrame:
    """Gap-free daily oil price: linear between known prices, edges carried."""
    cal = oil_calendar(raw)
    filled = interpolate_linear(cal, "date", "dcoilwtico")
    filled = backward_fill(forward_fill(filled, "date", "dcoilwtico"), "date", "dcoilwtico")
    return filled.select("date", F.col("dcoilwtico").cast("double"))


def oil_step_fill(raw: DataFrame) -> DataFrame:
    """Daily oil price filled stepwise: last known price forward, first known price back."""
    cal = oil_calendar(raw)
    filled = backward_fill(forward_fill(cal, "date", "dcoilwtico"), "date", "dcoilwtico")
    return filled.select("date", F.col("dcoilwtico").cast("double"))


CLEANERS = {
    "train": clean_train,
    "test": clean_test,
    "stores": clean_stores,
    "oil": clean_oil,
    "holidays_events": clean_holidays,
    "transactions": clean_transactions,
}


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every table present in ``raw`` by its own rule."""
    return {name: CLEANERS[name](df) for name, df in raw.items()}


def read_clean(spark: SparkSession, root: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Check presence, read and clean the named raw tables."""
    return clean_all(read_all(spark, root, names))


def clean_train_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_train(read_raw(spark, root, "train"))


def clean_test_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_test(read_raw(spark, root, "test"))


def clean_stores_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_stores(read_raw(spark, root, "stores"))


def clean_oil_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_oil(read_raw(spark, root, "oil"))


def clean_holidays_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_holidays(read_raw(spark, root, "holidays_events"))


def clean_transactions_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_transactions(read_raw(spark, root, "transactions"))


def oil_calendar_at(spark: SparkSession, root: str) -> DataFrame:
    return oil_calendar(read_raw(spark, root, "oil"))


def oil_step_fill_at(spark: SparkSession, root: str) -> DataFrame:
    return oil_step_fill(read_raw(spark, root, "oil"))


# --- equivalent SQL (DuckDB dialect, raw tables as views) --------------------
# Each statement states what the cleaning job above returns, for comparison in tests.

CLEAN_TRAIN_SQL = """
SELECT DISTINCT id, date, store_nbr, family, sales, onpromotion FROM train
WHERE id IS NOT NULL AND date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
  AND sales IS NOT NULL AND NOT isnan(sales) AND onpromotion IS NOT NULL
"""

CLEAN_TEST_SQL = r"""
SELECT id,
       CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS date,
       store_nbr, family, onpromotion
FROM (SELECT DISTINCT id, date, store_nbr, family, onpromotion FROM test)
"""

CLEAN_STORES_SQL = r"""
SELECT store_nbr,
       regexp_replace(city, '^\s+|\s+$', '', 'g') AS city,
       regexp_replace(state, '^\s+|\s+$', '', 'g') AS state,
       regexp_replace(type, '^\s+|\s+$', '', 'g') AS type,
       cluster
FROM (SELECT DISTINCT store_nbr, city, state, type, cluster FROM stores)
"""

CLEAN_HOLIDAYS_SQL = r"""
SELECT date,
       regexp_replace(type, '^\s+|\s+$', '', 'g') AS type,
       regexp_replace(locale, '^\s+|\s+$', '', 'g') AS locale,
       regexp_replace(locale_name, '^\s+|\s+$', '', 'g') AS locale_name,
       regexp_replace(description, '^\s+|\s+$', '', 'g') AS description,
       coalesce(transferred, true) AS transferred
FROM (SELECT DISTINCT date, type, locale, locale_name, description, transferred FROM holidays_events)
"""

CLEAN_TRANSACTIONS_SQL = "SELECT DISTINCT date, store_nbr, transactions FROM transactions"

OIL_CALENDAR_SQL = """
WITH o AS (SELECT DISTINCT date, dcoilwtico FROM oil),
cal AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM o)
SELECT cal.date, o.dcoilwtico::DOUBLE AS dcoilwtico FROM cal LEFT JOIN o USING (date)
"""

OIL_STEP_FILL_SQL = f"""
WITH c AS ({OIL_CALENDAR_SQL})
SELECT date, coalesce(
    last_value(dcoilwtico IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    last_value(dcoilwtico IGNORE NULLS) OVER (ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)::DOUBLE AS dcoilwtico
FROM c
"""

CLEAN_OIL_SQL = f"""
WITH c AS ({OIL_CALENDAR_SQL}),
k AS (
  SELECT date, dcoilwtico AS v,
    last_value(dcoilwtico IGNORE NULLS) OVER w_prev AS pv,
    last_value(CASE WHEN dcoilwtico IS NOT NULL THEN date END IGNORE NULLS) OVER w_prev AS pd,
    last_value(dcoilwtico IGNORE NULLS) OVER w_next AS nv,
    last_value(CASE WHEN dcoilwtico IS NOT NULL THEN date END IGNORE NULLS) OVER w_next AS nd
  FROM c
  WINDOW w_prev AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date, (CASE
    WHEN v IS NOT NULL THEN v
    WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (date - pd) / (nd - pd)
    WHEN pv IS NOT NULL THEN pv
    ELSE nv END)::DOUBLE AS dcoilwtico
FROM k
"""
