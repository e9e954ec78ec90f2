"""Model features for the sales panel.

The feature table starts from cleaned sales rows, attaches store attributes
(left join; a store listed twice repeats its rows), calendar integers, the
holiday flag and the oil price, then adds lags and trailing means within each
(store_nbr, family) series ordered by date and id.  Rows without a full
28-row history are dropped (warm-up), category columns get vocabulary codes
and the oil price a standard-scaled copy.

Scale notes: store, holiday and oil sides are bounded by the store count or
the calendar and are broadcast after a size check.  The fact table is shuffled
once, hashed on (store_nbr, family), which spreads a hot family over all
stores: both removing repeats and the series windows find their rows together
then.  The warm-up table is written to the checkpoint folder before the codes
and scaler are fitted, so fitting and applying re-read it instead of
recomputing the windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import CALENDAR_COLUMNS, add_calendar_features
from shelfcast.operators.encoding import apply_label_codes, apply_scaler, fit_label_codes, fit_scaler
from shelfcast.operators.joins import flag_membership, join_small
from shelfcast.operators.windows import add_history_features, forward_fill, history_feature_names
from shelfcast.operators.cleaning import deal_rows, drop_null_rows
from shelfcast.plans.cleaning import (
    TRAIN_COLUMNS,
    CLEAN_OIL_SQL,
    CLEAN_STORES_SQL,
    CLEAN_TEST_SQL,
    CLEAN_TRAIN_SQL,
    clean_holidays,
    clean_oil,
    clean_stores,
    clean_test,
    clean_train,
)
from shelfcast.plans.exploration import EFFECTIVE_HOLIDAYS_SQL, effective_holidays
from shelfcast.session import cut_lineage, store_columns
from shelfcast.sources.tables import read_raw

SERIES_KEYS = ("store_nbr", "family")
SERIES_ORDER = ("date", "id")
LAGS = (7, 14, 28)
WINDOWS = (7, 28)
HISTORY_COLUMNS = tuple(history_feature_names("sales", LAGS, WINDOWS))
STORE_COLUMNS = ("city", "state", "type", "cluster")
CODED_COLUMNS = ("family", "type", "city", "state")
# Series longer than this are windowed in chunks rather than in one task.
MAX_SERIES_ROWS = 2_000_000

# The 22 model inputs, in model order.
FEATURE_COLUMNS = (
    "store_nbr", "onpromotion", "is_holiday", "oil_price", "cluster",
    "year", "month", "day", "dayofweek", "weekofyear", "is_weekend", "is_month_start", "is_month_end",
    "sales_lag_7", "sales_lag_14", "sales_lag_28", "sales_roll_mean_7", "sales_roll_mean_28",
    "family_enc", "type_enc", "city_enc", "state_enc",
)

TRAIN_FEATURE_ORDER = (
    "id", "date", "store_nbr", "family", "sales", "onpromotion", *CALENDAR_COLUMNS, "is_holiday", "oil_price",
    *STORE_COLUMNS, *HISTORY_COLUMNS, "family_enc", "type_enc", "city_enc", "state_enc", "oil_price_scaled",
)
TEST_FEATURE_ORDER = (
    "id", "date", "store_nbr", "family", "onpromotion", *CALENDAR_COLUMNS, "is_holiday", "oil_price",
    *STORE_COLUMNS, "family_enc", "type_enc", "city_enc", "state_enc", "oil_price_scaled",
)


def keyed_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("store_nbr").isNotNull() & F.col("family").isNotNull())


def clean_series(raw: DataFrame, columns: tuple[str, ...] = TRAIN_COLUMNS, max_series_rows: int = MAX_SERIES_ROWS) -> tuple[DataFrame, bool]:
    """Clean sales rows for windows over series, and whether every series fits into one task.

    If so, rows are dealt by series before repeats are removed, and the windows
    need no shuffle of their own.  Otherwise rows stay spread.
    """
    series = keyed_rows(raw).groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n"))
    longest, rows = series.agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    short = longest <= max_series_rows
    return clean_train(deal_rows(raw, rows, *SERIES_KEYS) if short else raw, columns), short


@dataclass
class CleanInputs:
    """Cleaned tables the feature jobs read."""

    train: DataFrame
    test: DataFrame
    stores: DataFrame
    oil: DataFrame
    holidays: DataFrame
    # Cheap stand-in for the sales rows when measuring series lengths (the raw
    # table avoids recomputing the de-duplication); ``train`` when absent.
    series_probe: DataFrame | None = None
    # Whether every series is known to fit into one task.
    short_series: bool = False
    # Rows whose dates are exactly the dates of ``train``, without its
    # de-duplication shuffle (removing repeats never removes a date).
    train_dates: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "CleanInputs":
        raw_train = read_raw(spark, root, "train")
        train, short = clean_series(raw_train)
        return cls(
            series_probe=keyed_rows(raw_train),
            short_series=short,
            train_dates=drop_null_rows(raw_train.select(*TRAIN_COLUMNS)).select("date"),
            train=train,
            test=clean_test(read_raw(spark, root, "test")),
            stores=clean_stores(read_raw(spark, root, "stores")),
            oil=clean_oil(read_raw(spark, root, "oil")),
            holidays=clean_holidays(read_raw(spark, root, "holidays_events")),
        )


def oil_lookup(dates: DataFrame, oil: DataFrame) -> DataFrame:
    """Oil price per distinct date of ``dates``: the day's price, else carried from the latest earlier date.

    Only dates present in ``dates`` carry a price forward, and dates before the
    first match stay null.  The input is reduced to distinct dates first, so
    the window runs over a calendar-sized table.
    """
    days = dates.select("date").where(F.col("date").isNotNull()).distinct()
    priced = join_small(days, oil.select("date", F.col("dcoilwtico").alias("oil_price")), on="date", how="left")
    return forward_fill(priced, "date", "oil_price").select("date", F.col("oil_price").cast("double"))


def attach_context(rows: DataFrame, stores: DataFrame, holidays: DataFrame, oil: DataFrame,
                   dates: DataFrame | None = None) -> DataFrame:
    """Store attributes, calendar integers, holiday flag and oil price for sales or forecast rows.

    ``dates`` may supply a cheaper frame with the same set of dates as ``rows``
    for the oil lookup.
    """
    return attach_days(attach_stores(rows, stores), holidays, oil, rows if dates is None else dates)


def attach_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    return join_small(rows, stores.select("store_nbr", *STORE_COLUMNS), on="store_nbr", how="left")


def attach_days(rows: DataFrame, holidays: DataFrame, oil: DataFrame, dates: DataFrame) -> DataFrame:
    """What follows from a row's date; never changes the number of rows."""
    with_hol = flag_membership(add_calendar_features(rows), effective_holidays(holidays), "date", "is_holiday")
    return join_small(with_hol, oil_lookup(dates, oil), on="date", how="left")


def joined_sales_rows(inputs: CleanInputs) -> DataFrame:
    """Cleaned sales rows with store, calendar, holiday and oil columns, before any history."""
    return attach_context(inputs.train, inputs.stores, inputs.holidays, inputs.oil, inputs.train_dates)


def series_order() -> list:
    """Date, then id, then the store attributes so fan-out copies order deterministically."""
    return [*SERIES_ORDER, *[F.col(c).asc_nulls_first() for c in STORE_COLUMNS]]


def history_rows(inputs: CleanInputs, max_series_rows: int | None = MAX_SERIES_ROWS) -> DataFrame:
    """Joined sales rows with lags and trailing means, warm-up rows removed.

    Series longer than ``max_series_rows`` are split into bounded chunks (see
    ``add_history_features``); the result is the same either way.  Columns that
    follow from the date come last, so the windows sort narrow rows.
    """
    if inputs.short_series and max_series_rows == MAX_SERIES_ROWS:
        max_series_rows = None
    probe = inputs.series_probe if inputs.series_probe is not None else inputs.train
    hist = add_history_features(attach_stores(inputs.train, inputs.stores), SERIES_KEYS, series_order(), "sales", LAGS, WINDOWS,
                                max_series_rows=max_series_rows, size_probe=probe)
    return attach_days(hist.dropna(subset=list(HISTORY_COLUMNS)), inputs.holidays, inputs.oil,
                       inputs.train if inputs.train_dates is None else inputs.train_dates)


def feature_cutoff(inputs: CleanInputs, days: int) -> Column:
    """Latest post-warm-up date minus ``days``, without computing the windows.

    A series keeps rows after warm-up exactly when it has more than
    max(lags, windows) rows (sales are never null in cleaned rows), and its
    last date is then among them; so the latest feature date is the latest
    last date of such a series.  One grouped count over the joined rows
    (store fan-out included) replaces a pass over the windowed table.
    """
    return series_cutoff(joined_sales_rows(inputs), days)


def series_cutoff(rows: DataFrame, days: int) -> Column:
    """Latest date of the series rows that survive warm-up, minus ``days`` (see ``feature_cutoff``)."""
    warmup = max(*LAGS, *WINDOWS)
    per_series = rows.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("last"))
    latest = per_series.where(F.col("n") > warmup).agg(F.max("last").alias("last"))
    return latest.select(F.date_sub("last", days)).scalar()


def test_context_rows(inputs: CleanInputs) -> DataFrame:
    """Forecast-day rows with store, calendar, holiday and oil columns."""
    return attach_context(inputs.test, inputs.stores, inputs.holidays, inputs.oil)


@dataclass
class FeatureSet:
    """Fitted feature tables and the statistics they were built with."""

    train: DataFrame
    test: DataFrame
    codes: DataFrame
    scaler: DataFrame


def build_features(inputs: CleanInputs, materialize: bool = True) -> FeatureSet:
    """Training and forecast-day feature tables with shared codes and scaler.

    Codes are fitted on the post-warm-up training rows plus the forecast rows;
    the oil scaler on the training rows only.
    """
    hist = history_rows(inputs)
    if materialize:
        hist = store_columns(hist, "features")
    test = test_context_rows(inputs)
    codes = fit_label_codes([hist, test], CODED_COLUMNS)
    scaler = fit_scaler(hist, "oil_price")
    if materialize:
        codes = cut_lineage(codes)
        scaler = cut_lineage(scaler)
    train_fe = apply_scaler(apply_label_codes(hist, codes, CODED_COLUMNS), scaler, "oil_price", "oil_price_scaled")
    test_fe = apply_scaler(apply_label_codes(test, codes, CODED_COLUMNS), scaler, "oil_price", "oil_price_scaled")
    return FeatureSet(train_fe.select(*TRAIN_FEATURE_ORDER), test_fe.select(*TEST_FEATURE_ORDER), codes, scaler)


def feature_matrix(features: DataFrame) -> DataFrame:
    """id, date, the 22 model inputs as doubles (nulls kept) and label = ln(1 + sales)."""
    return features.select(
        "id", "date", *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS],
        F.log1p("sales").cast("double").alias("label"),
    )


def family_vocabulary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct family texts across cleaned history and forecast rows, with where each occurs."""
    t = train.select("family").distinct().select("family", F.lit(True).alias("in_train"), F.lit(False).alias("in_test"))
    s = test.select("family").distinct().select("family", F.lit(False).alias("in_train"), F.lit(True).alias("in_test"))
    both = t.unionByName(s).where(F.col("family").isNotNull())
    return both.groupBy("family").agg(F.max("in_train").alias("in_train"), F.max("in_test").alias("in_test"))


AUDIT_COLUMNS = ("id", "date", "store_nbr", "family", "sales", "onpromotion", *CALENDAR_COLUMNS,
                 "is_holiday", "oil_price", *STORE_COLUMNS)


def null_audit(df: DataFrame, cols=AUDIT_COLUMNS) -> DataFrame:
    """Nulls per listed column, from one aggregate pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.column_name", "s.null_count")


# --- jobs of (spark, root) -------------------------------------------------

def calendar_features_at(spark: SparkSession, root: str) -> DataFrame:
    train = clean_train(read_raw(spark, root, "train"))
    return add_calendar_features(train.select("id", "date"))


def _series_history(spark: SparkSession, root: str, lags=LAGS, windows=WINDOWS) -> DataFrame:
    """History columns over clean sales rows only, with long series split into chunks."""
    raw = read_raw(spark, root, "train")
    train, short = clean_series(raw)
    return add_history_features(train.select("id", *SERIES_KEYS, "date", "sales"), SERIES_KEYS, SERIES_ORDER, "sales", lags, windows,
                                max_series_rows=None if short else MAX_SERIES_ROWS, size_probe=raw)


def lag_features_at(spark: SparkSession, root: str) -> DataFrame:
    return _series_history(spark, root, LAGS, ())


def rolling_means_at(spark: SparkSession, root: str) -> DataFrame:
    return _series_history(spark, root, (), WINDOWS)


def history_features_at(spark: SparkSession, root: str) -> DataFrame:
    return _series_history(spark, root).dropna(subset=list(HISTORY_COLUMNS))


def enrich_stores_at(spark: SparkSession, root: str) -> DataFrame:
    train = clean_train(read_raw(spark, root, "train"))
    stores = clean_stores(read_raw(spark, root, "stores"))
    return join_small(train, stores.select("store_nbr", *STORE_COLUMNS), on="store_nbr", how="left") \
        .select("id", "date", "store_nbr", "family", "sales", "onpromotion", *STORE_COLUMNS)


def holiday_flag_at(spark: SparkSession, root: str) -> DataFrame:
    train = clean_train(read_raw(spark, root, "train")).select("id", "date")
    hol = effective_holidays(clean_holidays(read_raw(spark, root, "holidays_events")))
    return flag_membership(train, hol, "date", "is_holiday").select("id", "date", "is_holiday")


def oil_lookup_at(spark: SparkSession, root: str) -> DataFrame:
    """Dates come from the null-free raw rows: the same dates as the cleaned history, without its shuffle."""
    raw = read_raw(spark, root, "train")
    return oil_lookup(drop_null_rows(raw.select(*TRAIN_COLUMNS)), clean_oil(read_raw(spark, root, "oil")))


def post_join_null_audit_at(spark: SparkSession, root: str) -> DataFrame:
    return null_audit(joined_sales_rows(CleanInputs.read(spark, root)))


def feature_table_build_at(spark: SparkSession, root: str) -> DataFrame:
    return build_features(CleanInputs.read(spark, root)).train


def test_feature_build_at(spark: SparkSession, root: str) -> DataFrame:
    return build_features(CleanInputs.read(spark, root)).test


def label_codes_at(spark: SparkSession, root: str) -> DataFrame:
    inputs = CleanInputs.read(spark, root)
    return fit_label_codes([history_rows(inputs), test_context_rows(inputs)], CODED_COLUMNS)


def oil_scaler_stats_at(spark: SparkSession, root: str) -> DataFrame:
    return fit_scaler(history_rows(CleanInputs.read(spark, root)), "oil_price")


def feature_matrix_at(spark: SparkSession, root: str) -> DataFrame:
    return feature_matrix(feature_table_build_at(spark, root))


def family_vocabulary_at(spark: SparkSession, root: str) -> DataFrame:
    return family_vocabulary(clean_train(read_raw(spark, root, "train")), clean_test(read_raw(spark, root, "test")))


# --- equivalent SQL (DuckDB dialect, raw tables as views) --------------------

def _calendar_sql(d: str = "date") -> str:
    return f"""year({d})::INT AS year, month({d})::INT AS month, day({d})::INT AS day,
    (isodow({d}) - 1)::INT AS dayofweek, weekofyear({d})::INT AS weekofyear,
    (isodow({d}) >= 6)::INT AS is_weekend, (day({d}) = 1)::INT AS is_month_start,
    ({d} = last_day({d}))::INT AS is_month_end"""


CALENDAR_FEATURES_SQL = f"SELECT id, date, {_calendar_sql()} FROM ({CLEAN_TRAIN_SQL})"

_SERIES_W = "PARTITION BY store_nbr, family ORDER BY date, id"


def _history_sql(source: str, order: str = _SERIES_W, lags=LAGS, windows=WINDOWS) -> str:
    cols = [f"lag(sales, {n}) OVER ({order}) AS sales_lag_{n}" for n in lags]
    cols += [f"""CASE WHEN count(sales) OVER ({order} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n}
                 THEN avg(sales) OVER ({order} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS sales_roll_mean_{n}"""
             for n in windows]
    return f"SELECT *, {', '.join(cols)} FROM ({source})"


_SERIES_SQL = f"SELECT id, store_nbr, family, date, sales FROM ({CLEAN_TRAIN_SQL})"
LAG_FEATURES_SQL = _history_sql(_SERIES_SQL, windows=())
ROLLING_MEANS_SQL = _history_sql(_SERIES_SQL, lags=())
HISTORY_FEATURES_SQL = f"""
SELECT * FROM ({_history_sql(_SERIES_SQL)})
WHERE sales_lag_7 IS NOT NULL AND sales_lag_14 IS NOT NULL AND sales_lag_28 IS NOT NULL
  AND sales_roll_mean_7 IS NOT NULL AND sales_roll_mean_28 IS NOT NULL
"""

ENRICH_STORES_SQL = f"""
SELECT t.id, t.date, t.store_nbr, t.family, t.sales, t.onpromotion, s.city, s.state, s.type, s.cluster
FROM ({CLEAN_TRAIN_SQL}) t LEFT JOIN ({CLEAN_STORES_SQL}) s USING (store_nbr)
"""

HOLIDAY_FLAG_SQL = f"""
SELECT t.id, t.date, (h.date IS NOT NULL)::INT AS is_holiday
FROM ({CLEAN_TRAIN_SQL}) t LEFT JOIN ({EFFECTIVE_HOLIDAYS_SQL}) h USING (date)
"""


def _oil_lookup_sql(dates_source: str) -> str:
    return f"""
SELECT d.date, (last_value(o.dcoilwtico IGNORE NULLS) OVER (ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS oil_price
FROM (SELECT DISTINCT date FROM ({dates_source}) WHERE date IS NOT NULL) d LEFT JOIN ({CLEAN_OIL_SQL}) o USING (date)
"""


OIL_LOOKUP_SQL = _oil_lookup_sql(CLEAN_TRAIN_SQL)


def _context_sql(rows_source: str, row_cols: str) -> str:
    return f"""
SELECT {row_cols}, {_calendar_sql("r.date")}, (h.date IS NOT NULL)::INT AS is_holiday, o.oil_price,
       s.city, s.state, s.type, s.cluster
FROM ({rows_source}) r
LEFT JOIN ({CLEAN_STORES_SQL}) s USING (store_nbr)
LEFT JOIN ({EFFECTIVE_HOLIDAYS_SQL}) h ON h.date = r.date
LEFT JOIN ({_oil_lookup_sql(rows_source)}) o ON o.date = r.date
"""


_JOINED_SALES_SQL = _context_sql(CLEAN_TRAIN_SQL, "r.id, r.date, r.store_nbr, r.family, r.sales, r.onpromotion")
_JOINED_TEST_SQL = _context_sql(CLEAN_TEST_SQL, "r.id, r.date, r.store_nbr, r.family, r.onpromotion")

POST_JOIN_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count FROM ({_JOINED_SALES_SQL})"
    for c in AUDIT_COLUMNS
)

FEATURE_ROWS_SQL = f"""
SELECT * FROM ({_history_sql(_JOINED_SALES_SQL,
                             "PARTITION BY store_nbr, family ORDER BY date, id, city NULLS FIRST, state NULLS FIRST, type NULLS FIRST, cluster NULLS FIRST")})
WHERE sales_lag_7 IS NOT NULL AND sales_lag_14 IS NOT NULL AND sales_lag_28 IS NOT NULL
  AND sales_roll_mean_7 IS NOT NULL AND sales_roll_mean_28 IS NOT NULL
"""

LABEL_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, value, (row_number() OVER (ORDER BY value COLLATE "binary") - 1)::INT AS code FROM (
        SELECT DISTINCT coalesce({c}::VARCHAR, 'nan') AS value FROM (
            SELECT {c} FROM ({FEATURE_ROWS_SQL}) UNION ALL SELECT {c} FROM ({_JOINED_TEST_SQL})))"""
    for c in CODED_COLUMNS
)

OIL_SCALER_STATS_SQL = f"""
SELECT count(oil_price)::BIGINT AS n, avg(oil_price)::DOUBLE AS mean,
       (CASE WHEN stddev_pop(oil_price) = 0 THEN 1.0 ELSE stddev_pop(oil_price) END)::DOUBLE AS std
FROM ({FEATURE_ROWS_SQL})
"""


def _coded_sql(source: str, cols: str) -> str:
    enc = ", ".join(
        f"(SELECT code FROM ({LABEL_CODES_SQL}) k WHERE k.column_name = '{c}' AND k.value = coalesce(x.{c}::VARCHAR, 'nan')) AS {c}_enc"
        for c in CODED_COLUMNS
    )
    return f"""
WITH st AS ({OIL_SCALER_STATS_SQL})
SELECT {cols}, {enc}, ((x.oil_price - st.mean) / st.std)::DOUBLE AS oil_price_scaled
FROM ({source}) x, st
"""


FEATURE_TABLE_BUILD_SQL = _coded_sql(FEATURE_ROWS_SQL, ", ".join(f"x.{c}" for c in TRAIN_FEATURE_ORDER[:25]))
TEST_FEATURE_BUILD_SQL = _coded_sql(_JOINED_TEST_SQL, ", ".join(f"x.{c}" for c in TEST_FEATURE_ORDER[:19]))

FEATURE_MATRIX_SQL = f"""
SELECT id, date, {", ".join(f"{c}::DOUBLE AS {c}" for c in FEATURE_COLUMNS)}, ln(1 + sales)::DOUBLE AS label
FROM ({FEATURE_TABLE_BUILD_SQL})
"""

FAMILY_VOCABULARY_SQL = f"""
SELECT family, bool_or(src = 'train') AS in_train, bool_or(src = 'test') AS in_test FROM (
    SELECT family, 'train' AS src FROM ({CLEAN_TRAIN_SQL})
    UNION ALL SELECT family, 'test' AS src FROM ({CLEAN_TEST_SQL}))
WHERE family IS NOT NULL GROUP BY family
"""
