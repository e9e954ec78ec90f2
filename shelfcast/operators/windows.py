"""Window operators over keyed, date-ordered series.

A series is the group of rows sharing ``keys`` (none for a single series such
as the oil price), ordered by ``order`` columns.  History features count rows,
not days: a missing day or a repeated date shifts them, and nothing densifies
the calendar implicitly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_small


def series_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    w = Window.orderBy(*order)
    return w.partitionBy(*keys) if keys else w


def lag_name(value: str, n: int) -> str:
    return f"{value}_lag_{n}"


def rolling_name(value: str, n: int) -> str:
    return f"{value}_roll_mean_{n}"


def lag_columns(keys: Sequence[str], order: Sequence[str], value: str, lags: Iterable[int]) -> list[Column]:
    w = series_window(keys, order)
    return [F.lag(value, n).over(w).alias(lag_name(value, n)) for n in lags]


def rolling_mean_columns(keys: Sequence[str], order: Sequence[str], value: str, windows: Iterable[int]) -> list[Column]:
    """Mean of the previous ``n`` rows, current row excluded; null unless all ``n`` exist."""
    base = series_window(keys, order)
    cols = []
    for n in windows:
        w = base.rowsBetween(-n, -1)
        cols.append(F.when(F.count(value).over(w) == n, F.avg(value).over(w)).alias(rolling_name(value, n)))
    return cols


def add_history_features(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    value: str,
    lags: Iterable[int] = (7, 14, 28),
    windows: Iterable[int] = (7, 28),
    max_series_rows: int | None = None,
    size_probe: DataFrame | None = None,
) -> DataFrame:
    """Lags and trailing means in one pass.

    All columns share one window partitioning and ordering, so Spark plans a
    single shuffle and sort of the fact table for all of them.

    With ``max_series_rows``, series longer than that are first found by a
    grouped count over ``size_probe`` (default ``df``; any frame with the same
    keys and roughly the same rows per series, such as the raw table) and
    computed by ``_split_history``, so no task holds more than about
    ``max_series_rows`` rows of one series.  Both paths give identical rows.
    """
    lags, windows = tuple(lags), tuple(windows)
    if not max_series_rows or not keys:
        return _one_pass_history(df, keys, order, value, lags, windows)
    probe = (size_probe if size_probe is not None else df).select(*keys)
    sizes = probe.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    # At most (rows / max_series_rows) series can exceed the limit, so this list is small by construction.
    hot = sizes.where(F.col("__rows") > max_series_rows).select(*keys).cache()
    if hot.count() == 0:
        hot.unpersist()
        return _one_pass_history(df, keys, order, value, lags, windows)
    tagged = join_small(df, hot.withColumn("__hot", F.lit(True)), on=list(keys), how="left")
    normal = tagged.where(F.col("__hot").isNull()).select(*df.columns)
    heavy = tagged.where(F.col("__hot").isNotNull()).select(*df.columns)
    return _one_pass_history(normal, keys, order, value, lags, windows).unionByName(
        _split_history(heavy, keys, order, value, lags, windows, max_series_rows))


def _one_pass_history(df, keys, order, value, lags, windows) -> DataFrame:
    return df.select("*", *lag_columns(keys, order, value, lags), *rolling_mean_columns(keys, order, value, windows))


def _split_history(df: DataFrame, keys, order, value, lags, windows, chunk: int) -> DataFrame:
    """History features of very long series, computed in bounded chunks.

    1. Range-partition the rows on (keys, order) so a long series spans many
       partitions, sort within them, and number rows with
       ``monotonically_increasing_id`` (partition id in the high bits, row
       index in the low 33).  The result is checkpointed so the numbering is
       fixed before it is used twice.
    2. A grouped count per (partition, series) and a running sum over the
       partitions of each series give every row its exact position in its
       series (a small table: at most one row per partition and series piece).
    3. Rows are cut into chunks of ``chunk`` positions; the last ``halo`` rows
       of each chunk are copied into the next one, so every row sees the rows
       its lags and means need.  Windows then run per (series, chunk), and the
       copies are dropped.
    """
    from shelfcast.session import cut_lineage

    halo = max([*lags, *windows, 1])
    chunk = max(chunk, halo)
    sort_cols = [*[F.col(k) for k in keys], *[F.col(c) if isinstance(c, str) else c for c in order]]
    total = df.count()
    parts = max(1, -(-total // chunk))
    ranged = df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    ranged = cut_lineage(ranged.withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("__pid", F.shiftright("__mid", 33)).withColumn(
        "__loc", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
    pieces = ranged.groupBy("__pid", *keys).agg(F.count(F.lit(1)).alias("__cnt"), F.min("__loc").alias("__first"))
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("__off", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    # Pieces number at most partitions + series, both bounded by total rows / chunk.
    placed = join_small(ranged, pieces.select("__pid", *keys, "__off", "__first"), on=["__pid", *keys], how="inner")
    placed = placed.withColumn("__gp", F.col("__off") + F.col("__loc") - F.col("__first"))
    placed = placed.withColumn("__chunk", F.floor(F.col("__gp") / chunk))
    body = placed.withColumn("__copy", F.lit(False))
    copies = placed.where(F.col("__gp") % chunk >= chunk - halo) \
        .withColumn("__chunk", F.col("__chunk") + 1).withColumn("__copy", F.lit(True))
    both = body.unionByName(copies)
    hist = _one_pass_history(both, [*keys, "__chunk"], ["__gp"], value, lags, windows)
    helper = ["__mid", "__pid", "__loc", "__off", "__first", "__gp", "__chunk", "__copy"]
    return hist.where(~F.col("__copy")).drop(*helper).select(*df.columns, *history_feature_names(value, lags, windows))


def history_feature_names(value: str, lags: Iterable[int] = (7, 14, 28), windows: Iterable[int] = (7, 28)) -> list[str]:
    return [lag_name(value, n) for n in lags] + [rolling_name(value, n) for n in windows]


def forward_fill(df: DataFrame, order: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Carry the last non-null value forward without limit."""
    w = series_window(keys, [order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def backward_fill(df: DataFrame, order: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Carry the next non-null value back (a forward fill over descending order)."""
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(F.col(order).desc())
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def interpolate_linear(df: DataFrame, order: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Fill inner gaps on the straight line between the nearest known points.

    Distance is measured in calendar days of ``order`` (a date column).  Edge
    gaps stay null; apply ``forward_fill`` / ``backward_fill`` afterwards to
    carry the edge values.
    """
    known_date = F.when(F.col(value).isNotNull(), F.col(order))
    before = series_window(keys, [order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = (Window.partitionBy(*keys) if keys else Window).orderBy(F.col(order).desc())
    after = after.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pv, pd_ = F.last(value, True).over(before), F.last(known_date, True).over(before)
    nv, nd = F.last(value, True).over(after), F.last(known_date, True).over(after)
    span = F.datediff(nd, pd_)
    filled = F.when(F.col(value).isNotNull(), F.col(value)).when(
        pv.isNotNull() & nv.isNotNull(),
        pv + (nv - pv) * F.datediff(F.col(order), pd_) / span,
    )
    return df.withColumn(value, filled)


def densify_dates(df: DataFrame, date: str, value_cols: Sequence[str]) -> DataFrame:
    """One row per calendar day from the first to the last date, inclusive.

    Days absent from ``df`` get null values.  The day range is generated from
    a one-row min/max aggregate, so the work is bounded by the calendar span.
    """
    span = df.agg(F.min(date).alias("lo"), F.max(date).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(date))
    return days.join(df.select(date, *value_cols), on=date, how="left")


def fill_days(df: DataFrame, keys: Sequence[str], date: str, value: str, newest: str) -> DataFrame:
    """``keys``, ``date``, ``value`` and ``filled``: one row per series and day, from each series' own first to its last day.

    Of several rows on a day, the one with the highest ``newest`` counts.
    Every row brings along the missing days up to the next one, so there is
    one shuffle and no join with a calendar.
    """
    w = series_window(keys, [date, newest])
    next_date, next_value = F.lead(date).over(w), F.lead(value).over(w)
    valid = df.withColumn("__next", next_date).where(F.col("__next").isNull() | (F.col("__next") != F.col(date)))
    spans = valid.withColumn("__value", next_value).withColumn("__days", F.coalesce(F.datediff("__next", date), F.lit(1)))
    days = spans.withColumn("__day", F.explode(F.sequence(F.lit(0), F.col("__days") - 1)))
    line = F.col(value) + (F.col("__value") - F.col(value)) * F.col("__day") / F.col("__days")
    return days.select(*keys, F.date_add(date, F.col("__day")).alias(date),
                       F.when(F.col("__day") == 0, F.col(value)).otherwise(line).alias(value), (F.col("__day") > 0).alias("filled"))


def step_index(df: DataFrame, date: str, keys: Sequence[str] = (), name: str = "step") -> DataFrame:
    """Number rows 1, 2, ... by ascending date within each series."""
    w = series_window(keys, [date])
    return df.withColumn(name, F.row_number().over(w))
