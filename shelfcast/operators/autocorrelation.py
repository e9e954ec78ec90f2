"""Autocorrelation and partial autocorrelation of many series, without leaving Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_small
from shelfcast.operators.windows import add_history_features, lag_name


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def partial_autocorrelations(r: Column) -> Column:
    """Partial autocorrelations from the autocorrelations at lags 1, 2, ... by the Durbin-Levinson recursion.

    The state holds the coefficients of the best prediction from the last k
    values; the next one follows from these and the next autocorrelation.
    """
    start = F.struct(F.array().cast("array<double>").alias("phi"), F.array().cast("array<double>").alias("partial"))

    def explained(phi: Column, values: Column) -> Column:
        return F.aggregate(F.zip_with(phi, values, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)

    def step(state: Column, k: Column) -> Column:
        phi = state["phi"]
        before = F.slice(r, F.lit(1), k - 1)
        last = (F.get(r, k - 1) - explained(phi, F.reverse(before))) / F.nullif(1 - explained(phi, before), F.lit(0.0))
        return _with(last, lambda new: F.struct(
            F.concat(F.zip_with(phi, F.reverse(phi), lambda a, b: a - new * b), F.array(new)).alias("phi"),
            F.concat(state["partial"], F.array(new)).alias("partial")))

    return F.aggregate(F.sequence(F.lit(1), F.size(r)), start, step, lambda state: state["partial"])


def autocorrelation(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, lags: int, max_series_rows: int | None = None) -> DataFrame:
    """Keys, ``lag``, ``acf`` and ``pacf`` for lags 1 to ``lags``, or to a series' length less one.

    Rows count as consecutive steps.  A series whose values are all equal has
    null in both.  Products of each value and the ones before it are summed per
    series, so no series is ever collected.
    """
    keys = list(keys)
    # Deviations from the mean first: sums of raw products would lose the digits that matter.
    means = df.groupBy(*keys).agg(F.avg(value).alias("__mean"), (F.min(value) == F.max(value)).alias("__flat"))
    centred = join_small(df.select(*keys, *order, value), means, keys, "inner").withColumn("__x", F.col(value) - F.col("__mean"))
    spans = range(1, lags + 1)
    shifted = add_history_features(centred, keys, order, "__x", spans, (), max_series_rows=max_series_rows)
    sums = shifted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.first("__flat").alias("flat"), F.sum(F.col("__x") * F.col("__x")).alias("all"),
        F.array(*[F.sum(F.col("__x") * F.col(lag_name("__x", k))) for k in spans]).alias("products"))
    known = F.slice("products", F.lit(1), F.least(F.col("n") - 1, F.lit(lags)).cast("int"))
    r = sums.where("n > 1").select(*keys, "flat", known.alias("products"), F.transform(known, lambda p: p / F.nullif(F.col("all"), F.lit(0.0))).alias("r"))
    both = r.select(*keys, F.when(F.col("flat"), F.transform("products", lambda p: F.lit(None).cast("double"))).otherwise(F.col("r")).alias("acf"), "flat", "r")
    both = both.withColumn("pacf", F.when(~F.col("flat"), partial_autocorrelations(F.col("r"))).otherwise(F.col("acf")))
    return both.select(*keys, F.posexplode(F.arrays_zip("acf", "pacf")).alias("lag", "s")).select(*keys, (F.col("lag") + 1).alias("lag"), "s.acf", "s.pacf")
