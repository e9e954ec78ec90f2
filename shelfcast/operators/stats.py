"""Descriptive statistics as distributed aggregates.

Everything here is a grouped aggregate (partial aggregation before the
shuffle), a join with a per-group statistics row, or both.  Nothing gathers a
group's rows in one place except Spark's exact ``percentile`` aggregate, which
keeps one count per distinct value; the ``approx_*`` variants bound memory
with a quantile sketch instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, NumericType, StringType, StructField, StructType

from shelfcast.operators.joins import join_small

QUARTILES = (0.25, 0.5, 0.75)
# Relative accuracy of the quantile sketch: rank error about 1 / accuracy.
APPROX_ACCURACY = 10_000


def quartile_column(value: str, exact: bool = True) -> Column:
    """Array of the three quartiles; linear interpolation at p*(n-1) when exact."""
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    if exact:
        return F.percentile(F.col(value), probs)
    return F.percentile_approx(F.col(value), probs, APPROX_ACCURACY)


# Box statistics by selection are used up to this many groups (one filtered column per group).
MAX_SELECTION_GROUPS = 64


def box_stats(df: DataFrame, by: str, value: str, count_name: str = "row_count", exact: bool = True) -> DataFrame:
    """Quartiles and 1.5-IQR whiskers of ``value`` per ``by`` group.

    Pass 1 finds quartiles and counts per group; pass 2 joins that one row per
    group back and takes the extreme values inside the fences.  Rows with a null
    group or value are left out.  Exact quartiles of a few groups (store
    types, holiday flag) come from ``exact_quantiles`` over one filtered
    column per group, so no task holds a group's distinct values; many groups
    fall back to Spark's ``percentile``.
    """
    data = df.select(by, value).where(F.col(by).isNotNull() & F.col(value).isNotNull())
    spark = df.sparkSession
    groups = None
    # Several passes read these two columns: keep them rather than recompute the input plan each time.
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    if exact:
        distinct = data.select(by).distinct().limit(MAX_SELECTION_GROUPS + 1).collect()
        if len(distinct) <= MAX_SELECTION_GROUPS:
            groups = [r[0] for r in distinct]
    if groups is not None:
        names = [f"g{i}" for i in range(len(groups))]
        wide = data.select(*[F.when(F.col(by) == F.lit(g), F.col(value)).alias(n) for g, n in zip(groups, names)])
        sizes: dict = {}
        qs = exact_quantiles(wide, names, QUARTILES, counts_out=sizes)
        field = data.schema[by]
        rows = [(g, qs[(n, 0.25)], qs[(n, 0.5)], qs[(n, 0.75)], sizes[n]) for g, n in zip(groups, names)]
        schema = StructType([StructField(by, field.dataType), StructField("q1", DoubleType()),
                             StructField("median", DoubleType()), StructField("q3", DoubleType()),
                             StructField(count_name, LongType())])
        q = spark.createDataFrame(rows, schema)
    else:
        q = data.groupBy(by).agg(quartile_column(value, exact).alias("_q"), F.count(F.lit(1)).alias(count_name))
        q = q.select(
            by,
            F.col("_q")[0].cast("double").alias("q1"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"),
            count_name,
        )
    q = q.cache()
    fenced = join_small(data, q.select(by, "q1", "q3"), on=by, how="inner")
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    whiskers = fenced.groupBy(by).agg(
        F.min(F.when(F.col(value) >= low_fence, F.col(value))).cast("double").alias("whisker_low"),
        F.max(F.when(F.col(value) <= high_fence, F.col(value))).cast("double").alias("whisker_high"),
    )
    return q.join(whiskers, on=by, how="left").select(
        by, "q1", "median", "q3", "whisker_low", "whisker_high", F.col(count_name).cast("bigint")
    )


def group_summary(df: DataFrame, by: str, value: str, exact: bool = True) -> DataFrame:
    """Mean, median and count of ``value`` per group."""
    median = (F.percentile(F.col(value), F.lit(0.5)) if exact
              else F.percentile_approx(F.col(value), F.lit(0.5), APPROX_ACCURACY))
    return df.groupBy(by).agg(
        F.avg(value).cast("double").alias("mean_sales"),
        median.cast("double").alias("median_sales"),
        F.count(F.lit(1)).cast("bigint").alias("day_count"),
    )


def histogram(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """Equal-width bin counts over [min, max], empty bins included.

    Bin ``i`` covers [lo + i*w, lo + (i+1)*w); the last one also holds the
    maximum.  A constant column spans lo - 0.5 to lo + 0.5.  The range comes
    from a scalar subquery, so the plan stays lazy and single-pass per step.
    """
    vals = df.select(value.alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    rng = rng.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).cast("double").alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).cast("double").alias("hi"),
    )
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    idx = F.least(F.floor((F.col("v") - lo) / width).cast("int"), F.lit(bins - 1))
    counts = vals.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    grid = grid.where(lo.isNotNull())
    out = grid.join(F.broadcast(counts), on="bin", how="left")
    return out.select(
        "bin",
        (lo + F.col("bin") * width).cast("double").alias("lower"),
        (lo + (F.col("bin") + 1) * width).cast("double").alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    ).orderBy("bin")


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r over complete pairs; null with fewer than two pairs or a constant side."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    n = F.count(F.lit(1))
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    r = F.when(n >= 2, F.try_divide(F.covar_samp(x, y), F.when(denom != 0, denom)))
    return pairs.agg(r.cast("double").alias("pearson_r"), n.cast("bigint").alias("pair_count"))


def value_counts(df: DataFrame, col: str, label: str | None = None) -> DataFrame:
    """Rows per non-null value of ``col``, most frequent first."""
    out = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    out = out.select(F.lit(label or col).alias("column_name"), F.col(col).cast("string").alias("value"), "count")
    return out


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column (every column listed), from one aggregate pass."""
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    stack = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"))
        for i, c in enumerate(df.columns)
    ])).alias("s"))
    return stack.select(F.lit(table_name).alias("table_name"), "s.column_name", "s.null_count")


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows beyond the first copy of each distinct row (null equals null)."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")).select(
        F.lit(table_name).alias("table_name"), "duplicate_rows"
    )


def table_info(df: DataFrame, table_name: str) -> DataFrame:
    """Column name, position, Spark SQL type and non-null count, plus the table's row count."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    stack = agg.select("rows", F.explode(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])).alias("s"))
    return stack.select(
        F.lit(table_name).alias("table_name"), "s.column_name", F.col("s.position").cast("int").alias("position"),
        "s.data_type", "s.non_null", F.col("rows").cast("bigint").alias("row_count"),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def describe_numeric(df: DataFrame, table_name: str, exact: bool = True) -> DataFrame | None:
    """count, mean, sample std, min, quartiles, max per numeric column.

    Exact quartiles come from ``exact_quantiles`` (a few aggregate passes, never
    holding a column's distinct values); the other statistics from one
    aggregate.  With ``exact=False`` quartiles come from a quantile sketch and
    an ``approx_distinct`` column (HyperLogLog++) is added.
    """
    cols = numeric_columns(df)
    if not cols:
        return None
    exact_q = exact_quantiles(df, cols, QUARTILES) if exact else {}
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("double")
        q = (F.array(*[F.lit(exact_q[(c, p)]).cast("double") for p in QUARTILES]) if exact
             else F.percentile_approx(v, F.array(*[F.lit(p) for p in QUARTILES]), APPROX_ACCURACY))
        fields = [
            F.lit(c).alias("column_name"),
            F.count(v).cast("bigint").alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            q.alias("q"),
            F.max(v).alias("max"),
        ]
        if not exact:
            fields.append(F.approx_count_distinct(v, 0.01).cast("bigint").alias("approx_distinct"))
        aggs.append(F.struct(*fields).alias(f"c{i}"))
    row = df.agg(*aggs)
    stacked = row.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(cols))])).alias("s"))
    out = [
        F.lit(table_name).alias("table_name"), "s.column_name", "s.count",
        F.col("s.mean").cast("double").alias("mean"), F.col("s.std").cast("double").alias("std"),
        F.col("s.min").cast("double").alias("min"),
        F.col("s.q")[0].cast("double").alias("p25"), F.col("s.q")[1].cast("double").alias("p50"),
        F.col("s.q")[2].cast("double").alias("p75"),
        F.col("s.max").cast("double").alias("max"),
    ]
    if not exact:
        out.append("s.approx_distinct")
    return stacked.select(*out)


def describe_text(df: DataFrame, table_name: str) -> DataFrame | None:
    """count, distinct count, most frequent value (ties: smallest) and its frequency per text column.

    The table is unpivoted to (column, value) once and counted with one grouped
    aggregate; the mode is a ``min`` over (negated count, value) structs, so no
    window or sort over a column's values is needed.
    """
    cols = string_columns(df)
    if not cols:
        return None
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cols
    ])).alias("s")).select("s.column_name", "s.value").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = freq.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("mode"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(summary, on="column_name", how="left")
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        F.col("mode.value").alias("top"),
        (-F.col("mode.neg")).cast("bigint").alias("freq"),
    )


# --- exact quantiles without holding a column's distinct values ------------

# A band of candidate values this small is gathered and ranked directly.
BAND_LIMIT = 50_000
# Columns with at most this many distinct values (HyperLogLog estimate) use Spark's exact
# ``percentile``, whose buffer holds one count per distinct value; larger ones use selection.
PERCENTILE_DISTINCT_LIMIT = 200_000
# Sketch accuracy while narrowing: each round shrinks a band about accuracy / 8 times.
SELECTION_ACCURACY = 2_000


def _in_band(v: Column, lo, hi) -> Column:
    cond = v.isNotNull()
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES,
                    band_limit: int = BAND_LIMIT, accuracy: int = SELECTION_ACCURACY, max_rounds: int = 12,
                    distinct_limit: int = PERCENTILE_DISTINCT_LIMIT, counts_out: dict | None = None) -> dict:
    """Exact quantiles (linear interpolation at p*(n-1)) of each column, by distributed selection.

    For every needed 0-based rank k, a value band [lo, hi] holding the k-th
    value is narrowed round by round.  Each round is two aggregate passes: one
    counts, per target, the values below and inside its candidate band (which
    also verifies the band: a band that misses its rank is widened and
    retried); the other gathers bands of at most ``band_limit`` values, whose
    k-th value is then read off, and sketches larger bands to bracket the rank
    more tightly.  Nothing larger than ``band_limit`` values per target reaches
    the driver, however many distinct values a column has.  Columns whose
    estimated distinct count is at most ``distinct_limit`` skip the rounds and
    use Spark's exact ``percentile`` in one pass.  The narrow input is
    persisted for the passes and released afterwards.

    Returns {(column, p): value, or None when the column has no values}; when
    ``counts_out`` is given it receives each column's non-null count.
    """
    cols = list(cols)
    data = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _select_quantiles(data, cols, probs, band_limit, accuracy, max_rounds, distinct_limit, counts_out)
    finally:
        data.unpersist()


def _select_quantiles(data: DataFrame, cols, probs, band_limit: int, accuracy: int, max_rounds: int,
                      distinct_limit: int, counts_out: dict | None = None) -> dict:
    vals = {c: F.col(f"c{i}") for i, c in enumerate(cols)}
    counts = data.agg(*[F.count(vals[c]).alias(f"n{i}") for i, c in enumerate(cols)],
                      *[F.approx_count_distinct(vals[c], 0.02).alias(f"d{i}") for i, c in enumerate(cols)]).collect()[0]
    n = {c: int(counts[f"n{i}"]) for i, c in enumerate(cols)}
    if counts_out is not None:
        counts_out.update(n)
    few = [c for i, c in enumerate(cols) if n[c] and int(counts[f"d{i}"]) <= distinct_limit]
    direct = {}
    if few:
        probs_arr = F.array(*[F.lit(float(p)) for p in probs])
        row = data.agg(*[F.percentile(vals[c], probs_arr).alias(f"p{i}") for i, c in enumerate(few)]).collect()[0]
        direct = {(c, p): float(v) for i, c in enumerate(few) for p, v in zip(probs, row[f"p{i}"])}

    def ranks_of(c, p):
        h = p * (n[c] - 1)
        k0 = int(h // 1)
        return h, k0, min(k0 + 1, n[c] - 1)

    found: dict[tuple[str, int], float | None] = {}
    for c in cols:
        for p in probs:
            if n[c] and c not in few:
                _, k0, k1 = ranks_of(c, p)
                found[(c, k0)] = None
                found[(c, k1)] = None
    # Last verified band per target: (lo, hi, values below lo, values in band); None bounds are open.
    verified = {t: (None, None, 0, n[t[0]]) for t in found}
    candidate: dict = {}
    margin = {t: 3.0 / accuracy for t in found}
    for round_no in range(max_rounds):
        pending = [t for t in found if found[t] is None]
        if not pending:
            break
        if candidate:
            checks = []
            for i, t in enumerate(pending):
                lo, hi = candidate.get(t, verified[t][:2])
                below = F.count_if(vals[t[0]] < F.lit(lo)) if lo is not None else F.lit(0)
                checks += [below.alias(f"b{i}"), F.count_if(_in_band(vals[t[0]], lo, hi)).alias(f"m{i}")]
            row = data.agg(*checks).collect()[0]
            for i, t in enumerate(pending):
                lo, hi = candidate.get(t, verified[t][:2])
                below, m = int(row[f"b{i}"]), int(row[f"m{i}"])
                if below <= t[1] < below + m:
                    verified[t] = (lo, hi, below, m)
                else:
                    margin[t] *= 4
            candidate = {}
        gather, sketch = [], []
        for t in pending:
            lo, hi, below, m = verified[t]
            if lo is not None and lo == hi:
                found[t] = float(lo)
            elif m <= band_limit:
                gather.append(t)
            elif round_no < max_rounds - 1:
                sketch.append(t)
        if not gather and not sketch:
            continue
        aggs = []
        for i, t in enumerate(gather):
            lo, hi = verified[t][:2]
            aggs.append(F.array_sort(F.collect_list(F.when(_in_band(vals[t[0]], lo, hi), vals[t[0]]))).alias(f"s{i}"))
        for i, t in enumerate(sketch):
            lo, hi, below, m = verified[t]
            q = (t[1] - below) / m
            bounds = F.array(F.lit(max(0.0, q - margin[t])), F.lit(min(1.0, q + margin[t])))
            aggs.append(F.percentile_approx(F.when(_in_band(vals[t[0]], lo, hi), vals[t[0]]), bounds, accuracy).alias(f"q{i}"))
        row = data.agg(*aggs).collect()[0]
        for i, t in enumerate(gather):
            found[t] = float(row[f"s{i}"][t[1] - verified[t][2]])
        for i, t in enumerate(sketch):
            candidate[t] = tuple(row[f"q{i}"])
    unresolved = [t for t in found if found[t] is None]
    if unresolved:
        # Bands that would not narrow (never seen in practice): Spark's exact percentile at p = k / (n - 1).
        row = data.agg(*[F.percentile(vals[c], F.lit(k / max(n[c] - 1, 1))).alias(f"u{i}")
                         for i, (c, k) in enumerate(unresolved)]).collect()[0]
        for i, t in enumerate(unresolved):
            found[t] = float(row[f"u{i}"])
    out = dict(direct)
    for c in cols:
        for p in probs:
            if not n[c]:
                out[(c, p)] = None
                continue
            if c in few:
                continue
            h, k0, k1 = ranks_of(c, p)
            v0, v1 = found[(c, k0)], found[(c, k1)]
            out[(c, p)] = v0 + (h - k0) * (v1 - v0)
    return out
