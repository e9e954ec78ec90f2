"""Row-level cleaning operators."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelfcast.functions.text import strip_whitespace

# Sales rows that a task can compare and sort in memory.
TASK_ROWS = 1_000_000


def deal_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` into shares that fit into a task's memory.

    Left to itself, adaptive execution merges shares until there is one per
    core, and large ones then spill in every step that follows.
    """
    tasks = math.ceil(rows / TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (null equals null).

    Spark plans this as a partial aggregate before the shuffle, so a group of
    copies collapses map-side however large it is.
    """
    return df.distinct()


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows holding a null (or NaN) in any column.

    Written as one ``IsNotNull`` predicate per column (plus a NaN test on
    floating columns) so the null checks reach the Parquet scan as pushed
    filters; ``dropna`` compiles to a predicate the scan cannot use.
    """
    cond = None
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        term = c.isNotNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            term = term & ~F.isnan(c)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def strip_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip surrounding white space from the named text columns, in place."""
    cols = set(cols)
    return df.select(*[strip_whitespace(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def null_as_true(df: DataFrame, col: str) -> DataFrame:
    """A missing flag counts as set."""
    return df.withColumn(col, F.coalesce(F.col(col).cast("boolean"), F.lit(True)))


def fail_on_repeated_key(df: DataFrame, keys: Iterable[str], what: str) -> DataFrame:
    """Pass ``df`` through, failing at execution if a key occurs twice.

    The check is one aggregate over the keys, evaluated lazily with the rest of
    the plan: the first action on the result raises when keys repeat.
    """
    keys = list(keys)
    repeats = df.groupBy(*keys).count().filter(F.col("count") > 1)
    guard = repeats.select(F.count(F.lit(1)).alias("n"))
    return df.filter(
        F.when(guard.scalar() > 0, F.raise_error(F.lit(f"{what}: key {keys} repeats"))).otherwise(F.lit(True))
    )
