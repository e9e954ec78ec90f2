"""Joins of a fact table to small, bounded sides.

``join_small`` broadcasts the small side only after measuring it: that is cheap
because the side is a dimension table or a narrow aggregate, and the result
decides between a broadcast hash join (no shuffle of the fact table) and an
ordinary shuffle join beyond the limits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

# Largest side that is copied to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 128 << 20


def join_small(
    fact: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``small`` to ``fact``; broadcast it when its rows and bytes are within the limits.

    The side is cached while it is measured, so that and the broadcast compute
    it once; a side over a limit is released and joined by shuffle.
    """
    cached = small.cache()
    # Numbers take 8 bytes a row each, text and arrays what they hold.
    wide = [F.length(F.col(f"`{f.name}`").cast("string")) for f in small.schema if not isinstance(f.dataType, (NumericType, DateType, BooleanType))]
    text = sum((F.coalesce(w, F.lit(0)) for w in wide), F.lit(0))
    n, size = cached.agg(F.count(F.lit(1)), F.coalesce(F.sum(text + 8 * len(small.columns)), F.lit(0))).first()
    if n <= max_broadcast_rows and size <= MAX_BROADCAST_BYTES:
        return fact.join(F.broadcast(cached), on=on, how=how)
    cached.unpersist()
    return fact.join(small, on=on, how=how)


def flag_membership(df: DataFrame, keys: DataFrame, on: str, out: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``out`` = 1 when ``df[on]`` is among the values of ``keys[on]``, else 0.

    ``keys`` is reduced to distinct values first, so repeated keys never
    multiply rows: the row count of ``df`` is unchanged.
    """
    marks = keys.select(on).where(F.col(on).isNotNull()).distinct().withColumn(out, F.lit(1))
    joined = join_small(df, marks, on=on, how="left", max_broadcast_rows=max_broadcast_rows)
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("int"))
