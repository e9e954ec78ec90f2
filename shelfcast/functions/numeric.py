"""Numeric rules shared by reports, exploration and forecasting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Promotion-count bins, right-closed: (-1, 0], (0, 5], (5, 20], (20, 50], (50, inf).
PROMO_BIN_LABELS = ("0", "1-5", "6-20", "21-50", "50+")
PROMO_BIN_UPPER_EDGES = (0, 5, 20, 50)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round2(col: Column | str) -> Column:
    """Two decimals, halves away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(_c(col), 2)


def clip_nonnegative(col: Column | str) -> Column:
    """Negative values become 0; null stays null (``greatest`` would turn it into 0)."""
    c = _c(col)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def promotion_status(col: Column | str) -> Column:
    """'Promoted' when more than zero items are on promotion, else 'Not Promoted' (null included)."""
    c = _c(col)
    return F.when(c > 0, F.lit("Promoted")).otherwise(F.lit("Not Promoted"))


def promo_bin_index(col: Column | str) -> Column:
    """Index 0..4 of the right-closed promotion bin; negative counts get null."""
    c = _c(col)
    expr = F.when(c < 0, F.lit(None).cast("int"))
    for i, edge in enumerate(PROMO_BIN_UPPER_EDGES):
        expr = expr.when(c <= edge, F.lit(i))
    return expr.when(c.isNotNull(), F.lit(len(PROMO_BIN_UPPER_EDGES)))


def promo_bin_label(index: Column | str) -> Column:
    """Label of a promotion bin index; null index gives null.

    A CASE chain rather than an array lookup: after branch folding, Spark
    resolved ``element_at(labels, NULL + 1)`` to the last label.
    """
    i = _c(index)
    expr = F.when(i == 0, F.lit(PROMO_BIN_LABELS[0]))
    for k, label in enumerate(PROMO_BIN_LABELS[1:], start=1):
        expr = expr.when(i == k, F.lit(label))
    return expr
