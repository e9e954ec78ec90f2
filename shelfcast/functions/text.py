"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (spaces, tabs, no-break spaces ...).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_whitespace(col: Column | str) -> Column:
    """Remove surrounding white space; inner spaces, case and accents stay.

    ``F.trim`` only removes the space character, so padded tabs would survive.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def null_as_text(col: Column | str, text: str = "nan") -> Column:
    """Render a value as text, with null written as ``text``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(text))
