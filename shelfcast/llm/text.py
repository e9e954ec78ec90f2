"""Column expressions over whole texts that the corpus jobs share.

All of them run inside the JVM.  A word is a run of characters other than
space and the ASCII control blanks (tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Words of a text in order; a null text has none."""
    spaced = F.coalesce(text, F.lit(""))
    for blank in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")  # a single plain character is split without a regular expression


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z only, so the result doesn't depend on a locale or change a text's length."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def window_hashes(items: Column, width: int) -> Column:
    """64-bit hash of every run of ``width`` consecutive items; empty when there are fewer."""
    starts = F.when(F.size(items) >= width, F.sequence(F.lit(0), F.size(items) - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(items, i + k) for k in range(width)]))


def running_starts(lengths: Column) -> Column:
    """For each length, the sum of all lengths before it.

    Works in blocks of about the square root of the array's size, so an array
    of 100,000 lengths takes millions of steps, not billions.
    """

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, x: a + x)

    def starts(sizes: Column, block: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / block).cast("int")),
                             lambda b: total(F.slice(sizes, b * block + 1, block)))
        return let(blocks, lambda sums: let(
            F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))),
            lambda before: F.transform(sizes, lambda _, i: F.get(before, F.floor(i / block).cast("int"))
                                       + total(F.slice(sizes, (i - i % block) + 1, i % block)))))

    return F.when(F.size(lengths) == 0, F.array().cast("array<int>")).otherwise(
        let(lengths, lambda sizes: let(F.ceil(F.sqrt(F.size(sizes))).cast("int"), lambda block: starts(sizes, block))))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs ``start``, ``end``, ``value`` (code points, end exclusive).

    The pattern must not match an empty string.  Matches and the gaps between
    them tile the text, which gives the positions without leaving the JVM.
    """

    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0)))
        return let(gaps, lambda gap: let(running_starts(steps), lambda starts: F.transform(found, lambda value, i: F.struct(
            (F.get(starts, i) + F.length(F.get(gap, i))).alias("start"),
            (F.get(starts, i) + F.length(F.get(gap, i)) + F.length(value)).alias("end"),
            value.alias("value")))))

    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(empty))


def join_spans(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans, comma-joined by start and then by the order of ``kinds``."""
    rank = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]), s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def columns_of(df: DataFrame) -> dict[str, Column]:
    """A frame's own columns by name, to be used after a join with another frame that may have the same names."""
    return {c: df["`" + c.replace("`", "``") + "`"] for c in df.columns}
