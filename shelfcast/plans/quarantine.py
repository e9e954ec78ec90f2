"""Delivered rows that the feed should correct, with the reason for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_date
from shelfcast.operators.joins import join_small
from shelfcast.plans.cleaning import TEST_COLUMNS, TRAIN_COLUMNS
from shelfcast.session import scratch_path
from shelfcast.sources.tables import read_raw
from shelfcast.sources.warehouse import default_store, write_table

CELL = ("__day", "store_nbr", "family")


def problems(raw: DataFrame, stores: DataFrame, day: Column) -> DataFrame:
    """Every delivered row with a problem, once per ``problem``; rows equal in ``id`` are copies.

    ``day`` reads the row's date; text that it can't read is a problem too.
    """
    missing = F.lit(False)
    for c in raw.columns:
        missing |= F.col(f"`{c}`").isNull()
    # Copies share their id, so a cell repeats if it has two; null dates and families never join.
    cells = raw.select("id", day.alias("__day"), "store_nbr", "family").groupBy(*CELL).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    repeated = cells.where("first != last").select(*CELL, F.lit(True).alias("__repeated"))
    known = stores.select("store_nbr").distinct().withColumn("__known", F.lit(True))
    rows = join_small(join_small(raw.dropDuplicates(["id"]).withColumn("__day", day), known, "store_nbr"), repeated, list(CELL))
    found = {"missing value": missing, "unreadable date": F.col("date").isNotNull() & F.col("__day").isNull(),
             "unknown store": F.col("__known").isNull(), "repeated cell": F.col("__repeated").isNotNull()}
    named = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in found.items()]))
    return rows.select(*[F.col(f"`{c}`") for c in raw.columns], F.explode(named).alias("problem"))


def quarantine(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Stores the rows with problems and all their columns, one table per input, and returns table, id and problem of each."""
    stores, listed = read_raw(spark, root, "stores"), []
    for name, day in {"train": F.col("date"), "test": parse_iso_date("date")}.items():
        # The result reads a copy of its own, so it stays whole when a later run replaces the stored table.
        own = scratch_path(spark, f"{name}-quarantine")
        problems(read_raw(spark, root, name), stores, day).write.parquet(own)
        found = spark.read.parquet(own)
        write_table(found, store, f"{name}_quarantine")
        listed.append(found.select(F.lit(name).alias("table_name"), "id", "problem"))
    return listed[0].union(listed[1])


def feed_quarantine_at(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(spark, root, default_store(spark, root, "quarantine"))


def _problems_sql(name: str, day: str) -> str:
    columns = TRAIN_COLUMNS if name == "train" else TEST_COLUMNS
    return f"""
SELECT * FROM (SELECT '{name}' AS table_name, id, unnest([
    CASE WHEN {' OR '.join(f'{c} IS NULL' for c in columns)} THEN 'missing value' END,
    CASE WHEN date IS NOT NULL AND day IS NULL THEN 'unreadable date' END,
    CASE WHEN store_nbr NOT IN (SELECT store_nbr FROM stores) THEN 'unknown store' END,
    CASE WHEN day IS NOT NULL AND family IS NOT NULL AND count(*) OVER (PARTITION BY day, store_nbr, family) > 1 THEN 'repeated cell' END
]) AS problem
FROM (SELECT DISTINCT ON (id) *, {day} AS day FROM {name})) WHERE problem IS NOT NULL"""


# Equivalent SQL (DuckDB dialect, raw tables as views).
FEED_QUARANTINE_SQL = _problems_sql("train", "date") + " UNION ALL " + _problems_sql(
    "test", r"CASE WHEN regexp_full_match(trim(date, E' \t\n\r'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(trim(date, E' \t\n\r') AS DATE) END")
