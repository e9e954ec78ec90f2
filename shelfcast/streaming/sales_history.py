"""One stored sales history kept current while deliveries arrive.

Files may arrive in any order and batching.  Re-sent rows change nothing, and of
several figures for one date, store and family the one reported last (the
highest id) is valid, even if it arrives first.  Each refresh publishes the whole
history as a new version, so whoever has opened an older one can go on reading it.
Old versions stay until the store's owner removes them.

The store also keeps all rows as they came, and each version is computed from
these.  So the stream itself remembers only which files it has read, however
long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.cleaning import CLEAN_TRAIN_SQL
from shelfcast.session import scratch_path
from shelfcast.sources.tables import RAW_SCHEMAS, require_tables, table_path
from shelfcast.sources.warehouse import publish_version, read_version, table_location
from shelfcast.streaming.daily_total import sales_stream

CELL = ("date", "store_nbr", "family")
TABLE = "sales_history"
ARRIVED = "arrived_sales"


def valid_sales(reports: DataFrame) -> DataFrame:
    """The last reported figure per date, store and family, and how often it replaced another; rows equal in id are copies."""
    # Copies share their cell too, so one shuffle serves both steps.
    latest = reports.repartition(*CELL).dropDuplicates(["id", *CELL]).groupBy(*CELL).agg(F.max(F.struct("id", "sales", "onpromotion")).alias("latest"), F.count(F.lit(1)).alias("reports"))
    return latest.select(*CELL, "latest.*", (F.col("reports") - 1).alias("restatements"))


def refresh_sales_history(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None) -> None:
    """Takes in every file that is new in ``source`` since the last refresh of ``store``; a stopped refresh goes on where it was."""

    def take_in(batch: DataFrame, number: int) -> None:
        arrived = table_location(store, ARRIVED)
        batch.write.mode("append").parquet(arrived)  # rows added again after a stop are copies
        publish_version(valid_sales(batch.sparkSession.read.schema(RAW_SCHEMAS["train"]).parquet(arrived)), store, TABLE, number)

    query = (sales_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(take_in)
             .option("checkpointLocation", f"{store}/progress").trigger(availableNow=True).start())
    query.awaitTermination()


def stored_sales_refresh_at(spark: SparkSession, root: str) -> DataFrame:
    """Takes the sales files of ``root`` into a new store and returns its history."""
    require_tables(spark, root, ["train"])
    store = scratch_path(spark, "sales-history")
    refresh_sales_history(spark, table_path(root, "train"), store)
    return read_version(spark, store, TABLE)


# Equivalent SQL (DuckDB dialect, raw tables as views).
VALID_SALES_SQL = f"""
SELECT date, store_nbr, family, max(id) AS id, arg_max(sales, id) AS sales, arg_max(onpromotion, id) AS onpromotion,
       count(*) - 1 AS restatements
FROM ({CLEAN_TRAIN_SQL}) GROUP BY date, store_nbr, family
"""
