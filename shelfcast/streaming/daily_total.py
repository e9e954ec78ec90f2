"""National daily sales kept current while raw sales files keep arriving.

Raw sales files are appended to a folder in any order and batching.  The
stream drops rows with a null, drops re-sent copies (rows equal in id are
copies, so the id is the de-duplication key and the state holds ids only),
and keeps a running sum per date.  Late rows for earlier dates update those
dates.  Each micro-batch publishes the complete per-date table as a snapshot
of its own, a single file that appears in one step, and readers take the
latest.  The checkpoint lets a stopped stream resume without losing or
double-counting rows.

State is one entry per distinct id, partitioned across executors.  It lies in
RocksDB on the executors' disks whatever the session's own setting, because the
default store keeps all entries in memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.session import scratch_path
from shelfcast.sources.tables import RAW_SCHEMAS, require_tables, table_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One limit for all stores of an executor, not one for each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a stream under ``STATE_SETTINGS``; it keeps them, and the session gets its own back."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales rows without nulls from ``source``: a Parquet file, or a folder of them at any depth."""
    reader = spark.readStream.schema(RAW_SCHEMAS["train"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropna(how="any")


def daily_total_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-date totals of clean sales rows."""
    return sales_stream(spark, source, max_files_per_trigger).dropDuplicates(["id"]).groupBy("date").agg(F.sum("sales").cast("double").alias("sales"))


def run_daily_total(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every file available now, then stop; rerun to pick up new files."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")  # one row per calendar date

    query = start_with_state_on_disk(
        spark, daily_total_stream(spark, source, max_files_per_trigger)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_daily_total(spark: SparkSession, sink: str) -> DataFrame:
    """The latest published totals; empty before the first file has arrived."""
    try:
        snapshots = spark.read.schema("date date, sales double, batch long").parquet(sink)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "date date, sales double")
    latest = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == latest).select("date", "sales")


def streaming_daily_total_at(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw sales files of ``root`` to completion and return the totals; fails if there are none."""
    require_tables(spark, root, ["train"])
    work = scratch_path(spark, "daily-total-stream")
    run_daily_total(spark, table_path(root, "train"), f"{work}/sink", f"{work}/checkpoint")
    return read_daily_total(spark, f"{work}/sink")
