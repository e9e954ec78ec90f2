"""Refreshes of the stored sales history, on deliveries made for the test."""

from __future__ import annotations

from datetime import date

from shelfcast.sources.tables import RAW_SCHEMAS
from shelfcast.streaming.daily_total import daily_total_stream, start_with_state_on_disk
from shelfcast.streaming.sales_history import refresh_sales_history

DAY = date(2022, 1, 1)


def test_the_stream_keeps_no_state(spark, tmp_path):
    spark.createDataFrame([(1, DAY, 1, "A", 5.0, 1)], RAW_SCHEMAS["train"]).write.parquet(f"{tmp_path}/in")
    refresh_sales_history(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    assert (tmp_path / "store/progress/commits").exists() and not (tmp_path / "store/progress/state").exists()


def test_stream_state_lies_on_disk_whatever_the_session_uses(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    before, in_memory = spark.conf.get(key), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.range(20).selectExpr("id", "DATE'2022-01-01' AS date", "1L AS store_nbr", "'A' AS family", "1D AS sales", "0 AS onpromotion").write.parquet(f"{tmp_path}/sales")
    spark.conf.set(key, in_memory)
    try:
        writer = daily_total_stream(spark, f"{tmp_path}/sales").writeStream.outputMode("complete").format("memory").queryName("state_on_disk")
        query = start_with_state_on_disk(spark, writer.option("checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True))
        query.awaitTermination()
        assert spark.conf.get(key) == in_memory
    finally:
        spark.conf.set(key, before)
    states = query.recentProgress[0]["stateOperators"]
    assert len(states) == 2 and all(any(m.startswith("rocksdb") for m in s["customMetrics"]) for s in states)
    assert spark.table("state_on_disk").first().sales == 20
