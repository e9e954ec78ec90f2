"""Header CSV sources, stored tables and SQL over them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import cleaning
from shelfcast.sources.tables import TABLE_NAMES, header_map, read_raw


def _write(path, text):
    path.mkdir(parents=True, exist_ok=True)
    (path / "part-0.csv").write_text(text)


def test_csv_headers_null_tokens_and_casts(spark, tmp_path):
    # Made-up rows in a feed layout: padded, upper-case headers and several missing-value tokens.
    _write(tmp_path / "train.csv", " ID ,Date,Store Nbr,FAMILY,Sales,onpromotion\n"
                                   "1,2022-01-01,1,A,2.5,0\n2,2022-01-02,1,A,NA,0\n3,2022-01-03,1,B,4,\n")
    raw = read_raw(spark, str(tmp_path), "train", fmt="csv")
    assert raw.columns == ["id", "date", "store_nbr", "family", "sales", "onpromotion"]
    rows = cleaning.clean_train(raw).collect()
    assert [(r.id, r.date, r.sales) for r in rows] == [(1, dt.date(2022, 1, 1), 2.5)]


def test_csv_strict_and_lenient_casts(spark, tmp_path):
    _write(tmp_path / "train.csv", "id,date,store_nbr,family,sales,onpromotion\n1,x,1,A,1,0\n")
    with pytest.raises(Exception):
        read_raw(spark, str(tmp_path), "train", fmt="csv").collect()
    _write(tmp_path / "test.csv", "id,date,store_nbr,family,onpromotion\n7,2022-4-1,1,A,lots\n8, bad ,1,A,3\n")
    rows = sorted(cleaning.clean_test(read_raw(spark, str(tmp_path), "test", fmt="csv")).collect())
    assert [(r.id, r.date, r.onpromotion) for r in rows] == [(7, dt.date(2022, 4, 1), None), (8, None, 3)]


def deliver_csv(spark, source, target):
    """The six raw tables as header CSV, with padded headers and "NA" for missing values."""
    for name in TABLE_NAMES:
        table = read_raw(spark, source, name)
        text = table.select(*[F.coalesce(F.col(c).cast("string"), F.lit("NA")).alias(f" {c.upper().replace('_', ' ')} ") for c in table.columns])
        text.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{target}/{name}.csv")


def test_parquet_headers_are_normalised_and_collisions_reported(spark, data_dir, tmp_path):
    stores = spark.read.parquet(f"{data_dir}/sf0.001/stores.parquet")
    stores.withColumnsRenamed({"store_nbr": " Store Nbr", "city": "CITY "}).write.parquet(str(tmp_path / "stores.parquet"))
    assert read_raw(spark, str(tmp_path), "stores").columns == stores.columns
    spark.conf.set("spark.sql.caseSensitive", "true")
    stores.withColumn("City", F.lit("x")).write.parquet(str(tmp_path / "clash" / "stores.parquet"))
    spark.conf.unset("spark.sql.caseSensitive")
    with pytest.raises(ValueError, match="same name"):
        header_map(spark, str(tmp_path / "clash"), ["stores"])
