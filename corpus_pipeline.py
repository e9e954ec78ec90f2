"""Prepares a text corpus for language-model training in stages.

Each stage takes the documents its predecessor kept and writes its own result
to the shared checkpoint folder, so a lost executor or a restarted stage
rereads a table instead of repeating the stages before it.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import contamination, mixing, neardup, quality, secrets
from shelfcast.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail a base rule or the limits of their language and source."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of every group of copies and near copies."""
    return neardup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to 5% or more."""
    return contamination.decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Masks credentials that look live; all documents stay."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and orders documents along the curriculum; adds each copy's ``position``."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
