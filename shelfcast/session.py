"""Spark session helpers.

The library never creates machine-local scratch space on a cluster: anything
that must outlive a stage (cut lineage, stream state) goes under the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelfcast") -> SparkSession:
    """A session tuned for the retail jobs: adaptive execution on, UI off.

    On a cluster the session normally comes from the platform; this helper is
    for local runs and tests.  ``spark.checkpoint.dir`` is only set when the
    environment has not named one already.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streaming de-duplication keeps one state entry per row id: RocksDB keeps it off-heap and on disk.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    if not spark.conf.get(CHECKPOINT_KEY, None):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a folder that all executors share")
        # A running session no longer takes this setting, but the builder passes it on.
        spark = builder.config(CHECKPOINT_KEY, tempfile.mkdtemp(prefix="shelfcast-ckpt-")).getOrCreate()
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when none is configured: a cluster job must be told where durable
    scratch space lives rather than guessing a machine-local path.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a shared folder")
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def store_columns(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the checkpoint folder, column by column, and read back.

    Takes less space than ``cut_lineage``, and later steps read only the
    columns they use; how rows were partitioned and sorted is lost.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage.

    Used before expensive results are reused many times (model training reads
    the feature table once per boosting round); a lost executor then re-reads
    the checkpoint instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)
