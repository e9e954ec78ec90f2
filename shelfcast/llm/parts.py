"""Tables in numbered parts, which tasks read one at a time so that none of them holds a whole model."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from shelfcast.session import scratch_path


def store_parts(df: DataFrame, label: str) -> str:
    """Writes ``df`` to the shared checkpoint folder by its column ``part`` and returns where."""
    path = scratch_path(df.sparkSession, label)
    df.repartition("part").write.partitionBy("part").parquet(path)
    return path


def read_part(path: str, part: int) -> pa.Table:
    """One part, read inside a task; the checkpoint folder is shared, so every executor sees it."""
    store, folder = FileSystem.from_uri(path)
    return pq.read_table(f"{folder}/part={part}", filesystem=store, partitioning=None)
