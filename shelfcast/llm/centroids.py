"""Clusters of embeddings by k-means in whole numbers, so that every run gives the same result.

Components become integers, and distances, sums and new centroids are exact.
Most centroids are never compared in full: vectors and centroids are rotated to
the principal axes of a sample; the distance along the leading axes plus the
squared difference of what remains is a lower bound of the true distance.  Only
centroids whose bound isn't above the distance to the most promising one are
verified with integers.  The rotation affects speed only.

The driver holds the centroids and nothing that grows with the table.

Defined results for odd input: vectors that are null, of another length, or with
null or non-finite components are left out; repeated rows count each; with fewer
vectors than clusters there are as many clusters as vectors; an empty table gives
an empty result; further columns are ignored.  Components must stay below
2^19 in size, or else distances could leave the range of 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage

SCALE = 256
LARGEST = 1 << 27
# Vectors from which the axes are computed; any axes give the same clusters.
SAMPLE = 4096
LEADING = 16
BLOCK = 4096


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``x``, the components times 256 rounded down, of all complete vectors."""
    values = F.transform("embedding", lambda v: v.cast("double"))
    complete = (F.size("embedding") == size) & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    checked = F.transform(values, lambda v: F.when(F.abs(v) * SCALE < LARGEST, F.floor(v * SCALE)).otherwise(
        F.raise_error(F.lit("a component is too large for exact distances"))).cast("int"))
    return vectors.where(complete).select("vec_id", checked.alias("x"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids come first when hashed with the seed."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(order, "x").limit(count).select("x").collect()
    return np.array([r.x for r in rows], np.int64)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Rotation to the principal axes of a sample, most important first."""
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("x").collect()
    return np.linalg.eigh(np.cov(np.array([r.x for r in rows], float).T, bias=True))[1][:, ::-1]


def projected(x: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates on the leading axes and length of the rest."""
    lead = x @ axes[:, :LEADING]
    return lead, np.sqrt(np.maximum((x * x).sum(1) - (lead * lead).sum(1), 0))


def nearest(x: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller on a tie) and squared distance to it, both exact, for integer vectors."""
    lead, rest = projected(x.astype(float), axes)
    own_lead, own_rest = projected(centroids.astype(float), axes)
    bounds = (lead * lead).sum(1)[:, None] + (own_lead * own_lead).sum(1) - 2 * lead @ own_lead.T + (rest[:, None] - own_rest) ** 2

    def exact(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((x[rows] - centroids[numbers]) ** 2).sum(1)

    every = np.arange(len(x))
    likely = bounds.argmin(1)
    distance = exact(every, likely)
    # Rounding errors of the bound are far below this allowance.
    slack = 1e-9 * ((x.astype(float) ** 2).sum(1) + (centroids.astype(float) ** 2).sum(1).max()) + 1e-6
    rows, numbers = np.nonzero(bounds <= (distance + slack)[:, None])
    found = exact(rows, numbers)
    order = np.lexsort((numbers, found, rows))  # per vector: nearest first, then smallest number
    first = order[np.searchsorted(rows[order], every)]
    return numbers[first], found[first]


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            part = batch.slice(first, BLOCK)
            yield part.column("vec_id"), part.column("x").flatten().to_numpy().reshape(-1, size).astype(np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Every centroid's exact mean of its vectors, rounded down; one without vectors stays."""
    k, size = centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for _, x in blocks(batches, size):
            cluster, _ = nearest(x, centroids, axes)
            counts += np.bincount(cluster, minlength=k)
            np.add.at(sums, cluster, x)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array([*sums[used]], pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    # Decimal sums can't overflow, however many vectors there are.
    rows = vectors.mapInArrow(total, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(size)]).alias("sums")).collect()
    result = centroids.copy()
    for r in rows:
        result[r.cluster] = [int(s) // r.n for s in r.sums]
    return result


def cluster_vectors(vectors: DataFrame, count: int = 40, size: int = 64, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` to its centroid for every complete vector; and the centroids."""
    vectors = cut_lineage(whole_vectors(vectors, size))
    centroids = first_centroids(vectors, count, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    axes = principal_axes(vectors)
    for _ in range(rounds):
        centroids = moved(vectors, centroids, axes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in blocks(batches, size):
            cluster, distance = nearest(x, centroids, axes)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), centroids


def clusters_at(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every complete vector of the ``embeddings`` table, with the inertia of its cluster and of all."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    assigned = cut_lineage(assigned)
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    names = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, centroid string")
    # One row per cluster on the right side.
    per_cluster = sums.join(names, "cluster").crossJoin(sums.agg(F.sum("cluster_inertia").alias("inertia")))
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"))
