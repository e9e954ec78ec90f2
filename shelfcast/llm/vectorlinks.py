"""Links between embeddings of almost equal direction, found by descent in a neighbour graph.

Every vector keeps a short list of its nearest neighbours.  The first lists come
from blocks of vectors that random projections put next to each other; then the
neighbours of each vector are compared among themselves, since neighbours of a
neighbour are likely neighbours.  Pairs whose cosine reaches the threshold are
links, and linked vectors form a class.

A list full of links may be too short.  It is enlarged by whole classes: what is
in the vector's own class already is implied, and the list is filled anew with
vectors of other classes.  So a group of a million near copies never turns into
all its pairs.  At the end the links of each vector are counted within its class:
vectors close to the class's centre are linked with all others by the triangle
inequality, and only the outer ones are compared, in blocks.

The links of a random sample are counted by brute force as well.  If too few of
them were found, the search runs again with longer lists.

Defined results for odd input: vectors that are null, empty, zero, or hold null or
non-finite components link with nothing, nor do vectors of different length;
repeated rows are vectors of their own; an empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.graph import connected, packed
from shelfcast.operators.joins import join_small
from shelfcast.session import cut_lineage

# Vectors compared with each other at a time.
BLOCK = 512
# Neighbours of one vector compared with each other; those of a vector with more are dealt into several groups.
GROUP = 64
ORDERS = 4
ROUNDS = 4
AUDITED = 1000
RECALL = 0.95


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of a list column as rows of length one, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
    x /= np.abs(x).max(1, keepdims=True)  # squares of huge or tiny components would leave the range
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def best_of(similarity: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest finite values of every row."""
    count = min(count, similarity.shape[1])
    columns = np.argpartition(similarity, -count, axis=1)[:, -count:]
    rows = np.repeat(np.arange(len(similarity)), count)
    columns = columns.ravel()
    found = np.isfinite(similarity[rows, columns])
    return rows[found], columns[found]


def block_neighbours(nodes: DataFrame, size: int, count: int, seed: int, least: float = -2.0) -> DataFrame:
    """Per vector up to ``count`` nearest vectors of other classes in each of several blocks: ``a``, ``b``, ``cosine`` above ``least``.

    Signs of random projections give every vector a code per order; vectors
    with neighbouring codes share a block.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng([seed, size]).normal(size=(size, ORDERS * 63))
        weights = 1 << np.arange(62, -1, -1, dtype=np.int64)
        for batch in batches:
            signs = unit_rows(batch.column("v"), size) @ planes > 0
            codes = signs.reshape(-1, ORDERS, 63) @ weights
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([*codes], pa.list_(pa.int64()))], [*batch.schema.names, "codes"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                ids, classes = part.column("node").to_numpy(), part.column("component").to_numpy()
                x = unit_rows(part.column("v"), size)
                cosine = x @ x.T
                cosine[(classes[:, None] == classes) | (cosine < least)] = -np.inf
                a, b = best_of(cosine, count)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(cosine[a, b])], ["a", "b", "cosine"])

    kind = nodes.schema["v"].dataType.simpleString()
    nodes = nodes.select("node", "component", "v")
    coded = nodes.mapInArrow(encode, f"node long, component long, v {kind}, codes array<long>").select("node", "component", "v", F.posexplode("codes").alias("order", "code"))
    key = ["order", "code", F.xxhash64(F.lit(seed), "node")]
    return coded.repartitionByRange(*key).sortWithinPartitions(*key).drop("order", "code").mapInArrow(search, "a long, b long, cosine double")


def shortened(edges: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest neighbours of every vector."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return edges.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= count).drop("place").dropDuplicates(["a", "b"])


def neighbours_of_neighbours(nodes: DataFrame, edges: DataFrame, size: int, count: int, turn: int) -> DataFrame:
    """Pairs of neighbours of a common vector that are nearer than what one of them has listed."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            ids, last = (members.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("member", "last"))
            x = unit_rows(members.flatten().field("v"), size)
            cuts = members.offsets.to_numpy() - members.offsets[0].as_py()
            found = []
            for start, end in zip(cuts[:-1], cuts[1:]):
                part = x[start:end]
                cosine = part @ part.T
                own = ids[start:end]
                cosine[(own[:, None] == own) | (cosine <= last[start:end, None])] = -np.inf
                a, b = best_of(cosine, count)
                found.append((own[a], own[b], cosine[a, b]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], ["a", "b", "cosine"])

    around = edges.select(F.col("a").alias("centre"), F.col("b").alias("member")).union(edges.select("b", "a")).distinct()
    crowded = around.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups")).where("groups > 1")
    dealt = join_small(around, crowded, "centre").withColumn("part", F.pmod(F.xxhash64("member", F.lit(turn)), F.coalesce("groups", F.lit(1))))
    # A list that isn't full takes any neighbour.
    last = edges.groupBy("a").agg(F.when(F.count(F.lit(1)) >= count, F.min("cosine")).otherwise(-2.0).alias("last"))
    vectors = nodes.join(last.withColumnRenamed("a", "node"), "node").select(F.col("node").alias("member"), "last", "v")
    groups = dealt.join(vectors, "member").groupBy("centre", "part").agg(F.collect_list(F.struct("member", "last", "v")).alias("members"))
    return groups.select("members").mapInArrow(compare, "a long, b long, cosine double")


def merged(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the classes that the links ``a``, ``b`` between classes join up."""
    classes = connected(links).toDF("component", "joined")
    return join_small(nodes, classes, "component").withColumn("component", F.coalesce("joined", "component")).drop("joined")


def classes_of(nodes: DataFrame, size: int, threshold: float, count: int) -> DataFrame:
    """``nodes`` with the smallest linked node as ``component``."""
    alone = nodes.withColumn("component", F.col("node"))
    edges = cut_lineage(shortened(block_neighbours(alone, size, count, 0), count))
    links = edges.where(F.col("cosine") >= threshold)
    before, now = -1, links.count()
    for turn in range(ROUNDS):
        if now == before:
            break
        edges = cut_lineage(shortened(edges.union(neighbours_of_neighbours(nodes, edges, size, count, turn)), count))
        links = edges.where(F.col("cosine") >= threshold)
        before, now = now, links.count()
    if not now:
        return alone
    placed = merged(alone, links)
    full = packed(links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= count).select(F.col("a").alias("node")))
    turn = 0
    while not full.isEmpty():  # a link that is missing still joins two full lists
        turn += 1
        placed = cut_lineage(placed)
        members = join_small(placed, full, "node", "left_semi")
        found = packed(block_neighbours(members, size, 1, turn, threshold))
        if found.isEmpty():
            break
        own = join_small(placed.select("node", "component"), found.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
        own = packed(own)
        between = found.join(own.toDF("a", "of_a"), "a").join(own.toDF("b", "of_b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
        placed = merged(placed, between)
    return placed


def count_links(placed: DataFrame, size: int, threshold: float) -> DataFrame:
    """``node``, ``component`` and ``n_links``, the exact number of links within the class, of all vectors in classes of several."""
    sizes = packed(placed.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    shared = join_small(placed, sizes, "component", "inner")
    centres = shared.where("node = component").select("component", F.col("v").alias("centre"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = (unit_rows(batch.column("v"), size) * unit_rows(batch.column("centre"), size)).sum(1)
            angle = np.arccos(np.clip(cosine, -1, 1)) + 1e-7  # more than rounding can take away
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(angle)], [*batch.schema.names[:-1], "angle"])

    kind = placed.schema["v"].dataType.simpleString()
    shared = cut_lineage(join_small(shared, centres, "component", "inner").select("node", "component", "members", "v", "centre")
                         .mapInArrow(measure, f"node long, component long, members long, v {kind}, angle double"))
    widest = packed(shared.groupBy("component").agg(F.max("angle").alias("widest")))
    shared = join_small(shared, widest, "component", "inner").withColumn("outer", F.col("angle") + F.col("widest") > float(np.arccos(threshold)))
    inner = shared.where("NOT outer").select("node", "component", (F.col("members") - 1).alias("n_links"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("vectors")
            ids, parts = (members.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("node", "part"))
            x = unit_rows(members.flatten().field("v"), size)
            cuts = members.offsets.to_numpy() - members.offsets[0].as_py()
            for low, high, start, end in zip(batch.column("low").to_numpy(), batch.column("high").to_numpy(), cuts[:-1], cuts[1:]):
                own, part, y = ids[start:end], parts[start:end], x[start:end]
                linked = (y @ y.T >= threshold) & (own[:, None] != own)
                if low != high:  # pairs within a part are counted where it meets itself
                    linked &= part[:, None] != part
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(linked.sum(1))], ["node", "n"])

    # The outer vectors of a class are dealt into parts, and every two parts meet once.
    outer = shared.where("outer")
    counts = outer.groupBy("component").agg(F.count(F.lit(1)).alias("outers"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    outer = join_small(outer, packed(counts), "component", "inner").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    met = outer.select("node", "component", "part", "v", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    groups = met.groupBy("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(F.struct("node", "part", "v")).alias("vectors"))
    found = groups.select("low", "high", "vectors").mapInArrow(compare, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    outer = outer.select("node", "component", (F.col("members") - F.col("outers")).alias("inner")).join(found, "node").select(
        "node", "component", (F.col("inner") + F.col("n")).alias("n_links"))
    return cut_lineage(inner.union(outer))


def recall_of(nodes: DataFrame, counted: DataFrame, size: int, threshold: float) -> float:
    """Share of the links of a random sample of vectors that ``counted`` has; all vectors are compared with the sample."""
    sample = nodes.orderBy(F.xxhash64(F.lit("audit"), "node")).limit(AUDITED).select("node", "v").toArrow()
    ids, queries = sample.column("node").to_numpy(), unit_rows(sample.column("v").combine_chunks(), size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                total += (unit_rows(batch.column("v").slice(first, BLOCK), size) @ queries.T >= threshold).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["node", "n"])

    true = nodes.select("v").mapInArrow(count, "node long, n long").groupBy("node").agg((F.sum("n") - 1).alias("n")).where("n > 0")
    found, all_ = join_small(counted.select("node", "n_links"), true, "node", "right").agg(
        F.sum(F.least("n", F.coalesce("n_links", F.lit(0)))), F.sum("n")).first()
    return found / all_ if all_ else 1.0


def link_vectors(vectors: DataFrame, threshold: float = 0.9, neighbours: int = 8) -> DataFrame:
    """Columns ``n_links`` and ``component_id`` (smallest ``vec_id`` reachable over links) for every row of ``vec_id``, ``embedding``."""
    values = F.col("embedding")
    usable = (F.size(values) > 0) & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    rows = cut_lineage(vectors.select(F.monotonically_increasing_id().alias("node"), "vec_id", F.when(usable, values).alias("v")))
    linked = None
    for size, in rows.where("v IS NOT NULL").select(F.size("v")).distinct().collect():
        nodes = rows.where(F.size("v") == size).select("node", "v")
        count = neighbours
        while True:
            counted = count_links(classes_of(nodes, size, threshold, count), size, threshold)
            if recall_of(nodes, counted, size, threshold) >= RECALL:
                break
            count *= 2
        linked = counted if linked is None else linked.union(counted)
    if linked is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    placed = rows.select("node", "vec_id").join(linked, "node", "left")
    first = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("first"))
    return join_small(placed, first, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("first")).alias("component_id"))


def vector_links_at(spark: SparkSession, root: str) -> DataFrame:
    """Links and class of every vector of the ``embeddings`` table."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet")).select("*", F.equal_null("vec_id", "component_id").alias("kept"))
