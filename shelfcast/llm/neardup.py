"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

A document is the set of its word shingles.  Every hash function contributes
both its smallest and its largest value to the signature, so half as many
functions are evaluated as for minima alone.  Documents that agree in a band
of the signature are candidates; a pair counts only if its full sets are
similar enough.  Linked documents form components.

No step lists all pairs of a group.  Documents with equal sets are folded into
one first.  In each bucket of candidates two chosen documents are compared with
all others; only documents that are still in separate components and share
rare shingles are compared after that.

Defined results for odd input: a text without words has no shingles and is
linked with nothing; one with fewer words than a shingle is one shingle;
repeated rows count as copies; an empty table gives an empty result; further
columns are ignored by ``components`` and kept by ``drop_near_duplicates``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.graph import connected, packed
from shelfcast.llm.text import columns_of
from shelfcast.llm.wordhash import BLANK, BASE, scramble, window_hashes, word_blocks
from shelfcast.operators.joins import join_small
from shelfcast.session import cut_lineage

# Chance that a pair right at the threshold shares no band.
MISS = 1e-7
MAX_VALUES = 420


def band_layout(threshold: float) -> tuple[int, int]:
    """Number of bands and values per band: the most selective bands that miss no more than ``MISS``."""
    fits = [(math.ceil(math.log(MISS) / math.log1p(-threshold ** rows)), rows) for rows in range(2, 16, 2)]
    return max((x for x in fits if x[0] * x[1] <= MAX_VALUES), key=lambda x: x[1], default=fits[0])


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of one document's words."""
    return np.unique(window_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def signatures(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Per document: number of shingles, a 128-bit key of the set (null if empty), and its band keys."""
    bands, rows = band_layout(threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.Generator(np.random.PCG64(11))
        factors = rng.integers(0, 1 << 31, (bands * rows // 2, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = rng.integers(0, 1 << 32, factors.shape, dtype=np.uint32)
        mixers = rng.integers(0, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            sizes, keys, band_keys = [], [], []
            for block in word_blocks(batch.column("text"), BLANK):
                for a, b in zip(block.splits[:-1], block.splits[1:]):
                    shingles = shingle_set(block.hash[a:b], width)
                    sizes.append(len(shingles))
                    if not len(shingles):
                        keys.append((None, None))
                        band_keys.append(None)
                        continue
                    keys.append((int(shingles.sum().view(np.int64)), int(scramble(shingles * np.uint64(BASE)).sum().view(np.int64))))
                    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
                    high = np.zeros(len(factors), np.uint32)
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for i in range(0, len(short), 512):  # small enough for the processor's cache
                        values = short[None, i:i + 512] * factors + shifts
                        np.minimum(low, values.min(1), out=low)
                        np.maximum(high, values.max(1), out=high)
                    signature = np.stack([low, high], 1).reshape(bands, rows).astype(np.uint64)
                    band_keys.append(scramble((signature * mixers).sum(1) + np.arange(bands, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([k[0] for k in keys], pa.int64()),
                pa.array([k[1] for k in keys], pa.int64()), pa.array(band_keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key1", "key2", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, n_shingles long, key1 long, key2 long, bands array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), BLANK):
                sets = [shingle_set(block.hash[a:b], width).view(np.int64) for a, b in zip(block.splits[:-1], block.splits[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, len(sets)), pa.array(sets, pa.list_(pa.int64()))],
                                                 ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>")


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets reach the threshold, exactly."""
    left, right = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    percent = round(100 * threshold)
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def bucket_members(signed: DataFrame) -> DataFrame:
    """``bucket`` and ``doc_id`` for every band key that several documents share."""
    members = signed.select(F.explode("bands").alias("bucket"), "doc_id")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("bucket")
    return members.join(shared, "bucket")


def unsettled(members: DataFrame, nodes: DataFrame | None) -> DataFrame:
    """Members with their component, of the buckets that span several."""
    placed = (members.withColumn("component", F.col("doc_id")) if nodes is None
              else members.join(nodes, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    spread = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("bucket")
    return placed.join(spread, "bucket")


def pairs_with_centre(placed: DataFrame, centre: Column) -> DataFrame:
    """One document per bucket, the aggregate ``centre``, paired with all members of other components."""
    centres = placed.groupBy("bucket").agg(centre.alias("centre")).select("bucket", F.col("centre.doc_id").alias("centre"), F.col("centre.component").alias("of"))
    return (placed.join(centres, "bucket").where("component != of")
            .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct())


def pairs_by_prefix(placed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs from different components that can reach the threshold, by their rarest shingles.

    Sets that share at least k shingles share one of the rarest n - k + 1 of
    each, in any common order.  So documents of a large group that merely
    resemble each other are never paired for what the whole group has.
    """
    docs = sets.withColumn("n", F.size("shingles")).join(placed.select("doc_id", "component").distinct(), "doc_id")
    shingles = docs.select("doc_id", F.explode("shingles").alias("shingle"))
    spread = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1")
    rare = (shingles.join(spread, "shingle").groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("owners", "shingle"))).alias("shared")))
    # Shingles without another owner are the rarest of all; they only push the others back.
    ranked = docs.select("doc_id", "component", "n").join(rare, "doc_id").withColumn("skipped", F.col("n") - F.size("shared"))
    longest = F.floor((1 - threshold) * F.col("n") + 1e-9).cast("int") + 1 - F.col("skipped")
    prefix = packed(ranked.where(longest > 0).select("doc_id", "component", "n", "skipped", F.posexplode(F.slice("shared", F.lit(1), longest)).alias("at", "s"))
                         .select("doc_id", "component", "n", (F.col("at") + F.col("skipped")).alias("at"), "s.shingle"))
    left, right = prefix.toDF("a", "component_a", "n_a", "at_a", "shingle"), prefix.toDF("b", "component_b", "n_b", "at_b", "shingle")
    shared = F.ceil(threshold / (1 + threshold) * (F.col("n_a") + F.col("n_b")) - 1e-9)
    return (left.join(right, "shingle").where("a < b AND component_a != component_b")
            .where((F.col("at_a") <= F.col("n_a") - shared) & (F.col("at_b") <= F.col("n_b") - shared)).select("a", "b").distinct())


def link_classes(docs: DataFrame, folded: DataFrame, width: int, threshold: float) -> DataFrame | None:
    """Components among documents with different sets (``doc_id``, ``component``); None if nothing is linked.

    Each bucket's smallest document is compared with the others, then the one
    with most links, likely the original of a group of copies.  That joins up
    large groups in few comparisons; whatever is still apart is settled
    exactly by prefixes.
    """
    members = packed(bucket_members(folded))
    sets = cut_lineage(shingle_sets(join_small(docs, members.select("doc_id").distinct(), "doc_id", "left_semi"), width))
    member = F.struct("doc_id", "component")
    links, nodes = None, None
    for step in ("smallest", "best linked", "rest"):
        placed = unsettled(members, nodes)
        if step == "smallest":
            pairs = pairs_with_centre(placed, F.min(member))
        elif step == "best linked":
            degree = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("degree"))
            pairs = pairs_with_centre(placed.join(degree, "doc_id", "left"), F.max_by(member, F.struct(F.coalesce("degree", F.lit(0)), "doc_id")))
        else:
            pairs = pairs_by_prefix(placed, sets, threshold)
        found = packed(similar(packed(pairs), sets, threshold))
        links = found if links is None else links.union(found)
        if not found.isEmpty():
            nodes = connected(links).withColumnRenamed("node", "doc_id")
    return nodes


def components(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest document reachable over links) of every document."""
    signed = cut_lineage(signatures(docs, width, threshold))  # the only pass over all texts
    classes = signed.groupBy("key1", "key2").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = packed(join_small(signed.select("doc_id", "key1", "key2"), classes, ["key1", "key2"], "inner").where("doc_id != first").select("doc_id", "first"))
    folded = join_small(signed.select("doc_id", "bands"), copies.select("doc_id"), "doc_id", "left_anti")
    nodes = link_classes(docs, folded, width, threshold)
    placed = join_small(signed.select("doc_id", "n_shingles"), copies, "doc_id").withColumn("first", F.coalesce("first", "doc_id"))
    if nodes is not None:
        placed = join_small(placed, nodes.select(F.col("doc_id").alias("first"), "component"), "first")
        placed = placed.withColumn("first", F.coalesce("component", "first"))
    return placed.select("doc_id", "n_shingles", F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of every component, the one with the smallest ``doc_id``; columns stay as they are.

    Of rows that repeat a ``doc_id`` one stays; rows without one stay all.
    """
    extra = components(docs, width, threshold).where("doc_id != component_id").select("doc_id")
    kept = join_small(docs, extra, "doc_id", "left_anti").select(*columns_of(docs).values())
    repeated = packed(kept.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 AND doc_id IS NOT NULL").select("doc_id"))
    if repeated.isEmpty():
        return kept
    return join_small(kept, repeated, "doc_id", "left_anti").select(*kept.columns).union(
        join_small(kept, repeated, "doc_id", "left_semi").select(*kept.columns).dropDuplicates(["doc_id"]))


def near_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document of the ``documents`` table, for 3-word shingles and a similarity of 0.85."""
    found = components(spark.read.parquet(f"{root}/documents.parquet"), width=3, threshold=0.85)
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))
