"""Small helpers for graphs of links between documents or vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage

# Rows that one task joins and groups without trouble.
PACKED_ROWS = 200_000


def packed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and spread over no more partitions than its rows need.

    What fits into one partition is joined and grouped with its like without
    any shuffle; a shuffle of a few rows over hundreds of partitions would cost
    hundreds of files.
    """
    stored = cut_lineage(df)
    return stored.coalesce(max(1, -(-stored.count() // PACKED_ROWS)))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of the links ``a``, ``b``.

    Each step ties all neighbours of a node to the smallest of them, first the
    larger neighbours and then the smaller ones, until every component is a
    star around its smallest node; that takes about the logarithm of its
    longest path.  Minima are combined before the shuffle, and no
    neighbourhood is ever collected.
    """

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(lowest, "a").select("a", "b", F.least("a", "low").alias("low"))
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else joined.select("b", "low").union(joined.select("a", "low")).toDF("a", "b")
        return out.where("a != b").distinct()

    edges = packed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        edges = packed(tied(packed(tied(edges, larger=True)), larger=False))
        ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            break  # every node is tied to one that isn't tied to another
    return packed(edges.toDF("node", "component").union(edges.select("b", "b").distinct()))
