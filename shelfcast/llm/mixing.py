"""Mixes sources to target weights along a curriculum.

Every source gets a share of the word budget by weight, but at most a fixed
number of repeats of what it has; what it can't use goes to the others.  Each
source's weight also changes over training time.  Its documents are laid end
to end in a fixed random order; integrating the weight schedule gives the
words demanded up to any moment, and inverting that integral gives the moment
at which a document is due.  Sorting by it yields the training order.

Defined results for odd input: a null text has size 0; null sources form one
source, ordered last; a source or corpus without words has target 0; rows that
repeat a doc_id are each placed like the first; ties in the random order go by
doc_id and size; an empty table gives an empty result; ``mix`` keeps further
columns, but replaces one named ``position``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import columns_of, word_count
from shelfcast.session import cut_lineage

# Weights by source in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# Relative weight at the start and end of training, for each of WEIGHTS; each pair has mean 1, so totals stay on target.
SCHEDULE = ((0.6, 1.4), (1.0, 1.0), (1.4, 0.6))
MAX_REPEATS = 3
# Documents whose sizes are summed up in one window; a large source is many blocks.
BLOCK_ROWS = 2000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its size, row count, schedule and target words.

    Targets are ``min(level * weight, MAX_REPEATS * size)`` for the one level
    at which they add up to the size of the corpus.  With sources sorted by
    how early they hit their limit, the level is the largest of the levels
    that would hold if all sources before a given one were at their limits.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)  # one row per source
    listed = totals.withColumn("place", place).select(
        "*", F.get(F.array(*[F.lit(float(w)) for w in WEIGHTS]), F.col("place")).alias("weight"),
        (MAX_REPEATS * F.col("source_size")).cast("double").alias("most"))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max("level").over(every)
    start, end = (F.get(F.array(*[F.lit(s[i]) for s in SCHEDULE]), F.col("place")) for i in (0, 1))
    return listed.withColumn("level", rest / weight_left).select(
        "source", "source_size", "rows", F.least(level * F.col("weight"), F.col("most")).alias("target"), start.alias("w0"), end.alias("w1"))


def due(share: Column) -> Column:
    """Training time from 0 to 1 at which a source has been asked for ``share`` of its words.

    The weight runs from w0 to w1 in a straight line, so its integral is
    quadratic in time and has this inverse.
    """
    w0, slope = F.col("w0"), F.col("w1") - F.col("w0")
    return F.when(slope == 0, share).otherwise((F.sqrt(w0 * w0 + 2 * slope * share) - w0) / F.nullif(slope, F.lit(0.0)))


def plan(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, the words taken, and the ``positions`` of its copies in training time."""
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))  # the texts are read once
    targets = cut_lineage(source_targets(sizes)).withColumnRenamed("source", "of_source")
    order = F.xxhash64("doc_id", F.lit("mix")).cast("double") / 2.0**64 + 0.5
    block = F.floor(order * F.ceil(F.col("rows") / BLOCK_ROWS))
    laid = (sizes.join(targets, sizes["source"].eqNullSafe(targets["of_source"])).drop("of_source")
            .withColumn("order", order).withColumn("block", block))

    by_block = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (laid.groupBy("source", "block").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("of_source"), F.col("block").alias("of_block"), F.coalesce(F.sum("words").over(by_block), F.lit(0)).alias("start")))
    inside = Window.partitionBy("source", "block").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = laid.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(starts, placed["source"].eqNullSafe(starts["of_source"]) & (placed["block"] == starts["of_block"]))

    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).cast("int")
    placed = cut_lineage(placed.select(
        "doc_id", "source", "size", "source_size", "target", "w0", "w1", passes.alias("passes"),
        (F.col("start") + F.col("within")).alias("at"), (F.col("target") - passes * F.col("source_size")).alias("rest")))
    fill = fillers(placed)
    placed = placed.join(fill, placed["source"].eqNullSafe(fill["of_source"]), "left")

    middle = F.col("at") + F.col("size") / 2
    whole = F.transform(F.filter(F.sequence(F.lit(0), F.lit(MAX_REPEATS)), lambda k: k < F.col("passes")), lambda k: k * F.col("source_size") + middle)
    is_fill = F.coalesce((F.col("at") == F.col("fill.at")) & (F.col("size") == F.col("fill.size")), F.lit(False))
    last = (F.when(F.col("at") + F.col("size") <= F.col("rest"), F.array(F.col("passes") * F.col("source_size") + middle))
            .when(is_fill, F.array(F.col("target") - F.col("size") / 2)).otherwise(F.array().cast("array<double>")))
    return placed.withColumn("middles", F.concat(whole, last)).select(
        "doc_id", "source", "size", "source_size", "target", (F.size("middles") * F.col("size")).cast("long").alias("taken"),
        F.transform("middles", lambda m: due(F.coalesce(m / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.0)))).alias("positions"))


def fillers(placed: DataFrame) -> DataFrame:
    """Per source the document that best fills its last pass.

    A source is used in whole passes and a last one up to ``rest``.  The
    document that lies across that point would miss the target by up to its
    length; of it and all later ones, the one that comes nearest is taken.
    """
    gap = F.col("rest") - F.col("at")
    across = placed.where((gap >= 0) & (F.col("size") > gap)).groupBy(F.col("source").alias("cut_source")).agg(
        F.max("at").alias("cut"), F.min(gap).alias("gap"))
    miss = F.abs(F.col("gap") - F.col("size"))
    later = placed.join(across, placed["source"].eqNullSafe(across["cut_source"])).where((F.col("at") >= F.col("cut")) & (miss < F.col("gap")))
    return later.groupBy(F.col("source").alias("of_source")).agg(F.min(F.struct(miss.alias("miss"), "at", "size")).alias("fill"))


def mix(docs: DataFrame) -> DataFrame:
    """The training set: every taken copy of every document with its ``position``, sorted by it."""
    copies = plan(docs).groupBy(F.col("doc_id").alias("of_doc")).agg(F.first("positions").alias("positions")).where(F.size("positions") > 0)
    kept = [column.alias(name) for name, column in columns_of(docs).items() if name != "position"]
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["of_doc"]))
            .select(*kept, F.explode(copies["positions"]).alias("position")).orderBy("position", "doc_id"))


def mixing_plan_at(spark: SparkSession, root: str) -> DataFrame:
    """Size, target and words taken for every document of the ``documents`` table, in the order of first use."""
    return plan(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("first_position")).orderBy(
        F.col("first_position").asc_nulls_last(), "doc_id")
