"""Quality rules whose limits adapt to each language and source.

Fixed cut-offs that suit one source throw away good text of another.  Here
every document is measured once; mergeable quantile sketches of the measured
rates are built per (language, source), merged upwards, and turned into
limits that are joined back to the measurements.  A group's limits lean on
those of its language, and these on the whole corpus, the more the fewer
documents it has.

Defined results for odd input: a null text has no words and fails the base
rule; null languages and sources form groups of their own; an empty table
gives an empty result; repeated rows are judged alike; other columns are
ignored by the measurements and returned unchanged by ``keep_good``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import columns_of, let, window_hashes, words
from shelfcast.operators.joins import join_small
from shelfcast.session import cut_lineage

MIN_WORDS = 50
REPEAT_WINDOW = 3
# Documents whose weight the wider group's limits have beside a group's own documents.
WIDER_DOCS = 200
SKETCH_K = 1000
# A limit lies this many interquartile ranges above the upper quartile ...
FENCE = 3.0
# ... plus this share, plus a few cases per text, so that single cases in clean text never fail it.
SLACK_RATE = 0.05

# Measured count -> what it is a rate of.
RATES = {"n_symbols": "n_words", "n_dup_lines": "n_words", "n_repeat_words": "n_words", "n_capitals": "word_chars"}
# Cases that a text of any length may have: a few symbols or initials, or one long line that occurs twice.
SLACK_COUNT = {"n_symbols": 5, "n_dup_lines": 3, "n_repeat_words": 60, "n_capitals": 5}


def repeated_words(items: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text."""

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, zero, lambda a, i: F.struct(
            (i + REPEAT_WINDOW).alias("end"), (a["n"] + i + REPEAT_WINDOW - F.greatest(a["end"], i)).alias("n")), lambda a: a["n"])

    def by_sorting(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ranked, lambda r: covered(F.sort_array(F.transform(
            F.filter(r, lambda x, k: (x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"])), lambda x: x["i"]))))

    def by_lookup(hashes: Column, repeated: Column) -> Column:
        return covered(F.filter(F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i)), lambda i: i.isNotNull()))

    def count(hashes: Column) -> Column:
        twice = let(F.sort_array(hashes), lambda s: F.filter(s, lambda h, k: h == F.get(s, k + 1)))
        # Both ways give the same count; scanning a short list is faster than sorting pairs.
        return let(twice, lambda r: F.when(F.size(r) == 0, 0).when(F.size(r) <= 50, by_lookup(hashes, r)).otherwise(by_sorting(hashes)))

    return let(window_hashes(items, REPEAT_WINDOW), count)


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: its keys, counts over the whole text and ``base_failed``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(
        "doc_id", "lang", "source", counts.alias("c"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(
        "doc_id", "lang", "source", "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words", "n_capitals",
        ((F.col("c.n_words") < MIN_WORDS) | (100 * F.col("c.n_repeat_words") > 50 * F.col("c.n_words"))).alias("base_failed"))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Limit of every rate per (language, source), from quantile sketches.

    The limit is the mean of the group's own and its language's, weighed by the
    group's documents against ``WIDER_DOCS``; a language's likewise leans on
    that of the whole corpus.
    """
    sketches = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.col(c) / F.col(per), F.lit(SKETCH_K)).alias(c) for c, per in RATES.items()])
    sketches = cut_lineage(sketches)  # read three times
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(c).alias(c) for c in RATES]]
    by_lang = sketches.groupBy("lang").agg(*merged)
    overall = sketches.groupBy().agg(*merged)

    def limits(df: DataFrame, prefix: str) -> list[Column]:
        def fence(c: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(df[c], F.lit(q)) for q in (0.25, 0.75))
            return high + FENCE * (high - low)
        return [F.struct(df["n"].alias("n"), *[fence(c).alias(c) for c in RATES]).alias(prefix)]

    own = sketches.select("lang", "source", *limits(sketches, "own"))
    lang = by_lang.select(F.col("lang").alias("of_lang"), *limits(by_lang, "wide"))
    every = overall.where("n > 0").select(*limits(overall, "all"))  # one row

    def blend(c: str) -> Column:
        def lean(near: str, far: Column) -> Column:
            return (F.col(f"{near}.n") * F.col(f"{near}.{c}") + WIDER_DOCS * far) / (F.col(f"{near}.n") + WIDER_DOCS)
        return lean("own", lean("wide", F.col(f"all.{c}"))).alias(c)

    return (own.join(lang, own["lang"].eqNullSafe(lang["of_lang"])).join(F.broadcast(every))
            .select("lang", "source", F.struct(*[blend(c) for c in RATES]).alias("limit")))


def judge(docs: DataFrame) -> DataFrame:
    """Measurements of every document with ``kept``: false if a base rule or an adaptive limit fails."""
    measured = cut_lineage(measure(docs))  # numbers only; the texts are read once
    limits = adaptive_limits(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = measured.join(limits, measured["lang"].eqNullSafe(limits["of_lang"]) & measured["source"].eqNullSafe(limits["of_source"]), "left")
    within = F.lit(True)
    for c, per in RATES.items():
        within &= F.col(c) <= (F.col(f"limit.{c}") + SLACK_RATE) * F.col(per) + SLACK_COUNT[c]
    return joined.select(*measured.columns, (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.  Rows that share a doc_id go if any of them fails."""
    return join_small(docs, judge(docs).where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*columns_of(docs).values())


def quality_report_at(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    return judge(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_capitals")
