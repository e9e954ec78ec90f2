"""Credentials in documents, told apart by how many owners publish them.

Fixed patterns (assignments to password-like names, access key ids, long
hexadecimal strings) are always reported.  Other random-looking tokens are
only credentials if few own them: every candidate's hash is counted over the
whole corpus by distinct documents and distinct owners.  A value that many
owners publish, or that stands in many different documents of one owner, is a
copied example; any other looks live.  Copies of a document count once, so a
secret doesn't turn into an example when its document is copied.

Defined results for odd input: a null text is an empty text and has no spans;
a null owner counts as one owner; repeated rows give repeated results; an
empty table gives an empty result; further columns are ignored by the search
and kept by ``redact``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import columns_of, count_kind, digest, join_spans, matches
from shelfcast.session import cut_lineage

FIXED_KINDS = ("assign", "access", "hex")
LEARNED_KINDS = ("key", "login", "random")

# From this many distinct owners on, a value is a copied example.
EXAMPLE_OWNERS = 3
# The same for distinct documents, as one owner may stand for many authors; a few are one author's own.
EXAMPLE_DOCUMENTS = 10

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
# Kind -> pattern, group that holds the secret itself.
PATTERNS = {
    "assign": (ASSIGN, 2),
    "access": (r"AKIA[A-Z0-9]++", 0),
    "hex": (r"[0-9a-f]{32,}+", 0),
    "key": (r"-----BEGIN [A-Z ]*+KEY-----[A-Za-z0-9+/=\s]++", 0),
    "login": (r"://[^\s/:@]{1,200}+:([^\s/:@]{1,200}+)@", 1),
    "random": (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+", 0),
}
SPAN = "array<struct<start:int,end:int,kind:string,hash:bigint>>"


def worth_searching(kind: str, text: Column) -> Column:
    """Cheap test that a text can hold a match."""
    if kind == "assign":
        low = F.lower(text)
        return F.contains(low, F.lit("passw")) | F.contains(low, F.lit("secret")) | F.contains(low, F.lit("token")) | F.contains(low, F.lit("api"))
    marks = {"access": "AKIA", "key": "-----BEGIN", "login": "://"}
    return F.contains(text, F.lit(marks[kind])) if kind in marks else F.lit(True)


def is_secret(kind: str, value: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(value, ASSIGN, 2)) >= 8
    if kind == "access":
        return F.length(value) >= 16
    if kind == "random":  # mixed case and digits, unlike words and numbers
        return F.rlike(value, F.lit("[A-Z]")) & F.rlike(value, F.lit("[a-z]")) & F.rlike(value, F.lit("[0-9].*[0-9]"))
    return F.lit(True)


def spans_of(kind: str, text: Column) -> Column:
    pattern, group = PATTERNS[kind]
    found = F.filter(matches(text, pattern), lambda m: is_secret(kind, m["value"]))
    spans = F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"), secret_hash(m["value"], pattern, group).alias("hash")))
    return F.when(worth_searching(kind, text), spans).otherwise(F.array().cast(SPAN))


def secret_in(value: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(value, pattern, group) if group else value


def secret_hash(value: Column, pattern: str, group: int) -> Column:
    return F.xxhash64(secret_in(value, pattern, group))


def candidates(docs: DataFrame, owner: str) -> DataFrame:
    """Per document the ``base`` spans and ``maybe`` spans that don't overlap them, with value hashes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", F.col(owner).alias("owner"), F.xxhash64(text).alias("document"),
                        F.concat(*[spans_of(k, text) for k in FIXED_KINDS]).alias("base"),
                        F.concat(*[spans_of(k, text) for k in LEARNED_KINDS]).alias("maybe"))
    apart = F.filter("maybe", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return cut_lineage(found.select("doc_id", "owner", "document", "base", apart.alias("maybe")))  # positions only; the texts are read once


def ownership(found: DataFrame) -> DataFrame:
    """Distinct documents and distinct owners of every candidate hash, counted in steps so that no hash meets in one task."""
    hashes = F.array_distinct(F.transform(F.concat("base", "maybe"), lambda s: s["hash"]))
    return (found.select(F.struct("owner").alias("owner"), "document", F.explode(hashes).alias("hash"))  # a null in a struct counts
            .groupBy("hash").agg(F.count_distinct("document").alias("documents"), F.count_distinct("owner").alias("owners")))


def live_hashes(found: DataFrame) -> DataFrame:
    """Per document with any, the ``live`` hashes: values of fewer than ``EXAMPLE_OWNERS`` owners and ``EXAMPLE_DOCUMENTS`` documents."""
    own = ownership(found).where((F.col("owners") < EXAMPLE_OWNERS) & (F.col("documents") < EXAMPLE_DOCUMENTS)).select("hash")
    hashes = F.array_distinct(F.transform(F.concat("base", "maybe"), lambda s: s["hash"]))
    return found.select("doc_id", F.explode(hashes).alias("hash")).join(own, "hash").groupBy("doc_id").agg(F.collect_set("hash").alias("live"))


def find_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """``base`` spans, all ``spans`` and the ``live`` ones of every document."""
    found = candidates(docs, owner)
    live = live_hashes(found).withColumnRenamed("doc_id", "live_id")
    is_live = lambda s: F.coalesce(F.array_contains("live", s["hash"]), F.lit(False))
    return found.join(live, found["doc_id"].eqNullSafe(live["live_id"]), "left").select(
        "doc_id", "base", F.concat("base", F.filter("maybe", is_live)).alias("spans"),
        F.filter(F.concat("base", "maybe"), is_live).alias("live"))


def redact(docs: DataFrame, owner: str = "source", mask: str = "[secret]") -> DataFrame:
    """The documents with live-looking secrets masked; copied examples and all other text stay.

    Only documents that hold a live secret are rewritten; ``n_chars``, if
    there is one, follows the new text.
    """
    live = live_hashes(candidates(docs, owner)).withColumnRenamed("doc_id", "live_id")
    columns, hashes = columns_of(docs), live["live"]
    text = columns["text"]
    for pattern, group in PATTERNS.values():
        text = masked(text, pattern, group, hashes, mask)
    columns["text"] = F.when(hashes.isNull(), columns["text"]).otherwise(text)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(hashes.isNull(), columns["n_chars"]).otherwise(F.length(text).cast(docs.schema["n_chars"].dataType))
    joined = docs.join(live, docs["doc_id"].eqNullSafe(live["live_id"]), "left")
    return joined.select(*[value.alias(name) for name, value in columns.items()])


def masked(text: Column, pattern: str, group: int, live: Column, mask: str) -> Column:
    """Replaces the secret in every match if it is among ``live``; gaps and other matches are put back as they were."""
    cleaned = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(
        F.array_contains(live, secret_hash(m, pattern, group)), F.replace(m, secret_in(m, pattern, group), F.lit(mask))).otherwise(m))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), cleaned, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")


def secrets_at(spark: SparkSession, root: str) -> DataFrame:
    """Counts, span digest, spans and live-looking spans of credentials for every document of the ``documents`` table."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [count_kind(F.col("base"), k).alias(f"n_{k}") for k in FIXED_KINDS]
    order = FIXED_KINDS + LEARNED_KINDS
    return found.select("doc_id", *counts, digest(join_spans(F.col("base"), order)).alias("base_sha256"),
                        join_spans(F.col("spans"), order).alias("spans"), join_spans(F.col("live"), order).alias("live_spans"))
