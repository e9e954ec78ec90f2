"""Benchmark passages in documents, found with an FM-index per shard of the corpus.

Every run of 13 words of a benchmark item is a phrase; a shorter item is one
phrase.  Each task indexes its documents in shards and searches all phrases
backwards at once.  Occurrences are merged into spans that can be removed.

Defined results for odd input: texts that are null or have no words contain
nothing; items without words are never found; items that repeat an id count
once, and one without an id has an empty one; an empty table gives an empty
result; repeated rows give repeated results; further columns are ignored by
the search and kept by ``decontaminate``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.fmindex import FMIndex
from shelfcast.llm.parts import read_part, store_parts
from shelfcast.llm.text import columns_of, digest
from shelfcast.llm.wordhash import PUNCTUATED, Block, word_blocks
from shelfcast.operators.joins import join_small
from shelfcast.session import cut_lineage

PHRASE_WORDS = 13
# Words per index, and phrases that a task holds at a time.
SHARD_WORDS = 1 << 20
PART_PHRASES = 400_000
# Phrases cut from a long item at a time.
CUT_PHRASES = 1 << 16

HITS = "array<struct<word:int,end_word:int,start:int,end:int>>"


class Phrases:
    """One part of the benchmark's phrases: a sorted vocabulary, phrases as word numbers by length, and the item of each."""

    def __init__(self, words: pa.ListArray, items: np.ndarray):
        lengths, flat = pc.list_value_length(words).to_numpy(), words.flatten().to_numpy().view(np.uint64)
        starts = np.cumsum(lengths) - lengths
        self.vocabulary, self.groups = np.unique(flat), []
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            self.groups.append((self.number(flat[starts[rows][:, None] + np.arange(length)]), items[rows]))

    def number(self, words: np.ndarray) -> np.ndarray:
        """2 and up for words of the vocabulary, 1 for all others."""
        if not len(self.vocabulary):
            return np.ones(words.shape, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 2, 1)


@lru_cache(maxsize=1)
def read_phrases(path: str, part: int) -> Phrases:
    table = read_part(path, part)
    return Phrases(table["words"].combine_chunks(), table["item"].to_numpy())


def cut_phrases(benchmark: DataFrame) -> DataFrame:
    """``words`` (hashes) and ``item`` of every distinct phrase of every item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("item").to_pylist()
            for block in word_blocks(batch.column("text"), PUNCTUATED):
                for name, a, b in zip(names[block.first:], block.splits[:-1], block.splits[1:]):
                    for start in range(a, max(a + 1, b - PHRASE_WORDS + 1) if b > a else a, CUT_PHRASES):
                        words = block.hash[start:min(b, start + CUT_PHRASES + PHRASE_WORDS - 1)]
                        runs = np.lib.stride_tricks.sliding_window_view(words, min(PHRASE_WORDS, len(words)))
                        ends = np.arange(len(runs) + 1, dtype=np.int32) * runs.shape[1]
                        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, runs.ravel().view(np.int64)),
                                                          pa.array([name] * len(runs), pa.string())], ["words", "item"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return items.mapInArrow(cut, "words array<long>, item string").distinct()


def occurrences(phrases: Phrases, blocks: list[Block]) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Per phrase length: first words of all occurrences in the shard, the length, and the item of each occurrence.

    Runs of words that no phrase has, and ends of texts, are one symbol each.
    """
    numbers, where, offset = [], [], 0
    for block in blocks:
        own = phrases.number(block.hash)
        ends = block.splits[1:-1]
        own, at = np.insert(own, ends, 1), np.insert(np.arange(len(own)), ends, -1)
        numbers += [own, [1]]
        where += [at + offset, [-1]]
        offset += len(block.hash)
    numbers, where = np.concatenate(numbers), np.concatenate(where)
    kept = np.ones(len(numbers), bool)
    kept[1:] = (numbers[1:] != 1) | (numbers[:-1] != 1)
    index, where = FMIndex(numbers[kept]), where[kept]
    for group, owners in phrases.groups:
        if group.max() >= len(index.first) - 1:  # the shard lacks the last words of the vocabulary
            present = np.flatnonzero(group.max(1) < len(index.first) - 1)
            group, owners = group[present], owners[present]
        if not len(group):
            continue
        low, high = index.search(group)
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        yield where[index.locate(rows)], group.shape[1], np.repeat(owners, counts)


def shard_hits(parts: Iterable[Phrases], blocks: list[Block]) -> tuple[list[int], list[list[dict]], list[list[str]]]:
    """Per text of the shard: number of words, merged hit spans, and items found."""
    totals = np.concatenate([np.diff(b.splits) for b in blocks])
    splits = np.concatenate([[0], np.cumsum(totals)])
    change, items = np.zeros(splits[-1] + 1, np.int64), defaultdict(set)
    for phrases in parts:
        for first, length, owners in occurrences(phrases, blocks):
            np.add.at(change, first, 1)
            np.add.at(change, first + length, -1)
            for text, name in zip((np.searchsorted(splits, first, "right") - 1).tolist(), owners):
                items[text].add(name)
    hit = np.cumsum(change)[:-1] > 0
    spans, text = [[] for _ in totals], 0
    for block in blocks:
        for i, (a, b) in enumerate(zip(block.splits[:-1], block.splits[1:])):
            if text in items:
                edges = np.flatnonzero(np.diff(hit[splits[text]:splits[text + 1]], prepend=False, append=False))
                chars = np.cumsum(np.concatenate([[0], (block.data[block.bounds[i]:block.bounds[i + 1]] & 0xC0) != 0x80]))
                for w, e in zip(edges[::2], edges[1::2]):
                    spans[text].append({"word": w, "end_word": e, "start": chars[block.start[a + w] - block.bounds[i]],
                                        "end": chars[block.end[a + e - 1] - block.bounds[i]]})
            text += 1
    return totals.tolist(), spans, [sorted(items.get(t, ())) for t in range(len(totals))]


def search_corpus(docs: DataFrame, path: str, parts: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` and ``items`` of every document, for the phrases stored in ``parts`` parts."""
    hit_type = pa.list_(pa.struct([(c, pa.int32()) for c in ("word", "end_word", "start", "end")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(ids: pa.Array, blocks: list[Block]) -> pa.RecordBatch:
            words, hits, items = shard_hits((read_phrases(path, k) for k in range(parts)), blocks)
            return pa.RecordBatch.from_arrays([ids.slice(blocks[0].first, len(words)), pa.array(words, pa.int64()), pa.array(hits, hit_type),
                                               pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "hits", "items"])

        for batch in batches:
            blocks, size = [], 0
            for block in word_blocks(batch.column("text"), PUNCTUATED):
                if blocks and size + len(block.hash) > SHARD_WORDS:
                    yield result(batch.column("doc_id"), blocks)
                    blocks, size = [], 0
                blocks.append(block)
                size += len(block.hash)
            if blocks:
                yield result(batch.column("doc_id"), blocks)

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, hits {HITS}, items array<string>")


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: number of words, hit words, hit spans, items found and ``contaminated`` (5% of the words or more are hit).

    The phrases of a benchmark of any size are stored in parts; each task
    searches its shards part by part, so the corpus is read once.
    """
    phrases = cut_lineage(cut_phrases(benchmark))
    parts = -(-phrases.count() // PART_PHRASES)
    path = store_parts(phrases.withColumn("part", F.pmod(F.xxhash64("words", "item"), F.lit(max(parts, 1)))), "phrases")
    n_hit = F.aggregate("hits", F.lit(0), lambda n, h: n + h["end_word"] - h["word"]).cast("long")
    return search_corpus(docs, path, parts).select("doc_id", "n_words", n_hit.alias("n_hit"), "hits", "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged."""
    bad = find_passages(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return join_small(docs, bad, "doc_id", "left_anti").select(*columns_of(docs).values())


def benchmark_passages_at(spark: SparkSession, root: str) -> DataFrame:
    """Hit words and found items of every document of the ``documents`` table against the ``benchmark`` table."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated",
                        F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"))).alias("spans"))
