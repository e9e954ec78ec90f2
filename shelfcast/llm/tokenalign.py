"""Token boundaries of two tokenizers aligned with each other.

Both tokenizers cut the same bytes, so every token has an end offset.  Offsets
at which both have a token end cut the two id lists into groups that cover the
same bytes; within a group, tokens that overlap are linked.  How many documents
hold a linked pair of ids tells stable correspondences from accidental ones,
for example when embeddings of one vocabulary are to start from another's.

A single space between two words is a boundary that neither tokenizer crosses.
Texts are therefore cut there, and each distinct piece is aligned once.

Defined results for odd input: a text that is null or empty, or that one of the
tokenizers doesn't give back byte by byte, has no tokens; repeated rows count as
documents of their own; an empty table gives an empty result; columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm.text import digest
from shelfcast.operators.joins import join_small
from shelfcast.session import scratch_path

# Pieces that a task remembers; then it starts afresh, so memory stays bounded.
REMEMBERED = 300_000
# Characters of the texts aligned at a time; one longer text is a block of its own.
BLOCK_CHARS = 1 << 20
# New pieces encoded in one go.
ENCODED_PIECES = 1000
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def byte_symbols() -> dict[str, int]:
    """The character with which a byte-level vocabulary writes each byte: printable ones as they are, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level tokenizer from its JSON file; strings of special tokens are plain text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        symbols, known = byte_symbols(), self.tokenizer.get_vocab()
        self.bytes = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            self.bytes[i] = bytes(symbols.get(c, 0) for c in token)

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids


class SentencePieces:
    """A sentence-piece model with byte fallback, which puts the leading space itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def token_ends(ids: list[int], vocabulary: list[bytes], text: bytes) -> np.ndarray | None:
    """End offset of every token; None if the tokens don't give the text back."""
    tokens = [*map(vocabulary.__getitem__, ids)]
    return np.cumsum([*map(len, tokens)]) if b"".join(tokens) == text else None


def shared_ends(left: np.ndarray, right: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """End offsets that both token lists have, in order, and the number of tokens of each list up to them."""
    index = dict(zip(left.tolist(), range(1, len(left) + 1)))
    other = dict(zip(right.tolist(), range(1, len(right) + 1)))
    shared = sorted(index.keys() & other.keys())
    return shared, [index[end] for end in shared], [other[end] for end in shared]


class Aligner:
    """Aligns texts piece by piece and remembers pieces by number."""

    def __init__(self, left: ByteLevel, right: SentencePieces):
        self.left, self.right = left, right
        self.left_names, self.right_names = ([str(i) for i in range(len(side.bytes))] for side in (left, right))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # left and right tokens, groups, links; -1 first if bytes are lost
        self.links = np.zeros(0, np.int64)  # of all pieces in a row, the left id in the upper half

    def learn(self, pieces: list[str]) -> None:
        """Aligns new pieces.  They must not border on white space, unless there is only one."""
        text = " ".join(pieces)
        a_ids, b_ids, data = self.left.encode(text), self.right.encode(text), f" {text}".encode()
        a_ends, b_ends = token_ends(a_ids, self.left.bytes, data), token_ends(b_ids, self.right.bytes, data)
        if a_ends is None or b_ends is None:
            if len(pieces) > 1:  # look for the piece whose bytes are lost
                self.learn(pieces[:len(pieces) // 2])
                self.learn(pieces[len(pieces) // 2:])
                return
            self.add(pieces, [""], np.array([[-1, 0, 0, 0]]), self.links[:0])
            return
        shared, a_cuts, b_cuts = shared_ends(a_ends, b_ends)
        a_names, b_names = [*map(self.left_names.__getitem__, a_ids)], [*map(self.right_names.__getitem__, b_ids)]
        groups = [f"{a_names[a0]}|{b_names[b0]}" if a1 - a0 == b1 - b0 == 1 else f"{','.join(a_names[a0:a1])}|{','.join(b_names[b0:b1])}"
                  for a0, a1, b0, b1 in zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)]
        # Between two neighbouring ends of either list lies exactly one pair of overlapping tokens.
        ends = np.union1d(a_ends, b_ends)
        links = (np.array(a_ids, np.int64)[np.searchsorted(a_ends, ends)] << 32) | np.array(b_ids, np.int64)[np.searchsorted(b_ends, ends)]
        piece_ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        upto = np.stack([np.searchsorted(e, piece_ends, "right") for e in (a_ends, b_ends, shared, ends)], 1)
        cuts = [0, *upto[:, 2].tolist()]
        self.add(pieces, [";".join(groups[i:j]) for i, j in zip(cuts, cuts[1:])], np.diff(upto, axis=0, prepend=0), links)

    def add(self, pieces: list[str], groups: list[str], sizes: np.ndarray, links: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.groups += groups
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, links])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[tuple[np.ndarray, np.ndarray]]]:
        """Per text: tokens, groups and links; the groups as text; its distinct links with their frequencies."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [BETWEEN_WORDS.split(t) if t else [] for t in texts]
        new = set().union(*split) - self.known.keys()
        plain = [p for p in new if not p[0].isspace() and not p[-1].isspace()]
        for first in range(0, len(plain), ENCODED_PIECES):
            self.learn(plain[first:first + ENCODED_PIECES])
        for piece in new.difference(plain):
            self.learn([piece])
        starts = np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3]
        sizes, groups, links = np.zeros((len(texts), 4), np.int64), [], []
        for row, pieces in enumerate(split):
            at = list(map(self.known.__getitem__, pieces))
            each = self.sizes[at]
            if not at or each[:, 0].min() < 0:
                groups.append("")
                links.append((self.links[:0], self.links[:0]))
                continue
            sizes[row] = each.sum(0)
            groups.append(";".join(map(self.groups.__getitem__, at)))
            first = np.repeat(starts[at] - (np.cumsum(each[:, 3]) - each[:, 3]), each[:, 3])
            links.append(np.unique(self.links[first + np.arange(len(first))], return_counts=True))
        return sizes, groups, links


def blocks_of(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of consecutive texts of about ``BLOCK_CHARS`` characters, each with the row of its first text."""
    block, first, size = [], 0, 0
    for row, text in enumerate(texts):
        text = text.as_py()
        if block and size + len(text or "") > BLOCK_CHARS:
            yield first, block
            block, first, size = [], row, 0
        block.append(text)
        size += len(text or "")
    if block:
        yield first, block


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Aligns the tokens of every document; ``byte_level`` and ``pieces`` are the tokenizers' files.

    Gives ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``
    (``a1,a2|b1;a3|b2,b3``, ids in order), ``links`` (distinct linked ids, the
    first tokenizer's in the upper 32 bits) and ``times`` (how often each
    occurs).
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevel(byte_level), SentencePieces(pieces))
        for batch in batches:
            for first, texts in blocks_of(batch.column("text")):
                sizes, groups, links = aligner.align(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)), *[pa.array(sizes[:, k]) for k in range(4)], pa.array(groups, pa.string()),
                    pa.array([x[0] for x in links], pa.list_(pa.int64())), pa.array([x[1] for x in links], pa.list_(pa.int64()))], names)

    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>")


def link_support(aligned: DataFrame) -> DataFrame:
    """``link``, ``docs`` (documents that hold it) and ``best``: no other link of its first id is held by more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("docs"))
    a = F.shiftright("link", 32).alias("a")
    most = counts.groupBy(a).agg(F.max("docs").alias("most"))
    return counts.select("link", "docs", a).join(most, "a").select("link", "docs", (F.col("docs") == F.col("most")).cast("int").alias("best"))


def score_links(aligned: DataFrame, support: DataFrame) -> DataFrame:
    """``row``, ``n_best`` and ``count_sum`` of every row of ``aligned`` with links."""
    each = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("x")).select("row", F.col("x.links").alias("link"), F.col("x.times").alias("times"))
    return join_small(each, support, "link", "inner").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))


def token_alignment_at(spark: SparkSession, root: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Alignment figures of every document of the ``documents`` table; the tokenizers default to two in ``$TOKENIZER_DIR``."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned = align_tokens(spark.read.parquet(f"{root}/documents.parquet"), byte_level or os.path.join(folder, "byte_bpe_50k.json"),
                           pieces or os.path.join(folder, "piece_bpe_32k.model"))
    path = scratch_path(spark, "token-alignment")
    (aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, digest(F.col("groups"))).otherwise(""))
     .withColumn("row", F.monotonically_increasing_id()).drop("groups").write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    scores = score_links(stored, link_support(stored))
    return stored.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
