"""Exact token counts of texts and of all their prefixes, without encoding a text again for each question.

Tokens of the supported tokenizers never cross white space, so the count of a
prefix is that of its whole words plus that of the part of a word at its end.
Counts of whole words are looked up; those of all parts of a word come from
one pass of dynamic programming.  A text's table of counts then answers how
many tokens any prefix has, and how much of the text fits into a budget.

Defined results for odd input: a null text is empty and has no tokens;
repeated rows give repeated results; an empty table gives an empty result;
columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from shelfcast.llm.wordhash import byte_blocks

# Words whose counts a task remembers; then it starts afresh, so memory stays bounded.
REMEMBERED = 1_000_000


class PrefixCounter:
    """Counts tokens with the byte-pair tokenizer described by ``spec``, the content of its JSON file."""

    def __init__(self, spec: str):
        self.spec = spec
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.encoded(["a b"]) != [sum(self.encoded(["a", "b"]))] or self.encoded([" "]) != [0]:
            raise ValueError("this tokenizer has tokens for white space")
        if self.encoded(["indivisible"]) != [len(self.tokenizer.model.tokenize("indivisible"))]:
            raise ValueError("this tokenizer changes or splits plain words")
        self.known: dict[bytes, int] = {}

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def word_counts(self, words: list[bytes]) -> list[int]:
        known = self.known
        if new := {w for w in words if w not in known}:
            if len(known) > REMEMBERED:
                known = self.known = {}
                new = set(words)
            # Words of small letters are what the merge rules see, without the steps before them.
            merge = self.tokenizer.model.tokenize
            plain = {w for w in new if w.isalpha() and w.islower()}
            known.update((w, len(merge(w.decode()))) for w in plain)
            new = list(new - plain)
            known.update(zip(new, self.encoded([w.decode("utf-8", "replace") for w in new])))
        return [known[w] for w in words]

    @cached_property
    def parts(self) -> tuple[BPE, BPE, dict[str, int], int]:
        """The merge rules for the inside and for the end of a word, the vocabulary and its longest entry."""
        model = json.loads(self.spec)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        suffix = model["end_of_word_suffix"]
        return (BPE(model["vocab"], merges), BPE(model["vocab"], merges, end_of_word_suffix=suffix) if suffix else BPE(model["vocab"], merges),
                model["vocab"], max(map(len, model["vocab"])))

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens of every non-empty prefix of a piece that the tokenizer doesn't split before merging; one symbol is one byte.

        A row of tokens is what the merge rules give exactly if each
        neighbouring pair is what they give for the pair alone.  So the last
        token of each prefix follows from those of shorter prefixes.
        """
        inside, at_end, vocab, longest = self.parts
        last, counts, result, agreed = [""], [0], [], {}

        def fits(rules: BPE, left: str, right: str) -> bool:
            if (key := (rules is at_end, left, right)) not in agreed:
                found = [t.offsets for t in rules.tokenize(left + right)]
                agreed[key] = len(found) == (2 if left else 1) and found[-1][1] - found[-1][0] == len(right.encode())
            return agreed[key]

        for end in range(1, len(piece) + 1):
            starts = range(end - 1, max(-1, end - longest - 1), -1)
            start = next(s for s in starts if piece[s:end] in vocab and fits(inside, last[s], piece[s:end]))
            last.append(piece[start:end])
            counts.append(counts[start] + 1)
            result.append(next(counts[s] + 1 for s in starts if fits(at_end, last[s], piece[s:end])))
        return result

    def prefix_counts(self, word: str) -> list[int]:
        """Tokens of every prefix of a word, the empty one included."""
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        plain = normal(word)
        if len(plain) != len(word) or plain != "".join(map(normal, word)) or "<|" in word:
            # Letters that change with their neighbours, or a special token.
            return self.encoded([word[:n] for n in range(len(word) + 1)])
        counts = [0]
        for piece, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
            counts += [counts[-1]] * (start + 1 - len(counts))  # white space beyond ASCII
            if piece[0] == "'" and len(piece) <= 3:  # a contraction is one piece only when complete
                parts = self.encoded([plain[start:n] for n in range(start + 1, end + 1)])
            else:
                by_byte = self.piece_counts(piece)
                parts = [by_byte[n - 1] for n in accumulate(len(c.encode()) for c in plain[start:end])]
            before = counts[-1]
            counts += [before + n for n in parts]
        return counts + [counts[-1]] * (len(word) + 1 - len(counts))

    def table(self, text: bytes) -> np.ndarray:
        """Tokens of every prefix of a text, by number of characters."""
        counts, done, total = [np.zeros(1, np.int64)], 0, 0
        for word in text.split():
            start = text.index(word, done)
            parts = total + np.array(self.prefix_counts(word.decode("utf-8", "replace")))
            counts += [np.full(start - done, total), parts[1:]]
            done, total = start + len(word), int(parts[-1])
        return np.concatenate([*counts, np.full(len(text) - done, total)])

    def fitting(self, text: bytes, words: list[bytes], counts: list[int], budget: int) -> int:
        """Characters of the longest prefix with ``budget`` tokens at most."""
        totals = np.cumsum(counts)
        full = int(np.searchsorted(totals, budget, "right"))
        if full == len(words):
            return len(text.decode("utf-8", "replace"))
        start = len(text) - len(text.split(None, full)[-1])
        inner = np.array(self.prefix_counts(words[full].decode("utf-8", "replace"))) + (totals[full - 1] if full else 0)
        return len(text[:start].decode("utf-8", "replace")) + int(np.flatnonzero(inner <= budget)[-1])


def read_spec(tokenizer: str) -> str:
    """Content of a tokenizer's JSON file, read here once and sent to the tasks."""
    with open(tokenizer, encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, tokenizer: str, budget: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_chars`` (what fits into the budget) of every document."""
    spec = read_spec(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(spec)
        for batch in batches:
            for first, bounds, data in byte_blocks(batch.column("text")):
                totals, fits = [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    text = data[a:b].tobytes()
                    words = text.split()
                    counts = counter.word_counts(words)
                    totals.append(sum(counts))
                    fits.append(counter.fitting(text, words, counts, budget))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(totals)), pa.array(np.diff(bounds)), pa.array(totals, pa.int64()),
                    pa.array([n > budget for n in totals], pa.bool_()), pa.array(fits, pa.int64())], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"])

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")


def prefix_tables(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``counts``: element n is the token count of the first n characters.  Stored, it answers any later budget."""
    spec = read_spec(tokenizer)

    def tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(spec)
        for batch in batches:
            for first, bounds, data in byte_blocks(batch.column("text")):
                tables = [counter.table(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(tables)), pa.array(tables, pa.list_(pa.int32()))], ["doc_id", "counts"])

    return docs.select("doc_id", "text").mapInArrow(tabulate, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, counts array<int>")


def token_counts_at(spark: SparkSession, root: str, tokenizer: str | None = None, budget: int = 2048) -> DataFrame:
    """Token counts of every document of the ``documents`` table; the tokenizer defaults to one in ``$TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer, budget)
