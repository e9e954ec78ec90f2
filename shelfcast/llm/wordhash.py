"""Words of Arrow text batches as arrays of 64-bit hashes, without a Python object per word.

Texts are read straight from the batch's UTF-8 buffer.  Every byte gets a
random number, weighted by a power of its position; a word's hash is the
difference of two running sums, scaled back to its start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes hashed at a time; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
LETTER = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED = np.arange(256)
FOLDED[65:91] += 32  # A to Z as a to z


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    chosen = np.zeros(256, bool)
    for low, high in ranges:
        chosen[low:high + 1] = True
    return chosen


BLANK = byte_set((0x20, 0x20), (0x09, 0x0D))
PUNCTUATED = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass
class Block:
    """Consecutive texts of a batch from row ``first`` on, and their words with byte range and hash.

    Text ``i`` of the block has the words ``splits[i]`` to ``splits[i + 1]``
    and starts at byte ``bounds[i]``, from which its words' positions count too.
    """

    first: int
    bounds: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    splits: np.ndarray


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def byte_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in blocks: row of the first text, start of each text (and end of the last) in the block, UTF-8 bytes.  Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_blocks(texts: pa.Array, separators: np.ndarray) -> Iterator[Block]:
    """Blocks of ``texts``; words are runs of bytes outside ``separators``, A to Z count as a to z, null is empty."""
    up, down = powers(BASE, BLOCK_BYTES), powers(UNBASE, BLOCK_BYTES)
    letter, inside = LETTER[FOLDED], ~separators
    for first, bounds, part in byte_blocks(texts):
        if len(part) > len(up):
            up, down = powers(BASE, len(part)), powers(UNBASE, len(part))
        word = inside[part]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(part))]  # a new text starts a new word
        begins[edges] = word[edges]
        ends[edges - 1] = word[edges - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(letter[part] * up[:len(part)], out=sums[1:])
        yield Block(first, bounds, part, start, end, scramble((sums[end] - sums[start]) * down[start]), np.searchsorted(start, bounds))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + hashes[k:k + n]
    return scramble(total)
