"""FM-index over one shard of word numbers: finds all occurrences of many phrases at once.

The index is the Burrows-Wheeler transform of the shard in a wavelet matrix
(one row of zero counts per bit) plus every ``STEP``-th text position.  All
operations take arrays of phrases or rows.
"""

from __future__ import annotations

import numpy as np

STEP = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; the last symbol must be smaller than all others.

    Prefixes are compared at doubling lengths, and only suffixes that are
    still tied are sorted again.
    """
    order = np.argsort(text, kind="stable")
    ties = np.arange(len(text))
    keys, rank, length = text[order].astype(np.int64), np.empty(len(text), np.int64), 1
    while True:
        new = np.ones(len(ties), bool)
        new[1:] = keys[1:] != keys[:-1]
        rank[order[ties]] = ties[new][np.cumsum(new) - 1]
        alone = new.copy()
        alone[:-1] &= new[1:]
        ties = ties[~alone]
        if not len(ties):
            return order
        tied = order[ties]
        keys = rank[tied] * len(text) + rank[tied + length]
        by_key = np.argsort(keys)
        order[ties], keys, length = tied[by_key], keys[by_key], 2 * length


class FMIndex:
    def __init__(self, text: np.ndarray):
        """``text`` holds numbers from 1; 0 is reserved for its end."""
        text = np.append(text, 0)
        order = suffix_order(text)
        last = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])  # rows before those that start with a symbol
        self.bits = range(max(1, int(text.max()).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            zero = (last >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]).astype(np.int32))
            last = np.concatenate([last[zero], last[~zero]])
        self.base = self.descend(np.arange(len(self.first) - 1), np.zeros(len(self.first) - 1, np.int64))
        kept = order % STEP == 0
        self.sampled = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    def descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, zeros in zip(self.bits, self.zeros):
            before = zeros[row]
            row = np.where((symbol >> bit) & 1 == 0, before, zeros[-1] + row - before)
        return row

    def extend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Row bound for ``symbol`` + phrase, given that of the phrase."""
        return self.first[symbol] + self.descend(symbol, row) - self.base[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) row of each phrase; ``phrases`` has one row per phrase."""
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            low, high = self.extend(phrases[:, column], low), self.extend(phrases[:, column], high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: steps back through the text to the next sampled position."""
        found, open_rows, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_rows):
            hit = self.sampled[rows + 1] > self.sampled[rows]
            found[open_rows[hit]] = self.positions[self.sampled[rows[hit]]] + steps
            open_rows, rows, steps = open_rows[~hit], self.back(rows[~hit]), steps + 1
        return found

    def back(self, rows: np.ndarray) -> np.ndarray:
        """Row of the suffix that starts one symbol earlier."""
        symbol, row = np.zeros(len(rows), np.int64), rows
        for bit, zeros in zip(self.bits, self.zeros):
            one = zeros[row + 1] == zeros[row]
            symbol += one.astype(np.int64) << bit
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
        return self.first[symbol] + row - self.base[symbol]
