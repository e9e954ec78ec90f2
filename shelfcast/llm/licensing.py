"""Licenses in documents: full license texts and short notices, found by patience alignment.

Runs of three words that a text shares with a template point to the places
where the template may stand.  There, text and template are aligned: words that
both have exactly once are anchors, the longest increasing subsequence of the
anchors is kept, and the gaps between them are aligned in the same way.  A full
license text is found if the aligned words make up 85% of the template and of
the passage; a notice must be there word for word, as one word tells versions
apart.  Of overlapping finds the one with the most aligned words stays.

Defined results for odd input: a text that is null or has no words holds no
license; repeated rows give repeated results; an empty table gives an empty
result; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.wordhash import PUNCTUATED, Block, window_hashes, word_blocks

TEXTS = Path(__file__).with_name("licenses")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

RUN_WORDS = 3
# Share of the template's and of the passage's words that must be aligned in a full license text.
SIMILAR = 0.85
FILTER_BITS = 22

GNU = (("GPL", "General Public License", ("1", "2", "3")), ("LGPL", "Library General Public License", ("2",)),
       ("LGPL", "Lesser General Public License", ("2.1", "3")), ("AGPL", "Affero General Public License", ("3",)),
       ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3")))
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
VERSIONED = (("Apache", "Apache License", "2.0"), ("MPL", "Mozilla Public License", "1.1"), ("MPL", "Mozilla Public License", "2.0"),
             ("EPL", "Eclipse Public License", "1.0"), ("EPL", "Eclipse Public License", "2.0"), ("BSL", "Boost Software License", "1.0"))
NAMED = {"MIT": ("the MIT license", "under MIT license", "under an MIT license"), "ISC": ("the ISC license", "under ISC license"),
         "BSD-2-Clause": ("BSD 2-Clause", "2-clause BSD", "Simplified BSD License"), "BSD-3-Clause": ("BSD 3-Clause", "3-clause BSD", "New BSD License"),
         "CC0-1.0": ("CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0")}


def notices() -> Iterator[tuple[str, str]]:
    """License and wording of every short notice."""
    for short, title, versions in GNU:
        for v in versions:
            name = f"{short}-{v if '.' in v else v + '.0'}"
            for wording in ("GNU {t} version {v}", "GNU {t} v{v}", "GNU {t} {v}", "version {v} of the GNU {t}", "GNU {s} version {v}", "GNU {s} v{v}", "under the {s}v{v}",
                            "licensed under {s}v{v}", "released under {s}v{v}", "{s}v{v} or later", "GNU {t} as published by the Free Software Foundation either version {v} of the License",
                            "GNU {t} as published by the Free Software Foundation version {v} of the License"):
                yield name, wording.format(s=short, t=title, v=v)
            yield name, f"SPDX-License-Identifier: {name}"
    for code, title in CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{code}-{v}"
            for wording in (f"CC {code} {v}", f"Creative Commons {title} {v}", f"creativecommons.org/licenses/{code}/{v}", f"SPDX-License-Identifier: {name}"):
                yield name, wording
    for short, title, v in VERSIONED:
        for wording in (f"{title} version {v}", f"{title} v{v}", f"{title} v. {v}", f"{title} {v}", f"{short} {v} license", f"SPDX-License-Identifier: {short}-{v}"):
            yield f"{short}-{v}", wording
    for name, wordings in NAMED.items():
        for wording in (*wordings, f"SPDX-License-Identifier: {name}"):
            yield name, wording


def full_texts() -> Iterator[tuple[str, str]]:
    """License and terms of every full text; advice on how to apply the terms is left out."""
    for path in sorted(TEXTS.glob("*.txt")):
        yield path.stem, path.read_text(encoding="utf-8").split(END_OF_TERMS)[0]


class Templates:
    """Words of all templates, and a sorted table of their word runs with the places where they stand."""

    def __init__(self, texts: list[tuple[str, str]], wordings: list[tuple[str, str]]):
        self.names = [name for name, _ in texts + wordings]
        self.needed = [SIMILAR] * len(texts) + [1.0] * len(wordings)
        self.words, self.least, runs = [], [], []
        for block in word_blocks(pa.array([text for _, text in texts + wordings]), PUNCTUATED):
            self.words += np.split(block.hash, block.splits[1:-1])
        for i, (words, needed) in enumerate(zip(self.words, self.needed)):
            own = window_hashes(words, RUN_WORDS)
            # Each missing word spoils three runs at most, and each inserted one two.
            spoilt = (3 * (1 - needed) + 2 * (1 / needed - 1)) * len(words)
            self.least.append(max(1, int(len(own) - spoilt)))
            runs.append(np.stack([own, np.full(len(own), i, np.uint64), np.arange(len(own), dtype=np.uint64)]))
        runs = np.concatenate(runs, axis=1)
        self.runs, self.owner, self.place = runs[:, np.argsort(runs[0], kind="stable")]
        self.owner, self.place, self.least = self.owner.astype(int), self.place.astype(int), np.array(self.least)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.runs >> np.uint64(64 - FILTER_BITS)] = True

    def pointers(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, template, and place in the template of every run that a template has."""
        runs = window_hashes(words, RUN_WORDS)
        at = np.flatnonzero(self.filter[runs >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.runs, runs[at], side) for side in ("left", "right"))
        n = high - low
        rows = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(at, n), self.owner[rows], self.place[rows]


def longest_increasing(values: list[int]) -> list[int]:
    """Indices of a longest increasing subsequence, by patience sorting."""
    tops, piles, before = [], [], []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [i]
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: np.ndarray, template: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the aligned words in text and template, both increasing."""
    left, right, gaps = [np.zeros(0, int)], [np.zeros(0, int)], [(0, len(text), 0, len(template))]

    def keep(a: int, c: int, n: int) -> None:
        left.append(np.arange(a, a + n))
        right.append(np.arange(c, c + n))

    while gaps:
        a, b, c, d = gaps.pop()
        n = min(b - a, d - c)
        head = int(np.argmin(np.append(text[a:a + n] == template[c:c + n], False)))
        keep(a, c, head)
        a, c, n = a + head, c + head, n - head
        tail = int(np.argmin(np.append((text[b - n:b] == template[d - n:d])[::-1], False)))
        keep(b - tail, d - tail, tail)
        b, d = b - tail, d - tail
        if a == b or c == d:
            continue
        (own, i, n_own), (other, j, n_other) = (np.unique(x, return_index=True, return_counts=True) for x in (text[a:b], template[c:d]))
        _, x, y = np.intersect1d(own[n_own == 1], other[n_other == 1], assume_unique=True, return_indices=True)
        i, j = i[n_own == 1][x] + a, j[n_other == 1][y] + c
        order = np.argsort(i)
        chain = order[longest_increasing(j[order].tolist())] if len(order) else order
        i, j = i[chain], j[chain]
        left.append(i)
        right.append(j)
        if len(chain):
            edges = zip([a, *(i + 1).tolist()], [*i.tolist(), b], [c, *(j + 1).tolist()], [*j.tolist(), d])
            gaps += [e for e in edges if e[0] < e[1] and e[2] < e[3]]
    left, right = np.concatenate(left), np.concatenate(right)
    order = np.argsort(left)
    return left[order], right[order]


def passage(text: np.ndarray, template: np.ndarray) -> tuple[int, int, int, float]:
    """First and end word of the passage most like the template, its aligned words, and their share of the longer of both."""
    at, _ = align(text, template)
    if not len(at):
        return 0, 0, 0, 0.0
    # Each aligned word counts for a passage and each other word against it, so stray words at its ends are left out.
    gain = 2 * np.arange(len(at)) - at
    lowest = np.minimum.accumulate(gain)
    last = int(np.argmax(gain - lowest))
    first = int(np.argmin(gain[:last + 1]))
    start, end, n = int(at[first]), int(at[last]) + 1, last - first + 1
    return start, end, n, n / max(len(template), end - start)


def licenses_in(words: np.ndarray, templates: Templates, at: np.ndarray, owner: np.ndarray, place: np.ndarray) -> list[tuple[int, int, int, float]]:
    """First word, end word, template and similarity of the licenses in one text, given its pointers."""
    found = []
    shift = at - place
    for i in np.flatnonzero(np.bincount(owner, minlength=len(templates.names)) >= templates.least).tolist():
        template, needed, least = templates.words[i], templates.needed[i], templates.least[i]
        starts = np.sort(shift[owner == i])
        drift = int(len(template) * (1 / needed - needed))  # missing and inserted words move the pointers of one passage apart
        near = np.searchsorted(starts, starts + drift, "right") - np.arange(len(starts))
        done = 0
        for k in np.flatnonzero(near >= least).tolist():
            if k < done:
                continue
            k += int(np.argmax(near[k:k + near[k]]))
            done = k + near[k]
            low = max(0, int(starts[k]) - drift)
            start, end, n, similarity = passage(words[low:int(starts[k]) + len(template) + 2 * drift], template)
            if similarity >= needed:
                found.append((-n, -similarity, templates.names[i], low + start, low + end, i))
    taken, kept = np.zeros(len(words), bool), []
    for _, similarity, _, start, end, i in sorted(found):
        if not taken[start:end].any():
            taken[start:end] = True
            kept.append((start, end, i, -similarity))
    return sorted(kept)


def block_licenses(block: Block, templates: Templates) -> list[list[dict]]:
    """Licenses of every text of a block, with positions in characters."""
    at, owner, place = templates.pointers(block.hash)
    text = np.searchsorted(block.splits, at, "right") - 1
    inside = at + RUN_WORDS <= block.splits[text + 1]
    at, owner, place, text = at[inside], owner[inside], place[inside], text[inside]
    found = [[] for _ in block.bounds[1:]]
    for t in np.unique(text).tolist():
        own = slice(*np.searchsorted(text, [t, t + 1]))
        a, b = block.splits[t], block.splits[t + 1]
        licenses = licenses_in(block.hash[a:b], templates, at[own] - a, owner[own], place[own])
        if licenses:
            chars = np.cumsum(np.concatenate([[0], (block.data[block.bounds[t]:block.bounds[t + 1]] & 0xC0) != 0x80]))
            found[t] = [{"license": templates.names[i], "start": chars[block.start[a + start] - block.bounds[t]],
                         "end": chars[block.end[a + end - 1] - block.bounds[t]], "similarity": similarity} for start, end, i, similarity in licenses]
    return found


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``found`` licenses of every document in order: license, start, end and similarity."""
    texts, wordings = list(full_texts()), list(notices())
    found_type = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("similarity", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(texts, wordings)
        for batch in batches:
            for block in word_blocks(batch.column("text"), PUNCTUATED):
                found = block_licenses(block, templates)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, len(found)), pa.array(found, found_type)], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, found array<struct<license:string,start:int,end:int,similarity:double>>")


def licenses_at(spark: SparkSession, root: str) -> DataFrame:
    """Number, distinct names and spans of the licenses in every document of the ``documents`` table."""
    found = find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.size("found").cast("long").alias("n_licenses"),
                        F.array_join(F.array_sort(F.array_distinct("found.license")), ",").alias("licenses"), F.col("found").alias("spans"))
