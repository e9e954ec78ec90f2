"""Language identification with one character language model per language.

The models are interpolated Kneser-Ney over runs of four characters, trained
on counts of the whole training corpus and kept in sorted arrays.  A text gets
the language with the lowest cross-entropy per character; texts that no model
explains as well as its own training texts are marked as rejected.

Every run counts, however rare.  The arrays are stored in parts by the runs'
third character: all that the probability of a run depends on, but for the
frequency of single characters, lies in the same part.  Tasks hold one part
at a time.

Letters count in lower case, and everything between them as one boundary.

Defined results for odd input: a text that is null or has no letter is
``und`` with score 0, and so is every text if nothing could be learned; ties
go to the first language by name; repeated rows count repeatedly in training
and get equal results; an empty table gives an empty result; further columns
are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from io import BytesIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.parts import read_part, store_parts
from shelfcast.llm.wordhash import byte_blocks
from shelfcast.operators.joins import join_small
from shelfcast.session import cut_lineage

ORDER = 4
DISCOUNT = 0.75
# Size of a part of the models: runs times languages.  A part has all runs of at least one third character.
PART_CELLS = 8_000_000
# Bytes of text whose runs a task holds while it goes through the parts.
GROUP_BYTES = 8 << 20
# Share of a language's training texts that rejection may cost.
REJECTED_SHARE = 0.001


def letter_table() -> np.ndarray:
    """Lower-case code of every letter of the basic plane; 0 for all else."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint64)


def code_points(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Code points of the UTF-8 characters that start at ``lead``."""
    after = np.concatenate([data, np.zeros(3, np.uint8)])
    first, tail = data[lead].astype(np.uint32), [after[lead + k].astype(np.uint32) & 0x3F for k in (1, 2, 3)]
    return np.select([first < 0x80, first < 0xE0, first < 0xF0],
                     [first, (first & 0x1F) << 6 | tail[0], (first & 0x0F) << 12 | tail[0] << 6 | tail[1]],
                     (first & 0x07) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2])


def character_runs(table: np.ndarray, bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four characters of a block, 16 bits each, and where those of each text start (and the last end)."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = code_points(data, lead)
    letters = table[points & 0xFFFF]
    beyond = np.flatnonzero(points > 0xFFFF)
    letters[beyond] = [hash(chr(min(c, 0x10FFFF)).lower()) % 0xFFFF + 1 if chr(min(c, 0x10FFFF)).isalpha() else 0 for c in points[beyond].tolist()]
    kept = np.ones(len(letters), bool)
    kept[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
    starts = np.searchsorted(lead[kept], bounds)
    padded = np.insert(letters[kept], np.repeat(starts, ORDER), 0)
    texts = starts + ORDER * np.arange(1, len(starts) + 1)  # where each text starts in ``padded``
    runs = padded[3:] | padded[2:-1] << np.uint64(16) | padded[1:-2] << np.uint64(32) | padded[:-3] << np.uint64(48)
    real = np.flatnonzero((runs & np.uint64(0xFFFFFFFF)) != 0)  # two boundaries in a row lie between texts
    return runs[real], np.searchsorted(real + 3, texts)


def run_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``run``, ``n``: how often each run of characters occurs in all texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for batch in batches:
            langs, parts = np.array(batch.column("lang").to_pylist(), object), defaultdict(list)
            for first, bounds, data in byte_blocks(batch.column("text")):
                runs, splits = character_runs(table, bounds, data)
                own = np.repeat(langs[first:first + len(bounds) - 1], np.diff(splits))
                for lang in set(langs[first:first + len(bounds) - 1]):
                    parts[lang].append(np.unique(runs[own == lang], return_counts=True))
            for lang, found in parts.items():
                runs, at = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in found]), len(runs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(n)], ["lang", "run", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def discounted(at: np.ndarray, lang: np.ndarray, n: np.ndarray, keys: np.ndarray, langs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discounted share of every key after its context; the contexts; and what each leaves to the next shorter runs."""
    counts = np.zeros((len(keys), langs))
    counts[at, lang] = n
    heads, head = np.unique(keys >> np.uint64(16), return_inverse=True)
    total, kinds = np.zeros((2, len(heads), langs))
    np.add.at(total, head, counts)
    np.add.at(kinds, head, counts > 0)
    unseen = total == 0
    total[unseen] = 1
    return np.maximum(counts - DISCOUNT, 0) / total[head], heads, np.where(unseen, 1, DISCOUNT * kinds / total)


class Letters:
    """Probability of single characters per language, the shortest runs of all models."""

    def __init__(self, letters: np.ndarray, lang: np.ndarray, n: np.ndarray, langs: int):
        self.keys, at = np.unique(letters, return_inverse=True)
        share, _, rest = discounted(at, lang, n, self.keys, langs)
        self.unseen = (rest[0] if len(rest) else np.ones(langs)) / (len(self.keys) + 1)
        self.known = share + self.unseen

    def chances(self, runs: np.ndarray) -> np.ndarray:
        return look_up(self.keys, self.known, runs & np.uint64(0xFFFF), self.unseen)


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float | np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(default, (len(wanted), values.shape[1]))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], default)


def model_arrays(lang: np.ndarray, runs: np.ndarray, n: np.ndarray, letters: Letters) -> dict[str, np.ndarray]:
    """Sorted arrays of one part: shares and contexts per length of run, and the cost of each run that is known."""
    arrays, known, langs = {}, np.unique(runs), len(letters.unseen)
    for order in range(ORDER, 1, -1):
        keys, at = np.unique(runs, return_inverse=True)
        share, heads, rest = discounted(at, lang, n, keys, langs)
        arrays |= {f"keys{order}": keys, f"share{order}": share, f"heads{order}": heads, f"rest{order}": rest}
        # The next shorter runs count in how many different ways they are preceded.
        (lang, runs), n = np.unique(np.stack([lang.astype(np.uint64), runs & np.uint64((1 << 16 * (order - 1)) - 1)]), axis=1, return_counts=True)
        lang = lang.astype(int)
    arrays |= {"known": known, "cost": -np.log(chances(arrays, letters, known)).astype(np.float32)}
    del arrays[f"keys{ORDER}"], arrays[f"share{ORDER}"]  # these are in ``cost``
    return arrays


def chances(arrays: dict[str, np.ndarray], letters: Letters, runs: np.ndarray) -> np.ndarray:
    """Probability of each run's last character after the ones before it, per language."""
    chance = letters.chances(runs)
    for order in range(2, ORDER + 1):
        short = runs & np.uint64((1 << 16 * order) - 1)
        chance = look_up(arrays[f"heads{order}"], arrays[f"rest{order}"], short >> np.uint64(16), 1) * chance
        if f"keys{order}" in arrays:
            chance = chance + look_up(arrays[f"keys{order}"], arrays[f"share{order}"], short, 0)
    return chance


def costs(arrays: dict[str, np.ndarray], letters: Letters, runs: np.ndarray) -> np.ndarray:
    """Negative log probabilities; only runs that no language has are worked out anew."""
    at = np.minimum(np.searchsorted(arrays["known"], runs), len(arrays["known"]) - 1)
    found = arrays["cost"][at]
    new = np.flatnonzero(arrays["known"][at] != runs)
    found[new] = -np.log(chances(arrays, letters, runs[new]))
    return found


@lru_cache(maxsize=1)
def read_arrays(path: str, part: int) -> dict[str, np.ndarray]:
    with np.load(BytesIO(read_part(path, part)["arrays"][0].as_py())) as stored:
        return dict(stored)


@dataclass
class Models:
    """Names of the languages, their single characters, and where the parts lie; ``part_of`` has the part of each third character."""

    names: list[str]
    letters: Letters | None = None
    path: str = ""
    part_of: np.ndarray | None = None


def train(docs: DataFrame) -> Models:
    """Models of all non-null languages in ``docs``; the driver sees counts of single characters only."""
    counts = cut_lineage(run_counts(docs.where("lang IS NOT NULL")))
    names = sorted(r[0] for r in counts.select("lang").distinct().collect())
    if not names:
        return Models([])
    number = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("lang")).cast("int") - 1
    third = F.shiftright("run", 16).bitwiseAND(F.lit(0xFFFF)).cast("int")
    counts = counts.select(number.alias("lang"), "run", "n", third.alias("third"))
    single = counts.select("lang", F.col("run").bitwiseAND(F.lit(0xFFFFFFFF)).alias("pair")).distinct().groupBy(
        "lang", F.col("pair").bitwiseAND(F.lit(0xFFFF)).alias("letter")).count().toPandas()
    letters = Letters(single["letter"].to_numpy(np.int64).view(np.uint64), single["lang"].to_numpy(), single["count"].to_numpy(), len(names))
    sizes = counts.groupBy("third").count().orderBy("third").toPandas()
    part_of = np.zeros(1 << 16, int)
    part_of[sizes["third"]] = np.unique(np.cumsum(sizes["count"]) * len(names) // PART_CELLS, return_inverse=True)[1]
    spread = counts.sparkSession.createDataFrame([(int(c), int(part_of[c])) for c in sizes["third"]], "third int, part int")

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        stored = BytesIO()
        np.savez(stored, **model_arrays(part["lang"].to_numpy(), part["run"].to_numpy().view(np.uint64), part["n"].to_numpy(), letters))
        return pd.DataFrame({"part": [key[0]], "arrays": [stored.getvalue()]})

    parts = counts.join(F.broadcast(spread), "third").select("part", "lang", "run", "n")
    return Models(names, letters, store_parts(parts.groupBy("part").applyInPandas(build, "part int, arrays binary"), "language-models"), part_of)


def text_costs(models: Models, blocks: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Summed costs of the runs of each text and language, per block of runs and where each text's runs start."""
    sums = [np.zeros((len(splits) - 1, len(models.names))) for _, splits in blocks]
    parts = [models.part_of[(runs >> np.uint64(16) & np.uint64(0xFFFF)).astype(int)] for runs, _ in blocks]
    for part in range(models.part_of.max() + 1):
        arrays = read_arrays(models.path, part)
        for total, own, (runs, splits) in zip(sums, parts, blocks):
            chosen = np.flatnonzero(own == part)
            running = np.concatenate([np.zeros((1, total.shape[1])), np.cumsum(costs(arrays, models.letters, runs[chosen]), 0, dtype=float)])
            total += np.diff(running[np.searchsorted(chosen, splits)], axis=0)
    return sums


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (probability of the language) and ``entropy`` per character of every document."""
    names = np.array([*models.names, "und"], object)

    def verdicts(ids: pa.Array, blocks: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        length = np.concatenate([np.diff(splits) for _, splits in blocks])
        if models.names:
            mean = np.concatenate(text_costs(models, blocks)) / np.maximum(length, 1)[:, None]
            letters = [np.concatenate([[0], np.cumsum((runs & np.uint64(0xFFFF)) != 0)])[splits] for runs, splits in blocks]
            best = np.where(np.concatenate([np.diff(n) for n in letters]) > 0, mean.argmin(1), len(models.names))
            entropy = mean.min(1)
            # Neighbouring characters aren't independent, so long texts count as 50 characters.
            chance = 1 / np.exp(-(mean - entropy[:, None]) * np.minimum(length, 50)[:, None]).sum(1)
        else:
            best, entropy, chance = (np.zeros(len(length), t) for t in (int, float, float))
        none = best == len(models.names)
        return pa.RecordBatch.from_arrays([ids, pa.array(names[best], pa.string()), pa.array(np.where(none, 0.0, chance)), pa.array(entropy, mask=none)],
                                          ["doc_id", "lang_pred", "score", "entropy"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for batch in batches:
            start, size, blocks = 0, 0, []
            for first, bounds, data in byte_blocks(batch.column("text")):
                if blocks and size + len(data) > GROUP_BYTES:
                    yield verdicts(batch.column("doc_id").slice(start, first - start), blocks)
                    start, size, blocks = first, 0, []
                blocks.append(character_runs(table, bounds, data))
                size += len(data)
            if blocks:
                yield verdicts(batch.column("doc_id").slice(start), blocks)

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, entropy double")


def language_at(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of the ``documents`` table; learns from three quarters of them, chosen by a checksum of ``doc_id``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = cut_lineage(identify(docs, train(docs.where(~held_out)))).withColumn("held_out", held_out)
    usual = found.where(~F.col("held_out")).groupBy("lang_pred").agg(F.percentile_approx("entropy", 1 - REJECTED_SHARE, 10_000).alias("limit"))
    return join_small(found, usual, "lang_pred").select(
        "doc_id", "held_out", "lang_pred", "score", F.coalesce(F.col("entropy") > F.col("limit"), F.col("entropy").isNull()).alias("rejected"))
