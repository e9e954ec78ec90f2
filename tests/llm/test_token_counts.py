"""Token counts of texts and prefixes against the tokenizer library."""

from __future__ import annotations

import os
import random

import pytest

from shelfcast.llm import tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = ["", "  he'll say it's\tfine, isn't it?  ", "x<|endoftext|>y <|startoftext", "ÉCOLE'S été éa \xa0x 日本語テキスト", "deadbeef123!!' abc..def--",
         "a\x1cb " * 50, "antidisestablishmentarianism " * 3]


def test_every_prefix_matches_the_library(path):
    counter = tokens.PrefixCounter(tokens.read_spec(path))
    rng = random.Random(3)
    made_up = ["".join(rng.choice("aeinorst'!7é") for _ in range(rng.randint(1, 25))) for _ in range(200)]
    for text in TEXTS + [" ".join(made_up)]:
        table = counter.table(text.encode())
        assert table.tolist() == counter.encoded([text[:n] for n in range(len(text) + 1)])


def test_budgets(spark, path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None, "word " * 5000, "q" * 30000])], "doc_id long, text string")
    counter = tokens.PrefixCounter(tokens.read_spec(path))
    rows = {r["doc_id"]: r for r in tokens.count_tokens(docs, path, budget=7).collect()}
    for doc in docs.collect():
        text, row = doc["text"] or "", rows[doc["doc_id"]]
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), counter.encoded([text])[0])
        assert row["over_limit"] == (row["n_tokens"] > 7)
        assert counter.encoded([text[:row["fit_chars"]]])[0] <= 7
        assert row["fit_chars"] == len(text) or min(counter.encoded([text[:row["fit_chars"] + k] for k in (1, 2)])) > 7
    tables = {r["doc_id"]: r["counts"] for r in tokens.prefix_tables(docs.where("doc_id < 7"), path).collect()}
    assert all(tables[i][-1] == rows[i]["n_tokens"] and len(tables[i]) == len(t) + 1 for i, t in enumerate(TEXTS))


def test_tokenizers_with_white_space_tokens_are_refused():
    with pytest.raises(ValueError):
        tokens.PrefixCounter(tokens.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
