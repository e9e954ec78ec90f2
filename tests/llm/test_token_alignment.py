"""Token alignment against a plain version that compares every token with every other."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm import tokenalign

# Made-up texts: odd white space, a piece's space sign, special strings, several scripts, repeated and missing texts.
TEXTS = ["the quick brown fox", "the quick brown fox", "", None, " ", "  two  blanks ", "tab\tline\nnext \n x", "underline ▁ sign", "<|endoftext|> <s> </s> <unk>",
         "<0x41> naïve café", "日本語 text \U0001f600 ok", "it's they'll 12,345.678 !!! ...", "x" * 500 + " " + "ab " * 300, "a b 　c", "\x00 control \x1c x"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text, left, right):
    """Groups and links of one text from all pairs of its tokens."""
    whole = (" " + (text or "")).encode()
    if not text:
        return 0, 0, "", []
    symbols = tokenalign.byte_symbols()
    a = [(i, bytes(symbols[c] for c in left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()) for i in right.encode(text) for p in [right.id_to_piece(i)]]
    if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return 0, 0, "", []

    def ranges(tokens):
        at, out = 0, []
        for i, token in tokens:
            out.append((i, at, at + len(token)))
            at += len(token)
        return out

    a, b = ranges(a), ranges(b)
    links = [(i, j) for i, a0, a1 in a for j, b0, b1 in b if a0 < b1 and b0 < a1]
    groups, start = [], 0
    for end in sorted({x[2] for x in a} & {x[2] for x in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        start = end
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_all_pairs(spark, files, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, links string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in tokenalign.token_alignment_at(spark, str(tmp_path), *files).collect()}
    left, right = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    left.encode_special_tokens = True
    plain = [plain_alignment(t, left, right) for t in TEXTS]
    held = Counter(link for *_, links in plain for link in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    assert len(got) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_links) == (n_a, n_b, len(links)), TEXTS[i]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert r.count_sum == sum(held[x] for x in links)
        assert r.n_best == sum(held[x] == most[x[0]] for x in links)
    assert plain[7][0] == 0 and plain[4][0] > 0  # a text with the space sign is lost, a blank one isn't


def test_memory_limit_changes_nothing(files, monkeypatch):
    texts = [t for t in TEXTS if t] * 2
    aligner = tokenalign.Aligner(tokenalign.ByteLevel(files[0]), tokenalign.SentencePieces(files[1]))
    together = aligner.align(texts)
    monkeypatch.setattr(tokenalign, "REMEMBERED", 3)
    for i, text in enumerate(texts):
        sizes, groups, links = aligner.align([text])
        assert (sizes[0] == together[0][i]).all() and groups[0] == together[1][i]
        assert all((x == y).all() for x, y in zip(links[0], together[2][i]))


def test_empty_table(spark, files, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert tokenalign.token_alignment_at(spark, str(tmp_path), *files).collect() == []
