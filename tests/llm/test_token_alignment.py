"""Aligned tokens against the tokenizers' own libraries, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from quarry.llm import token_alignment as ta

TEXTS = ["Plain words, repeated words.", "Plain words, repeated words.", "", None, "über  zwei   Leerzeichen ", " leading",
         "a\n b\n \nc \n d", "日本語 und emoji 🙂🙂", "<s> <|endoftext|> <0x41>", "tab\tand   hard space", "▁ marks", "x",
         "=" * 700, "word and " * 120_000]


@pytest.fixture(scope="module")
def files():
    return ta.read_tokenizer("byte_bpe_50k.json"), ta.read_tokenizer("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def groups():
    """(A ids, B ids) of every group of every text, found by walking over both libraries' tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    out = []
    for text in TEXTS:
        a, b, own, i, j = [], [], [], 0, 0
        if text:
            a, b = bpe.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        ends_a = np.cumsum([len(bpe.id_to_token(x)) for x in a])
        ends_b = np.cumsum([1 if model.is_byte(x) else len(model.id_to_piece(x).replace("▁", " ").encode()) for x in b])
        if not text or ends_a[-1] != ends_b[-1]:
            out.append([])
            continue
        common = set(ends_b.tolist())
        place = {int(e): k + 1 for k, e in enumerate(ends_b)}
        for k, e in enumerate(ends_a.tolist(), 1):
            if e in common:
                own.append((a[i:k], b[j:place[e]]))
                i, j = k, place[e]
        out.append(own)
    return out


def test_shared_cuts_are_the_common_values():
    rng = np.random.default_rng(2)
    for n, m, limit in ((0, 4, 9), (4, 0, 9), (1, 1, 2), (50, 40, 60), (900, 20, 5000), (300, 300, 301), (400, 400, 10 ** 6)):
        for _ in range(10):
            a, b = np.unique(rng.integers(0, limit, n)), np.unique(rng.integers(0, limit, m))
            at_a, at_b = ta.shared_cuts(a, b)
            assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_groups_of_every_text(spark, files, groups):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string")
    listed = {r.doc_id: r.groups for r in ta.token_groups(docs.repartition(2), *files).collect()}
    text = lambda ids: ",".join(map(str, ids))
    assert listed == {i: ";".join(f"{text(a)}|{text(b)}" for a, b in own) for i, own in enumerate(groups)}


@pytest.mark.parametrize("block_bytes", [1, 60, 1 << 22])
def test_documents_rated_by_all_links(spark, files, groups, block_bytes):
    ids = [*range(len(TEXTS) - 1), None]
    docs = spark.createDataFrame(list(zip(ids, TEXTS)), "doc_id long, text string").repartition(3)
    blocks = ta.aligned_blocks(docs, *files, block_bytes)
    pairs = ta.pair_counts(blocks)
    uses = [Counter() for _ in groups]
    for used, own in zip(uses, groups):
        for a, b in own:
            for (x, n), (y, m) in ((p, q) for p in Counter(a).items() for q in Counter(b).items()):
                used[x, y] += n * m
    held = Counter(p for used in uses for p in used)
    most: dict[int, int] = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    assert {(r.a, r.b): (r.documents, r.best) for r in pairs.collect()} == {
        (x, y): (n, n == most[x]) for (x, y), n in held.items()}
    got = {r.doc_id: tuple(r)[1:] for r in ta.rate_documents(blocks, pairs).collect()}
    text = lambda i: ",".join(map(str, i))
    for i, own, used in zip(ids, groups, uses):
        listed = ";".join(f"{text(a)}|{text(b)}" for a, b in own)
        assert got[i] == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), used.total(),
            sum(n for p, n in used.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in used.items()),
            hashlib.sha256(listed.encode()).hexdigest() if own else "")


def test_empty_table(spark, files):
    blocks = ta.aligned_blocks(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert ta.rate_documents(blocks, ta.pair_counts(blocks)).count() == 0
