"""Whole-table results against plain-Python statements of the same rules."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quarry.plans import ranking, threads, words

STRIP = "".join(chr(c) for c in range(0x21))
INT = re.compile(r"[+-]?[0-9]+")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def column(root, table, name):
    return pq.read_table(f"{root}/{table}.parquet", columns=[name]).column(name).to_pylist()


def test_word_count(spark, root):
    want = Counter()
    for line in column(root, "corpus_lines", "value"):
        for piece in line.split(" "):
            word = piece.strip(STRIP).lower()
            if word and word != "the":
                want[word] += 1
    got = {r.word: r.n for r in words.word_count(spark, root).collect()}
    assert got == dict(want)


def parse_posting(line):
    if line is None:
        return None
    if line.endswith("\r"):
        line = line[:-1]
    f = line.split(",")
    if len(f) < 5:
        return None

    def num(s, bits):
        return INT.fullmatch(s) is not None and -(2 ** (bits - 1)) <= int(s) < 2 ** (bits - 1)

    if not (num(f[0], 32) and num(f[1], 64) and num(f[4], 64)):
        return None
    if not all(x == "" or num(x, 64) for x in (f[2], f[3])):
        return None

    def opt(s):
        return int(s) if s else None

    tag = f[5] if len(f) > 5 and f[5] != "" else None
    return (int(f[0]), int(f[1]), opt(f[2]), opt(f[3]), int(f[4]), tag)


def test_posting_lines(spark, root):
    want = Counter(p for p in map(parse_posting, column(root, "posting_lines", "line")) if p)
    got = Counter(tuple(r) for r in threads.ingest_postings(spark, root).collect())
    assert got == want


def parse_dump(line):
    i = line.find("</title><text>")
    if i < 14 or i + 14 > len(line) - 16:
        return None
    return (line[14:i], line[i + 14:len(line) - 16])


def test_article_dump_and_ranking(spark, root):
    articles = [a for a in map(parse_dump, column(root, "article_dump", "line")) if a]
    got = Counter(tuple(r) for r in ranking.ingest_articles(spark, root).collect())
    assert got == Counter(articles)
    terms = column(root, "vocabulary", "term")
    pos = column(root, "vocabulary", "pos")
    counts = {t: sum(t in text.split(" ") for _, text in articles) for t in terms}
    order = sorted(zip(terms, pos), key=lambda tp: (-counts[tp[0]], -tp[1]))
    want = [(t, counts[t], i) for i, (t, _) in enumerate(order, start=1)]
    assert sorted(tuple(r) for r in ranking.rank_terms_job(spark, root).collect()) == sorted(want)
