"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

Word trigrams of the test items are looked up in every training text. An item's
seeds are those of its trigrams that fewest documents hold, so common phrases
start no alignment. Where a seed hits, the item is aligned with the passage
around it, which scores exact, edited and paraphrased copies alike.

Items are handled in blocks of bounded size, each compared with all documents in
passes without a shuffle of texts. Words are lower-cased letters and digits, so
case and punctuation don't matter. Null, empty and very short texts and items
match nothing; repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import BATCH_LIMIT, read_documents, session_settings
from quarry.llm.word_hash import PLAIN_WORDS, HashSet, hash_buffer, hash_texts, ngrams
from quarry.sources.tables import read_table

SEED_WORDS = 3
# Test items compared in one pass over the documents.
BLOCK_ITEMS = 5000
MATCH, MISMATCH, GAP = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """(best local alignment score, end of that alignment in ``passage``)."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + steps) - steps  # gaps along the passage
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _passages(at: np.ndarray, size: int, n_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of the text around hits closer than the item's size."""
    for hits in np.split(at, np.flatnonzero(np.diff(at) > size) + 1):
        yield max(0, int(hits[0]) - size), min(n_words, int(hits[-1]) + SEED_WORDS + size)


def _grams(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts as (first, words, offsets, trigrams); trigrams may span two texts."""
    for first, words, offsets in hash_texts([t.translate(PLAIN_WORDS) for t in texts]):
        yield first, words, offsets, ngrams(words, SEED_WORDS)


def _inside(at: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text of each hit, and which hits lie in one text."""
    text = np.searchsorted(offsets, at, side="right") - 1
    return text, at + SEED_WORDS <= offsets[text + 1]


def _document_frequency(rows: DataFrame, grams: HashSet) -> np.ndarray:
    """Number of documents that hold each trigram of the block."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df = np.zeros(len(grams.values), np.int64)
        for b in batches:
            for _, _, offsets, found in _grams([t or b"" for t in b["text"]]):
                at, index = grams.find(found)
                text, whole = _inside(at, offsets)
                df += np.bincount(np.unique(np.stack([text[whole], index[whole]]), axis=1)[1],
                                  minlength=len(df))
        some = np.flatnonzero(df)
        yield pd.DataFrame({"gram": some, "df": df[some]})

    out = np.zeros(len(grams.values), np.int64)
    counts = rows.select("text").mapInPandas(counted, "gram long, df long").groupBy("gram").agg(F.sum("df").alias("df"))
    with session_settings(rows.sparkSession, BATCH_LIMIT):
        for r in counts.collect():  # a row per trigram of the block at most
            out[r.gram] = r.df
    return out


def _leaks_of_block(rows: DataFrame, items: list[tuple[int, bytes]], min_score: float,
                    rare_share: float) -> DataFrame | None:
    words = [(i, hash_buffer((t or b"").translate(PLAIN_WORDS))[0]) for i, t in items]
    words = [(i, w) for i, w in words if len(w) >= SEED_WORDS]
    if not words:
        return None
    grams = HashSet(np.concatenate([ngrams(w, SEED_WORDS) for _, w in words]))
    df = _document_frequency(rows, grams)
    pairs = []
    for k, (_, w) in enumerate(words):
        own = np.unique(np.searchsorted(grams.values, ngrams(w, SEED_WORDS)))
        limit = np.quantile(df[own], rare_share, method="higher")
        pairs += [(g, k) for g in own[df[own] <= limit]]
    seed, item = np.array(sorted(pairs)).T  # items by seed
    seeds = HashSet(grams.values[seed])
    first = np.searchsorted(seed, np.searchsorted(grams.values, seeds.values))
    count = np.diff(np.append(first, len(seed)))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, out = b["doc_id"].to_numpy(), []
            for start, text_words, offsets, found in _grams([t or b"" for t in b["text"]]):
                at, index = seeds.find(found)
                text, whole = _inside(at, offsets)
                at, index, text = at[whole], index[whole], text[whole]
                n = count[index]  # a row per hit and item that has the seed
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                hits = pd.DataFrame({"text": np.repeat(text, n), "at": np.repeat(at, n),
                                     "item": item[np.repeat(first[index], n) + within]})
                for (t, k), group in hits.groupby(["text", "item"])["at"]:
                    own, (item_id, wanted) = text_words[offsets[t]:offsets[t + 1]], words[k]
                    best = (0, 0, 0)
                    for lo, hi in _passages(group.to_numpy() - offsets[t], len(wanted), len(own)):
                        score, end = align(wanted, own[lo:hi])
                        if score > best[0]:
                            back = align(wanted[::-1], own[lo:lo + end][::-1])[1]
                            best = (score, lo + end - back, lo + end)
                    if best[0] >= min_score * MATCH * len(wanted):
                        out.append((ids[start + t], item_id, best[0] / (MATCH * len(wanted)), best[1], best[2]))
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "score", "first_word", "end_word"])

    return rows.mapInPandas(aligned, "doc_id long, item_id long, score double, first_word long, end_word long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, rare_share: float = 0.75,
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word) for each test item a document repeats.

    ``score`` is the alignment score over that of an exact copy; the words
    ``first_word`` to ``end_word`` of the document hold the copy.
    ``rare_share`` is the share of an item's trigrams, rarest first, that
    serve as seeds.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator()
    out = rows.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, score double, first_word long, end_word long")
    while block := [(r.item_id, bytes(r.text or b"")) for r in islice(items, block_items)]:
        if (leaks := _leaks_of_block(rows, block, min_score, rare_share)) is not None:
            out = out.union(leaks)
    return out


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, exact or edited."""
    return find_leaks(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
