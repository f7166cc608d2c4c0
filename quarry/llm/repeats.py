"""Removal of long word sequences that an earlier document already has.

Texts are parsed by recompression: in each round, runs of equal symbols and then
pairs of neighbouring symbols become one new symbol, named by a hash of its
parts. Names and pairing depend on the symbols alone, so all tasks agree on them
without exchanging a dictionary, and equal substrings get equal symbols except
near their ends. Each symbol keeps the range of words its existence depends on;
if that range lies inside a window of words, every other copy of the window has
the same symbol.

Every window is served by one of its highest such symbols. Symbols that different texts
share reveal the long repeats; only windows around them are hashed and compared.

Documents with the same words are represented by the one with the smallest id.
Null and empty texts have no words and lose none; texts shorter than a window
are kept whole; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import read_documents, written
from quarry.llm.word_hash import combine, hash_texts, mix

WINDOW = 50
ROUNDS = 7
RUN_ROUNDS = (0, 3)

Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def parse(words: np.ndarray, offsets: np.ndarray, rounds: int = ROUNDS) -> list[Level]:
    """(name, low, high) of the symbols after each round; level 0 holds the words.

    A symbol exists because of the words ``low`` to ``high - 1``. At a text's
    ends that range reaches past the text, so no window contains it.
    """
    name, low = words, np.arange(len(words))
    high = low + 1
    begins = np.zeros(len(words) + 1, dtype=bool)  # symbol is the first of its text
    begins[offsets] = True
    levels = [(name, low, high)]

    def around() -> tuple[np.ndarray, np.ndarray]:
        """Dependencies with the left and with the right neighbour."""
        left, right = low - 1, high + 1
        left[1:] = np.where(begins[1:-1], left[1:], low[:-1])
        right[:-1] = np.where(begins[1:-1], right[:-1], high[1:])
        return np.minimum(left, low), np.maximum(right, high)

    for r in range(rounds):
        if not len(name):
            break
        if r in RUN_ROUNDS:
            left, right = around()
            head = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | begins[1:-1]))
            size = np.diff(np.append(head, len(name)))
            run = combine(name[head], size.astype(np.uint64))
            name = np.where(size > 1, run, name[head])
            low, high, begins = left[head], right[head + size - 1], np.append(begins[head], True)
        left, right = around()
        second = (mix(name ^ np.uint64(r + 1)) & np.uint64(1)).astype(bool)
        pair = np.append(~second[:-1] & second[1:] & ~begins[1:-1], False)
        keep = np.append(True, ~pair[:-1])
        partner = np.minimum(np.arange(len(name)) + 1, len(name) - 1)
        new_low = np.where(second, left, low)
        new_high = np.where(pair, high[partner], np.where(second, high, right))
        merged = name.copy()
        merged[pair] = combine(name[pair], name[partner[pair]])
        name, low, high = merged[keep], new_low[keep], new_high[keep]
        begins = np.append(begins[:-1][keep], True)
        levels.append((name, low, high))
    return levels


def _smallest(name: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Index of the smallest name in each range ``start`` to ``end - 1``."""
    table, size = [np.arange(len(name))], 1
    while 2 * size <= (end - start).max():
        a, b = table[-1][:-size], table[-1][size:]
        table.append(np.where(name[a] <= name[b], a, b))
        size *= 2
    out, level = np.empty(len(start), np.int64), np.log2(end - start).astype(np.int64)
    for k, best in enumerate(table):
        at = np.flatnonzero(level == k)
        a, b = best[start[at]], best[end[at] - (1 << k)]
        out[at] = np.where(name[a] <= name[b], a, b)
    return out


def anchors(words: np.ndarray, offsets: np.ndarray, window: int = WINDOW,
            rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, first window, last window) of the symbols that serve the windows.

    A window, named by its first word, is served by the smallest name among the
    symbols it contains at the highest level that has any. That choice depends
    on the window's own words alone, so equal windows are served by equal
    symbols.
    """
    waiting = np.zeros(len(words) + 1, dtype=np.int64)
    sizes = np.diff(offsets)
    np.add.at(waiting, offsets[:-1][sizes >= window], 1)
    np.add.at(waiting, offsets[1:][sizes >= window] - window + 1, -1)
    waiting, out = np.flatnonzero(np.cumsum(waiting)), []
    for level, (name, low, high) in reversed(list(enumerate(parse(words, offsets, rounds)))):
        if not len(waiting):
            break
        fits = high - low <= window
        name, low, high = name[fits], low[fits], high[fits]
        start, end = np.searchsorted(low, waiting), np.searchsorted(high, waiting + window, side="right")
        served = start < end
        if served.any():
            at, chosen = waiting[served], _smallest(name, start[served], end[served])
            picked = name[chosen]
            change = np.flatnonzero(np.append(True, (picked[1:] != picked[:-1]) | (np.diff(at) != 1)))
            out.append((combine(picked[change], np.full(len(change), level, np.uint64)),
                        at[change], at[np.append(change[1:], len(at)) - 1]))
        waiting = waiting[~served]
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    name, first, last = zip(*out)
    return np.concatenate(name), np.concatenate(first), np.concatenate(last)


def window_hashes(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Hash of the window that starts at each word, built from powers of two."""
    out, power, size, done = None, words, 1, 0
    n = len(words) - window + 1
    while done < window:
        if window & size:
            part = power[done:done + n]
            out = part if out is None else combine(out, part)
            done += size
        power, size = combine(power[:-size], power[size:]) if len(power) > size else power[:0], size * 2
    return out


def _sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _parsed(rows: DataFrame, window: int) -> DataFrame:
    """Per document: word count, digest of its words and its symbols with their windows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [t or b"" for t in b["text"]]
            for start, words, offsets in hash_texts(texts):
                name, first, last = anchors(words, offsets, window)
                order = np.argsort(first, kind="stable")
                name, first, last = name[order].view(np.int64), first[order], last[order]
                cut, n = np.searchsorted(first, offsets), len(offsets) - 1
                parts = [slice(cut[i], cut[i + 1]) for i in range(n)]
                yield pd.DataFrame({
                    "doc_id": b["doc_id"].iloc[start:start + n], "n_words": np.diff(offsets),
                    "digest": [_sha256(t.split()) for t in texts[start:start + n]],
                    "symbol": [name[p] for p in parts],
                    "first": [(first[p] - o).astype(np.int32) for p, o in zip(parts, offsets)],
                    "last": [(last[p] - o).astype(np.int32) for p, o in zip(parts, offsets)]})

    return rows.mapInPandas(run, "doc_id long, n_words long, digest string, symbol array<long>, "
                                 "first array<int>, last array<int>")


def _windows(found: DataFrame, window: int) -> DataFrame:
    """(window, doc_id, at) for the windows in each document's ranges."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts, ids = b["text"].tolist(), b["doc_id"].to_numpy()
            for start, words, offsets in hash_texts(texts):
                change = np.zeros(len(words) + 2, np.int64)
                for i, o in enumerate(offsets[:-1]):
                    np.add.at(change, np.asarray(b["firsts"].iloc[start + i]) + o, 1)
                    np.add.at(change, np.asarray(b["lasts"].iloc[start + i]) + o + 1, -1)
                at = np.flatnonzero(np.cumsum(change) > 0)
                text = np.searchsorted(offsets, at, side="right") - 1
                yield pd.DataFrame({"window": window_hashes(words, window)[at].view(np.int64),
                                    "doc_id": ids[start + text], "at": (at - offsets[text]).astype(np.int32)})

    return found.mapInPandas(run, "window long, doc_id long, at int")


def _cleaned(rows: DataFrame, window: int) -> DataFrame:
    """Documents without the words that their repeated windows cover."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc_id, text, at in zip(b["doc_id"], b["text"], b["repeated"]):
                words = np.array(text.split(), dtype=object)
                change, at = np.zeros(len(words) + 1, np.int64), np.asarray(at)
                change[at] += 1
                change[at + window] -= 1
                kept = words[np.cumsum(change)[:-1] == 0].tolist()
                out.append((doc_id, len(words) - len(kept), _sha256(kept), b" ".join(kept).decode("utf-8", "replace")))
            yield pd.DataFrame(out, columns=["doc_id", "n_removed", "kept_sha256", "kept_text"])

    return rows.mapInPandas(run, "doc_id long, n_removed long, kept_sha256 string, kept_text string")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What stays of each document once repeats of ``window`` words or more are gone.

    A word is removed when it lies in a window that also starts in a document
    with a smaller doc_id. Returns doc_id, n_words, n_removed, kept_sha256
    (of the kept words joined by single spaces), copy_of (the smallest doc_id
    with the same words, if another) and kept_text (only for documents that
    lost some of their words).
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    parsed = written(_parsed(rows, window), "parsed_documents")
    originals = (parsed.where(F.col("n_words") >= window).groupBy("digest")
                 .agg(F.min("doc_id").alias("original")))
    uses = parsed.select("doc_id", F.xxhash64("digest").alias("text_key"),
                         F.inline(F.arrays_zip("symbol", "first", "last")))
    shared = (uses.groupBy("symbol").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"),
                                         F.min("doc_id").alias("earliest"))
              .where("a < b").select("symbol", "earliest"))
    later = F.col("doc_id") > F.col("earliest")  # only such documents can lose words
    ranges = (uses.join(shared, "symbol").groupBy("doc_id")
              .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"),
                   F.collect_list(F.when(later, F.col("first"))).alias("later_firsts"),
                   F.collect_list(F.when(later, F.col("last"))).alias("later_lasts"))
              .join(originals.select(F.col("original").alias("doc_id")), "doc_id", "left_semi"))
    found = written(ranges.join(rows, "doc_id"), "documents_with_shared_symbols")
    losing = found.where(F.size("later_firsts") > 0)
    repeated = (_windows(found, window).groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
                .where("earliest < latest").select("window", "earliest"))
    hits = (_windows(losing.select("doc_id", "text", F.col("later_firsts").alias("firsts"),
                                   F.col("later_lasts").alias("lasts")), window).join(repeated, "window").where("doc_id > earliest")
            .groupBy("doc_id").agg(F.collect_list("at").alias("repeated")))
    cleaned = _cleaned(losing.select("doc_id", "text").join(hits, "doc_id"), window)
    copy = F.col("original") < F.col("doc_id")
    return (parsed.select("doc_id", "n_words", "digest").join(originals, "digest", "left")
            .join(cleaned, "doc_id", "left")
            .select("doc_id", "n_words",
                    F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(copy, F.lit(_sha256([]))).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
                    F.when(copy, F.col("original")).alias("copy_of"), "kept_text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word sequences that earlier documents have."""
    return remove_repeats(read_documents(spark, folder)).drop("kept_text")
