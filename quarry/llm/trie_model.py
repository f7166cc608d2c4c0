"""Language-model scores from an Elias-Fano coded trigram trie over all words.

The trie is spread over the cluster by context. Each position of a text goes to the
bucket of its preceding word, where the training positions build the trie's levels and
all positions are then looked up. A level stores, for each context in turn, the ids of
the words that follow it; adding the context's number times the number of words makes
the ids one increasing sequence, which is coded compactly, memory-mapped, and searched
for the successor of a context and word. Log probabilities and back-off weights are
quantised.

Every word and every n-gram counts, however rare; the number of buckets grows with the
corpus, so that one bucket's size does not. Contexts of very common words are divided by
the word before them; how often each word follows them is counted over all parts first, so
dividing them changes no score. Each task also holds the words that make up a millionth of all
tokens, at most 1,000,000; the others are counted in their own bucket or joined with the
table of all word counts.

Null and empty texts consist of the end token alone; repeated rows count again and each
gets its own score; without training texts every word is unknown; an empty table gives an
empty result; texts of any length are scored whole; other columns are ignored.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.elias_fano import EliasFano, mapped
from quarry.llm.stored import read_documents, written
from quarry.llm.word_hash import LOWER, HashSet, combine, hash_texts, mix

# Share of all tokens from which every task holds a word's count.
FREQUENT = 1e-6
DISCOUNT = 0.75
# Steps of a quantised log10 probability.
STEPS = 4096
END = np.uint64(0)
# Positions that a bucket holds on average, that one context word keeps together,
# and that a task gathers before it sends them.
BUCKET, CONTEXT, CHUNK = 1_000_000, 500_000, 2_000_000
# Columns that tasks exchange: positions as (context, word before it, word, text, copies of the
# text to learn from); by text, sums of log10 p; known words and base score of words counted in
# their bucket; words whose own probability is a join away.
POSITION, SUM, OWN, OPEN = ("u8", "u8", "u8", "i4", "i4"), ("i4", "f4"), ("i4", "i4", "f8"), ("i4", "u8")
# Pairs with a divided word: its place among these words, context, next word, count; and what the
# context's other parts count of (context, next word).
PAIR, ELSEWHERE = ("i4", "u8", "u8", "i4"), ("u8", "u8", "i8")


def tokens(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As ``hash_texts`` over lower-cased texts, with an end token after each text."""
    for first, words, offsets in hash_texts([t.translate(LOWER) for t in texts]):
        n = len(offsets) - 1
        out = np.full(len(words) + n, END, np.uint64)
        out[np.arange(len(words)) + np.repeat(np.arange(n), np.diff(offsets))] = words
        yield first, out, offsets + np.arange(n + 1)


def count_words(rows: DataFrame) -> DataFrame:
    """(word, c): occurrences of every word hash."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts = [t for _, t, _ in tokens([t or b"" for t in b["text"]])]
            word, c = np.unique(np.concatenate(parts or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"word": word.view(np.int64), "c": c})

    return rows.select("text").mapInPandas(run, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


@dataclass
class WordModel:
    """The frequent words with their counts, sorted by hash, and the corpus totals."""

    words: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_types: int

    def log_p(self, c: np.ndarray) -> np.ndarray:
        """log10 unigram probability by count; all unknown words share the discounted mass."""
        n = max(self.n_tokens, 1)
        return np.log10(np.where(c > 0, c - DISCOUNT, max(DISCOUNT * self.n_types, 1.0)) / n)

    def counted(self, words: HashSet, t: np.ndarray) -> np.ndarray:
        """Count of each token; 0 for words that tasks don't hold."""
        c = np.zeros(len(t), np.int64)
        at, index = words.find(t)
        c[at] = self.counts[index]
        return c


def train(rows: DataFrame, frequent: float = FREQUENT) -> tuple[WordModel, DataFrame]:
    """Word model and the table of all word counts, from (text binary) rows.

    Every task holds the words that make up the share ``frequent`` of all tokens.
    """
    counts = written(count_words(rows), "word_counts")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = (counts.where((F.col("c") >= total.n * frequent) | (F.col("word") == 0))  # at most 1 / frequent + 1 rows
           .toPandas().astype({"word": "int64", "c": "int64"}))
    top = top.assign(hash=top["word"].to_numpy(np.int64).view(np.uint64)).sort_values("hash")
    return WordModel(top["hash"].to_numpy(np.uint64), top["c"].to_numpy(np.int64), total.n, total.v), counts


def _quantised(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(p) * STEPS), 65535).astype(np.uint16)


@dataclass
class Level:
    """Followers of numbered contexts: coded keys, quantised log10 p, and each context's back-off weight."""

    keys: EliasFano
    log_p: np.ndarray
    back_off: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, c: np.ndarray, n_words: int, n_contexts: int,
              shorter: np.ndarray | None = None, whole: tuple[np.ndarray, np.ndarray] | None = None) -> "Level":
        """From sorted keys (context * n_words + word) and counts.

        ``whole`` has each context's total and distinct followers where these are not all among
        the keys, else 0.

        With ``shorter``, the words' probabilities after the shorter context, the discounted mass
        goes to them too; without it, the mass is left to words not seen after the context.
        """
        context = keys // n_words
        total, types = np.bincount(context, c, n_contexts), np.bincount(context, minlength=n_contexts)
        if whole is not None:
            total, types = (np.where(w > 0, w, x) for w, x in zip(whole, (total, types)))
        total = np.maximum(total, 1)
        left = np.where(types > 0, DISCOUNT * types / total, 1)  # unseen contexts leave everything
        p = (c - DISCOUNT) / total[context]
        if shorter is not None:
            p = p + left[context] * shorter
        return cls(EliasFano.encode(keys, n_contexts * n_words).opened(), mapped(_quantised(p)), mapped(_quantised(left)))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a place of each distinct value in order, each value's number in that order)."""
    order = np.argsort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[order[1:]] != values[order[:-1]]
    number = np.empty(len(values), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


class Trie:
    """The trigram trie of one bucket, built from numbered contexts and words."""

    def __init__(self, context: np.ndarray, before: np.ndarray, word: np.ndarray, c: np.ndarray,
                 n_contexts: int, n_words: int, elsewhere: tuple[np.ndarray, np.ndarray, np.ndarray],
                 whole: tuple[np.ndarray, np.ndarray]):
        """Distinct (context, before, word) n-grams and how often each occurs.

        ``elsewhere`` are further (context, word, count), ``whole`` as for ``Level.build``.
        """
        self.size = n_words
        keys = np.concatenate([context * n_words + word, elsewhere[0] * n_words + elsewhere[1]])
        at, pair = _distinct(keys)
        self.pairs = Level.build(keys[at], np.bincount(pair, np.concatenate([c, elsewhere[2]])), n_words, n_contexts,
                                 whole=whole)
        keys = context * n_words + before
        at, longer = _distinct(keys)
        self.longer = EliasFano.encode(keys[at], n_contexts * n_words).opened()
        keys = longer * n_words + word
        order = np.argsort(keys)
        self.triples = Level.build(keys[order], c[order], n_words, len(at),
                                   10 ** (self.pairs.log_p[pair[order]] / -STEPS))

    def log_p(self, context: np.ndarray, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 p, whether the word's own probability is still to be added) of each n-gram."""
        longer = self.longer.find(context * self.size + before)
        triple = np.full(len(word), -1, np.int64)
        at = np.flatnonzero(longer >= 0)
        triple[at] = self.triples.keys.find(longer[at] * self.size + word[at])
        out, alone = np.zeros(len(word)), np.zeros(len(word), bool)
        hit = triple >= 0
        out[hit] = self.triples.log_p[triple[hit]] / -STEPS
        rest = np.flatnonzero(~hit)
        known = rest[longer[rest] >= 0]
        out[known] += self.triples.back_off[longer[known]] / -STEPS
        pair = self.pairs.keys.find(context[rest] * self.size + word[rest])
        out[rest[pair >= 0]] += self.pairs.log_p[pair[pair >= 0]] / -STEPS
        rest = rest[pair < 0]
        out[rest] += self.pairs.back_off[context[rest]] / -STEPS
        alone[rest] = True
        return out, alone


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 3)


def _unpacked(data: bytes, types: tuple[str, ...]) -> list[np.ndarray]:
    data, at, out = zstandard.decompress(data), 0, []
    n = len(data) // sum(np.dtype(t).itemsize for t in types)
    for t in types:
        out.append(np.frombuffer(data, t, n, at))
        at += out[-1].nbytes
    return out


def _contexts(word: np.ndarray, c: np.ndarray, other: np.ndarray, context_size: int) -> np.ndarray:
    """Key of each word with count ``c``; very common words have several, among which ``other`` decides.

    The last bit tells that tasks don't hold the word's count.
    """
    parts = 1 + c // context_size
    split = np.flatnonzero(parts > 1)
    part = np.zeros(len(word), np.uint64)
    part[split] = mix(other[split]) % parts[split].astype(np.uint64)
    return combine(word, part) & ~np.uint64(1) | (c == 0).astype(np.uint64)


def _by_bucket(key: np.ndarray, buckets: int, columns: list[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """(bucket, packed columns) of rows sorted by ``key``."""
    bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield int(bucket[a]), _packed(*(x[a:b] for x in columns))


@dataclass
class Divided:
    """Words whose contexts are divided, sorted by hash, with their counts; then totals over all parts by context."""

    words: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    types: np.ndarray

    @classmethod
    def of(cls, model: WordModel, context_size: int) -> "Divided":
        at = (model.counts >= context_size) & (model.words != END)  # nothing follows the end
        none = np.zeros(0, np.int64)
        return cls(model.words[at], model.counts[at], none.view(np.uint64), none, none)

    def with_totals(self, rows: pd.DataFrame, context_size: int) -> "Divided":
        """From (word, n, types): what follows each word, by its place in ``words``."""
        word = rows["word"].to_numpy(np.int64)
        parts = 1 + self.counts[word] // context_size
        place = np.repeat(np.arange(len(word)), parts)
        part = np.arange(len(place)) - np.repeat(np.cumsum(parts) - parts, parts)
        contexts = combine(self.words[word[place]], part.astype(np.uint64)) & ~np.uint64(1)
        order = np.argsort(contexts)
        n, types = (rows[c].to_numpy(np.int64)[place][order] for c in ("n", "types"))
        return Divided(self.words, self.counts, contexts[order], n, types)

    def whole(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Total and distinct followers of each context; 0 for undivided ones."""
        total, types = np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.int64)
        at, index = HashSet(self.contexts).find(contexts)
        total[at], types[at] = self.totals[index], self.types[index]
        return total, types


def _followers(divided: Divided, words: HashSet, texts: list[bytes], weight: np.ndarray,
               context_size: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct PAIR columns of some texts, and the sorted keys by which all counts of a pair meet."""
    found = []
    for first, t, offsets in tokens(texts):
        at, index = words.find(t)
        text = np.searchsorted(offsets, at, "right") - 1
        before = np.where(at > offsets[text], t[at - 1], END)
        found.append((index.astype(np.int32), _contexts(t[at], divided.counts[index], before, context_size), t[at + 1],
                      weight[first + text]))
    index, context, word, c = (np.concatenate(x) for x in zip(*found))
    at, number = _distinct(combine(context, word))
    index, context, word, c = index[at], context[at], word[at], np.bincount(number, c, len(at)).astype(np.int32)
    key = _contexts(divided.words[index], divided.counts[index], word, context_size)
    order = np.argsort(key)
    return key[order], [x[order] for x in (index, context, word, c)]


def _elsewhere(packets: list[bytes]) -> tuple[list[np.ndarray], pd.DataFrame]:
    """ELSEWHERE columns sorted by context, and (word, n, types) of the divided words, from all counts of some pairs."""
    index, context, word, c = (np.concatenate(x) for x in zip(*(_unpacked(p, PAIR) for p in packets)))
    at, number = _distinct(combine(context, word))
    index, context, word, c = index[at], context[at], word[at], np.bincount(number, c).astype(np.int64)
    at, pair = _distinct(combine(index.astype(np.uint64), word))
    n = np.bincount(pair, c).astype(np.int64)
    rest = n[pair] - c
    order = np.argsort(context)
    order = order[rest[order] > 0]
    followers = pd.DataFrame({"word": index[at], "n": n, "types": (n > 0).astype(np.int64)})
    return [x[order] for x in (context, word, rest)], followers.groupby("word", as_index=False).sum()


def _positions(model: WordModel, words: HashSet, texts: list[bytes], weight: np.ndarray,
               context_size: int) -> tuple[list[np.ndarray], dict[str, np.ndarray]]:
    """Columns of the positions after each text's first token, sorted by context, and figures of every text.

    Where tasks don't hold the count of a context's word, its bucket knows it, because every
    word but the end token precedes one other token.
    """
    below = model.n_tokens + model.n_types + 1
    found, figures = [], []
    for first, t, offsets in tokens(texts):
        c, starts = model.counted(words, t), offsets[:-1]
        text = np.repeat(np.arange(first, first + len(starts), dtype=np.int32), np.diff(offsets))
        inner = np.ones(len(t), bool)
        inner[starts] = False
        at = np.flatnonzero(inner)
        before = np.where(inner[at - 1], t[at - 2], END)
        context = _contexts(t[at - 1], c[at - 1], before, context_size)
        found.append((context, before, t[at], text[at], weight[text[at]]))
        figures.append((np.diff(offsets), np.add.reduceat((c > 0).astype(np.int64), starts),
                        np.add.reduceat(np.where(c > 0, np.log10((c + 1) / below), 0), starts),
                        np.where(c[starts] > 0, model.log_p(c[starts]), 0)))
    columns = [np.concatenate(x) for x in zip(*found)]
    order = np.argsort(columns[0], kind="stable")
    return ([x[order] for x in columns],
            dict(zip(("n_tokens", "known", "base", "log_p"), (np.concatenate(x) for x in zip(*figures)))))


def _look_up(model: WordModel, divided: Divided, packets: list[bytes], elsewhere: list[bytes],
             block_size: int) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Results of each packet of one bucket, packed as SUM, OWN and OPEN columns.

    ``elsewhere`` has the counts of the bucket's pairs in other parts of divided contexts.

    Positions are reduced to distinct n-grams block by block, so that a context of any size fits in memory.
    """
    sizes = [zstandard.frame_content_size(p) // 32 for p in packets]
    block = np.cumsum(sizes) // block_size
    grams, numbers = [], []
    for k in np.unique(block):
        columns = [np.concatenate(x) for x in zip(*(_unpacked(packets[i], POSITION) for i in np.flatnonzero(block == k)))]
        key = combine(*columns[:3])
        at, number = _distinct(key)
        grams.append((key[at], *(x[at] for x in columns[:3]), np.bincount(number, columns[4])))
        numbers.append(number.astype(np.int32))
    key, context_key, before_key, word_key, c = (np.concatenate(x) for x in zip(*grams))
    if len(grams) > 1:
        at, place = _distinct(key)
        context_key, before_key, word_key, c = context_key[at], before_key[at], word_key[at], np.bincount(place, c)
        ends = np.cumsum([len(g[0]) for g in grams])
        numbers = [place[e - len(g[0]):e][n] for e, g, n in zip(ends, grams, numbers)]
    del grams, key
    at, context = _distinct(context_key)
    contexts, seen = context_key[at], c > 0
    keys = np.concatenate([before_key, word_key])
    at, ids = _distinct(keys)
    before, word = np.split(ids, 2)
    pairs = [np.concatenate(x) for x in zip(*(_unpacked(p, ELSEWHERE) for p in [_packed(), *elsewhere]))]
    trie = Trie(*(x[seen] for x in (context, before, word)), c[seen].astype(np.int64), len(contexts), len(at),
                (np.searchsorted(contexts, pairs[0]), np.searchsorted(keys[at], pairs[1]), pairs[2]), divided.whole(contexts))
    del keys, pairs
    log_p, alone = trie.log_p(context, before, word)
    at = np.flatnonzero(alone)
    held = model.counted(HashSet(model.words), word_key[at])
    log_p[at] += np.where(held > 0, model.log_p(held), 0)
    missing = np.zeros(len(c), bool)
    missing[at[held == 0]] = True
    own = (context_key & np.uint64(1)).astype(bool)  # the context's word is counted here
    own_c = np.bincount(context, c)[context]
    base = np.log10((own_c + 1) / (model.n_tokens + model.n_types + 1))
    starts = own & (before_key == END)
    log_p[starts] += model.log_p(own_c[starts])
    number, at = np.concatenate(numbers), 0
    for packet, n in zip(packets, sizes):
        text, gram = _unpacked(packet, POSITION)[3], number[at:at + n]
        at += n
        used = np.flatnonzero(np.bincount(text))
        counted = np.flatnonzero(own[gram])
        own_text, own_gram = text[counted], gram[counted]
        with_own = np.flatnonzero(np.bincount(own_text))
        rest = np.flatnonzero(missing[gram])
        yield (_packed(used.astype(np.int32), np.bincount(text, log_p[gram])[used].astype(np.float32)),
               _packed(with_own.astype(np.int32), np.bincount(own_text, own_c[own_gram] > 0)[with_own].astype(np.int32),
                       np.bincount(own_text, base[own_gram])[with_own]),
               _packed(text[rest], word_key[gram[rest]]))


def _chunks(batches: Iterator[pd.DataFrame], limit: int) -> Iterator[pd.DataFrame]:
    """Rows gathered until their texts hold about ``limit`` words."""
    held, size = [], 0
    for b in batches:
        b["text"] = [t or b"" for t in b["text"]]
        ends = np.cumsum([len(t) // 6 + 1 for t in b["text"]])
        while len(b):
            n = int(np.searchsorted(ends, limit - size)) + 1
            held.append(b.iloc[:n])
            size += int(ends[min(n, len(b)) - 1])
            b, ends = b.iloc[n:], ends[n:] - ends[min(n, len(b)) - 1]
            if size >= limit:
                yield pd.concat(held)
                held, size = [], 0
    if held:
        yield pd.concat(held)


def score_texts(docs: DataFrame, training: Column, model: WordModel, counts: DataFrame,
                context_size: int = CONTEXT, bucket_size: int = BUCKET, chunk_size: int = CHUNK) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every document.

    N-grams are learnt from the rows where ``training`` holds, the words from ``train``. ``score``
    is the model's log10 probability of the text with its end token, ``base_score`` that of
    independent words with add-one smoothing.
    """
    buckets = 1 + model.n_tokens // bucket_size
    divided = Divided.of(model, context_size)

    def distinct_texts(rows: pd.DataFrame) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """Each row's text by number, the texts, and how many of each one's rows to learn from."""
        text, distinct = pd.factorize(rows["text"].to_numpy())  # equal texts are sent once
        return text, list(distinct), np.bincount(text, rows["training"], len(distinct)).astype(np.int32)

    def send_followers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = HashSet(divided.words)
        for rows in _chunks(batches, chunk_size):
            _, texts, weight = distinct_texts(rows)
            key, columns = _followers(divided, words, texts, weight, context_size)
            yield pd.DataFrame(_by_bucket(key, buckets, columns), columns=["bucket", "data"])

    def count_followers(rows: pd.DataFrame) -> pd.DataFrame:
        columns, followers = _elsewhere(list(rows["data"]))
        return pd.concat([followers, pd.DataFrame(_by_bucket(columns[0], buckets, columns), columns=["bucket", "data"])]
                         ).reindex(columns=["word", "n", "types", "bucket", "data"]).astype(dict.fromkeys(
                             ("word", "n", "types", "bucket"), "Int64"))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each chunk's positions by bucket, and one row with the figures of its documents."""
        words, task = HashSet(model.words), TaskContext.get().partitionId()
        for k, rows in enumerate(_chunks(batches, chunk_size)):
            chunk = (task << 20) + k
            text, texts, weight = distinct_texts(rows)
            columns, figures = _positions(model, words, texts, weight, context_size)
            yield pd.DataFrame({"bucket": [-1 - chunk], "chunk": [chunk], "data": [zstandard.compress(pickle.dumps(
                (rows["doc_id"].tolist(), text, figures)), 3)]})
            for bucket, data in _by_bucket(columns[0], buckets, columns):
                yield pd.DataFrame({"bucket": [bucket], "chunk": [chunk], "data": [data]})

    def look_up(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] < 0:
            return rows[["chunk"]].assign(figures=rows["data"], sums=None, own=None, open=None)
        elsewhere, rows = rows["data"][rows["chunk"] < 0], rows[rows["chunk"] >= 0]
        sums, own, rest = zip(*_look_up(model, divided, list(rows["data"]), list(elsewhere), 2 * bucket_size))
        return rows[["chunk"]].assign(figures=None, sums=sums, own=own, open=rest)

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        """One row for each document of a chunk."""
        doc_ids, text, figures = pickle.loads(zstandard.decompress(rows["figures"].dropna().iloc[0]))
        n_tokens, known, base, log_p = figures.values()
        for i, p in (_unpacked(x, SUM) for x in rows["sums"].dropna()):
            log_p[i] += p
        for i, n, b in (_unpacked(x, OWN) for x in rows["own"].dropna()):
            known[i] += n
            base[i] += b
        rest = [_unpacked(x, OPEN) for x in rows["open"].dropna()]
        at, words = (np.concatenate(x) for x in zip(*rest)) if rest else (np.zeros(0, np.int32), np.zeros(0, np.uint64))
        order = np.argsort(at, kind="stable")
        missing = np.split(words[order].view(np.int64), np.searchsorted(at[order], np.arange(1, len(log_p))))
        return pd.DataFrame({
            "row": (int(rows["chunk"].iloc[0]) << 24) + np.arange(len(text)), "doc_id": pd.array(doc_ids, "Int64"),
            "n_tokens": n_tokens[text], "n_known": known[text], "base_score": base[text],
            "log_p": log_p[text], "open": [missing[i] for i in text]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    followers = None
    if len(divided.words):
        followers = written(rows.mapInPandas(send_followers, "bucket long, data binary").groupBy("bucket").applyInPandas(
            count_followers, "word long, n long, types long, bucket long, data binary"), "followers")
        divided = divided.with_totals(followers.where("word is not null").groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("types").alias("types")).toPandas(), context_size)  # at most a row per divided word
    sent = rows.mapInPandas(send, "bucket long, chunk long, data binary")
    if followers is not None:
        sent = sent.unionByName(followers.where("bucket is not null").select(
            "bucket", F.lit(-1).cast("long").alias("chunk"), "data"))
    held = written(
        sent.groupBy("bucket").applyInPandas(look_up, "chunk long, figures binary, sums binary, own binary, open binary")
        .groupBy("chunk").applyInPandas(gather, "row long, doc_id long, n_tokens long, n_known long, base_score double, "
                                                "log_p double, open array<long>"), "scored_documents")
    c = F.coalesce("c", F.lit(0))
    mass = F.when(c > 0, c - DISCOUNT).otherwise(max(DISCOUNT * model.n_types, 1.0))
    rest = (held.select("row", F.explode("open").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(mass / F.lit(max(model.n_tokens, 1)))).alias("rest")))
    return held.join(rest, "row", "left").select(
        "doc_id", "n_tokens", "n_known", "base_score", (F.col("log_p") + F.coalesce("rest", F.lit(0))).alias("score"))


def held_out() -> Column:
    """A fixed seventh of the ids, kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learnt from those that are not held out."""
    docs = read_documents(spark, folder)
    model, counts = train(docs.where(~held_out()).select(F.col("text").cast("binary").alias("text")))
    return score_texts(docs, ~held_out(), model, counts).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
