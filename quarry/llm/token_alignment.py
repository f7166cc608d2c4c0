"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers' tokens are laid over the bytes of a text. Where both end a token, the
text can be cut. These cuts are found by halving: from the middle token of a stretch
outwards, each token's end is looked up among the other's ends by bisection; the first
common end splits the stretch in two, and each half is searched in turn. A stretch without
one is a group that cannot be divided. All stretches of one depth are searched at once.
Tokens that share a group are linked, and the links of all texts together say which
tokens correspond.

Texts are worked on in blocks of about two megabytes. A block remembers each linked pair once,
with the documents that hold it, so that only distinct pairs cross the network to be
counted and only their counts return.

Null and empty texts, and texts that a tokenizer does not reproduce byte for byte, have no
tokens. A text of any length is one piece of work; repeated rows and null ids count as
documents of their own; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import read_documents, written
from quarry.llm.training_order import SPLIT_PATTERN

BLOCK_BYTES = 2 << 20
# Tokens searched for cuts at once, so that they stay in the processor's cache.
SEARCHED_TOKENS = 20_000
# Distinct words that are encoded together.
CHUNK_WORDS = 100
# Spaces that do not stand between two words.
RUNS = re.compile(r"\s | \s|^ | $")
# Documents are numbered with 16 bits within a block.
BLOCK_DOCUMENTS = 1 << 16
# Bytes that byte-level vocabularies write as themselves; the others follow from U+0100 on.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Tokenizer:
    """Token ids of texts, and the bytes that each id stands for."""

    encode: Callable[[str], Sequence[int]]
    pieces: list[bytes]


def byte_bpe(file: bytes) -> Tokenizer:
    """A byte-level BPE from a tokenizer's JSON file, whose ids follow the order of its merges.

    A space goes before each text; special tokens are ordinary text.
    """
    import tiktoken

    spec = json.loads(file)
    special = {t["content"] for t in spec["added_tokens"]}
    byte = {chr(b): b for b in PRINTED}
    byte |= {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(PRINTED)))}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    bpe = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda text: bpe.encode_ordinary(" " + text), pieces)


def sentence_pieces(file: bytes) -> Tokenizer:
    """A sentencepiece model that puts a space before each text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(n[3:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode()
              for i, n in enumerate(names)]
    return Tokenizer(lambda text: model.encode(text, num_threads=1), pieces)


class TokenizerPair:
    """Both tokenizers' ids of many texts, with each distinct word encoded once.

    No token of either goes past a single space between words, so the distinct words of
    all texts are encoded as one text and their ids copied to every place where they
    stand. A text with other white space beside a space is encoded by itself.
    """

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.both = (a, b)
        self.sizes = tuple(np.fromiter(map(len, t.pieces), np.int64, len(t.pieces)) for t in self.both)

    def encode_one(self, text: str) -> list[np.ndarray] | None:
        """The ids of one text; None where their bytes are not those of the text."""
        data, ids = (" " + text).encode(), [t.encode(text) for t in self.both]
        if any(b"".join(map(t.pieces.__getitem__, i)) != data for t, i in zip(self.both, ids)):
            return None
        return [np.array(i, np.int64) for i in ids]

    def encode(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """By each tokenizer, the ids of all texts, one after another, and where each text's end."""
        units = [[] if not t else [t] if RUNS.search(t) else t.split(" ") for t in texts]
        distinct = dict.fromkeys(u for own in units if len(own) > 1 or own and not RUNS.search(own[0]) for u in own)
        none = [np.zeros(0, np.int64)] * 2
        chunks = [self.encode_one(" ".join(c)) for c in batched(distinct, CHUNK_WORDS)]
        if any(c is None for c in chunks):  # a word that one of them does not reproduce
            units, distinct, chunks = [[t] if t else [] for t in texts], {}, []
        words = [np.concatenate(c) for c in zip(none, *chunks)]
        stops = np.cumsum([len(w.encode()) + 1 for w in distinct], dtype=np.int64)
        alone = [(u, self.encode_one(u) or none) for u in {own[0]: 0 for own in units if own} if u not in distinct]
        place = {u: k for k, u in enumerate([*distinct, *[u for u, _ in alone]])}
        order = np.fromiter((place[u] for own in units for u in own), np.int64)
        out = []
        for k in (0, 1):
            more = [e[k] for _, e in alone]
            ends = np.searchsorted(np.cumsum(self.sizes[k][words[k]]), stops) + 1
            ends = np.concatenate([ends, len(words[k]) + np.cumsum([len(m) for m in more], dtype=np.int64)])
            counts = np.diff(ends, prepend=0)
            ids, taken = np.concatenate([words[k], *more]), counts[order]
            first = (ends - counts)[order] - (np.cumsum(taken) - taken)
            until = np.append(0, np.cumsum(taken))[np.cumsum([len(own) for own in units], dtype=np.int64)]
            out.append((ids[np.repeat(first, taken) + np.arange(taken.sum())], until))
        return out


@lru_cache(maxsize=2)
def tokenizer_pair(bpe_file: bytes, piece_file: bytes) -> TokenizerPair:
    """The pair for two files, made once per Python process."""
    return TokenizerPair(byte_bpe(bpe_file), sentence_pieces(piece_file))


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both ascending arrays hold."""
    low, high = np.array([0]), np.array([len(a)])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(low):
        middle, step, halves = (low + high) // 2, 0, []
        while len(low):
            for side in (1, -1) if step else (1,):
                at = middle + side * step
                inside = (at >= low) & (at < high)
                end = a[np.where(inside, at, 0)] if len(a) else at
                place = np.minimum(np.searchsorted(b, end), max(len(b) - 1, 0))
                hit = inside & (b[place] == end) if len(a) and len(b) else np.zeros(len(at), bool)
                found.append((at[hit], place[hit]))
                # What lies between the middle and the cut is known to hold none.
                tried = middle[hit] - side * (step if side < 0 else step - 1)
                left, right = (tried, at[hit] + 1) if side > 0 else (at[hit], tried + 1)
                halves += [(low[hit], np.minimum(left, at[hit])), (np.maximum(right, at[hit] + 1), high[hit])]
                low, high, middle = low[~hit], high[~hit], middle[~hit]
            step += 1
            open_ = (middle + step < high) | (middle - step >= low)
            low, high, middle = low[open_], high[open_], middle[open_]
        low, high = (np.concatenate([h[k] for h in halves]) for k in (0, 1))
        low, high = low[low < high], high[low < high]
    at_a, at_b = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
    return np.sort(at_a), np.sort(at_b)


def _groups(cuts: np.ndarray, n: int) -> np.ndarray:
    """Number of the group of each of ``n`` tokens; a group ends at each cut."""
    ends = np.zeros(n + 1, np.int64)
    ends[cuts + 1] = 1
    return np.cumsum(ends[:n])


@dataclass(frozen=True)
class Aligned:
    """Tokens and groups of several texts, one after another."""

    ids: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]
    document: np.ndarray  # of each group

    def listed(self, n_documents: int) -> Iterator[bytes]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        (a, b), (of_a, of_b), n = self.ids, self.groups, len(self.document)
        count_a, count_b = np.bincount(of_a, minlength=n), np.bincount(of_b, minlength=n)
        all_a, all_b = np.cumsum(count_a), np.cumsum(count_b)
        out = np.empty(len(a) + len(b), object)
        for ids, of, last, at, end in (
                (a, of_a, all_a - 1, np.arange(len(a)) + (all_b - count_b)[of_a], b"|"),
                (b, of_b, all_b - 1, np.arange(len(b)) + all_a[of_b], b";")):
            out[at] = _numbers(int(ids.max(initial=0)) + 1, b",")[ids]
            out[at[last]] = _numbers(int(ids.max(initial=0)) + 1, end)[ids[last]]
        stops = np.zeros(n_documents, np.int64)
        np.maximum.at(stops, self.document, all_a + all_b)
        start = 0
        for stop in np.maximum.accumulate(stops):
            yield b"".join(out[start:stop].tolist())[:-1]
            start = stop

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(A id, B id, document, how often) of the linked tokens, each combination of the three once."""
        sides = []
        for ids, of in zip(self.ids, self.groups):
            size = int(ids.max(initial=0)) + 1
            keys, times = np.unique(of * size + ids, return_counts=True)
            sides.append((*np.divmod(keys, size), times))
        (of_a, a, times_a), (of_b, b, times_b) = sides
        partners = np.bincount(of_b, minlength=len(self.document))
        first = np.cumsum(partners) - partners
        repeats = partners[of_a]
        left = np.repeat(np.arange(len(a)), repeats)
        right = np.arange(len(left)) + np.repeat(first[of_a] - (np.cumsum(repeats) - repeats), repeats)
        n_b, n_docs = int(b.max(initial=0)) + 1, int(self.document.max(initial=0)) + 1
        keys = (a[left] * n_b + b[right]) * n_docs + self.document[of_a[left]]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat((times_a[left] * times_b[right])[order], new) if len(new) else new
        pair, document = np.divmod(keys[new], n_docs)
        return *np.divmod(pair, n_b), document, times


@lru_cache(maxsize=8)
def _numbers(n: int, end: bytes) -> np.ndarray:
    out = np.empty(n, object)
    out[:] = [b"%d" % i + end for i in range(n)]
    return out


def align(texts: Sequence[str | None], tokenizers: TokenizerPair) -> Aligned:
    """Tokens of the texts by both tokenizers, and their groups."""
    (ids_a, until_a), (ids_b, until_b) = tokenizers.encode(texts)
    a, b = (np.cumsum(size[i]) for size, i in zip(tokenizers.sizes, (ids_a, ids_b)))
    cuts, done_a, done_b = [[np.zeros(0, np.int64)] * 2], 0, 0
    for end_a, end_b in zip(until_a, until_b):  # each text's end is a cut; short texts are searched together
        if end_a - done_a >= SEARCHED_TOKENS or end_a == until_a[-1]:
            found = shared_cuts(a[done_a:end_a], b[done_b:end_b])
            cuts.append([found[0] + done_a, found[1] + done_b])
            done_a, done_b = end_a, end_b
    cuts_a, cuts_b = (np.concatenate(c) for c in zip(*cuts))
    return Aligned((ids_a, ids_b), (_groups(cuts_a, len(a)), _groups(cuts_b, len(b))),
                   np.searchsorted(until_a, cuts_a, side="right"))


DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")],
                                ("groups_sha256", pa.string())]))
BLOCK = pa.schema([("block", pa.int64()), ("documents", DOCUMENTS), ("a", pa.list_(pa.int32())),
                   ("b", pa.list_(pa.int32())), ("held", pa.list_(pa.int32())),
                   ("numbers", pa.binary()), ("times", pa.binary())])
BLOCK_SQL = ("block long, documents array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,"
             "groups_sha256:string>>, a array<int>, b array<int>, held array<int>, numbers binary, times binary")


def _block(block: int, doc_ids: list[int | None], texts: list[str | None],
           tokenizers: TokenizerPair) -> pa.RecordBatch:
    aligned, n = align(texts, tokenizers), len(texts)
    of, groups = aligned.document, aligned.groups
    id_a, id_b, document, times = aligned.links()
    links = np.zeros(n, np.int64)
    np.add.at(links, document, times)
    counts = [np.bincount(of[groups[0]], minlength=n), np.bincount(of[groups[1]], minlength=n),
              np.bincount(of, minlength=n), links]
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    digests = [hashlib.sha256(g).hexdigest() if g else "" for g in aligned.listed(n)]
    new = np.flatnonzero((np.diff(id_a, prepend=-1) != 0) | (np.diff(id_b, prepend=-1) != 0))
    return pa.RecordBatch.from_pylist([{
        "block": block, "documents": [dict(zip(names, d)) for d in zip(doc_ids, *[c.tolist() for c in counts], digests)],
        "a": id_a[new].astype(np.int32), "b": id_b[new].astype(np.int32),
        "held": np.diff(new, append=len(id_a)).astype(np.int32),
        "numbers": document.astype(np.uint16).tobytes(), "times": times.astype(np.int32).tobytes()}], BLOCK)


def aligned_blocks(docs: DataFrame, bpe_file: bytes, piece_file: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of documents, written to the shared folder.

    ``documents`` has each one's token, group and link counts and the digest of its
    groups; ``a`` and ``b`` are the block's distinct linked ids, ``held`` the number of
    documents with each pair, ``numbers`` those documents and ``times`` how often.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(bpe_file, piece_file)
        block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= block_bytes or len(ids) == BLOCK_DOCUMENTS:
                    yield _block(block, ids, texts, pair)
                    block, ids, texts, size = block + 1, [], [], 0
        if ids:
            yield _block(block, ids, texts, pair)

    return written(docs.select("doc_id", "text").mapInArrow(run, BLOCK_SQL), "aligned_blocks")


def _held_pairs(blocks: DataFrame) -> DataFrame:
    """(block, place, a, b, held): a row for each distinct pair of each block."""
    return blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "held")).alias("place", "p")).select(
        "block", "place", "p.a", "p.b", "p.held")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(a, b, documents, best): how many documents link the two ids, and whether no other b has more with a."""
    counts = _held_pairs(blocks).groupBy("a", "b").agg(F.sum("held").alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # a row for each id of the vocabulary
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


RATED_SQL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
             "groups_sha256 string")


def rate_documents(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each document's counts, with its links rated by ``pairs``."""
    back = _held_pairs(blocks).join(pairs, ["a", "b"]).groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("place", "documents", "best"))).alias("rated"))
    both = blocks.select("block", "documents", "held", "numbers", "times").join(back, "block", "left").select(
        "documents", "held", "numbers", "times", F.col("rated.documents").alias("counts"), F.col("rated.best").alias("best"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                documents = batch["documents"][i].values
                best, total = np.zeros((2, len(documents)), np.int64)
                if batch["counts"][i].is_valid:
                    held, counts, is_best = (batch[c][i].values.to_numpy(zero_copy_only=False)
                                             for c in ("held", "counts", "best"))
                    number = np.frombuffer(batch["numbers"][i].as_py(), np.uint16)
                    times = np.frombuffer(batch["times"][i].as_py(), np.int32).astype(np.int64)
                    np.add.at(best, number, times * np.repeat(is_best, held))
                    np.add.at(total, number, times * np.repeat(counts, held))
                *columns, digests = documents.flatten()
                yield pa.RecordBatch.from_arrays([*columns, pa.array(best), pa.array(total), digests], [
                    "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return both.mapInArrow(run, RATED_SQL)


def token_groups(docs: DataFrame, bpe_file: bytes, piece_file: bytes) -> DataFrame:
    """(doc_id, groups): each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(bpe_file, piece_file)
        for batch in batches:
            groups = [next(align([t.as_py()], pair).listed(1)).decode() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(groups, pa.string())], ["doc_id", "groups"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, groups string")


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a sentencepiece model correspond in every document."""
    blocks = aligned_blocks(read_documents(spark, folder), read_tokenizer("byte_bpe_50k.json"),
                            read_tokenizer("piece_bpe_32k.model"))
    return rate_documents(blocks, written(pair_counts(blocks), "token_pairs"))
