"""Token sequences in training order, as fixed-stride binary shards.

Documents are turned into token ids, joined with an end-of-text token and cut
into sequences of equal length. A keyed Feistel permutation with cycle-walking
gives every sequence its global slot, so the order is random but needs no
sorting key, no shuffle buffer and no stored index. Slots are laid out in
ranges: shard ``slot // shard_sequences``, one fixed-size record after another.
A reader resumes at any slot by seeking.

Token ids are written as a table before they are ordered, so a lost executor
costs at most its own part. Null and empty texts give no tokens; repeated rows
are repeated in the output; an empty table gives no sequences; the last
sequence of each task's rows is padded with end-of-text; columns other than
doc_id and text are ignored.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import BATCH_LIMIT, read_documents, written
from quarry.llm.word_hash import mix
from quarry.sources.storage import run_folder

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SEQUENCE_TOKENS = 512
SHARD_SEQUENCES = 32768
KNOWN_WORDS = 300_000
WRITE_ROUNDS = 3
ROUNDS = 6


class Encoder:
    """Byte-level BPE ids of texts, remembering those of recent words.

    No token crosses the start of a single space before a word, so words are
    encoded one by one; a text with a run of spaces is encoded whole.
    """

    def __init__(self, ranks: bytes, words: int = KNOWN_WORDS):
        import tiktoken

        table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        self.end = len(table)
        self.dtype = np.dtype(np.uint16 if self.end < 1 << 16 else np.uint32)
        self.bpe = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.words, self.known = words, {}

    def _word(self, word: str) -> bytes:
        if len(self.known) >= self.words:
            self.known.clear()
        ids = array(self.dtype.char, self.bpe.encode_ordinary(word)).tobytes()
        if len(word) < 64:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "  " in text:
            return np.array(self.bpe.encode_ordinary(text), self.dtype).tobytes()
        words = text.split(" ")
        known = self.known
        ids = [known.get(w) or self._word(w) for w in map(" ".__add__, words[1:])]
        return b"".join([self._word(words[0]), *ids])

    def decode(self, ids: bytes) -> str:
        return self.bpe.decode([int(i) for i in np.frombuffer(ids, self.dtype) if i != self.end])


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slot of each index below ``size``: a bijection on 0 .. size - 1.

    The Feistel network permutes the next even power of two; values outside the
    range walk on along their cycle until they fall into it.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & low
        for r in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + r) % (1 << 64))) & low)
        return (left << shift) | right

    out = network(np.asarray(index).astype(np.uint64))
    while (outside := np.flatnonzero(out >= size)).size:
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, ranks: bytes, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(part, place, doc_ids, tokens): sequences in reading order within each task."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Made for each task: Spark keeps idle Python workers, and later steps need their memory.
        bpe, place, part = Encoder(ranks), 0, TaskContext.get().partitionId()
        stride, end = length * bpe.dtype.itemsize, np.array([bpe.end], bpe.dtype).tobytes()
        pending, ids = bytearray(), []  # ids: (doc_id, where its tokens end in pending)
        for last, b in _with_last(batches):
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]) if b is not None else ():
                if text:
                    pending += bpe.encode(text) + end
                    ids.append((doc_id, len(pending)))
            if last and len(pending) % stride:
                pending += end * ((stride - len(pending) % stride) // len(end))
            full, k = len(pending) // stride, 0
            for s in range(full):
                own, stop = [], (s + 1) * stride
                while k < len(ids) and ids[k][1] <= stop:
                    own.append(ids[k][0])
                    k += 1
                if k < len(ids) and (k == 0 or ids[k - 1][1] < stop):
                    own.append(ids[k][0])  # goes on in the next sequence
                rows.append((part, place + s, own, bytes(pending[s * stride:stop])))
            place += full
            del pending[:full * stride]
            ids = [(d, e - full * stride) for d, e in ids[k:]]
            yield pd.DataFrame(rows, columns=["part", "place", "doc_ids", "tokens"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "part int, place long, doc_ids array<long>, tokens binary")


def _with_last(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame | None]]:
    """Each batch, then a final (True, None)."""
    for b in batches:
        yield False, b
    yield True, None


def in_training_order(docs: DataFrame, ranks: bytes, key: int = 42, length: int = SEQUENCE_TOKENS,
                      shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """(slot, shard, offset, doc_ids, tokens), one partition per shard, in slot order.

    ``offset`` is the byte offset of the record in its shard; ``tokens`` holds
    ``length`` ids of 16 bits, or of 32 for a vocabulary over 65,535.
    """
    table = written(token_sequences(docs, ranks, length), "token_sequences", BATCH_LIMIT)
    parts = table.groupBy("part").count().orderBy("part").collect()  # a row per input task
    starts, size = {}, 0
    for r in parts:
        starts[r.part] = size
        size += r["count"]
    first = table.sparkSession.createDataFrame(list(starts.items()) or [(0, 0)], "part int, first long")

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size, key))

    # Else a filter on the shard computes the slot once more, in a second Python worker beside the first.
    slot = slot.asNondeterministic()
    shards = max(1, -(-size // shard_sequences))
    stride = F.octet_length("tokens")
    return (table.join(F.broadcast(first), "part")  # a row per input task
            .withColumn("slot", slot(F.col("first") + F.col("place")))
            .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int"))
            .withColumn("offset", F.col("slot") % shard_sequences * stride)
            .select("slot", "shard", "offset", "doc_ids", "tokens")
            .repartitionByRange(shards, "shard").sortWithinPartitions("slot"))


def shard_name(shard: int) -> str:
    return f"tokens-{shard:06d}.bin"


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write each shard of ``in_training_order`` as one binary file in a new folder.

    ``folder`` is a path or address that every executor can write to. A file
    appears under its name only when it is complete, so a repeated task replaces
    it whole. The task that writes a sequence also reports its place, so tokens are put
    in order once and afterwards are only in the files. Returns (slot, shard, offset,
    doc_ids, file).
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        attempt, shard, out = TaskContext.get().taskAttemptId(), None, None

        def close() -> None:
            if out is not None:
                out.close()
                store.move(f"{root}/.{attempt}-{shard_name(shard)}", f"{root}/{shard_name(shard)}")

        store.create_dir(root, recursive=True)
        for b in batches:
            for number, rows in b.groupby("shard", sort=True):
                if number != shard:
                    close()
                    shard, out = number, store.open_output_stream(f"{root}/.{attempt}-{shard_name(number)}")
                for tokens in rows["tokens"]:
                    out.write(tokens)
            b["file"] = [f"{folder}/{shard_name(n)}" for n in b["shard"]]
            yield b.drop(columns="tokens")
        close()

    return written(ordered.mapInPandas(write, "slot long, shard int, offset long, doc_ids array<long>, file string"),
                   "token_shards")


def in_shard_files(docs: DataFrame, ranks: bytes, key: int = 42, length: int = SEQUENCE_TOKENS,
                   shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """``in_training_order``, with the tokens written to shard files in a new folder.

    Shards are written in a few rounds. The shuffle files of a round go before the next
    one starts, so that only a part of all tokens lies in the shuffle at a time.
    """
    folder = run_folder(docs.sparkSession, "training_shards")
    ordered = in_training_order(docs, ranks, key, length, shard_sequences)
    return reduce(DataFrame.unionByName,
                  [write_shards(ordered.where(F.col("shard") % WRITE_ROUNDS == r), folder) for r in range(WRITE_ROUNDS)])


def read_sequences(folder: str, slot: int, count: int, length: int = SEQUENCE_TOKENS,
                   shard_sequences: int = SHARD_SEQUENCES, dtype: str = "uint16") -> Iterator[np.ndarray]:
    """Up to ``count`` sequences from ``slot`` on, read by seeking."""
    store, root = fs.FileSystem.from_uri(folder)
    stride = length * np.dtype(dtype).itemsize
    while count > 0:
        name = f"{root}/{shard_name(slot // shard_sequences)}"
        if store.get_file_info(name).type == fs.FileType.NotFound:
            return
        with store.open_input_file(name) as f:
            f.seek(slot % shard_sequences * stride)
            while count > 0 and len(record := f.read(stride)) == stride:
                yield np.frombuffer(record, dtype)
                slot, count = slot + 1, count - 1
                if slot % shard_sequences == 0:
                    break
            else:
                return


def read_ranks(path: str | None = None) -> bytes:
    """A tiktoken rank file; by default the 50k byte-level BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def ordered_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in training order, written as shard files."""
    return in_shard_files(read_documents(spark, folder), read_ranks())
