"""64-bit hashes of whitespace-separated words, computed over whole text buffers.

Equal words get equal hashes in every task, so words, n-grams and windows can
be compared and joined across the cluster without a shared dictionary. A buffer
is hashed with running sums of byte values times powers of an odd number; a
word's hash is the difference of two sums, shifted back to its start.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2^64
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_BYTES = np.random.default_rng(20260105).integers(1, 2 ** 63, 256, dtype=np.uint64)
_BYTES[_SPACES] = 0

# Letters a-z, digits and all non-ASCII bytes make words; the rest separates them.
PLAIN_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for b in (BASE, inverse):
        p = np.full(n, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(*columns: np.ndarray) -> np.ndarray:
    """One hash for each row of equally long hash columns; order matters."""
    out = np.zeros(len(columns[0]), dtype=np.uint64)
    for c in columns:
        out = mix(out * np.uint64(BASE) + c)
    return out


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words."""
    m = max(0, len(words) - n + 1)
    return combine(*[words[k:k + m] for k in range(n)])


def hash_buffer(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first byte) of every word in ``data``."""
    b = np.frombuffer(data, dtype=np.uint8)
    if not len(b):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = CHUNK if len(b) < CHUNK else 1 << len(b).bit_length()
    power, inverse = _powers(size)
    sums = np.zeros(len(b) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[b] * power[:len(b)], out=sums[1:])
    gap = np.ones(len(b) + 2, dtype=bool)
    gap[1:-1] = _SPACES[b]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut at spaces into pieces of about CHUNK bytes."""
    at = 0
    while len(text) - at >= CHUNK:
        cut = max(text.rfind(s, at, at + CHUNK - 1) for s in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
        if cut <= at:
            found = [i for s in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c") if (i := text.find(s, at + 1)) > 0]
            cut = min(found, default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def hash_texts(texts: Sequence[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of consecutive texts: (index of the first, word hashes, word offsets).

    Text ``first + i`` has the words ``offsets[i]`` to ``offsets[i + 1]``.
    """
    i = 0
    while i < len(texts):
        if len(texts[i]) >= CHUNK:
            words = np.concatenate([hash_buffer(p)[0] for p in _pieces(texts[i])])
            yield i, words, np.array([0, len(words)])
            i += 1
            continue
        first, size = i, 0
        while i < len(texts) and size + len(texts[i]) < CHUNK:
            size += len(texts[i]) + 1
            i += 1
        group = texts[first:i]
        words, starts = hash_buffer(b"\n".join(group))
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in group])])
        yield first, words, np.searchsorted(starts, begins)


class HashSet:
    """Fast lookup of many hashes in a small sorted set."""

    BITS = 20

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values.astype(np.uint64))
        self.seen = np.zeros(1 << self.BITS, dtype=bool)
        self.seen[self.values >> np.uint64(64 - self.BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``hashes``, index in ``values``) of every member."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - self.BITS)])
        if not len(at) or not len(self.values):
            return at[:0], at[:0]
        index = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        hit = self.values[index] == hashes[at]
        return at[hit], index[hit]
