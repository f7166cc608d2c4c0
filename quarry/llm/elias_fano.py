"""Elias-Fano coded sorted numbers in memory-mapped files, with successor search.

A number's low bits are stored as they are and its high bits in unary, about two
bits plus log2(range / count) for each number.
"""

from __future__ import annotations

import mmap
import tempfile
from dataclasses import dataclass

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in a memory-mapped temporary file, which vanishes with the process."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as f:
        f.write(np.ascontiguousarray(values).tobytes())
        f.flush()
        return np.frombuffer(mmap.mmap(f.fileno(), values.nbytes, access=mmap.ACCESS_READ), values.dtype)


@dataclass
class EliasFano:
    """Increasing numbers; ``find`` looks up many at once.

    ``ones`` holds the unary part in 64-bit words and ``zeros`` the number of
    zero bits before each of them.
    """

    size: int
    low_bits: int
    low: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray, limit: int) -> "EliasFano":
        """Code increasing ``values`` below ``limit``."""
        n = len(values)
        bits = max(0, (max(limit, 1) // max(n, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        high = (values >> np.uint64(bits)).astype(np.int64)
        unary = np.zeros(-(-(n + (limit >> bits) + 2) // 64) * 64, dtype=np.uint8)
        unary[high + np.arange(n)] = 1
        ones = np.packbits(unary, bitorder="little").view(np.uint64)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(ones).astype(np.int64))])
        width = np.uint16 if bits <= 16 else np.uint32 if bits <= 32 else np.uint64
        return cls(n, bits, (values & np.uint64((1 << bits) - 1)).astype(width), ones, zeros.astype(np.uint32))

    def opened(self) -> "EliasFano":
        return EliasFano(self.size, self.low_bits, mapped(self.low), mapped(self.ones), mapped(self.zeros))

    def _before_zero(self, k: np.ndarray) -> np.ndarray:
        """How many numbers stand before the k-th zero bit, counted from 1."""
        word = np.searchsorted(self.zeros, k) - 1
        rest, bits, at = k - self.zeros[word], ~self.ones[word], np.zeros(len(k), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            half = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            on = half < rest
            rest = np.where(on, rest - half, rest)
            bits = np.where(on, bits >> np.uint64(step), bits)
            at += on * step
        return word * 64 + at - k + 1

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Index of each query, or -1: the successor search within its high part."""
        if not self.size or not len(queries):
            return np.full(len(queries), -1, np.int64)
        queries = queries.astype(np.uint64)
        high = (queries >> np.uint64(self.low_bits)).astype(np.int64)
        low = queries & np.uint64((1 << self.low_bits) - 1)
        end = self._before_zero(high + 1)
        start = np.where(high > 0, self._before_zero(np.maximum(high, 1)), 0)
        last = end
        while (wide := start < end).any():
            middle = (start + end) // 2
            less = wide & (self.low[np.minimum(middle, self.size - 1)] < low)
            start, end = np.where(less, middle + 1, start), np.where(wide & ~less, middle, end)
        found = (start < last) & (self.low[np.minimum(start, self.size - 1)] == low)
        return np.where(found, start, -1)
