"""Elias-Fano coding of ascending integers, with selection in near-minimal space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Every so many values, the place of one in the upper bits is stored.
SAMPLE_EVERY = 256


@dataclass
class EliasFano:
    """An ascending sequence as packed low bits and a unary code of the high parts.

    Value ``i`` sets bit ``(value >> low_bits) + i`` of ``upper``; its other bits lie
    in ``lower``.  That takes about ``2 + log2(largest / count)`` bits a value.
    """

    count: int
    low_bits: int
    upper: np.ndarray
    lower: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        largest = int(values[-1]) if n else 0
        low_bits = max(0, (largest // max(n, 1)).bit_length() - 1)
        ones = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(
            n,
            low_bits,
            np.packbits(bits, bitorder="little"),
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
            ones[::SAMPLE_EVERY].astype("<u4" if not n or ones[-1] < 1 << 32 else "<u8"),
        )

    def between(self, first: int, end: int) -> np.ndarray:
        """Values ``first`` to ``end - 1``; reads only the stored bits around them."""
        if first >= end:
            return np.zeros(0, dtype=np.int64)
        block = first // SAMPLE_EVERY
        after = -(-end // SAMPLE_EVERY)
        at = int(self.samples[block]) // 8
        to = int(self.samples[after]) // 8 + 1 if after < len(self.samples) else len(self.upper)
        ones = np.flatnonzero(np.unpackbits(self.upper[at:to], bitorder="little")) + 8 * at
        ones = ones[np.searchsorted(ones, int(self.samples[block])) :]
        skip = first - block * SAMPLE_EVERY
        high = ones[skip : skip + end - first] - np.arange(first, end)
        if not self.low_bits:
            return high
        bit = first * self.low_bits
        packed = np.unpackbits(self.lower[bit // 8 : -(-end * self.low_bits // 8)], bitorder="little")
        low = packed[bit % 8 : bit % 8 + (end - first) * self.low_bits].reshape(-1, self.low_bits)
        return (high << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """Value ``i``."""
        return int(self.between(i, i + 1)[0])
