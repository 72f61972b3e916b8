"""Elias-Fano coding of non-decreasing integers, with random access.

Each of ``n`` values below ``u`` takes about ``2 + log2(u / n)`` bits: its low bits
are stored as they are and its high part as the number of zeros before the
value's one in a bit vector. All operations work on whole numpy arrays."""

from __future__ import annotations

import numpy as np


class EliasFano:
    """The packed form of a non-decreasing array of non-negative integers."""

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.low_bits = max(0, int(np.log2(max(1, top / max(1, n)))))
        shifts = np.arange(self.low_bits)
        low = ((values[:, None] >> shifts) & 1).astype(np.uint8).ravel()
        self.low = np.concatenate([np.packbits(low, bitorder="little"), np.zeros(8, np.uint8)])
        high = np.zeros(-(-(n + (top >> self.low_bits) + 1) // 64) * 64, np.uint8)
        high[(values >> self.low_bits) + np.arange(n)] = 1
        self.high = np.packbits(high, bitorder="little").reshape(-1, 8)
        ones = high.reshape(-1, 64).sum(1, dtype=np.int64)
        self.before = np.concatenate([[0], np.cumsum(ones)[:-1]])  # ones ahead of each 64-bit word

    def arrays(self) -> dict[str, np.ndarray]:
        return {"low": self.low, "high": self.high, "before": self.before}

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at places ``i``."""
        i = np.asarray(i, np.int64)
        word = np.searchsorted(self.before, i, side="right") - 1
        bits = np.unpackbits(self.high[word], axis=1, bitorder="little")
        nth = np.cumsum(bits, axis=1, dtype=np.uint8)
        place = np.argmax(nth == (i - self.before[word] + 1)[:, None], axis=1)
        value = (word * 64 + place - i) << self.low_bits
        if self.low_bits:
            at = i * self.low_bits
            window = np.zeros(len(i), np.uint64)
            for k in range(8):
                window |= self.low[(at >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
            value |= ((window >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)
        return value
