"""Elias-Fano coding of sorted whole numbers: about 2 + log2(range / count) bits each, searchable in place."""

from __future__ import annotations

import numpy as np

_SLICE = 1 << 16


class EliasFano:
    """A sorted sequence: low bits side by side, and high bits as gaps between ones.

    ``data`` can be any byte array, such as a memory-mapped file.
    """

    def __init__(self, data: np.ndarray):
        self.count, self.width = (int(x) for x in data[:16].view("<u8"))
        low_bytes = -(-self.count * self.width // 8) + 8
        self.low = data[16:16 + low_bytes]
        ones = np.flatnonzero(np.unpackbits(data[16 + low_bytes:], bitorder="little"))[:self.count]
        self.high = ones - np.arange(self.count)
        self.begins: np.ndarray | None = None

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """The bytes of a sorted array of unsigned 64-bit numbers below 2**63."""
        count, top = len(values), int(values[-1]) + 1 if len(values) else 1
        width = min(max((top // max(count, 1)).bit_length() - 1, 0), 56)
        shifts = np.arange(width, dtype=np.uint64)
        packed = [np.packbits(((values[i:i + _SLICE, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(),
                              bitorder="little") for i in range(0, count if width else 0, _SLICE)]
        high = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(high[-1]) + 1 if count else 0, dtype=np.uint8)
        bits[high] = 1
        return np.concatenate([np.array([count, width], dtype="<u8").view(np.uint8), *packed, np.zeros(8, np.uint8),
                               np.packbits(bits, bitorder="little")])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at these places."""
        value = self.high[at].astype(np.uint64) << np.uint64(self.width)
        if self.width:
            bit = np.asarray(at, dtype=np.int64) * self.width
            window = np.lib.stride_tricks.sliding_window_view(self.low, 8)[bit >> 3].view("<u8")[..., 0]
            value |= (window >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)
        return value

    def values(self) -> np.ndarray:
        """The whole sequence."""
        return self[np.arange(self.count)]

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """For each number, the place of the first value that isn't smaller; ``count`` if there is none.

        The high bits lead to the values that share them, halving these finds the place by the low bits.
        """
        if self.begins is None:
            sizes = np.bincount(self.high, minlength=1)
            self.begins = np.concatenate([[0], np.cumsum(sizes), [self.count]]).astype(np.int32)
        high = np.minimum(wanted >> np.uint64(self.width), np.uint64(len(self.begins) - 2)).astype(np.int64)
        at, end = self.begins[high].astype(np.int64), self.begins[high + 1].astype(np.int64)
        open_ = np.flatnonzero(at < end)
        while len(open_):
            low, top, value = at[open_], end[open_], wanted[open_]
            middle = (low + top) >> 1
            smaller = self[middle] < value
            at[open_] = low = np.where(smaller, middle + 1, low)
            end[open_] = top = np.where(smaller, top, middle)
            open_ = open_[low < top]
        return at

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each number, or -1."""
        at = self.successor(wanted)
        inside = np.flatnonzero(at < self.count)
        found = np.full(len(wanted), -1, dtype=np.int64)
        same = inside[self[at[inside]] == wanted[inside]]
        found[same] = at[same]
        return found
