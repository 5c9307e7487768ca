"""Words of many texts at once, as numpy arrays.

Text operators work on a few megabytes of text at a time: the bytes of all
texts in one array, words found and hashed for the whole array. A null text has
no words. Upper-case ASCII letters count as lower case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of words that white space separates: all but space and \t \n \v \f \r.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of letters and digits: 0-9, a-z and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_BASE = 0x9E3779B97F4A7C15
_powers = {}


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of text i; hashes are 64-bit."""

    first: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for later calls."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        made = np.multiply.accumulate(steps)
        if n > 4 * CHUNK_BYTES:
            return made
        _powers[base] = made
    return _powers[base][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (one more: the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    starts = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if starts[0] == starts[-1]:
        return np.zeros(0, dtype=np.uint8), starts - starts[0]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def find_spans(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values that end with their text, and each text's first run."""
    bounds = starts[:-1][np.diff(starts) > 0]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    begin[bounds] = inside[bounds]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    last = starts[1:][np.diff(starts) > 0] - 1
    end[last] = inside[last]
    a, b = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return a, b, np.searchsorted(a, starts)


def hash_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[a[i]:b[i]]``, from one running polynomial sum."""
    inverse = pow(_BASE, -1, 1 << 64)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power(_BASE, len(data)), out=total[1:])
    return mix((total[b] - total[a]) * power(inverse, len(data) + 1)[a] + (b - a).astype(np.uint64))


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The hashed words of each text; a word is a longest run of ``word_bytes``."""
    data, starts = text_bytes(texts)
    data = _LOWER[data]
    a, b, first = find_spans(word_bytes[data], starts)
    return Words(first, hash_spans(data, a, b))


def chunks(batch: pa.RecordBatch, text: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text; one long text stands alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, at = np.cumsum(sizes), 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, before + most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def by_chunk(work: Callable[[pa.RecordBatch], pa.RecordBatch], text: str = "text",
             most: int = CHUNK_BYTES) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``work`` to a few megabytes of text at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text, most):
                yield work(part)
    return run
