"""Arrow text columns as byte arrays, and hashes over them, for batch functions in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SALT = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts as one byte array and the len + 1 offsets into it; null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``size`` bytes of text each."""
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size)))
        yield batch.slice(start, stop - start)
        start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), base, np.uint64), dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words (runs of non-blank bytes, A-Z in lower case) and each text's word offsets."""
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~BLANK[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    # A word ends before the next blank or the end of its text.
    stops = inside[:n].copy()
    stops[:n - 1] &= ~inside[1:n]
    last = first[1:] - 1
    stops[last] = inside[last]
    ends = np.flatnonzero(stops) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(SALT[LOWER[data]] * powers(BASE, n)[:n], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, n)[starts] + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` words in a row; of all its words if it has fewer."""
    words, at = word_hashes(data, offsets)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    windows = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        windows += words[k:k + len(windows)] * weights[k]
    windows = mix(windows)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(windows[a:b - size + 1]))
        elif b > a:
            sets.append(mix((words[a:b] * weights[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(windows[:0])
    return sets
