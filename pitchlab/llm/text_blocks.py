"""Texts of an Arrow table as one run of bytes, and the words in it."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

END = 255  # no UTF-8 text holds this byte
SLICE = 1 << 20
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13, END]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def joined_texts(table: pa.Table | pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each text ends; nulls are empty."""
    column = table[text]
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    column = pa.concat_arrays([c.cast(pa.large_string()) for c in chunks] or [pa.array([], pa.large_string())]).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets[1:] - offsets[0]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(20_240_229).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    powers = [np.full(size, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return powers[0], powers[1]


def lower_case_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with an end mark after every text, and start, end and hash of each word.

    Every space or end mark closes a word, which may be empty.
    """
    data = LOWER[np.insert(data, ends, END)]
    close = np.flatnonzero(SPACES[data])
    start = np.r_[0, close[:-1] + 1][: len(close)]
    hashes = np.empty(len(close), np.uint64)
    low = 0
    while low < len(close):
        high = max(low + 1, int(np.searchsorted(close, start[low] + SLICE)))
        first = start[low]
        part = data[first : close[high - 1]]
        size = SLICE if len(part) < SLICE else 1 << int(len(part)).bit_length()
        powers, inverse = _powers(size)
        total = np.r_[np.uint64(0), np.cumsum(_letters()[part] * powers[: len(part)])]
        a, b = start[low:high] - first, close[low:high] - first
        value = (total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64)
        hashes[low:high] = (value ^ value >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        low = high
    return data, start, close, hashes ^ hashes >> np.uint64(32)


def pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of the given stretches, one after another."""
    size = end - start
    return data[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]
