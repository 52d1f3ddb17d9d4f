"""Weighted-Jaccard signatures of word-shingle multisets, for many texts at once."""

from __future__ import annotations

import numpy as np
import pandas as pd

SHINGLE = 5


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ value >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ value >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return value ^ value >> np.uint64(31)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct run of five words; shorter texts are one run."""
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    hashes = pd.util.hash_array(np.array([w for ws in words for w in ws], object), categorize=True)
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), runs)
    start = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(np.cumsum(counts) - counts, runs)
    end = np.repeat(np.cumsum(counts), runs)
    value = np.zeros(len(start), np.uint64)
    for k in range(SHINGLE):
        at = start + k
        inside = at < end
        value = np.where(inside, _mixed(value * np.uint64(31) + hashes[np.minimum(at, len(hashes) - 1)]), value)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])])
    return owner[new], value[new], np.diff(np.r_[new, len(owner)])


def numbered(value: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A hash for every occurrence, so that sets of them overlap as the multisets do."""
    which = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return _mixed(np.repeat(value, count) + which.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(owner: np.ndarray, value: np.ndarray, count: np.ndarray, texts: int, size: int) -> np.ndarray:
    """One row of ``size`` numbers per text; two texts agree at a place with the probability of their weighted Jaccard.

    Weights are discretised at the powers of two. Every element has one Poisson process for
    each interval of weights, twice as dense in the next one; its points fall on random places
    of the signature, which keep the earliest. A point in the interval that holds the
    element's own weight counts only if it lies below the weight. A process ends once its time
    is past every place's earliest point, so large texts need little more than a point each.
    """
    earliest = np.full(texts * size, np.inf)
    levels = np.frexp((count - 1).astype(float))[1] + 1  # intervals (0,1], (1,2], (2,4], ...
    element = np.repeat(np.arange(len(value)), levels)
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level < 2, 1, 2.0 ** (level - 1))
    below = np.where(level == 0, 0, 2.0 ** (level - 1))
    seed = _mixed(value[element] + (level.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    share = (count[element] - below) / width
    text, time = owner[element], np.zeros(len(element))
    drawn, points = 0, 1
    while len(seed):
        for part in np.array_split(np.arange(len(seed)), 1 + len(seed) * points // 500_000):
            turn = np.arange(drawn, drawn + points, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
            random = _mixed(seed[part, None] + turn)
            gaps = -np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width[part, None]
            gaps[:, 0] += time[part]
            at = np.cumsum(gaps, axis=1)
            other = _mixed(random)
            place = (other % np.uint64(size)).astype(np.int64) + text[part, None] * size
            counts = (other >> np.uint64(32)).astype(float) * 2.0**-32 < share[part, None]
            np.minimum.at(earliest, place[counts], at[counts])
            time[part] = at[:, -1]
        going = time < earliest.reshape(texts, size).max(axis=1)[text]
        seed, width, share, text, time = seed[going], width[going], share[going], text[going], time[going]
        drawn += points
        points = min(2 * points, 256)
    return earliest.reshape(texts, size)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A key for every band of ``rows`` neighbouring places."""
    texts, size = signature.shape
    values = signature.view(np.uint64).reshape(texts, size // rows, rows)
    key = np.broadcast_to(np.arange(size // rows, dtype=np.uint64), values.shape[:2]).copy()
    for k in range(rows):
        key = _mixed(key * np.uint64(31) + values[:, :, k])
    return key.view(np.int64)
