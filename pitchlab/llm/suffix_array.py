"""Two-stage suffix sorting with numpy, exact for the first ``DEPTH`` bytes of every suffix."""

from __future__ import annotations

import numpy as np

WORD = 8


def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from every place on as one big-endian number; zeros follow the text."""
    padded = np.zeros(len(text) + depth + WORD, np.uint64)
    padded[: len(text)] = text
    for half in (1, 2, 4):
        padded[:-half] = padded[:-half] << np.uint64(8 * half) | padded[half:]
    return padded


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a byte string in the order of their first ``depth`` bytes at least.

    Only suffixes smaller than their successor are sorted directly. Each of the others is
    smaller than nothing that follows it in its run, so a scan over the buckets of first
    bytes, in rising order, finds its place from that of its successor.
    """
    size = len(text)
    if size == 0:
        return np.empty(0, np.int64)
    text = text.astype(np.int64)
    # A suffix is smaller than its successor if the next different byte is larger.
    changes = np.flatnonzero(text[1:] != text[:-1])
    rises = np.r_[text[changes + 1] > text[changes], False]
    small = np.repeat(rises, np.diff(np.r_[-1, changes, size - 1]))
    direct = np.flatnonzero(small)
    words = _words(text, depth)
    for start in range(-(-depth // WORD) * WORD - WORD, -1, -WORD):
        direct = direct[np.argsort(words[direct + start], kind="stable")]
    of_byte = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([size - 1]))  # the empty suffix comes first and places the last one
    order = []
    for byte in range(256):
        if not induced[byte] and not len(of_byte[byte]):
            continue
        level = np.concatenate([*induced[byte], np.empty(0, np.int64)]).astype(np.int64)
        bucket = []
        while len(level):  # runs of one byte place each other within the bucket
            bucket.append(level)
            before = level[level > 0] - 1
            level = before[text[before] == byte]
        bucket = np.concatenate([*bucket, of_byte[byte]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            before = before[np.argsort(text[before].astype(np.uint8), kind="stable")]
            firsts = np.flatnonzero(np.r_[True, text[before[1:]] != text[before[:-1]]])
            for part in np.split(before, firsts[1:]):
                induced[text[part[0]]].append(part)
    return np.concatenate(order)


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in order has at least ``length`` bytes in common with the one before it."""
    words = _words(text.astype(np.int64), length)
    same = np.ones(len(order), bool)
    same[:1] = False
    inner = order[1:], order[:-1]
    for start in [*range(0, length - WORD + 1, WORD), max(0, length - WORD)]:
        same[1:] &= words[inner[0] + start] == words[inner[1] + start]
    return same
