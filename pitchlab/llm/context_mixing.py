"""A language model of words that mixes hashed-context predictions of single bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SLOTS = 1 << 20
#: Contexts of a bit besides the byte's earlier bits: the last 2, 3 and 5 bytes and the whole word
#: so far, each among texts of one kind, and the whole word so far among all texts.
CONTEXTS = ((2, True), (3, True), (5, True), (None, True), (None, False))
CLOSE = 32  # the byte that ends every word
STEPS = np.arange(8)
LEVELS = 12  # of evidence for a slot
SHADES = 24  # of the mixed prediction, for its refinement
WORDS_AT_A_TIME = 120_000
#: Beginnings of words whose bits are counted, or predicted, at once.
COUNTED_AT_A_TIME, PREDICTED_AT_A_TIME = 300_000, 16_000


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ value >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ value >> np.uint64(32)


def _kind_slots(kind: int) -> int:
    """What to combine a slot with (exclusive or) for texts of a kind."""
    return kind * 0x9E3779B1 % SLOTS


@dataclass
class Beginnings:
    """The different beginnings of some words, closing byte included, each with its last byte to predict.

    Most words begin like others, so whatever is worked out for every beginning serves all of them.
    ``contexts`` has a number for each context that the last byte has, and ``step`` and ``word`` tell
    the beginning and the word of every byte of the words.
    """

    last: np.ndarray
    contexts: np.ndarray
    step: np.ndarray
    word: np.ndarray

    @staticmethod
    def of(letters: np.ndarray, sizes: np.ndarray) -> Beginnings:
        sizes = sizes + 1
        word = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        close = np.cumsum(sizes) - 1
        text = np.full(len(word), CLOSE, np.uint8)
        inside = np.ones(len(word), bool)
        inside[close] = False
        text[inside] = letters
        place = np.arange(len(word)) - np.repeat(close - sizes + 1, sizes)
        total = np.cumsum(_mixed((text.astype(np.uint64) + np.uint64(1)) * np.uint64(31) + (place.astype(np.uint64) << np.uint64(9))))
        so_far = np.r_[np.uint64(0), total[:-1]]
        start = np.repeat(so_far[close - sizes + 1], sizes)
        whole = total - start
        order = np.argsort(whole)
        new = np.r_[True, np.diff(whole[order]) != 0][: len(order)]
        first, step = order[new], np.empty(len(order), np.int32)
        step[order] = np.cumsum(new) - 1
        contexts = np.empty((len(CONTEXTS), len(first)), np.uint64)
        for k, (length, _) in enumerate(CONTEXTS):
            if length is None:
                context = (so_far - start)[first]
            else:
                context = np.zeros(len(first), np.uint64)
                for back in range(1, length + 1):
                    earlier = text[np.maximum(first - back, 0)]
                    context = context * np.uint64(257) + np.where(place[first] >= back, earlier, 0).astype(np.uint64)
            contexts[k] = _mixed(context * np.uint64(1024) + np.uint64(k + 1))
        return Beginnings(text[first], contexts, step, word)

    def seen(self, times: np.ndarray) -> np.ndarray:
        """How often each beginning occurs in words that occur ``times`` times."""
        return np.bincount(self.step, times[self.word], len(self.last))

    def bit_slots(self, a: int, b: int, kind: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Slot of every bit in each context's table, and the bits, for the last bytes of some beginnings."""
        last = self.last[a:b, None]
        node = (1 << STEPS) | (last.astype(np.int64) >> (8 - STEPS))
        node = _mixed(node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        slots = np.empty((len(CONTEXTS), len(last), 8), np.int32)
        for k, (_, of_kind) in enumerate(CONTEXTS):
            slots[k] = ((self.contexts[k, a:b, None] + node) >> np.uint64(20)) & np.uint64(SLOTS - 1)
            if of_kind:
                slots[k] ^= _kind_slots(kind)
        return slots, (last >> (7 - STEPS)) & 1


def _runs(letters: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, Beginnings]]:
    """The beginnings of runs of words, with where each run starts and ends."""
    ends = np.r_[0, np.cumsum(sizes)]
    for a in range(0, len(sizes), WORDS_AT_A_TIME):
        b = min(a + WORDS_AT_A_TIME, len(sizes))
        yield a, b, Beginnings.of(letters[ends[a] : ends[b]], sizes[a:b])


def count_bits(letters: np.ndarray, sizes: np.ndarray, times: np.ndarray, kind: int) -> np.ndarray:
    """How often each slot of each context saw a 0 and a 1, for words that occur ``times`` times."""
    counts = np.zeros((len(CONTEXTS), 2, SLOTS), np.float32)
    for a, b, begun in _runs(letters, sizes):
        seen = begun.seen(times[a:b])
        for c in range(0, len(seen), COUNTED_AT_A_TIME):
            slots, bits = begun.bit_slots(c, c + COUNTED_AT_A_TIME, kind)
            weight = np.repeat(seen[c : c + COUNTED_AT_A_TIME], 8)
            for k in range(len(CONTEXTS)):
                counts[k] += np.bincount((slots[k] + bits * np.int32(SLOTS)).ravel(), weight, 2 * SLOTS).reshape(2, SLOTS)
    return counts


def _opinion(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log odds of a 1."""
    return np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)))


def _level(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen + 1) * 1.5, LEVELS - 1).astype(np.int64)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -14, 14)))


START = 0.3  # weight of every opinion before learning
WEIGHTS = len(CONTEXTS) * LEVELS


def fit_sums(
    counts: np.ndarray, weights: np.ndarray, letters: np.ndarray, sizes: np.ndarray, times: np.ndarray, kind: int, refine: bool
) -> np.ndarray:
    """What some words say about the weights, as sums that add up over all words.

    Each word is left out of the counts when it is predicted, and counts ``times`` times. The sums
    are slope and curvature of the log probability in the weights or, to ``refine``, how often
    each level of evidence and shade of the prediction was seen, and how often with a 1.
    """
    sums = np.zeros(2 * LEVELS * SHADES if refine else WEIGHTS * (1 + WEIGHTS))
    for a, b, begun in _runs(letters, sizes):
        seen = begun.seen(times[a:b])
        for c in range(0, len(seen), PREDICTED_AT_A_TIME):
            slots, bits = begun.bit_slots(c, c + PREDICTED_AT_A_TIME, kind)
            slots, bits, weight = slots.reshape(len(CONTEXTS), -1), bits.ravel().astype(np.float32), np.repeat(seen[c : c + PREDICTED_AT_A_TIME], 8)
            zeros, ones = (np.stack([counts[k, bit].take(slots[k]) for k in range(len(CONTEXTS))]) for bit in (0, 1))
            zeros, ones = np.maximum(zeros - (1 - bits), 0), np.maximum(ones - bits, 0)
            opinion, levels = _opinion(zeros, ones), _level(zeros + ones)
            gate = levels + LEVELS * np.arange(len(CONTEXTS))[:, None]
            odds = (opinion * weights.astype(np.float32).take(gate)).sum(axis=0)
            if refine:
                cell = levels[3] * SHADES + _shade(odds)
                sums += np.r_[np.bincount(cell, weight, LEVELS * SHADES), np.bincount(cell, weight * bits, LEVELS * SHADES)]
                continue
            chance = _chance(odds)
            sums[:WEIGHTS] += np.bincount(gate.ravel(), ((bits - chance) * weight * opinion).ravel(), WEIGHTS)
            curve = weight * chance * (1 - chance) * opinion
            for k in range(len(CONTEXTS)):
                for other in range(k, len(CONTEXTS)):
                    sums[WEIGHTS:] += np.bincount(gate[k] * WEIGHTS + gate[other], curve[k] * opinion[other], WEIGHTS**2)
    return sums


def better_weights(weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The weights after a Newton step; those without evidence stay near their start."""
    half = sums[WEIGHTS:].reshape(WEIGHTS, WEIGHTS)
    curve = half + half.T - np.diag(np.diag(half)) + np.eye(WEIGHTS)
    return weights + np.linalg.solve(curve, sums[:WEIGHTS] - (weights - START))


@dataclass
class MixingModel:
    """Opinions of every context's slots, weighed by gates that the evidence for them opens.

    ``levels`` is the evidence for the word so far in its kind, and ``refined`` maps it and
    the mixed prediction to what was then observed.
    """

    opinions: np.ndarray
    levels: np.ndarray
    refined: np.ndarray

    @staticmethod
    def of(counts: np.ndarray, weights: np.ndarray, sums: np.ndarray) -> MixingModel:
        """The model with these weights, refined by the sums of all words."""
        seen, hits = sums.reshape(2, LEVELS, SHADES)
        shades = (np.arange(SHADES) - SHADES / 2 + 0.5) * (16 / SHADES)
        seen, hits = seen + 20, hits + _chance(shades) * 20
        refined = np.log(hits / (seen - hits + 1e-9))
        zeros, ones = counts[:, 0], counts[:, 1]
        levels = _level(zeros + ones)
        weighed = _opinion(zeros, ones) * weights[levels + LEVELS * np.arange(len(CONTEXTS))[:, None]]
        return MixingModel(weighed.astype(np.float32), levels[3].astype(np.uint8), refined.astype(np.float32))

    def score(self, letters: np.ndarray, sizes: np.ndarray, kinds: int) -> np.ndarray:
        """Log10 probability of each word and its end, one row for each kind of text."""
        result = np.empty((kinds, len(sizes)))
        for a, b, begun in _runs(letters, sizes):
            cost = np.empty((kinds, len(begun.last)), np.float32)
            for c in range(0, len(begun.last), PREDICTED_AT_A_TIME):
                slots, bits = begun.bit_slots(c, c + PREDICTED_AT_A_TIME)
                sign = (2 * bits.astype(np.int8) - 1).astype(np.float32)
                common = sum(self.opinions[k].take(slots[k]) for k, (_, of_kind) in enumerate(CONTEXTS) if not of_kind)
                for kind in range(kinds):
                    turned = slots ^ np.int32(_kind_slots(kind))
                    odds = sum((self.opinions[k].take(turned[k]) for k, (_, of_kind) in enumerate(CONTEXTS) if of_kind), common)
                    level = self.levels.take(turned[3])
                    odds = (np.clip(odds, -14, 14) + self.refined.ravel().take(level * np.int32(SHADES) + _shade(odds))) / 2
                    cost[kind, c : c + PREDICTED_AT_A_TIME] = np.log1p(np.exp(-odds * sign)).sum(axis=1)
            for kind in range(kinds):
                result[kind, a:b] = -np.bincount(begun.word, cost[kind, begun.step], b - a) / np.log(10)
        return result


def _shade(odds: np.ndarray) -> np.ndarray:
    return np.clip((odds + 8) * np.float32(SHADES / 16), 0, SHADES - 1).astype(np.int32)
