"""A compact n-gram trie: Elias-Fano levels with quantised probabilities.

The upper level holds contexts, the lower one their successors.  Pointers say
where a context's successors begin, so a word is looked for only among those of
its context.  Contexts and pointers never decrease and are kept as low bits and a
bitmap of high parts; probabilities take one byte each.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

#: Bits of a gram that tell its context, above those that tell its last word.
CONTEXT_BITS, WORD_BITS = 34, 20
#: Codes per power of ten: neighbouring probabilities are a tenth apart.
STEPS = 24
#: The probability of each code; code 0 stands for zero.
VALUES = np.append(0.0, 10.0 ** (-np.arange(255) / STEPS))


def quantise(values: np.ndarray) -> np.ndarray:
    """One-byte codes of probabilities, rounded down so that sums never exceed one.

    The last code stands for all smaller values but zero.
    """
    codes = 1 + np.ceil(-STEPS * np.log10(np.maximum(values, 1e-300)) - 1e-9)
    return np.where(values > 0, np.clip(codes, 1, 255), 0).astype(np.uint8)


def find_between(values: np.ndarray, first: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` its place in the ascending ``values[first:end]``, or -1."""
    low, high = first.astype(np.int64), end.astype(np.int64)
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        less = values[middle] < wanted[open_]
        low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        open_ = open_[low[open_] < high[open_]]
    inside = low < end
    inside[inside] = values[low[inside]] == wanted[inside]
    return np.where(inside, low, -1)


class EliasFano:
    """A non-decreasing sequence of whole numbers."""

    def __init__(self, values: np.ndarray):
        top = int(values[-1]) + 1 if len(values) else 1
        self.bits, self.size = max(0, (top // max(1, len(values))).bit_length() - 1), len(values)
        self.low = (values & np.uint64((1 << self.bits) - 1)).astype(np.min_scalar_type((1 << self.bits) - 1))
        high = (values >> np.uint64(self.bits)).astype(np.int64)
        flags = np.zeros((int(high[-1]) if len(values) else 0) + len(values) + 1, np.uint8)
        flags[high + np.arange(len(values))] = 1
        self.high, self.flags = np.packbits(flags), len(flags)

    @cached_property
    def ends(self) -> np.ndarray:
        """How many values have a high part below 0, 1, 2 and so on."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.flags) == 0)
        return np.append(0, zeros - np.arange(len(zeros)))

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, count=self.flags)) - np.arange(self.size)
        return (high.astype(np.uint64) << np.uint64(self.bits)) | self.low

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each of ``wanted``, or -1: only values with its high part are looked at."""
        high = np.minimum(wanted >> np.uint64(self.bits), np.uint64(len(self.ends) - 1)).astype(np.int64)
        last = np.minimum(high + 1, len(self.ends) - 1)
        return find_between(self.low, self.ends[high], self.ends[last], wanted & np.uint64((1 << self.bits) - 1))


class Trie:
    """Answers for n-grams of any order from the counts of those that were seen.

    ``grams`` are distinct and ascending: a context's hash above, the last word's
    in the lowest ``WORD_BITS`` bits.  ``discount`` is taken from every count and
    goes to the words not seen after the context.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, discount: float):
        contexts = grams >> np.uint64(WORD_BITS)
        begins = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[:len(grams)])
        after = np.diff(np.append(begins, len(grams)))
        total = np.add.reduceat(counts, begins) if len(begins) else counts
        self.contexts = EliasFano(contexts[begins])
        self.begins = EliasFano(np.append(begins, len(grams)).astype(np.uint64))
        self.words = (grams & np.uint64((1 << WORD_BITS) - 1)).astype(np.uint32)
        self.chances = quantise(np.maximum(counts - discount, 0) / np.repeat(total, after))
        self.rests = quantise(discount * after / np.maximum(total, 1))

    @cached_property
    def pointers(self) -> np.ndarray:
        return self.begins.values().astype(np.int64)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each gram's own probability and of the weight of its shorter context.

        A word not seen after the context has probability zero; a context never
        seen leaves all weight to the shorter one.
        """
        context = self.contexts.find(grams >> np.uint64(WORD_BITS))
        known = np.flatnonzero(context >= 0)
        chance, rest = np.zeros(len(grams), np.uint8), quantise(np.ones(len(grams)))
        word = (grams[known] & np.uint64((1 << WORD_BITS) - 1)).astype(np.uint32)
        place = find_between(self.words, self.pointers[context[known]], self.pointers[context[known] + 1], word)
        rest[known] = self.rests[context[known]]
        chance[known[place >= 0]] = self.chances[place[place >= 0]]
        return chance, rest
