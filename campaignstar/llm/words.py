"""Words of many texts as numbers, and weights of their character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np

ORDERS = (2, 3, 4, 5)
MULTIPLIER = np.uint32(0x9E3779B1)


class WordTable:
    """Remembers a row of numbers for each distinct word.

    `describe` gets a list of new words and returns an array with a row for
    each. The table is emptied once it holds `most` words, which bounds its
    memory; words that come again are then described again.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray], most: int = 300_000):
        self.describe, self.most = describe, most
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.rows: np.ndarray | None = None

    def number(self, words: Sequence[str]) -> np.ndarray:
        """Places of the words in `rows`, valid until the next call."""
        if len(self.numbers) > self.most:
            self.clear()
        known = len(self.numbers)
        places = np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))
        new = list(islice(self.numbers, known, None))
        if new or self.rows is None:
            parts = [self.describe(new[i:i + 50_000]) for i in range(0, max(1, len(new)), 50_000)]
            self.rows = np.concatenate(parts if self.rows is None else [self.rows, *parts])
        return places


class Ngrams:
    """Hashed character n-grams of words, whose start and end count as
    characters, so that prefixes and suffixes are features of their own."""

    def __init__(self, words: Sequence[str], bits: int):
        """`words` hold no white space; features fall into 2 ** bits slots."""
        codes = np.frombuffer("\n".join(["", *words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.flatnonzero(codes == ord("\n"))
        self.codes, self.starts, self.shift = codes, ends[:-1], np.uint32(32 - bits)
        self.room = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(codes) - 1)  # places to the word's end

    def _slots(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, the slot of the n-gram that starts at each place and
        whether it lies within one word."""
        hashed = self.codes
        for order in range(2, ORDERS[-1] + 1):
            hashed = hashed[:-1] * MULTIPLIER + self.codes[order - 1:]
            if order in ORDERS:
                yield ((hashed ^ hashed >> np.uint32(15)) * MULTIPLIER) >> self.shift, self.room[:len(hashed)] >= order - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Each word's sum of `weights`, an array with a row for each slot."""
        if not len(self.starts):
            return np.zeros((0, *weights.shape[1:]), weights.dtype)
        total = np.zeros((len(self.codes) - 1, *weights.shape[1:]), weights.dtype)
        for slots, inside in self._slots():
            places = np.flatnonzero(inside)
            total[places] += weights[slots[places]]
        return np.add.reduceat(total, self.starts)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """(slot, number of its word) for every n-gram."""
        words = np.repeat(np.arange(len(self.starts)), np.diff([*self.starts, len(self.codes) - 1]))
        found = [(slots[inside], words[:len(slots)][inside]) for slots, inside in self._slots()]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
