"""A compressed full-text index over sequences of word numbers.

The text's Burrows-Wheeler transform is kept as a wavelet matrix of packed
bits. Backward search finds the places of many patterns at once.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the text's suffixes, in order of their first ``depth`` numbers at least."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    order = np.argsort(rank, kind="stable")
    width = 1
    while width < depth:
        after = np.concatenate([rank[width:] + 1, np.zeros(min(width, len(text)), np.int64)])
        pair = rank * (len(text) + 2) + after
        order = np.argsort(pair, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = fresh
        width *= 2
    return order


class Bits:
    """Packed bits that tell how many ones precede a place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & mask)


class FMIndex:
    """Searches a text of numbers from 0 for patterns of up to ``depth`` numbers."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.suffixes = sorted_suffixes(text, depth)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        column = text[self.suffixes - 1]
        self.levels: list[tuple[int, Bits, int]] = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append((bit, Bits(ones), len(column) - int(ones.sum())))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        # Where each number's run begins on the last level.
        self.runs = np.zeros(len(self.starts), np.int64)
        self.runs = self._descend(np.arange(len(self.starts) - 1), np.zeros(len(self.starts) - 1, np.int64))

    def _descend(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((number >> bit) & 1, zeros + ones, at - ones)
        return at

    def step(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A bound among the suffixes after putting ``number`` before the pattern."""
        return self.starts[number] + self._descend(number, at) - self.runs[number]

    def search(self, text: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds among the suffixes of the patterns ``text[begin:begin + length]``, from last to first number.

        A pattern whose end is found only once isn't followed further: its
        bounds hold that one place of the end.
        """
        last = text[begins + length - 1]
        low, high = self.starts[last], self.starts[last + 1]
        going = np.arange(len(begins))
        for back in range(length - 2, -1, -1):
            going = going[high[going] - low[going] > 1]
            number = text[begins[going] + back]
            low[going], high[going] = self.step(number, low[going]), self.step(number, high[going])
        return low, high
