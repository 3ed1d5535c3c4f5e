"""Words of Arrow text columns as numpy arrays.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
All of these are single bytes in UTF-8, so words are cut on the column's raw
bytes without making a Python string of each. Words and word sequences are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.array([9, 10, 11, 12, 13, 32], np.uint8)
IS_SPACE = np.isin(np.arange(256), SPACES)
ASCII_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: Bytes of text handled at once; a longer text is still handled whole.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_CODES = np.where(IS_SPACE, 0, _random.integers(1, 2**63, 256, dtype=np.uint64)).astype(np.uint64)
_PLACE_CODES = _random.integers(1, 2**63, 1 << 12, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64); one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts, in order; ``first[d]:first[d + 1]`` are text ``d``'s."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        place = np.arange(self.starts[0], len(self.data)) - np.repeat(self.starts, np.diff(self.starts, append=len(self.data)))
        codes = _BYTE_CODES[self.data[self.starts[0]:]] * _PLACE_CODES[place & (len(_PLACE_CODES) - 1)]
        return mix(np.add.reduceat(codes, self.starts - self.starts[0]))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words within one text."""
        count = np.maximum(np.diff(self.first) - size + 1, 0)
        at = np.arange(count.sum()) + np.repeat(self.first[:-1] - (np.cumsum(count) - count), count)
        return at, sequence_hashes(self.hashes(), at, size)


def sequence_hashes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` word hashes from each position of ``at``."""
    total = np.zeros(len(at), np.uint64)
    for step in range(size):
        total += words[at + step] * _PLACE_CODES[step]
    return mix(total)


def chunks(texts: pa.Array, lower: bool = False, table: np.ndarray | None = None) -> Iterator[Words]:
    """The words of consecutive slices of ``texts``; a NULL has none.

    ``lower`` turns A-Z to lower case first; ``table`` gives each byte's
    replacement instead.
    """
    if lower:
        table = ASCII_LOWER
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        part = data[offsets[begin]:offsets[end]]
        yield _cut(part if table is None else table[part], offsets[begin:end + 1] - offsets[begin])
        begin = end


def _cut(data: np.ndarray, offsets: np.ndarray) -> Words:
    in_word = ~IS_SPACE[data]
    bounds = np.zeros(len(data) + 1, bool)
    bounds[offsets] = True
    before = np.concatenate([[False], in_word[:-1]]) if len(data) else in_word
    after = np.concatenate([in_word[1:], [False]]) if len(data) else in_word
    starts = np.flatnonzero(in_word & (~before | bounds[:-1]))
    ends = np.flatnonzero(in_word & (~after | bounds[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
