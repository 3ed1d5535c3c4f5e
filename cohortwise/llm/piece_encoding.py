"""Encoding and decoding text with a SentencePiece vocabulary.

Texts are cut into words, and each distinct word of a batch is solved once.
Its substrings of bounded length that are pieces form the word's lattice. For
a unigram vocabulary, Viterbi's best path through it gives the codes. In a
byte-pair vocabulary the scores rank merges instead: the best piece that joins
two neighbouring ones is taken, until there is none.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

BLANK = "▁"
#: No piece reaches over the bounds of these: a line end, or blanks and what follows them.
WORD = re.compile(r"\n| *[^ \n]+| +")
#: Solved words that a task remembers at most.
REMEMBERED = 250_000
#: What a character without a piece costs on a best path.
UNKNOWN_SCORE = -100.0
#: Longer words are merged with a queue, whose time doesn't grow with the square of the length.
LONG_WORD = 100
UNIGRAM, BYTE_PAIR = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6


@dataclass
class Vocabulary:
    """A model's pieces by text with code and score, its first byte's code, and each code's bytes."""

    pieces: dict[str, tuple[int, float]]
    first_byte: int | None
    decoded: list[bytes]
    is_unigram: bool

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        pieces = {p.piece: (code, p.score) for code, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
        first_byte = next((code for code, p in enumerate(model.pieces) if p.type == BYTE), None)
        decoded = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(BLANK, " ").encode() for p in model.pieces]
        return cls(pieces, first_byte, decoded, model.trainer_spec.model_type == UNIGRAM)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces), default=1)
        self.scores = {piece: score for piece, (_, score) in self.pieces.items()}

    def codes(self, word: str) -> list[int]:
        """The codes of a word; a character without a piece becomes its UTF-8 bytes, or code 0 if there are none."""
        text = word.replace(" ", BLANK)
        if self.is_unigram or len(text) > LONG_WORD:
            bounds = self._best_path(text) if self.is_unigram else self._merged(text)
            parts = [text[low:high] for low, high in zip(bounds, bounds[1:], strict=False)]
        else:
            parts = self._merged_parts(text)
        found = []
        for part in parts:
            piece = self.pieces.get(part)
            if piece:
                found.append(piece[0])
            elif self.first_byte is None:
                found.append(0)
            else:
                found += [self.first_byte + byte for byte in part.encode()]
        return found

    def _merged_parts(self, text: str) -> list[str]:
        """The word's pieces after all merges: the best first, of equal ones the leftmost."""
        score_of, never = self.scores.get, -np.inf
        parts = list(text)
        scores = [score_of(one + two, never) for one, two in zip(parts, parts[1:], strict=False)]
        while scores:
            best = max(scores)
            if best == never:
                break
            at = scores.index(best)
            joined = parts[at] + parts.pop(at + 1)
            parts[at] = joined
            del scores[at]
            if at:
                scores[at - 1] = score_of(parts[at - 1] + joined, never)
            if at < len(scores):
                scores[at] = score_of(joined + parts[at + 1], never)
        return parts

    def _best_path(self, text: str) -> list[int]:
        best = [(0.0, 0)]
        for high in range(1, len(text) + 1):
            ways = [(best[low][0] + self.pieces[text[low:high]][1], low)
                    for low in range(max(0, high - self.longest), high) if text[low:high] in self.pieces]
            best.append(max(ways, default=(best[high - 1][0] + UNKNOWN_SCORE, high - 1)))
        bounds = [len(text)]
        while bounds[-1]:
            bounds.append(best[bounds[-1]][1])
        return bounds[::-1]

    def _merged(self, text: str) -> list[int]:
        end, before = list(range(1, len(text) + 2)), list(range(-1, len(text) + 1))
        queue: list[tuple[float, int, int, int]] = []

        def offer(low: int, middle: int) -> None:
            if low >= 0 and middle < len(text):
                piece = self.pieces.get(text[low:end[middle]])
                if piece:
                    heappush(queue, (-piece[1], low, middle, end[middle]))

        for low in range(len(text) - 1):
            offer(low, low + 1)
        while queue:
            _, low, middle, high = heappop(queue)
            if end[low] == middle and end[middle] == high:
                end[low], end[middle], before[high] = high, -1, low
                offer(before[low], low)
                offer(low, high)
        bounds = [0]
        while bounds[-1] < len(text):
            bounds.append(end[bounds[-1]])
        return bounds


def encode_texts(text: Column, vocabulary: Vocabulary) -> Column:
    """The codes of each text, which decode to it again, but for the mark "▁", which becomes a blank.

    They are those of the vocabulary's own encoder, for vocabularies that
    leave texts unchanged. NULL for NULL, and none for an empty text.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, bytes] = {}

        def solve(word: str) -> bytes:
            if len(known) >= REMEMBERED:
                known.clear()
            known[word] = array("i", vocabulary.codes(word)).tobytes()
            return known[word]

        for texts in columns:
            codes = []
            for body in texts:
                words = WORD.findall(" " + body.as_py()) if body.is_valid and len(body.as_py()) else ()
                codes.append(b"".join([known.get(word) or solve(word) for word in words]))
            offsets = np.cumsum([0, *map(len, codes)]) // 4
            values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(codes))])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=texts.is_null())

    return encode(text)


def decode_texts(codes: Column, vocabulary: Vocabulary) -> Column:
    """The text of each array of codes; NULL for NULL."""
    pieces = vocabulary.decoded

    @F.arrow_udf(StringType())
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in columns:
            yield pa.array([b"".join(map(pieces.__getitem__, own.values.to_numpy().tolist())).decode("utf-8", "replace")[1:] if own.is_valid else None
                            for own in lists], pa.string())

    return decode(codes)
