"""Finding secrets with fixed patterns and a linear-chain conditional random field.

Patterns catch the usual spellings. The random field tags every word of a text
as the beginning of a secret, its inside, or neither. It knows a word by its
shape (length, kinds of characters) and by whether it names a secret, and
looks at the word, its neighbours and how much of the whole text looks like
code or data. It learns from what the patterns find in a sample of texts, and
its best path over each text adds secrets that the patterns miss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructType

from cohortwise.llm.word_arrays import Words, chunks

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNMENT_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
MIN_VALUE = 12
MASK = "[secret]"
KINDS = ("assign", "access", "hex", "tagged")

#: Words that often stand before a secret, alone or with these marks around them.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "api-key", "key", "credential", "auth", "bearer")
OPENING, CLOSING = ("", '"', "'"), ("", ":", "=", '"', "'", '":', "':", '"=', "'=")

#: Texts that the random field learns from, about; chosen by hash.
TRAINING_TEXTS = 4_000
#: Words in a training example, examples without a secret for each text, steps of gradient ascent.
EXAMPLE_WORDS, PLAIN_EXAMPLES, STEPS = 12, 2, 200
OUTSIDE, BEGIN, INSIDE = range(3)
SHAPES, TEXT_KINDS = 256, 4
#: Largest weight, so that far enough from anything unusual no secret is possible.
PENALTY = 1e-3


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, number of the kind) of each pattern's matches, in characters, sorted."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGNMENT_HINTS):
        found += [(*m.span(), 0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), 2) for m in HEX_RUN.finditer(text)]
    return sorted(found, key=lambda span: (span[0], span[2]))


def span_list(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def _count_codes() -> np.ndarray:
    """For each byte, a one in the 12 bits that count digits, capitals, small letters, @ or other marks."""
    byte = np.arange(256)
    letter = ((byte >= 97) & (byte <= 122)) | (byte >= 128)
    field = np.select([(byte >= 48) & (byte <= 57), (byte >= 65) & (byte <= 90), letter, byte == 64, byte > 32], [0, 1, 2, 3, 4], 5)
    return np.where(field < 5, np.uint64(1) << (12 * field).astype(np.uint64), 0).astype(np.uint64)


COUNT_CODES = _count_codes()
_names = pa.array([o + name + c for name in SECRET_NAMES for o in OPENING for c in CLOSING])
NAME_HASHES = np.unique(np.concatenate([words.hashes() for words in chunks(_names)]))


def word_shapes(words: Words) -> np.ndarray:
    """Each word's shape as a number below ``SHAPES``."""
    if not len(words.starts):
        return np.empty(0, np.int64)
    counts = np.add.reduceat(COUNT_CODES[words.data], words.starts)
    mixed = sum(((counts >> np.uint64(12 * k)) & np.uint64(0xFFF) > 0).astype(np.int64) << k for k in range(5))
    length = np.searchsorted([8, 16, 32], words.ends - words.starts, "right")
    hashes = words.hashes()
    named = NAME_HASHES[np.minimum(np.searchsorted(NAME_HASHES, hashes), len(NAME_HASHES) - 1)] == hashes
    return (length * 32 + mixed) * 2 + named


def text_kinds(words: Words, shapes: np.ndarray) -> np.ndarray:
    """For each word, how large a part of its text has digits in the word: 0 (none) to 3."""
    digits = np.concatenate([[0], np.cumsum((shapes >> 1) & 1)])[words.first]
    share = np.diff(digits) / np.maximum(np.diff(words.first), 1)
    return np.searchsorted([0, 0.02, 0.2], share, "left")[words.text_of]


@dataclass
class RandomField:
    """Weights of a word's own, previous and next shape, of its text's kind, and of tag pairs."""

    own: np.ndarray
    previous: np.ndarray
    following: np.ndarray
    text: np.ndarray
    pairs: np.ndarray

    @classmethod
    def zeros(cls) -> RandomField:
        return cls(*(np.zeros((n, 3)) for n in (SHAPES, SHAPES + 1, SHAPES + 1, TEXT_KINDS, 3)))

    def parts(self) -> list[np.ndarray]:
        return [self.own, self.previous, self.following, self.text, self.pairs]

    def scores(self, shapes: np.ndarray, before: np.ndarray, after: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        return self.own[shapes] + self.previous[before] + self.following[after] + self.text[kinds]


def _neighbours(words: Words, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The previous and next word's shape; ``SHAPES`` at the ends of a text."""
    before, after = np.concatenate([[SHAPES], shapes])[:-1], np.concatenate([shapes, [SHAPES]])[1:]
    held = words.first[:-1][np.diff(words.first) > 0]
    before[held] = SHAPES
    after[np.concatenate([held[1:], [len(shapes)]])[:len(held)] - 1] = SHAPES
    return before, after


def best_tags(scores: np.ndarray, pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The tags of the best path (Viterbi) over each text's words.

    Where a word's score for "outside" leads by more than any two tag pairs
    can make up, every best path is outside. Such words cut the texts into
    short stretches, which are solved side by side.
    """
    tags = np.full(len(scores), OUTSIDE)
    swing = 2 * (pairs[np.isfinite(pairs)].max() - pairs[np.isfinite(pairs)].min())
    unsure = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1, initial=-np.inf) <= swing
    begins = np.zeros(len(scores) + 1, bool)
    begins[first] = True
    starts = np.flatnonzero(unsure & (begins[:-1] | ~np.concatenate([[False], unsure[:-1]])))
    if not len(starts):
        return tags
    ends = np.flatnonzero(unsure & (begins[1:] | ~np.concatenate([unsure[1:], [False]]))) + 1
    order = np.argsort(starts - ends, kind="stable")
    starts, ends = starts[order], ends[order]
    length = ends - starts
    back = np.zeros((len(scores), 3), np.int8)
    total = scores[starts] + pairs[OUTSIDE]
    for step in range(1, length[0]):
        n = np.searchsorted(-length, -step, "left")
        ways = total[:n, :, None] + pairs[None]
        back[starts[:n] + step] = ways.argmax(axis=1)
        total[:n] = ways.max(axis=1) + scores[starts[:n] + step]
    tag = (total + pairs[:, OUTSIDE]).argmax(axis=1)
    for step in range(length[0] - 1, -1, -1):
        n = np.searchsorted(-length, -step, "left")
        tags[starts[:n] + step] = tag[:n]
        tag[:n] = back[starts[:n] + step, tag[:n]]
    return tags


def fit(examples: np.ndarray) -> RandomField:
    """Weights that make the examples' tags most likely, by gradient ascent.

    ``examples``: examples x (shape, previous, next, text kind, tag) x words.
    """
    field = RandomField.zeros()
    field.pairs[OUTSIDE, INSIDE] = -np.inf
    if not len(examples):
        field.own[:, OUTSIDE] = 1.0
        return field
    shapes, before, after, kinds, tags = examples.transpose(1, 0, 2)
    rows, places = len(examples), examples.shape[2]
    known = [np.zeros_like(part) for part in field.parts()]
    for total, at in zip(known, (shapes, before, after, kinds), strict=False):
        np.add.at(total, (at, tags), 1)
    np.add.at(known[4], (tags[:, :-1], tags[:, 1:]), 1)
    moments = [(np.zeros_like(part), np.zeros_like(part)) for part in field.parts()]
    for step in range(1, STEPS + 1):
        # Forward and backward chances of each tag, scaled to 1 at every word.
        scores = field.scores(shapes, before, after, kinds)
        own, moves = np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2), np.exp(field.pairs)
        forward, backward = own.copy(), np.ones_like(own)
        for k in range(1, places):
            forward[k] *= (forward[k - 1] / forward[k - 1].sum(axis=1, keepdims=True)) @ moves
        for k in range(places - 2, -1, -1):
            backward[k] = (own[k + 1] * backward[k + 1]) @ moves.T
            backward[k] /= backward[k].sum(axis=1, keepdims=True)
        likely = forward * backward
        likely = (likely / likely.sum(axis=2, keepdims=True)).transpose(1, 0, 2)
        expected = [np.stack([np.bincount(at.ravel(), likely[..., tag].ravel(), len(part)) for tag in range(3)], axis=1)
                    for at, part in zip((shapes, before, after, kinds), field.parts(), strict=False)]
        joint = forward[:-1, :, :, None] * moves * (own[1:] * backward[1:])[:, :, None]
        expected.append((joint / joint.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1)))
        for part, seen, guess, (mean, square) in zip(field.parts(), known, expected, moments, strict=True):
            slope = (seen - guess) / rows - PENALTY * np.where(np.isfinite(part), part, 0)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return field


def _character(words: Words, text_start: int, byte: int) -> int:
    """Characters of the text before ``byte``."""
    return int(np.count_nonzero((words.data[text_start:byte] & 0xC0) != 0x80))


def _pattern_tags(words: Words, texts: list[str]) -> np.ndarray:
    tags = np.full(len(words.starts), OUTSIDE)
    sizes = [len(text.encode()) for text in texts]
    for text, begin, a, b in zip(texts, np.cumsum([0, *sizes[:-1]]), words.first, words.first[1:], strict=False):
        for start, end, _ in pattern_spans(text):
            low, high = begin + len(text[:start].encode()), begin + len(text[:end].encode())
            at = a + np.flatnonzero((words.starts[a:b] < high) & (words.ends[a:b] > low))
            at = at[tags[at] == OUTSIDE]
            tags[at] = INSIDE
            if len(at) and (at[0] == a or tags[at[0] - 1] == OUTSIDE or low >= words.starts[at[0]]):
                tags[at[0]] = BEGIN
    return tags


def train_random_field(docs: DataFrame, text: str = "text", texts: int = TRAINING_TEXTS) -> RandomField:
    """Learn from about ``texts`` documents, chosen by a hash of the row.

    Each gives a stretch of words around each secret that the patterns find,
    and a few without one.
    """
    rows = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.xxhash64(*docs.columns).alias("row_hash"))
    share = texts / max(rows.select("row_hash").count(), 1)
    chosen = rows.where(F.pmod("row_hash", F.lit(1_000_000)) < share * 1_000_000)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words in chunks(batch["text"]):
                part = batch["text"].slice(done, len(words.first) - 1).to_pylist()
                done += len(part)
                shapes = word_shapes(words)
                columns = np.stack([shapes, *_neighbours(words, shapes), text_kinds(words, shapes), _pattern_tags(words, part)])
                found = []
                for a, b in zip(words.first, words.first[1:], strict=False):
                    if b - a < EXAMPLE_WORDS:
                        continue
                    plain = a + (np.arange(PLAIN_EXAMPLES) * 2 + 1) * (b - a) // (2 * PLAIN_EXAMPLES)
                    middles = np.concatenate([a + np.flatnonzero(columns[4, a:b] == BEGIN)[:PLAIN_EXAMPLES], plain])
                    for low in np.clip(middles - EXAMPLE_WORDS // 2, a, b - EXAMPLE_WORDS):
                        piece = columns[:, low:low + EXAMPLE_WORDS]
                        if piece[4, 0] != INSIDE:
                            found.append(piece.ravel().tolist())
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int16()))], ["example"])

    found = sorted(row["example"] for row in chosen.mapInArrow(examples, "example array<smallint>").collect())
    return fit(np.array(found, np.int64).reshape(-1, 5, EXAMPLE_WORDS))


def find_secrets(text: Column, field: RandomField, masked: bool = False) -> Column:
    """A struct for each text: n_assign, n_access, n_hex, base_sha256 and spans.

    ``spans`` lists ``kind:start:end`` in characters, the end exclusive, by
    start. ``base_sha256`` is the digest of such a list of the patterns' finds
    alone. A tagged stretch counts unless it touches one of those. A NULL text
    is as an empty one.

    With ``masked``, that field holds what ``redact`` makes of the text, NULL
    if there is no span. The text then goes through Python once, not twice.
    """
    kind = StructType().add("n_assign", LongType()).add("n_access", LongType()).add("n_hex", LongType()).add("base_sha256", StringType()).add("spans", StringType())
    if masked:
        kind = kind.add("masked", StringType())

    def scan(texts: pa.Array) -> Iterator[dict]:
        done = 0
        for words in chunks(texts):
            part = texts.slice(done, len(words.first) - 1).to_pylist()
            done += len(part)
            shapes = word_shapes(words)
            tags = best_tags(field.scores(shapes, *_neighbours(words, shapes), text_kinds(words, shapes)), field.pairs, words.first)
            begins = np.flatnonzero(tags == BEGIN)
            owners = words.text_of[begins]
            at = 0
            offset = 0
            for number, body in enumerate(part):
                body = body or ""
                base = pattern_spans(body)
                added = []
                while at < len(begins) and owners[at] == number:
                    last = begins[at]
                    while last + 1 < words.first[number + 1] and tags[last + 1] == INSIDE:
                        last += 1
                    start = _character(words, offset, words.starts[begins[at]])
                    end = _character(words, offset, words.ends[last])
                    if not any(s < end and start < e for s, e, _ in base):
                        added.append((start, end, 3))
                    at += 1
                offset += len(body.encode())
                spans = span_list(sorted(base + added, key=lambda span: (span[0], span[2])))
                found = {"n_assign": sum(k == 0 for *_, k in base), "n_access": sum(k == 1 for *_, k in base),
                         "n_hex": sum(k == 2 for *_, k in base), "base_sha256": hashlib.sha256(span_list(base).encode()).hexdigest(),
                         "spans": spans}
                yield found | {"masked": _redacted(body, spans) if spans else None} if masked else found

    @F.arrow_udf(kind)
    def secrets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array(list(scan(texts)), to_arrow_type(kind))

    # Spark would run it again for each use of its result.
    return secrets.asNondeterministic()(text)


def _redacted(text: str, spans: str) -> str:
    parts, done = [], 0
    for _, start, end in (span.split(":") for span in spans.split(",")):
        if int(start) >= done:
            parts += [text[done:int(start)], MASK]
        done = max(done, int(end))
    return "".join([*parts, text[done:]])


@F.arrow_udf(StringType())
def redact(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text with its spans, as ``find_secrets`` lists them, replaced by ``MASK``; touching ones by one."""
    for texts, spans in columns:
        yield pa.array([_redacted(text, listed) if text and listed else text
                        for text, listed in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())
