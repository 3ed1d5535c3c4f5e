"""Language identification with hyperdimensional letter profiles.

Every letter owns a random vector of +1 and -1. Three neighbouring letters
are bound into one vector by rotating each letter's vector by its place and
multiplying them; a text is the sum of the vectors of all its letter triples.
Sums of known texts are the languages' prototypes, and a new text gets the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the random vectors.
DIMENSIONS = 1024
#: Labelled texts of each language that prototypes are summed from, about; chosen by hash.
TRAINING_TEXTS = 5_000
UNDETERMINED = "und"
#: Texts and letters handled at once, and triples expanded into vectors at once.
TEXTS_AT_ONCE, LETTERS_AT_ONCE, TRIPLES_AT_ONCE = 256, 1 << 19, 1 << 11


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


@lru_cache(maxsize=10_000)
def _letter_vector(code: int) -> np.ndarray:
    bits = np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8)
    return (2 * bits - 1).astype(np.float32)


def _number(keys: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and each key's place among them; ``span`` is above every key."""
    if span > 1 << 21:
        return np.unique(keys, return_inverse=True)
    seen = np.zeros(span, bool)
    seen[keys] = True
    distinct = np.flatnonzero(seen)
    place = np.zeros(span, np.int32)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[keys]


def _pieces(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """Numbered texts in groups of bounded size; an overlong text comes in several pieces."""
    group, letters = [], 0
    for at, text in enumerate(texts):
        text = (text or "").lower()
        for begin in range(0, len(text), LETTERS_AT_ONCE):
            piece = text[begin:begin + LETTERS_AT_ONCE]
            if group and (len(group) == TEXTS_AT_ONCE or letters + len(piece) > LETTERS_AT_ONCE):
                yield group
                group, letters = [], 0
            group.append((at, piece))
            letters += len(piece)
    if group:
        yield group


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One profile per text: the sum of its letter triples; zero where it has no letters.

    Other characters count as one blank between words. The sums are whole numbers.
    """
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    for group in _pieces(texts):
        codes = np.frombuffer("\n".join(["", *(piece for _, piece in group), ""]).encode("utf-32-le", "replace"), np.uint32)
        owner = np.repeat(np.arange(len(group)), [len(piece) + 1 for _, piece in group])
        owner = np.concatenate([[0], owner])
        letter = _is_letter()[codes]
        keep = letter | np.concatenate([[True], letter[:-1]])
        codes, owner = np.where(letter, codes, 0)[keep], owner[keep]
        alphabet, codes = _number(codes, 0x110000)
        if len(alphabet) < 2 or len(codes) < 3:
            continue
        size = len(alphabet)
        codes = codes.astype(np.int64)
        triples, place = _number((codes[:-2] * size + codes[1:-1]) * size + codes[2:], size**3)
        owner = owner[1:-1]
        letters = np.stack([_letter_vector(int(code)) for code in alphabet])
        first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
        sums = np.zeros((len(group), DIMENSIONS), np.float32)
        for begin in range(0, len(triples), TRIPLES_AT_ONCE):
            part = triples[begin:begin + TRIPLES_AT_ONCE]
            here = slice(None) if len(part) == len(triples) else (place >= begin) & (place < begin + len(part))
            counts = np.bincount(owner[here] * len(part) + place[here] - begin, minlength=len(group) * len(part))
            bound = first[part // size**2] * second[part // size % size] * letters[part % size]
            sums += counts.reshape(len(group), -1).astype(np.float32) @ bound
        np.add.at(result, [at for at, _ in group], sums)
    return result


def train_prototypes(labelled: DataFrame, text: str = "text", language: str = "lang",
                     texts_per_language: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """The summed profile of each language in ``labelled``.

    About ``texts_per_language`` texts of each language are used, chosen by a
    hash of the row. Rows without a text or a language teach nothing. What
    reaches Spark's driver is one vector per language.
    """
    known = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(*labelled.columns).alias("row_hash"))
    counts = {row["language"]: row["count"] for row in known.groupBy("language").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for name, count in counts.items() for x in (name, texts_per_language / count)))
    chosen = known.where(F.pmod("row_hash", F.lit(1_000_000)) < F.element_at(share, F.col("language")) * 1_000_000)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = text_vectors(batch["text"].to_pylist()).astype(np.int64)
            names = np.array(batch["language"].to_pylist(), object)
            for name in set(names):
                total[name] = total.get(name, 0) + vectors[names == name].sum(axis=0)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total)), pa.array([list(v) for v in total.values()], pa.list_(pa.int64()))], ["language", "profile"])

    parts = chosen.mapInArrow(sums, "language string, profile array<bigint>")
    rows = (parts.select("language", F.posexplode("profile").alias("dimension", "value"))
            .groupBy("language", "dimension").agg(F.sum("value").alias("value")).collect())
    prototypes = {name: np.zeros(DIMENSIONS) for name in sorted({row["language"] for row in rows})}
    for row in rows:
        prototypes[row["language"]][row["dimension"]] = row["value"]
    return prototypes


def identify_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text.

    ``score`` is the cosine with the chosen prototype, at least 0. A NULL
    text, or one without letters, is ``und`` with score 0; so is every text
    if there are no prototypes. Of equal cosines, the first name wins.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[name] / max(np.linalg.norm(prototypes[name]), 1) for name in names], np.float32).reshape(-1, DIMENSIONS)

    @F.arrow_udf("lang_pred string, score double")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            vectors = text_vectors(texts.to_pylist())
            length = np.linalg.norm(vectors, axis=1)
            if names:
                cosines = vectors @ matrix.T / np.maximum(length, 1)[:, None]
                best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1).astype(float)
            else:
                best, score, length = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts))
            named = [names[b] if n else UNDETERMINED for b, n in zip(best, length, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(named, pa.string()), pa.array(score)], ["lang_pred", "score"])

    # Spark would run it again for each use of its result.
    return predict.asNondeterministic()(text)
