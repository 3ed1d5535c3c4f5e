"""Mining collocations: phrases whose words occur together more often than their parts.

Phrases are counted by prefix-free parsing. Every text is cut wherever the
hash of a few words says so, so passages that repeat are cut alike, and only
their distinct chunks are counted, each weighted by how often it occurs.
Neighbouring chunks overlap by as many words as a phrase may stretch beyond
its first; a phrase belongs to the chunk that its first word belongs to.

Counts go up phrase length by phrase length. A phrase is only as frequent as
its parts, so those with a rare part are left out before they are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.storage import checkpointed, shared_folder
from cohortwise.llm.word_arrays import ASCII_LOWER, Words, chunks, mix, sequence_hashes

LONGEST = 4
OVERLAP = LONGEST - 1
#: Words in a chunk, on average.
CHUNK_WORDS = 32
#: Marks of frequent phrases take 16 bits each, and 2**MOST_BLOCKS times 64 bits at most. With more
#: phrases than that, more rare ones are shuffled before they are dropped; results stay the same.
MOST_BLOCKS = 21

BLANK, BREAK = 32, 10
#: What ends a piece of text becomes a line end, and A-Z become a-z.
PIECES = ASCII_LOWER.copy()
PIECES[list(b".,;:!?\n\x0b\x0c\r")] = BREAK


def _slices(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all slices on end, and where each begins."""
    sizes = ends - begins
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


def _strings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    body, offsets = _slices(data, begins, ends)
    return pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(body)).cast(pa.string())


def _piece_numbers(words: Words) -> np.ndarray:
    """For each word, how many line ends precede it."""
    return np.cumsum(words.data == BREAK)[words.starts]


def cut_chunks(words: Words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text number, own words and body of each chunk.

    In a body, one blank follows each word, or a line end where a piece ends.
    After its own words come the first ones of the next chunk.
    """
    at, hashes = words.windows(OVERLAP)
    first = words.first[:-1][np.diff(words.first) > 0]
    begins = np.union1d(first, at[hashes % np.uint64(CHUNK_WORDS) == 0])
    text = words.text_of[begins]
    own = np.diff(begins, append=len(words.starts))
    ends = np.minimum(begins + own + OVERLAP, words.first[text + 1])
    body, offsets = _slices(np.append(words.data, np.uint8(BREAK)), words.starts, words.ends + 1)
    piece = _piece_numbers(words)
    body[offsets[1:] - 1] = np.where(np.diff(piece, append=-1) != 0, BREAK, BLANK)
    return text, own, _strings(body, offsets[begins], offsets[ends])


def parse(docs: DataFrame, text: str, language: Column) -> DataFrame:
    """The distinct chunks of all texts: language, own, body and n, how often each occurs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words in chunks(batch["text"], table=PIECES):
                if len(words.starts):
                    number, own, body = cut_chunks(words)
                    yield pa.RecordBatch.from_arrays([batch["language"].take(pa.array(number + done)), pa.array(own, pa.int64()), body],
                                                     ["language", "own", "body"])
                done += len(words.first) - 1

    found = docs.select(language.alias("language"), F.col(text).alias("text")).mapInArrow(cut, "language string, own bigint, body string")
    return found.groupBy("language", "own", "body").agg(F.count("*").alias("n"))


def _keys(languages: pa.Array, grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each phrase's hash together with its language's."""
    coded = languages.dictionary_encode()
    names = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in coded.dictionary.to_pylist()], np.uint64)
    return mix(grams ^ names[coded.indices.to_numpy()][text])


def _mark_frequent(phrases: DataFrame, length: int) -> np.ndarray:
    """Bits that are set for the phrases of ``length`` words in ``phrases``, and for few others."""
    bits = min(max(phrases.count() * 16 // 64, 1).bit_length(), MOST_BLOCKS)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words in chunks(batch["phrase"]):
                at, hashes = words.windows(length)
                keys = _keys(batch["language"].slice(done, len(words.first) - 1), hashes, words.text_of[at])
                done += len(words.first) - 1
                yield pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(64 - bits)).astype(np.int64)),
                                                  pa.array((np.uint64(1) << (keys & np.uint64(63))).view(np.int64))], ["block", "mask"])

    marks = phrases.select("language", "phrase").mapInArrow(mark, "block bigint, mask bigint").groupBy("block").agg(F.bit_or("mask").alias("mask")).toArrow()
    blocks = np.zeros(1 << bits, np.uint64)
    blocks[marks["block"].to_numpy()] = marks["mask"].to_numpy().view(np.uint64)
    return blocks


def _is_marked(keys: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    block = blocks[(keys >> np.uint64(64 - (len(blocks).bit_length() - 1))).astype(np.int64)]
    return (block >> (keys & np.uint64(63))) & np.uint64(1) == 1


def count_phrases(parsed: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """``language``, ``phrase`` and ``n`` of the phrases of ``length`` words, counted over weighted chunks.

    Those with a part of one word less that ``frequent`` doesn't mark are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words in chunks(batch["body"]):
                texts = len(words.first) - 1
                languages, own, weight = (batch[name].slice(done, texts) for name in ("language", "own", "n"))
                done += texts
                hashes, text, piece = words.hashes(), words.text_of, _piece_numbers(words)
                at = np.arange(len(hashes) - length + 1)
                at = at[(at - words.first[text[at]] < own.to_numpy()[text[at]]) & (text[at] == text[at + length - 1]) & (piece[at] == piece[at + length - 1])]
                if frequent is not None:
                    for step in (0, 1):
                        at = at[_is_marked(_keys(languages, sequence_hashes(hashes, at + step, length - 1), text[at]), frequent)]
                if not len(at):
                    continue
                keys = _keys(languages, sequence_hashes(hashes, at, length), text[at])
                order = np.argsort(keys)
                fresh = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
                total = np.add.reduceat(weight.to_numpy()[text[at[order]]], fresh)
                at = at[order[fresh]]
                yield pa.RecordBatch.from_arrays([languages.take(pa.array(text[at])), _strings(words.data, words.starts[at], words.ends[at + length - 1]),
                                                  pa.array(total)], ["language", "phrase", "n"])

    return parsed.mapInArrow(count, "language string, phrase string, n bigint").groupBy("language", "phrase").agg(F.sum("n").alias("n"))


def _whole(number: str | Column) -> Column:
    """A count that products can't overflow."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(20,0)")


def _part(phrase: str, begin: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), begin, length), " ")


def mine_phrases(docs: DataFrame, text: str = "text", language: str = "lang", smallest: int = 30, inside_percent: int = 80,
                 most: int = 2000) -> DataFrame:
    """Each language's ``most`` best phrases: lang, rank, phrase, a, l, r, n and score.

    A-Z count as a-z. Phrases are two to four words in a row without ``.,;:!?``
    or a line end between them, found ``smallest`` times or more. ``a`` is how
    often the phrase occurs. Of its cuts into a first and a last part, which
    occur ``l`` and ``r`` times, that with the lowest score counts, and of equal
    ones the first: two million times a / (l + r), rounded down. ``n`` counts
    all words of the language. A phrase inside a longer one that is at least
    ``inside_percent`` as frequent is left out. Equal scores rank by ``a``, then
    by the phrase's bytes.

    A NULL language is ``und``. NULL and empty texts have no words; repeated
    rows count each time; other columns are ignored. No phrases give no rows.
    """
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/phrases-{uuid.uuid4().hex}"
    parse(docs, text, F.coalesce(F.col(language), F.lit("und"))).write.parquet(folder)
    parsed = spark.read.parquet(folder)
    sizes = parsed.groupBy(F.col("language").alias("lang")).agg(F.sum(F.col("own") * F.col("n")).alias("n"))

    levels, frequent = [], None
    for length in range(1, LONGEST + 1):
        level = checkpointed(count_phrases(parsed, length, frequent).where(F.col("n") >= smallest).withColumn("words", F.lit(length)))
        levels.append(level)
        if length < LONGEST:
            frequent = _mark_frequent(level, length)
    counted = reduce(DataFrame.unionByName, levels)
    candidates = counted.where("words > 1").select("language", "phrase", "words", F.col("n").alias("a"))

    # Every part of a frequent phrase is frequent, so both joins find all of them.
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", _part("phrase", 1, F.col("k"))).withColumn("last", _part("phrase", F.col("k") + 1, F.col("words")))
    for part, count in (("first", "l"), ("last", "r")):
        cuts = cuts.join(counted.select("language", F.col("phrase").alias(part), F.col("n").alias(count)), ["language", part])
    cuts = cuts.withColumn("score", F.expr("(2000000BD * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    scored = cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The most frequent longer phrase around each phrase.
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda begin: _part("phrase", begin, size))))
    around = candidates.where("words > 2").select("language", F.explode(parts).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("language", "phrase").agg(F.max("longer").alias("longer"))
    covered = _whole("longer") * 100 >= _whole("a") * inside_percent
    kept = scored.join(around, ["language", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    best = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(F.broadcast(sizes), F.col("language") == F.col("lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
