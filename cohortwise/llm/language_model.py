"""A quality classifier: perplexity under a model of trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing
over characters as they are, so it serves every script. It is a table that
grows with the trusted text and never leaves the cluster. Documents are packed
into blocks where they are read, and texts stay there: the places of trusted
documents go to the blocks that hold them, and so do the chances of n-grams. A
block asks the table once for each n-gram that it holds, however often it
occurs, so a common n-gram has no more rows than there are blocks. A document
is kept if its perplexity is usual for trusted text of its language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from cohortwise.llm.storage import checkpointed, stored

#: An n-gram is a number: four UTF-16 units of 16 bits, the first one highest.
ORDER, UNIT_BITS = 4, 16
#: The share of a language's trusted documents that the threshold lets pass, and the room above it.
QUANTILE, ROOM = 0.99, 1.1
#: N-grams sorted at once: few enough for a processor's cache, and for memory that the task has already.
GRAMS_AT_ONCE = 1 << 18
#: Bytes of text in a block, about, and those that a row counts besides its text.
BLOCK_BYTES, ROW_BYTES = 1 << 23, 64
PACKING_LEVEL = 3
#: The most places of documents in their blocks, four bytes each, that are sent to every task.
MAX_BROADCAST_PLACES = 1 << 24


def _grams(text: str) -> Iterator[np.ndarray]:
    """The text's n-grams as numbers, with blanks before the first; a long text comes in pieces."""
    units = np.frombuffer((" " * (ORDER - 1) + text).encode("utf-16-le", "replace"), np.uint16)
    for begin in range(0, len(units) - ORDER + 1, GRAMS_AT_ONCE):
        piece = units[begin:begin + GRAMS_AT_ONCE + ORDER - 1].astype(np.int64)
        yield sum(piece[k:len(piece) - ORDER + 1 + k] << (UNIT_BITS * (ORDER - 1 - k)) for k in range(ORDER))


def _merged(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
    return grams[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _tally(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts, sorted, and how often each occurs."""
    found, held, size = [(np.empty(0, np.int64), np.empty(0, np.int64))], [], 0
    for text in texts:
        for grams in _grams(text or ""):
            held.append(grams)
            size += len(grams)
            if size >= GRAMS_AT_ONCE:
                found.append(np.unique(np.concatenate(held), return_counts=True))
                held, size = [], 0
    if held:
        found.append(np.unique(np.concatenate(held), return_counts=True))
    return _merged(*(np.concatenate(part) for part in zip(*found, strict=True)))


def _history(gram: str) -> Column:
    return F.shiftrightunsigned(gram, UNIT_BITS)


def _last(gram: str, units: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << UNIT_BITS * units) - 1))


def count_grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``gram`` and ``n``: how often each n-gram of the highest order occurs in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(part) for part in _tally(body.as_py() for body in batch["text"])], ["gram", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def smooth(grams: DataFrame, asked: DataFrame) -> DataFrame:
    """``gram`` and ``chance``: the chance of each n-gram in ``asked``, given all its units but the last.

    An order's counts are joined with the totals of their histories and with
    the chances of the order below. Below the highest order, an n-gram counts
    once for each unit seen before it. Without any text, every unit is as
    likely.
    """
    counts, cells = {ORDER: grams}, {ORDER: asked.select("gram").distinct()}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = counts[order + 1].groupBy(_last("gram", order).alias("gram")).agg(F.count("*").alias("n"))
        cells[order] = cells[order + 1].select(_last("gram", order).alias("gram")).distinct()
    chances = grams.sparkSession.range(1).select(F.lit(0).cast("long").alias("gram"), F.lit(2.0**-UNIT_BITS).alias("chance"))
    sizes = reduce(DataFrame.unionByName, [counts[order].select(F.lit(order).alias("order"), "n") for order in counts])
    of_counts = {(r["order"], r["n"]): r["count"] for r in sizes.where("n <= 4").groupBy("order", "n").count().collect()}
    for order in range(1, ORDER + 1):
        n1, n2, n3, n4 = (of_counts.get((order, k), 1) for k in (1, 2, 3, 4))
        share = n1 / (n1 + 2 * n2)
        off = [min(max(k - (k + 1) * share * above / here, 0.1), k - 0.1) for k, here, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discount = F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])
        seen = counts[order].withColumn("off", discount)
        history = seen.groupBy(_history("gram").alias("history")).agg(
            F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("left"))
        below = chances.withColumnsRenamed({"gram": "suffix", "chance": "lower"})
        wanted = cells[order].select("gram", _history("gram").alias("history"), _last("gram", order - 1).alias("suffix"))
        joined = wanted.join(below, "suffix").join(history, "history", "left").join(seen, "gram", "left")
        own = F.coalesce((F.col("n") - F.col("off")) / F.col("total"), F.lit(0.0))
        chances = joined.select("gram", (own + F.coalesce("left", F.lit(1.0)) * F.col("lower")).alias("chance"))
    return chances


def _packed(docs: DataFrame, text: str, key: str | None = None) -> DataFrame:
    """``docs`` as compressed ``content`` of about BLOCK_BYTES of text; ``block`` is a hash of it.

    ``grams`` lists a block's distinct n-grams, and ``keys`` its keys if ``key`` is given.
    Blocks are stored by name, so what is found for them comes to them, and
    texts are kept once, at a fraction of their size. Equal blocks share a
    name, and a task that runs again names its blocks alike.
    """

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema) as stream:
            for part in held:
                stream.write_batch(part)
        content = pa.Codec("zstd", compression_level=PACKING_LEVEL).compress(sink.getvalue(), asbytes=True)
        block = int.from_bytes(blake2b(content, digest_size=8).digest(), "little", signed=True)
        lists = {"grams": pa.array(_tally(body.as_py() for part in held for body in part[text])[0])}
        if key:
            lists["keys"] = pa.concat_arrays([part[key] for part in held])
        columns = {name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for name, values in lists.items()}
        return pa.RecordBatch.from_pydict({"block": pa.array([block]), "content": pa.array([content]), **columns})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, done = [], 0, 0
        for batch in batches:
            # A row belongs to the stretch of BLOCK_BYTES in which it begins.
            sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + ROW_BYTES
            stretch = (done + np.cumsum(sizes) - sizes) // BLOCK_BYTES
            done += int(sizes.sum())
            edges = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(stretch)]
            for begin, end in pairwise(edges):
                if begin == end:
                    continue
                if held and stretch[begin] != last:
                    yield packed(held)
                    held = []
                held.append(batch.slice(begin, end - begin))
                last = stretch[begin]
        if held:
            yield packed(held)

    kind = StructType().add("block", LongType()).add("content", BinaryType()).add("grams", ArrayType(LongType()))
    return stored(docs.mapInArrow(pack, kind.add("keys", ArrayType(docs.schema[key].dataType)) if key else kind), by="block")


def _unpacked(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(pa.CompressedInputStream(pa.BufferReader(content.as_buffer()), "zstd")).read_all()


def _grams_of(blocks: DataFrame, keys: DataFrame, key: str, text: str) -> DataFrame:
    """As ``count_grams``, for the documents in ``blocks`` whose key is among the distinct ``keys``.

    Their places go to the blocks, so texts are read where they are stored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch["content"], batch["places"], strict=True):
                texts = _unpacked(content)[text].take(places.values)
                yield pa.RecordBatch.from_arrays([pa.array(part) for part in _tally(body.as_py() for body in texts)], ["gram", "n"])

    held = blocks.select(F.col("block").alias("holder"), F.posexplode("keys").alias("place", "key"))
    places = checkpointed(held.join(keys.select(F.col(key).alias("key")), "key").groupBy("holder").agg(F.collect_set("place").alias("places")))
    size = places.agg(F.sum(F.size("places"))).first()[0] or 0
    chosen = blocks.join(F.broadcast(places) if size <= MAX_BROADCAST_PLACES else places, F.col("block") == F.col("holder"))
    return chosen.select("content", "places").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def perplexity(docs: DataFrame, grams: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the perplexity of each text for each character instead of the text; NULL if it has none.

    ``grams`` are the counted n-grams of trusted text.
    """
    return _scored(_packed(docs, text), docs.schema, grams, text)


def _scored(blocks: DataFrame, schema: StructType, grams: DataFrame, text: str) -> DataFrame:
    """``perplexity`` of the documents in ``blocks``, which have this schema."""
    others = [name for name in schema.names if name != text]
    asked = blocks.select("block", F.explode("grams").alias("gram"))
    chances = checkpointed(smooth(grams, checkpointed(asked.select("gram").distinct())).select("gram", F.log("chance").alias("chance")))
    answers = asked.join(chances, "gram").select(F.col("block").alias("asker"), "gram", "chance")

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        known, chances = answers["gram"].to_numpy(), answers["chance"].to_numpy()
        order = np.argsort(known)
        known, chances = known[order], chances[order]
        scored = []
        for part in map(_unpacked, block["content"]):
            found = []
            for body in part[text]:
                body = body.as_py() or ""
                # Sorted n-grams are found faster, as neighbours lie close to each other.
                total = sum(float(chances[np.searchsorted(known, np.sort(grams))].sum()) for grams in _grams(body))
                found.append(float(np.exp(-total / len(body))) if body else None)
            scored.append(part.select(others).append_column("perplexity", pa.array(found, pa.float64())))
        return pa.concat_tables(scored)

    kind = StructType([schema[name] for name in others]).add("perplexity", DoubleType())
    return blocks.select("block", "content").groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(score, kind)


def classify_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """One row per document: ``key``, ``language``, perplexity, threshold and kept.

    ``trusted`` holds the keys of trusted documents; the model learns from all
    of them. A language without any has the threshold of all trusted ones. A
    document without text isn't kept. Without trusted documents, all others are.
    """
    good = trusted.select(key).where(F.col(key).isNotNull()).distinct()
    judged = docs.select(key, language, text)
    blocks = _packed(judged, text, key)
    scored = checkpointed(_scored(blocks, judged.schema, checkpointed(_grams_of(blocks, good, key, text)), text))
    known = scored.join(good, key, "left_semi")
    usual = F.percentile_approx("perplexity", F.lit(QUANTILE), F.lit(10_000)) * ROOM
    # One row for each language, and a single one.
    limits = known.groupBy(F.col(language).alias("_language")).agg(usual.alias("_limit"))
    overall = known.agg(usual.alias("_overall"))
    return (scored.join(F.broadcast(limits), F.col(language).eqNullSafe(F.col("_language")), "left").join(F.broadcast(overall))
            .withColumn("threshold", F.coalesce("_limit", "_overall"))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.coalesce("threshold", F.lit(float("inf"))), F.lit(False)))
            .select(key, language, "perplexity", "threshold", "kept"))
