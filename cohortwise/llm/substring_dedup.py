"""Removing passages that an earlier document holds already.

A passage counts once it is a window of several words long. Only places where
texts may repeat each other are looked at: in every window the word sequence
with the smallest hash is its anchor, so equal windows have equal anchors, and
an anchor found in one document only rules out its windows. What surrounds
the other anchors goes to shards by anchor. Each shard builds a compressed
index of its pieces of text and searches it for every window. An anchor with
too many pieces for one shard, as at the edge of a widespread passage, has its
windows compared by hash instead, over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.fm_index import FMIndex
from cohortwise.llm.storage import checkpointed, stored
from cohortwise.llm.word_arrays import Words, chunks, mix, sequence_hashes

ANCHOR_WORDS = 6
#: Pieces of text in a shard, about, and the most that one anchor may have there.
SHARD_PIECES = 10_000
#: Texts with more copies than this share of all documents are known to every task, so there are few; likewise windows.
COMMON_SHARE = 1 / 10_000
ID_BUCKETS = 1 << 20
#: Anchors that a task compares with each other before it sends them on.
ANCHORS_AT_ONCE = 1 << 20


def _pieces(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, the first window's start, how many windows."""
    count = np.maximum(np.diff(words.first) - window + 1, 0)
    starts = np.arange(count.sum()) + np.repeat(words.first[:-1] - (np.cumsum(count) - count), count)
    if not len(starts):
        return np.empty(0, np.uint64), starts, starts
    grams = np.full(len(hashes), np.iinfo(np.uint64).max)
    inside = np.arange(len(hashes) - ANCHOR_WORDS + 1)
    grams[inside] = sequence_hashes(hashes, inside, ANCHOR_WORDS)
    anchor, lowest = starts.copy(), grams[starts]
    for step in range(1, window - ANCHOR_WORDS + 1):
        lower = grams[starts + step] < lowest
        anchor[lower], lowest[lower] = starts[lower] + step, grams[starts[lower] + step]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
    return lowest[begins], starts[begins], np.diff(begins, append=len(starts))


def _search_shard(pieces: list[np.ndarray], windows: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """The smallest owner of each window of each piece, over all pieces that hold the window."""
    sizes = np.array([len(piece) for piece in pieces]) + 1
    begins = np.cumsum(sizes) - sizes
    text = np.zeros(sizes.sum(), np.int64)
    words = np.ones(len(text), bool)
    words[begins + sizes - 1] = False
    text[words] = np.unique(np.concatenate(pieces), return_inverse=True)[1] + 1
    index = FMIndex(text, window)
    places = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    own = np.repeat(owners, windows)
    low, high = index.search(text, places, window)
    several = high - low > 1
    if several.any():
        by_suffix = np.append(np.repeat(owners, sizes)[index.suffixes], np.iinfo(np.int64).max)
        bounds, which = np.unique(low[several], return_inverse=True)
        ends = np.zeros(len(bounds), np.int64)
        ends[which] = high[several]
        own[several] = np.minimum.reduceat(by_suffix, np.stack([bounds, ends], axis=1).ravel())[::2][which]
    return own


def _compare_windows(pieces: DataFrame, window: int) -> DataFrame:
    """The smallest owner of each window of each piece, as ``earlier``, where that may take words from a text.

    Windows meet by anchor and hash, so no task needs all pieces of an anchor.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, sizes = batch["windows"].to_numpy(), batch["words"].value_lengths().to_numpy()
            row = np.repeat(np.arange(len(windows)), windows)
            at = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            hashes = sequence_hashes(batch["words"].flatten().to_numpy().astype(np.uint64), (np.cumsum(sizes) - sizes)[row] + at, window)
            yield pa.RecordBatch.from_arrays([*(batch[name].take(pa.array(row)) for name in ("anchor", "piece", "owner", "last")),
                                              pa.array(at, pa.int64()), pa.array(hashes.astype(np.int64))], ["anchor", "piece", "owner", "last", "at", "window"])

    same = ["anchor", "window"]
    parts = checkpointed(pieces.select("anchor", "piece", "windows", "owner", "last", "words").mapInArrow(
        split, "anchor bigint, piece bigint, owner bigint, last bigint, at bigint, window bigint"))
    smallest = checkpointed(parts.groupBy(same).agg(F.min("owner").alias("earlier"), F.count("*").alias("rows")))
    is_common = F.col("rows") > max(20, parts.count() * COMMON_SHARE)
    common, rare = (F.broadcast(smallest.where(is_common).drop("rows")), smallest.where(~is_common).drop("rows"))
    met = parts.join(common, same).unionByName(parts.join(common, same, "left_anti").join(rare, same))
    return met.groupBy("anchor", "piece").agg(F.sort_array(F.collect_list(F.struct("at", "earlier"))).alias("found"), F.max("last").alias("last")).where(
        F.array_min("found.earlier") < F.col("last")).select("anchor", "piece", F.col("found.earlier").alias("earlier"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """One row per document: ``key``, n_words, n_removed and kept_sha256.

    A word goes if any ``window`` words in a row that cover it also occur in a
    document with a smaller key. ``kept_sha256`` is the digest of the words
    that stay, joined by single blanks. A NULL text has no words. Rows with
    the same key don't take words from each other; a NULL key neither takes
    nor loses any.
    """
    named = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    named = named.withColumn("digest", F.xxhash64("text"))

    # Whole copies: all but those with the smallest key go.
    ids = checkpointed(named.where("id IS NOT NULL").select("id", "digest", F.xxhash64(F.lit(1), "text").alias("digest2")))
    copies = ids.groupBy("digest", "digest2").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    copied = checkpointed(ids.join(copies, ["digest", "digest2"]).where("id > first").select("id", "digest").distinct())
    common = {row["digest"]: row["first"] for row in copies.where(F.col("rows") > max(20, ids.count() * COMMON_SHARE)).collect()}

    def met(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        places, keys = (np.concatenate(part) for part in zip(*held, strict=True))
        order = np.lexsort((keys, places))
        places, keys = places[order], keys[order]
        fresh = np.append(True, (np.diff(places) != 0) | (np.diff(keys) != 0))[:len(places)]
        places, keys = places[fresh], keys[fresh]
        # The first and last document of an anchor tell other tasks of it; those between are known to repeat, and may go anywhere.
        same = places[1:] == places[:-1]
        between = np.zeros(len(places), bool)
        between[1:-1] = same[:-1] & same[1:]
        spread = mix(places.view(np.uint64) ^ mix(keys.view(np.uint64))).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.where(between, spread, places)), pa.array(keys), pa.array(places, mask=~between)], ["place", "id", "anchor"])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys, digests, done = batch["id"].to_numpy(), batch["digest"].to_pylist(), 0
            fresh = np.array([common.get(digest, owner) == owner for digest, owner in zip(digests, keys, strict=True)], bool)
            for words in chunks(batch["text"]):
                places, starts, _ = _pieces(words, words.hashes(), window)
                texts = words.text_of[starts] + done
                done += len(words.first) - 1
                held.append((places[fresh[texts]].astype(np.int64), keys[texts[fresh[texts]]]))
                size += len(held[-1][0])
                if size >= ANCHORS_AT_ONCE:
                    yield met(held)
                    held, size = [], 0
        if held:
            yield met(held)

    found = named.where("id IS NOT NULL").select("id", "digest", "text").mapInArrow(anchors, "place bigint, id bigint, anchor bigint")
    found = found.repartition("place")
    repeated = found.groupBy("place").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("anchor").alias("known")).where(
        "low < high OR known > 0").select("place")
    suspects = checkpointed(found.join(repeated, "place").groupBy("id").agg(F.collect_set(F.coalesce("anchor", "place")).alias("anchors"))
                             .join(copied.join(ids.groupBy("id").count().where("count = 1"), "id"), "id", "left_anti"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words in chunks(batch["text"]):
                hashes = words.hashes()
                places, starts, count = _pieces(words, hashes, window)
                texts = words.text_of[starts] + done
                places = places.astype(np.int64)
                asked = batch["anchors"].slice(done, len(words.first) - 1)
                wanted = np.repeat(np.arange(len(asked)) + done, asked.value_lengths().to_numpy())
                hit = np.isin(mix(places.astype(np.uint64)) + texts.astype(np.uint64),
                              mix(asked.flatten().to_numpy().astype(np.uint64)) + wanted.astype(np.uint64))
                done += len(words.first) - 1
                places, starts, count, texts = places[hit], starts[hit], count[hit], texts[hit]
                size = count + window - 1
                at = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
                offsets = np.concatenate([[0], np.cumsum(size)])
                place = (np.arange(len(at)) - np.repeat(offsets[:-1], size)).astype(np.uint64)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes[at] ^ mix(place)))])
                piece = (sums[offsets[1:]] - sums[offsets[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(texts)), batch["digest"].take(pa.array(texts)), pa.array(places), pa.array(piece),
                     pa.array(starts - words.first[texts - done + len(words.first) - 1], pa.int64()), pa.array(count, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[at].astype(np.int64)))],
                    ["id", "digest", "anchor", "piece", "start", "windows", "words"])

    suspected = _marked(named.where("id IS NOT NULL"), suspects).join(suspects, "id").select("id", "digest", "text", "anchors")
    cut = stored(suspected.mapInArrow(
        pieces, "id bigint, digest bigint, anchor bigint, piece bigint, start bigint, windows bigint, words array<bigint>"))
    distinct = stored(cut.groupBy("anchor", "piece", "windows").agg(
        F.min("id").alias("owner"), F.max("id").alias("last"), F.first("words").alias("words")))
    shards = -(-cut.count() // SHARD_PIECES)
    # At most one anchor for so many pieces.
    crowded = checkpointed(distinct.groupBy("anchor").count().where(F.col("count") > SHARD_PIECES).select("anchor"))

    def search(shard: pa.Table) -> pa.Table:
        windows, owners, last = (shard[name].to_numpy() for name in ("windows", "owner", "last"))
        lists = shard["words"].combine_chunks()
        smallest = _search_shard(np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]), windows, owners, window)
        offsets = np.concatenate([[0], np.cumsum(windows)])
        useful = np.flatnonzero(np.minimum.reduceat(smallest, offsets[:-1]) < last)
        earlier = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(smallest)).take(pa.array(useful))
        return pa.table({"anchor": shard["anchor"].take(pa.array(useful)), "piece": shard["piece"].take(pa.array(useful)), "earlier": earlier})

    answers = (distinct.join(F.broadcast(crowded), "anchor", "left_anti").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(max(shards, 1)))).groupBy("shard")
               .applyInArrow(search, "anchor bigint, piece bigint, earlier array<bigint>"))
    if not crowded.isEmpty():
        answers = answers.unionByName(_compare_windows(distinct.join(F.broadcast(crowded), "anchor", "left_semi"), window))
    gone = cut.drop("words").join(answers, ["anchor", "piece"]).select("id", "digest", F.explode(F.expr(
        "filter(transform(earlier, (e, i) -> if(e < id, start + i, -1)), s -> s >= 0)")).alias("start"))
    spots = gone.groupBy("id", "digest").agg(F.collect_set("start").alias("starts"))
    removals = checkpointed(copied.withColumn("whole", F.lit(True)).join(spots, ["id", "digest"], "full")
                            .select("id", "digest", F.coalesce("whole", F.lit(False)).alias("whole"), "starts"))

    # Only texts that may lose something meet the removals; the rest are digested where they are read.
    touched = _marked(named, removals).join(removals, ["id", "digest"], "left").select("id", "text", "whole", "starts")
    rest = _marked(named, removals, "left_anti").select("id", "text", F.lit(None).cast("boolean").alias("whole"), F.lit(None).cast("array<bigint>").alias("starts"))
    kind = "id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    kept = touched.mapInArrow(_keep(window), kind).unionByName(rest.mapInArrow(_keep(window), kind))
    return kept.withColumnRenamed("id", key)


def _marked(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """``docs`` whose id falls into a bucket of one of ``ids``; the buckets' number is fixed."""
    def bucket(id_: str) -> Column:
        return F.pmod(F.xxhash64(id_), F.lit(ID_BUCKETS))

    buckets = ids.select(bucket("id").alias("bucket")).distinct()
    return docs.withColumn("bucket", bucket("id")).join(F.broadcast(buckets), "bucket", how).drop("bucket")


def _keep(window: int):
    """Counts and digests what is left of each text."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, starts, done = batch["whole"].to_pylist(), batch["starts"], 0
            counts, removed, digests = [], [], []
            for words in chunks(batch["text"]):
                data = words.data.tobytes()
                for number, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist(), strict=False), done):
                    stay = np.ones(b - a, bool)
                    if whole[number] and b - a >= window:
                        stay[:] = False
                    elif starts[number].is_valid:
                        edges = np.zeros(b - a + 1, np.int64)
                        at = starts[number].values.to_numpy()
                        np.add.at(edges, at, 1)
                        np.add.at(edges, at + window, -1)
                        stay = np.cumsum(edges)[:-1] == 0
                    left = np.flatnonzero(stay) + a
                    text = b" ".join([data[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)])
                    counts.append(b - a)
                    removed.append(b - a - len(left))
                    digests.append(hashlib.sha256(text).hexdigest())
                done += len(words.first) - 1
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                             ["id", "n_words", "n_removed", "kept_sha256"])

    return keep
