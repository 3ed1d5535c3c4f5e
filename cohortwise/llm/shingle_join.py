"""Joining documents whose sets of word n-grams are alike, by vertical partitioning.

All n-grams have one global order: rare ones first, then by hash. How many
documents hold an n-gram is counted in slices of the hash space, which grow in
number with the corpus. An n-gram of one document only can't be shared, so a
document whose rarest n-grams are all its own has no partner; others are looked
up by the rest of their rarest n-grams. The order is cut into fragments. A
pair's overlap is counted fragment by fragment and summed. Documents with equal
sets are joined as one.

Groups of many near copies would make as many pairs as the square of their
size. So each document is first compared with only the smallest one among those
that share an n-gram with it. Only documents that are still in different
components are then compared pair by pair. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.components import connected_components
from cohortwise.llm.storage import checkpointed
from cohortwise.llm.word_arrays import Words, chunks, mix

#: Bytes of text whose n-grams are counted in one slice, about.
SLICE_BYTES = 1 << 24
FRAGMENTS = 8
#: Buckets of document ids that mark whose text is read once more.
ID_BUCKETS = 1 << 20


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct n-gram, by text.

    A text with fewer words has its whole sequence as the only one; a text
    without words has none.
    """
    at, hashes = words.windows(size)
    texts = words.text_of
    owner = texts[at]
    count = np.diff(words.first)
    for length in range(1, size):
        short = np.flatnonzero(count == length)
        if len(short):
            position, whole = words.windows(length)
            mine = np.isin(texts[position], short)
            owner, hashes = np.concatenate([owner, texts[position[mine]]]), np.concatenate([hashes, whole[mine] + np.uint64(length)])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[fresh], hashes[fresh]


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, kind))


def _single(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _digests(owner: np.ndarray, hashes: np.ndarray, texts: int) -> list[np.ndarray]:
    """Two sums over each text's set, as signed numbers; equal sets have equal ones."""
    sums = [np.zeros(texts, np.uint64) for _ in range(2)]
    for salt, total in enumerate(sums):
        np.add.at(total, owner, mix(hashes ^ np.uint64(salt * 0x9E3779B97F4A7C15)))
    return [total.astype(np.int64) for total in sums]


PARTS = "part bigint, slice int, texts array<int>, sizes array<int>, grams array<int>"
SETS = "ids array<bigint>, n array<bigint>, d1 array<bigint>, d2 array<bigint>"


def _describe(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Per document its id, set size, set digest and the part of the set that any partner must meet.

    That is ``head``, those of its rarest n-grams that other documents hold
    too, and ``skipped``, how many rarer ones it has for itself.

    Texts are read in parts. Each part's n-grams go to the slices they belong to,
    which return those held by several documents. The part's ids and
    digests travel with one of its slices.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slices = total // SLICE_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for words in chunks(batch["text"], lower=True):
                texts = len(words.first) - 1
                owner, hashes = shingle_sets(words, size)
                known = [batch["id"].slice(done, texts), pa.array(np.bincount(owner, minlength=texts), pa.int64()),
                         *map(pa.array, _digests(owner, hashes, texts))]
                done += texts
                hashes = mix(hashes)
                slice_of = ((hashes >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)
                order = np.argsort(slice_of, kind="stable")
                bounds = np.searchsorted(slice_of[order], np.arange(slices + 1))
                for number in range(slices):
                    here = order[bounds[number]:bounds[number + 1]]
                    carries = number == part % slices
                    if len(here) or carries:
                        mine, sizes = np.unique(owner[here], return_counts=True)
                        grams = hashes[here].astype(np.uint32).view(np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([part]), pa.array([number], pa.int32()), *(_single(pa.array(values, pa.int32())) for values in (mine, sizes, grams)),
                             *(_single(values) if carries else pa.nulls(1, pa.list_(pa.int64())) for values in known)],
                            ["part", "slice", "texts", "sizes", "grams", "ids", "n", "d1", "d2"])
                part += 1

    def count(group: pa.Table) -> pa.Table:
        """Each part's n-grams that several documents hold, and how many do, as a power of two."""
        grams = group["grams"].combine_chunks()
        flat = grams.flatten().to_numpy()
        which, times = np.unique(flat, return_inverse=True, return_counts=True)[1:]
        shared = times[which] > 1
        row = np.repeat(np.arange(len(grams)), grams.value_lengths().to_numpy())[shared]
        text = np.repeat(group["texts"].combine_chunks().flatten().to_numpy(), group["sizes"].combine_chunks().flatten().to_numpy())[shared]
        runs = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(text) != 0)])) if len(row) else row
        rows = np.bincount(row[runs], minlength=len(grams))
        weight = np.log2(times[which[shared]]).astype(np.int8)
        columns = {"part": group["part"], "slice": group["slice"], "texts": _lists(text[runs], rows, pa.int32()),
                   "sizes": _lists(np.diff(runs, append=len(row)), rows, pa.int32()),
                   "grams": _lists(flat[shared], np.bincount(row, minlength=len(grams)), pa.int32()),
                   "weights": _lists(weight, np.bincount(row, minlength=len(grams)), pa.int8())}
        return pa.table(columns | {name: group[name] for name in ("ids", "n", "d1", "d2")})

    def gather(part: pa.Table) -> pa.Table:
        known = {name: part[name].combine_chunks().flatten() for name in ("ids", "n", "d1", "d2")}
        n = known["n"].to_numpy()
        text = np.repeat(part["texts"].combine_chunks().flatten().to_numpy(), part["sizes"].combine_chunks().flatten().to_numpy())
        grams = part["grams"].combine_chunks()
        slice_of = np.repeat(part["slice"].to_numpy(), grams.value_lengths().to_numpy()).astype(np.int64)
        places = (part["weights"].combine_chunks().flatten().to_numpy().astype(np.int64) << 56) | (slice_of << 32) | grams.flatten().to_numpy().view(np.uint32)
        order = np.lexsort((places, text))
        shared = np.bincount(text, minlength=len(n))
        wanted = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
        take = np.clip(wanted - (n - shared), 0, shared)
        first = np.cumsum(shared) - shared
        head = order[np.arange(len(text)) - first[text[order]] < take[text[order]]]
        return pa.table({"id": known["ids"], "n": known["n"], "d1": known["d1"], "d2": known["d2"], "skipped": n - shared,
                         "head": _lists(places[head], take, pa.int64())})

    dealt = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(deal, f"{PARTS}, {SETS}")
    counted = dealt.groupBy("slice").applyInArrow(count, f"{PARTS}, weights array<tinyint>, {SETS}")
    return counted.groupBy("part").applyInArrow(gather, "id bigint, n bigint, d1 bigint, d2 bigint, skipped bigint, head array<bigint>")


def _fragments(docs: DataFrame, key: str, text: str, size: int, ids: DataFrame) -> DataFrame:
    """The sets of the documents in ``ids`` (and a few others), cut by hash."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS))
    marked = ids.select(bucket.alias("bucket")).distinct()
    chosen = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).withColumn("bucket", bucket).join(
        F.broadcast(marked), "bucket", "left_semi").select("id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words in chunks(batch["text"], lower=True):
                texts = len(words.first) - 1
                owner, hashes = shingle_sets(words, size)
                digest = _digests(owner, hashes, texts)[0]
                places = hashes.view(np.int64)
                fragment = (mix(hashes) & np.uint64(FRAGMENTS - 1)).astype(np.int64)
                cell = owner * FRAGMENTS + fragment
                order = np.argsort(cell, kind="stable")
                cells, sizes = np.unique(cell, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(done, texts).take(pa.array(cells // FRAGMENTS)), pa.array(digest[cells // FRAGMENTS]),
                     pa.array(cells % FRAGMENTS, pa.int32()), _lists(places[order], sizes, pa.int64())], ["id", "d", "fragment", "places"])
                done += texts

    return chosen.mapInArrow(cut, "id bigint, d bigint, fragment int, places array<bigint>")


def join_alike(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, n_shingles and component_id.

    Documents are linked if 100 times the n-grams they share is at least
    ``percent`` times those that either has. ``component_id`` is the smallest
    key reachable by links, or the document's own. A-Z count as a-z. A text
    with fewer than ``size`` words has all of them as its only n-gram. A NULL
    or empty text, or a NULL key, is linked with nothing. Rows with the same
    key count as one document with several texts: what is linked with any of
    them is in one component.
    """
    all_docs = checkpointed(_describe(docs, key, text, size, percent))
    usable = all_docs.where("id IS NOT NULL AND n > 0")
    classes = checkpointed(usable.groupBy("d1", "d2").agg(F.min("id").alias("class"), *[
        F.min_by(name, "id").alias(name) for name in ("n", "skipped", "head")]).withColumnsRenamed({"class": "id", "d1": "d"}))
    members = usable.withColumnRenamed("id", "a").join(classes.select(F.col("d").alias("d1"), "d2", F.col("id").alias("b")), ["d1", "d2"]).where(
        "a <> b").select("a", "b").distinct()
    text_key = F.struct("id", "d", "n")
    posts = classes.select("id", text_key.alias("doc"), "skipped", F.size("head").alias("head"), F.posexplode("head").alias("at", "place")).withColumn(
        "at", F.col("at") + F.col("skipped")).drop("skipped")

    # Each document with the smallest of similar size among those that share an n-gram with it.
    band = F.floor(F.log("doc.n") / np.log(100 / percent)).alias("band")
    banded = posts.select("place", band, "doc", "head")
    lowest = banded.groupBy("place", "band").agg(F.min("doc").alias("hub"), F.count("*").alias("rows")).where("rows > 1")
    near = banded.join(lowest, ["place", "band"]).where("doc.id <> hub.id").groupBy(F.col("hub").alias("a"), F.col("doc").alias("b"), "head").agg(
        F.count("*").alias("shared"))
    near = checkpointed(near.where("4 * shared >= head").select("a", "b"))
    links = checkpointed(_verified(near, docs, key, text, size, percent))
    joined = checkpointed(connected_components(links))

    # What is still apart, pair by pair. In each n-gram's list the largest component is left out against itself.
    placed = posts.join(joined, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    mixed = placed.groupBy("place").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"),
                                        F.mode("component_id", True).alias("main")).where("low <> high").select("place", "main")
    placed = checkpointed(placed.join(mixed, "place").select("place", "doc", "at", "component_id", (F.col("component_id") == F.col("main")).alias("is_main")))
    side = {s: placed.select("place", *[F.col(c).alias(f"{c}_{s}") for c in ("doc", "at", "component_id", "is_main")]) for s in "ab"}
    # A pair that is alike shares one of each document's first n-grams, as many as it may lack and one more.
    pairs = side["a"].where("NOT is_main_a").join(side["b"], "place").where(
        "component_id_a <> component_id_b AND (is_main_b OR doc_a.id < doc_b.id)").where(
        _alike(F.col("doc_a.n") - F.col("at_a"), "doc_a", "doc_b", percent) & _alike(F.col("doc_b.n") - F.col("at_b"), "doc_a", "doc_b", percent))
    apart = checkpointed(pairs.select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).distinct())
    heads = classes.select(text_key.alias("doc"), "head", (F.ceil(percent * F.col("n") / 100) - 1).alias("rest"))
    shared = F.size(F.array_intersect("head_a", "head_b"))
    for side_name in "ab":
        apart = apart.join(heads.withColumnsRenamed({"doc": side_name, "head": f"head_{side_name}", "rest": f"rest_{side_name}"}), side_name)
    apart = checkpointed(apart.where(_alike(shared + F.greatest("rest_a", "rest_b"), "a", "b", percent)).select("a", "b"))
    more = _verified(apart, docs, key, text, size, percent)

    final = connected_components(members.unionByName(links).unionByName(more))
    return (all_docs.join(final, "id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def _alike(overlap: Column, a: str, b: str, percent: int) -> Column:
    """Whether texts ``a`` and ``b`` with this overlap reach the similarity."""
    return (100 + percent) * overlap >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """The ids of those ``pairs`` (a, b) whose overlaps, summed over all fragments, suffice.

    A text is told by its id, its set's digest and size, so that an id may have several.
    """
    ids = pairs.select("a.id", "a.d").unionByName(pairs.select("b.id", "b.d")).distinct()
    cut = checkpointed(_fragments(docs, key, text, size, ids).join(ids, ["id", "d"], "left_semi").dropDuplicates(["id", "d", "fragment"]))
    told = pairs.select("a", "b", *[F.col(f"{side}.{name}").alias(f"{name}_{side}") for side in "ab" for name in ("id", "d")])
    first = cut.select(F.col("id").alias("id_a"), F.col("d").alias("d_a"), "fragment", F.col("places").alias("places_a"))
    second = cut.select(F.col("id").alias("id_b"), F.col("d").alias("d_b"), "fragment", F.col("places").alias("places_b"))
    counted = told.join(first, ["id_a", "d_a"]).join(second, ["id_b", "d_b", "fragment"]).select(
        "a", "b", F.size(F.array_intersect("places_a", "places_b")).alias("overlap"))
    return counted.groupBy("a", "b").agg(F.sum("overlap").alias("overlap")).where(_alike(F.col("overlap"), "a", "b", percent)).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"))
