"""Linking near-duplicate embeddings with a forest of random-projection trees.

Each tree splits all vectors by random directions, again and again, and sends
those close to a split down both sides. Vectors that meet in a leaf of any
tree are compared exactly.

A large group of near copies would fill whole leaves and make as many pairs as
the square of its size. Such a group shows in a sample, where its vectors form
a cell around a common centre. In a narrow cell, within half the linking angle,
all vectors are linked without comparing them. Vectors of wider cells are
compared block by block over many tasks, which count links and join components
but list no pairs. Every vector is also measured against the other cells'
centres, which links it to a whole cell, to none of it, or calls for comparing
it with the cell's blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.components import connected_components
from cohortwise.llm.storage import checkpointed

#: Vectors that centres and the trees' upper splits are fitted on, about; every vector is indexed.
SAMPLE = 16_384
#: Sampled vectors around a centre that make it a narrow cell, or a wide one, and the width of those in linking angles.
CELL_SAMPLE, WIDE_SAMPLE, WIDE = 8, 64, 0.8
#: Vectors of a cell that are compared with each other at once.
BLOCK_ROWS = 2048
TREES = 6
#: Sampled vectors and vectors, about, below which a branch of a tree is a task's own; it splits on down to leaves.
BRANCH_SAMPLE, BRANCH_ROWS, LEAF_ROWS = 32, 500, 500
#: A branch of which a split would send more than this share down one side is no wider than a link, and is compared as it is.
LARGEST_SIDE = 0.75
SEED = 11
#: Kept free at the edge of every angle, against rounding.
SLACK = 1e-6
NO_ID = np.iinfo(np.int64).max


def unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Split:
    """A direction and the bounds of its two overlapping sides."""

    direction: np.ndarray
    low: float
    high: float
    left: Split | int
    right: Split | int


def _cut(rows: np.ndarray, cosine: float, random: np.random.Generator) -> tuple[np.ndarray, float, float]:
    """A random direction split near the middle of ``rows``.

    The sides overlap by as much as two vectors at ``cosine`` usually lie apart.
    """
    direction = random.standard_normal(rows.shape[1])
    middle, margin = np.quantile(rows @ direction, random.uniform(0.4, 0.6)), np.sqrt(2 - 2 * cosine) / 2
    return direction, middle - margin, middle + margin


def grow(rows: np.ndarray, smallest: int, cosine: float, random: np.random.Generator, leaves: list[int]) -> Split | int:
    """A tree over ``rows`` whose branches hold about ``smallest`` of them; a branch is a number."""
    if len(rows) > smallest:
        direction, low, high = _cut(rows, cosine, random)
        along = rows @ direction
        left, right = along <= high, along >= low
        if max(left.sum(), right.sum()) < LARGEST_SIDE * len(rows):
            return Split(direction, low, high, grow(rows[left], smallest, cosine, random, leaves), grow(rows[right], smallest, cosine, random, leaves))
    leaves.append(len(rows))
    return len(leaves) - 1


def route(tree: Split | int, rows: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each branch that any of ``rows[at]`` reach, and which do."""
    if isinstance(tree, int):
        yield tree, at
    elif len(at):
        along = rows[at] @ tree.direction
        yield from route(tree.left, rows, at[along <= tree.high])
        yield from route(tree.right, rows, at[along >= tree.low])


def close_pairs(rows: np.ndarray, at: np.ndarray, cosine: float, random: np.random.Generator) -> Iterator[np.ndarray]:
    """Pairs among ``rows[at]`` that meet in a leaf and reach ``cosine``; some more than once."""
    if len(at) > LEAF_ROWS:
        direction, low, high = _cut(rows[at], cosine, random)
        along = rows[at] @ direction
        left, right = at[along <= high], at[along >= low]
        if max(len(left), len(right)) < LARGEST_SIDE * len(at):
            yield from close_pairs(rows, left, cosine, random)
            yield from close_pairs(rows, right, cosine, random)
            return
    for begin in range(0, len(at), LEAF_ROWS):
        near = rows[at[begin:begin + LEAF_ROWS]] @ rows[at[begin:]].T >= cosine
        first, second = np.nonzero(np.triu(near, 1))
        yield np.stack([at[begin + first], at[begin + second]], axis=1)


def dense_centres(sample: np.ndarray, within: float, enough: int) -> np.ndarray:
    """Middles of sampled vectors that have ``enough`` others at a cosine of ``within``, none counted twice."""
    centres, free = [], np.ones(len(sample), bool)
    for at in range(len(sample)):
        if free[at]:
            around = free & (sample @ sample[at] >= within)
            free &= ~around
            if around.sum() >= enough:
                middle = sample[around].sum(axis=0)
                centres.append(middle / np.linalg.norm(middle))
    return np.array(centres).reshape(len(centres), sample.shape[1])


def compare_blocks(asking: pa.Table, members: pa.Table, cosine: float) -> pa.Table:
    """How many links each vector has between two blocks, and the smallest id that links join it to there.

    ``members`` get links counted only from those that are in no cell, since
    the others are asked for themselves.
    """
    ids, others = asking["id"].to_numpy(), members["id"].to_numpy()
    near = _matrix(asking) @ _matrix(members).T >= cosine
    near &= ids[:, None] != others
    guests = asking["own"].to_numpy() < 0
    count, counted_from = near.sum(axis=1), near[guests].sum(axis=0)
    roots, their_roots, last = ids.copy(), others.copy(), -1
    while (total := int(roots.sum()) + int(their_roots.sum())) != last:
        last = total
        roots = np.minimum(roots, np.where(near, their_roots, NO_ID).min(axis=1, initial=NO_ID))
        their_roots = np.minimum(their_roots, np.where(near, roots[:, None], NO_ID).min(axis=0, initial=NO_ID))
    linked, reached = count > 0, near.any(axis=0)
    return pa.table({"id": np.concatenate([ids[linked], others[reached]]), "n": np.concatenate([count[linked], counted_from[reached]]),
                     "root": np.concatenate([roots[linked], their_roots[reached]])})


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 1))


def usable(vector: Column, length: int) -> Column:
    """Whether a vector has this length, numbers only, and isn't zero."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == length) & number & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_embeddings(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """One row per vector: ``key``, n_links, component_id and kept.

    Two vectors are linked if their cosine is at least ``cosine``.
    ``component_id`` is the smallest key reachable by links, or the vector's
    own, and ``kept`` says that it is its own. Vectors that are NULL or zero,
    or hold a NULL, NaN or infinite number, are linked with nothing; so are
    those whose length isn't the most common one. Rows that repeat a key count
    as vectors of their own.
    """
    spark = vectors.sparkSession
    most = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = most["length"] if most else 0
    rows = checkpointed(vectors.select(F.monotonically_increasing_id().alias("id"), F.col(key).alias("key"),
                                       F.when(usable(F.col(vector).cast("array<double>"), length), F.col(vector).cast("array<double>")).alias("vector")))
    good = rows.where("vector IS NOT NULL").select("id", "vector")
    total = good.count()
    if not total:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    picked = good.where(F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1_000_000)) < SAMPLE / total * 1_000_000).orderBy("id").toArrow()
    sample = unit(picked["vector"].combine_chunks()) if len(picked) else np.zeros((0, length))

    angle = np.arccos(cosine)
    narrow = dense_centres(sample, np.cos(angle / 2 - SLACK), CELL_SAMPLE)
    rest = sample[(sample @ narrow.T).max(axis=1, initial=-1) < np.cos(angle / 2 - SLACK)]
    centres = np.concatenate([narrow, dense_centres(rest, cosine, WIDE_SAMPLE)])
    is_wide = np.arange(len(centres)) >= len(narrow)
    limit = np.where(is_wide, WIDE * angle, angle / 2 - SLACK)

    def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unit(batch["vector"])
            best, apart, inside = np.zeros(len(vectors), int), np.zeros(len(vectors)), np.zeros(len(vectors), bool)
            if len(centres):
                angles = np.arccos(np.clip(vectors @ centres.T, -1, 1))
                # Narrow cells go first.
                best = np.where(angles <= limit, angles + 4 * is_wide, np.inf).argmin(axis=1)
                apart = angles[np.arange(len(vectors)), best]
                inside = apart <= limit[best]
            flat = pa.array(vectors.ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * length, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch["id"], lists, pa.array(best, pa.int32(), mask=~inside), pa.array(apart)],
                                             ["id", "vector", "cell", "apart"])

    placed = checkpointed(good.mapInArrow(find_cells, "id bigint, vector array<double>, cell int, apart double"))
    # One row per centre, of which the sample bounds the number.
    cells = placed.where("cell IS NOT NULL").groupBy("cell").agg(
        F.count("*").alias("rows"), F.max("apart").alias("reach"), F.min("id").alias("node"))
    reach, sizes = np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
    for row in cells.collect():
        reach[row["cell"]], sizes[row["cell"]] = row["reach"], row["rows"]

    def meet_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["cell"].fill_null(-1).to_numpy(zero_copy_only=False)
            apart = np.arccos(np.clip(batch["vector"].flatten().to_numpy().reshape(len(own), -1) @ centres.T, -1, 1))
            is_own = own[:, None] == np.arange(len(centres))
            at, other = np.nonzero((apart - reach <= angle + SLACK) & (is_wide | ~is_own))
            whole = (apart[at, other] + reach[other] <= angle - SLACK) & ~is_own[at, other]
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(at)), pa.array(own[at], pa.int32()), pa.array(other, pa.int32()), pa.array(whole)],
                                             ["id", "own", "cell", "whole"])

    met = checkpointed(placed.select("id", "vector", "cell").mapInArrow(meet_cells, "id bigint, own int, cell int, whole boolean")
                       if len(centres) else spark.createDataFrame([], "id bigint, own int, cell int, whole boolean"))
    with_all = met.where("whole").join(F.broadcast(cells), "cell")
    # Both sides of what must be compared are dealt into blocks, and each block meets each.
    asked = {row["cell"]: row["count"] for row in met.where("NOT whole").groupBy("cell").count().collect()}
    blocks = spark.createDataFrame([(cell, -(-count // BLOCK_ROWS), -(-int(sizes[cell]) // BLOCK_ROWS)) for cell, count in asked.items()],
                                   "cell int, asking_blocks int, member_blocks int")
    vectors_by_id = placed.select("id", "vector")

    def block(salt: int, count: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    unsure = met.where("NOT whole").join(vectors_by_id, "id").join(F.broadcast(blocks), "cell").select(
        "cell", block(1, "asking_blocks").alias("one"), each("member_blocks").alias("two"), "id", "own", "vector")
    members = placed.where("cell IS NOT NULL").join(F.broadcast(blocks), "cell").select(
        "cell", each("asking_blocks").alias("one"), block(2, "member_blocks").alias("two"), F.col("id").alias("id"), F.col("vector").alias("vector"))
    meeting = ["cell", "one", "two"]
    some = checkpointed(unsure.groupBy(meeting).cogroup(members.groupBy(meeting)).applyInArrow(
        lambda asking, members: compare_blocks(asking, members, cosine), "id bigint, n bigint, root bigint"))

    # The rest, in trees. Large groups are in cells, so pairs stay few.
    share = max(BRANCH_SAMPLE, round(BRANCH_ROWS * len(sample) / total))
    single = sample[(np.arccos(np.clip(sample @ centres.T, -1, 1)) > limit).all(axis=1)]
    forest = [grow(single, share, cosine, np.random.default_rng([SEED, tree]), []) for tree in range(TREES)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch["id"]), -1)
            for number, tree in enumerate(forest):
                for branch, at in route(tree, vectors, np.arange(len(vectors))):
                    if len(at):
                        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(at)), batch["vector"].take(pa.array(at)), pa.array(np.full(len(at), number, np.int32)),
                                                          pa.array(np.full(len(at), branch, np.int32))], ["id", "vector", "tree", "branch"])

    def compare(branch: pa.Table) -> pa.Table:
        ids = branch["id"].to_numpy()
        vectors = branch["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        pairs = np.concatenate(list(close_pairs(vectors, np.arange(len(ids)), cosine, np.random.default_rng(SEED))))
        pairs = np.unique(np.sort(ids[pairs], axis=1), axis=0).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    sent = placed.where("cell IS NULL").select("id", "vector").mapInArrow(send, "id bigint, vector array<double>, tree int, branch int")
    pairs = checkpointed(sent.groupBy("tree", "branch").applyInArrow(compare, "a bigint, b bigint").where("a <> b").distinct())

    links = (pairs.unionByName(some.select(F.col("id").alias("a"), F.col("root").alias("b"))).unionByName(with_all.select(F.col("id").alias("a"), F.col("node").alias("b")))
             .unionByName(placed.where(F.col("cell") < len(narrow)).select("id", "cell").join(F.broadcast(cells), "cell").select(F.col("id").alias("a"), F.col("node").alias("b"))))
    joined = connected_components(links)

    one = F.lit(1).cast("long")
    found = [pairs.select(F.col("a").alias("id"), one.alias("n")), pairs.select(F.col("b").alias("id"), one.alias("n")),
             some.select("id", "n"),
             with_all.select("id", F.col("rows").alias("n"))]
    counted = found[0]
    for more in found[1:]:
        counted = counted.unionByName(more)
    counted = counted.groupBy("id").agg(F.sum("n").alias("n"))
    # A vector outside the cells that is linked to all of a cell is a link of each member.
    guests = with_all.where("own < 0").groupBy("cell").agg(F.count("*").alias("guests"))
    mates = F.when(F.col("cell") < len(narrow), F.col("rows") - 1).otherwise(0)
    shared = cells.join(guests, "cell", "left").select("cell", (mates + F.coalesce("guests", F.lit(0))).alias("of_cell"))
    result = (rows.select("id", "key").join(placed.select("id", "cell"), "id", "left").join(F.broadcast(shared), "cell", "left")
              .join(counted, "id", "left").join(joined, "id", "left").withColumn("root", F.coalesce("component_id", "id")))
    names = result.groupBy("root").agg(F.min("key").alias("component_key"))
    return result.join(names, "root").select(
        F.col("key").alias(key), (F.coalesce("n", F.lit(0)) + F.coalesce("of_cell", F.lit(0))).alias("n_links"),
        F.col("component_key").alias("component_id"), F.col("key").eqNullSafe(F.col("component_key")).alias("kept"))
