"""Mixing sources to target weights by pivotal dependent rounding.

To meet its target, a source needs each document a number of times that is
rarely whole: 1.4 times, say. Everyone gets the whole part. The fractions are
settled in pairs: words move at random from one document of a pair to the
other until one of them is taken fully or not at all, and the one that stays
fractional meets the next. Each step keeps the pair's words and every
document's expected copies. Blocks of a source are settled side by side; the
one document that each leaves open goes up a tree, where such documents settle
each other. The last one of a source is taken in part, which meets the target.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cohortwise.llm.storage import checkpointed
from cohortwise.llm.word_arrays import chunks

WEIGHTS = (5, 2, 1)
#: A document is used at most this often.
MAX_COPIES = 3
#: Documents settled together, about.
BLOCK_ROWS = 1000
SEED = 7
SPACES = " \t\n\x0b\f\r"


@F.arrow_udf(LongType())
def word_count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words in each text; 0 if it is NULL."""
    for texts in columns:
        yield pa.array(np.concatenate([np.empty(0, int), *(np.diff(words.first) for words in chunks(texts))]), pa.int64())


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, NULL last, have ``weights`` in turn and share
    the total of all sizes by them. None gets over ``MAX_COPIES`` times its
    size; what it can't use is shared by weight among the rest.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), order
    while open_sources:
        total = sum(weight[name] for name in open_sources)
        shares = {name: left * weight[name] / total for name in open_sources}
        full = [name for name in open_sources if shares[name] > MAX_COPIES * sizes[name]]
        if not full:
            return targets | shares
        targets |= {name: float(MAX_COPIES * sizes[name]) for name in full}
        left -= sum(targets[name] for name in full)
        open_sources = [name for name in open_sources if name not in targets]
    return targets


def settle(sizes: np.ndarray, shares: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Round ``shares`` (0 to 1) to 0 or 1 but for one at most, keeping the sum of sizes times shares."""
    shares = shares.copy()
    draws = random.random(len(sizes))
    held = -1
    for at in np.flatnonzero((shares > 0) & (shares < 1)):
        if held < 0:
            held = at
            continue
        mine, other = sizes[held] * shares[held], sizes[at] * shares[at]
        to_held, to_other = min(sizes[held] - mine, other), min(mine, sizes[at] - other)
        moved = to_held if draws[at] * (to_held + to_other) < to_other else -to_other
        # The one that runs out or fills up is set exactly, so that rounding errors can't keep it open.
        if moved > 0:
            held_done, at_done = (sizes[held] - mine <= other), (other <= sizes[held] - mine)
            shares[held] = 1.0 if held_done else (mine + moved) / sizes[held]
            shares[at] = 0.0 if at_done else (other - moved) / sizes[at]
        else:
            held_done, at_done = (mine <= sizes[at] - other), (sizes[at] - other <= mine)
            shares[held] = 0.0 if held_done else (mine + moved) / sizes[held]
            shares[at] = 1.0 if at_done else (other - moved) / sizes[at]
        held = -1 if held_done and at_done else at if held_done else held
    return shares


def plan_mix(docs: DataFrame, keys: Sequence[str | Column], text: str = "text", source: str = "source",
             weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """One row per document: ``keys``, size, source_size, target, copies and part_words.

    ``size`` counts the words; a document without words gets no copies.
    ``part_words`` is 0 but for one document of a source at most, of which so
    many first words are taken besides its whole copies. The
    draws follow from the rows' contents, so reruns agree. An empty table
    gives an empty plan.
    """
    key_columns = docs.select(*keys).columns
    sized = checkpointed(docs.select(*keys, F.col(source).alias("_source"), F.xxhash64(*docs.columns).alias("_row"),
                                     word_count(F.col(text)).alias("size")))
    totals = sized.groupBy("_source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    targets = source_targets({row["_source"]: row["size"] for row in totals}, weights)
    # One row per source that the mix names.
    sources = sized.sparkSession.createDataFrame(
        [(row["_source"], row["size"], targets[row["_source"]], -(-row["rows"] // BLOCK_ROWS)) for row in totals],
        "name string, source_size long, target double, blocks long")
    rows = sized.join(F.broadcast(sources), F.col("_source").eqNullSafe(F.col("name"))).withColumn(
        "_expected", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rows = rows.withColumn("_whole", F.floor("_expected")).withColumn("_share", F.col("_expected") - F.floor("_expected"))
    rows = rows.withColumn("_block", F.pmod("_row", "blocks")).drop("_source", "_expected", "blocks")
    schema = rows.schema

    def settle_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "_row"], ascending=[False, True])
        random = np.random.default_rng([SEED, len(block), int(block["_row"].iloc[0]) & 0xFFFFFFFF])
        return block.assign(_share=settle(block["size"].to_numpy(float), block["_share"].to_numpy(), random))

    is_open = (F.col("_share") > 0) & (F.col("_share") < 1)
    level = checkpointed(rows.groupBy("name", "_block").applyInPandas(settle_block, schema))
    settled, blocks = level.where(~is_open), max([row["rows"] // BLOCK_ROWS + 1 for row in totals], default=1)
    while blocks > 1:
        blocks = -(-blocks // BLOCK_ROWS)
        left_over = level.where(is_open).withColumn("_block", F.pmod("_block", F.lit(blocks)))
        level = checkpointed(left_over.groupBy("name", "_block").applyInPandas(settle_block, schema))
        settled = settled.unionByName(level.where(~is_open))
    left_over = level.where(is_open).withColumn("part_words", F.round(F.col("_share") * F.col("size")).cast("long"))
    settled = settled.withColumn("part_words", F.lit(0).cast("long")).unionByName(left_over)
    copies = (F.col("_whole") + F.floor("_share")).cast("long").alias("copies")
    return settled.select(*key_columns, "size", "source_size", "target", copies, "part_words")


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mix itself: the columns of ``docs``, with each document as often as the plan says.

    A part of a document comes last, its words joined by single blanks. Exact
    repeats of a whole row share their copies evenly.
    """
    row_key = [F.xxhash64(*docs.columns).alias("_key"), F.xxhash64(F.lit(SEED), *docs.columns).alias("_key2")]
    plan = (plan_mix(docs, row_key, text, source, weights).groupBy("_key", "_key2")
            .agg((F.sum("copies") / F.count("*")).alias("_copies"), F.floor(F.sum("part_words") / F.count("*")).alias("_part"))
            .where("_copies > 0 OR _part > 0"))
    step = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1_000_003)) / 1_000_003
    times = F.floor(F.col("_copies") + step).cast("int")
    whole = F.lit(-1).cast("long")
    parts = F.concat(F.array_repeat(whole, times), F.when(F.col("_part") > 0, F.array("_part")).otherwise(F.array().cast("array<bigint>")))
    row = {name: F.col("_row")[name] for name in docs.columns}
    taken = docs.select(F.struct("*").alias("_row"), *row_key).join(plan, ["_key", "_key2"]).withColumn("_taken", F.explode(parts))
    words = F.split(F.trim(row[text], F.lit(SPACES)), f"[{SPACES}]+")
    first_words = F.array_join(F.slice(words, F.lit(1), F.col("_taken").cast("int")), " ")
    row[text] = F.when(F.col("_taken") < 0, row[text]).otherwise(first_words)
    return taken.select(*[column.alias(name) for name, column in row.items()])
