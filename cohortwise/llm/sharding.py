"""Sharding documents by extendible hashing.

A directory assigns every document to a shard by the first bits of its hash.
It starts with one shard. A shard over the byte limit is split on its next
bit, and only such a shard, until each fits. So shards differ in how many bits
name them, and a corpus that grows splits few of them anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.storage import checkpointed

SHARD_BYTES = 64 << 20
#: Bits of the key's hash; then come those of the row, which part documents with one key.
KEY_BITS, ROW_BITS = 32, 64
#: Bits that one pass over the open shards can split on.
BITS_AT_ONCE = 8


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document: ``key``, bytes of its text, shard (its bits) and shard_bytes.

    A document above ``shard_bytes`` has a shard of its own. A NULL text has 0
    bytes. A corpus that fits one shard has the shard ``""``.
    """
    bits = F.concat(F.lpad(F.bin(F.pmod(F.xxhash64(key), F.lit(1 << KEY_BITS))), KEY_BITS, "0"),
                    F.lpad(F.bin(F.xxhash64(F.monotonically_increasing_id())), ROW_BITS, "0"))
    still_open = checkpointed(docs.select(key, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"), bits.alias("_bits")))
    done = None
    for depth in range(0, KEY_BITS + ROW_BITS, BITS_AT_ONCE):
        cell = F.substring("_bits", 1, depth + BITS_AT_ONCE)
        cells = still_open.groupBy(cell.alias("_cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(depth + BITS_AT_ONCE))))
        shard = F.expr("substring(_cell, 1, depth)")
        sizes = levels.groupBy(shard.alias("shard")).agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
        fitting = sizes.where((F.col("shard_bytes") <= shard_bytes) | (F.col("rows") == 1)).drop("rows")
        directory = (levels.withColumn("shard", shard).join(fitting, "shard").groupBy("_cell")
                     .agg(F.min_by(F.struct("shard", "shard_bytes"), "depth").alias("_entry")))
        placed = checkpointed(still_open.withColumn("_cell", cell).join(directory, "_cell", "left").drop("_cell"))
        settled = placed.where("_entry IS NOT NULL").select(key, "bytes", "_entry.shard", "_entry.shard_bytes")
        done = settled if done is None else done.unionByName(settled)
        still_open = placed.where("_entry IS NULL").drop("_entry")
        if still_open.isEmpty():
            break
    return done
