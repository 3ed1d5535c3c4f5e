"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` of every linked id that isn't its component's smallest.

    ``links`` has the columns ``a`` and ``b``. Large-star and small-star steps
    (Kiveris and others, 2014) take turns: each node ties its larger
    neighbours, then its smaller ones, to the smallest it knows, until nothing
    changes. That takes about as many turns as the longest path has binary
    digits, and no step gathers a component in one place.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = checkpointed(edges.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                             .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
