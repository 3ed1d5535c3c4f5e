"""Quick looks at an extract: a few rows, and a per-column profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREVIEW_ROWS = 6
PROFILE_SAMPLES = 5
# Groups of partitions whose samples are merged first.
MERGED_AT_ONCE = 256

PROFILE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("data_type", T.StringType(), False),
])


def preview_rows(df: DataFrame, n: int = PREVIEW_ROWS,
                 order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``df``; which rows is unspecified unless
    ``order_by`` is given, in which case the result is repeatable."""
    if n < 0:
        raise ValueError("n must not be negative")
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def profile_extract(df: DataFrame, samples: int = PROFILE_SAMPLES) -> DataFrame:
    """One row per column: position (1-based), name, Spark SQL type name,
    the row count of ``df`` (same in every row) and a few sample values.

    Names and types come from the schema. ``df`` is evaluated once: every
    partition counts its rows and keeps its first ``samples`` as text, and both
    are then reduced in two steps, so that no task gets more than a few rows
    from each of some partitions.
    """
    layout = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        PROFILE_SCHEMA)
    cells = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("NULL")) for c in df.columns]
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = df.select("*", within.alias("_at"), (F.spark_partition_id() % MERGED_AT_ONCE).alias("_group"))
    few = F.collect_list(F.when(F.col("_at") < samples, F.array(*cells).cast("array<string>")))
    parts = numbered.groupBy("_group").agg(F.count(F.lit(1)).alias("rows"), F.slice(few, 1, samples).alias("some"))
    whole = parts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                      F.slice(F.flatten(F.collect_list("some")), 1, samples).alias("some"))
    values = F.transform("some", lambda row: F.get(row, F.col("position") - 1))
    return (layout.join(F.broadcast(whole))
            .select("position", "column_name", "data_type", "row_count",
                    F.when(F.size("some") > 0, F.array_join(values, ", ")).alias("sample_values"))
            .orderBy("position"))
