"""Reading the stay and claim sources.

A source is either a catalog table name (``db.table``) or a Parquet path
(a file or a folder of files). The schema always comes from the source;
the filters check only the columns they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _looks_like_path(source: str) -> bool:
    return "/" in source or ":" in source or source.endswith(".parquet")


def scan(spark: SparkSession, source: str) -> DataFrame:
    """Lazy scan of a catalog table or a Parquet path, with its own schema."""
    if _looks_like_path(source):
        return spark.read.parquet(source)
    return spark.table(source)


def scan_discharges(spark: SparkSession, source: str) -> DataFrame:
    """Lazy scan of the stay source: every row and column, nothing filtered."""
    return scan(spark, source)


def scan_claims(spark: SparkSession, source: str) -> DataFrame:
    """Lazy scan of the claim source: every row and column, nothing filtered."""
    return scan(spark, source)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds one Parquet table per name."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))
