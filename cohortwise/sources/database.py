"""Reading a source table from a SQL database over JDBC.

The returned DataFrame is lazy. Filters applied to it that the database can
evaluate (comparisons with constants, IN lists, ``startswith``) are pushed
into the SQL Spark sends, and only the selected columns are fetched, so only
qualifying rows and listed columns leave the database. Credentials come
from the caller and are passed straight to the JDBC driver.

For large tables, pass ``partition_column`` with bounds: Spark then opens
``num_partitions`` connections, each reading one stride of the column. The
first and last strides are open-ended, so rows outside the bounds are still
read, just less evenly. A cohort's own date window is a natural choice of
bounds, since the window filter keeps only rows inside it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.codes import reduce_prefixes


def scan_database(spark: SparkSession, url: str, table: str, *,
                  user: str | None = None, password: str | None = None,
                  driver: str | None = None, properties: dict[str, str] | None = None,
                  partition_column: str | None = None,
                  lower_bound: int | str | dt.date | None = None,
                  upper_bound: int | str | dt.date | None = None,
                  num_partitions: int | None = None,
                  fetch_size: int = 10_000) -> DataFrame:
    """Lazy scan of ``table`` (schema-qualified if needed) through JDBC."""
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("fetchsize", str(fetch_size))
              .option("pushDownPredicate", "true"))
    if driver:
        reader = reader.option("driver", driver)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partition_column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def _sql_string(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def prefix_query(table: str, lists: Sequence[tuple[Sequence[str], Sequence[str]]]) -> str:
    """``table`` reduced to rows that match one of ``lists``, as a subquery for :func:`scan_database`.

    Each list has slots and codes; a row matches if some slot starts with some
    code. The database evaluates the codes, with their wildcards, as one list of
    patterns, so the statement has one term for each code and one for each
    slot. Codes come normalised. Without codes no row is left.
    """
    tests = []
    for slots, codes in lists:
        if codes:
            patterns = [code.replace("\\", "\\\\") + "%" for code in dict.fromkeys(codes)]
            width = max(map(len, patterns))
            listed = ", ".join(f"(CAST({_sql_string(p)} AS VARCHAR({width})))" for p in patterns)
            found = " OR ".join(f'r."{slot}" LIKE c.pattern ESCAPE \'\\\'' for slot in slots)
            tests.append(f"EXISTS (SELECT 1 FROM (VALUES {listed}) c (pattern) WHERE {found})")
    return f"(SELECT r.* FROM {table} r WHERE {' OR '.join(tests) or '1 = 0'}) listed"


@dataclass(frozen=True)
class DatabaseTable:
    """A database table that extracts read, with code lists of any length tested by the database.

    ``table`` is a name or a subquery in brackets, without an alias. ``options``
    are further arguments of :func:`scan_database`.
    """

    spark: SparkSession
    url: str
    table: str
    options: Mapping[str, object] = field(default_factory=dict)

    def rows(self) -> DataFrame:
        """All rows, lazily."""
        return scan_database(self.spark, self.url, f"(SELECT r.* FROM {self.table} r) whole", **self.options)

    def matching(self, lists: Sequence[tuple[Sequence[str], Sequence[str]]]) -> DataFrame:
        """Rows that match a prefix list (slots and normalised codes), lazily."""
        reduced = [(slots, reduce_prefixes(codes)) for slots, codes in lists]
        return scan_database(self.spark, self.url, prefix_query(
            self.table, [(slots, codes.literals + codes.wildcards) for slots, codes in reduced]), **self.options)


def same_as_typed(df: DataFrame, slots: Sequence[str], codes: Sequence[str]) -> DataFrame:
    """Rows where some slot is one of ``codes`` to the last blank.

    Many databases take ``'493 '`` and ``'493'`` for equal. Spark leaves a pushed
    test to the database, so this one is written in a form that stays in Spark.
    """
    return df.filter(F.arrays_overlap(F.array(*slots), F.array(*[F.lit(code) for code in codes])))


def window_partitions(start: dt.date, end: dt.date, per_days: int = 7,
                      max_partitions: int = 512) -> int:
    """Number of JDBC read partitions for a date window: one per ``per_days`` days."""
    days = max((end - start).days + 1, 1)
    return max(1, min(max_partitions, -(-days // per_days)))
