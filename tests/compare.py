"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("discharges", "claims", "cohort_codes", "extract_requests")


def duckdb_rows(sql: str, data_dir: str, extra_views: dict[str, str] | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, view_sql in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {view_sql}")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str, extra_views: dict[str, str] | None = None,
                     check_columns: bool = True) -> int:
    """Assert equal multisets of rows (and equal column names); return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir, extra_views)
    if check_columns:
        assert s_cols == d_cols, f"columns differ:\n{s_cols}\n{d_cols}"
    d_rows = [tuple(_norm(v) for v in row) for row in d_rows]
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}")
    return len(s_rows)


def shuffled_by(df):
    """The lines of the plan of ``df`` that shuffle rows by columns."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
