"""Continuous extracts over files that arrive in a landing folder.

A stay or claim extract is a stateless filter and projection, so it runs
unchanged on a streaming DataFrame: each micro-batch reads the newly
arrived Parquet files, keeps the qualifying rows and appends them to the
output folder. There is no watermark and no lateness cut-off, because the
cohort is defined by the rows' own dates, not by when they arrive: an
abstract submitted a year after the stay still joins its cohort.

The file sink and the checkpoint folder together make the output
exactly-once: a stopped query restarted with the same checkpoint resumes
after the last committed batch, and readers of the output folder see only
committed files.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortwise import schemas as S
from cohortwise.plans.extract import extract_claims, extract_discharges
from cohortwise.sources.sinks import is_directory

# Files are never ignored for their age, however late they arrive.
NO_AGE_LIMIT = "36500d"

_GLOB_CHARS = re.compile(r"([\\\[\]{}*?])")


def _stream_path(spark: SparkSession, source: str) -> str:
    """File streams read folders; a single file is read through a glob that
    matches only that file."""
    if is_directory(spark, source):
        return source
    escaped = _GLOB_CHARS.sub(r"\\\1", source)
    return f"{escaped[:-1]}[{escaped[-1]}]"


def file_stream(spark: SparkSession, source: str, schema: StructType | None = None, *,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` in arrival order.

    The schema is taken from the files already there unless given.
    """
    if schema is None:
        schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, source))


def start_extract_stream(stream: DataFrame, build: Callable[[DataFrame], DataFrame],
                         out_dir: str, checkpoint_dir: str, *, available_now: bool = True,
                         processing_time: str | None = None,
                         query_name: str | None = None) -> StreamingQuery:
    """Start appending ``build(stream)`` to ``out_dir`` as Parquet.

    With ``available_now`` the query processes every file present at start
    and then stops; otherwise it keeps running, one micro-batch every
    ``processing_time`` (default: as soon as files arrive).
    """
    writer = (build(stream).writeStream.format("parquet")
              .option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_discharge_extract(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                             start_date: str | dt.date, end_date: str | dt.date, *,
                             columns: Sequence[str] | None = S.DISCHARGE_COLUMNS,
                             age: object = None, icd_codes: Sequence[str] | None = None,
                             cci_codes: Sequence[str] | None = None,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Continuous stay extract (see :func:`cohortwise.plans.extract.extract_discharges`).

    Arguments are checked against the source schema before the query starts.
    """
    stream = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def build(df: DataFrame) -> DataFrame:
        return extract_discharges(df, start_date, end_date, columns=columns, age=age,
                                  icd_codes=icd_codes, cci_codes=cci_codes)

    return start_extract_stream(stream, build, out_dir, checkpoint_dir, available_now=available_now)


def stream_claim_extract(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                         start_date: str | dt.date, end_date: str | dt.date, *,
                         columns: Sequence[str] | None = S.CLAIM_COLUMNS,
                         age: object = None, diag_codes: Sequence[str] | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Continuous claim extract (see :func:`cohortwise.plans.extract.extract_claims`)."""
    stream = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def build(df: DataFrame) -> DataFrame:
        return extract_claims(df, start_date, end_date, columns=columns, age=age,
                              diag_codes=diag_codes)

    return start_extract_stream(stream, build, out_dir, checkpoint_dir, available_now=available_now)
