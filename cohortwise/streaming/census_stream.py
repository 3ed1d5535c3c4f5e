"""The daily census of every hospital, kept current while abstracts arrive.

The stream turns each abstract that counts into the days its patient spent in
hospital, written as a first day and the day after the last. The census is
counted from all that is written so far, so late abstracts correct days that
were already reported, and days that several abstracts of a patient share count
once. Progress is kept with the checkpoint; the stream itself remembers no
patients, so its cost does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise import schemas as S
from cohortwise.operators.filters import valid_patient_predicate
from cohortwise.streaming.extract_stream import file_stream, start_extract_stream

HOSPITAL, CENSUS_DATE = "hospital", "census_date"
FIRST_DAY, LEFT_ON = "first_day", "left_on"


def days_in_hospital(stays: DataFrame) -> DataFrame:
    """``hospital``, the patient and their days there: from ``first_day`` to the day before ``left_on``."""
    there = stays.filter(valid_patient_predicate() & (F.col(S.ADMISSION_DATE) < F.col(S.SEPARATION_DATE)))
    return there.select(HOSPITAL, S.PATIENT_KEY, F.col(S.ADMISSION_DATE).alias(FIRST_DAY), F.col(S.SEPARATION_DATE).alias(LEFT_ON))


def stream_hospital_census(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, *,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep appending the patient days of new stays in ``source`` to ``out_dir``; :func:`daily_census` counts them."""
    stream = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return start_extract_stream(stream, days_in_hospital, out_dir, checkpoint_dir, available_now=available_now)


def daily_census(days: DataFrame) -> DataFrame:
    """``hospital``, ``census_date`` and ``patient_count`` of all patient days written so far."""
    by_patient = Window.partitionBy(HOSPITAL, S.PATIENT_KEY).orderBy(FIRST_DAY, LEFT_ON).rowsBetween(Window.unboundedPreceding, -1)
    # Days before the latest end so far were counted with an earlier stay.
    new = days.withColumn(FIRST_DAY, F.greatest(FIRST_DAY, F.max(LEFT_ON).over(by_patient))).filter(F.col(FIRST_DAY) < F.col(LEFT_ON))
    moves = new.select(HOSPITAL, F.inline(F.array(F.struct(F.col(FIRST_DAY).alias("day"), F.lit(1).alias("change")),
                                                  F.struct(F.col(LEFT_ON).alias("day"), F.lit(-1).alias("change")))))
    # One row per hospital and day from here on.
    by_day = Window.partitionBy(HOSPITAL).orderBy("day")
    present = moves.groupBy(HOSPITAL, "day").agg(F.sum("change").alias("change")).select(
        HOSPITAL, "day", F.lead("day").over(by_day).alias("next_day"), F.sum("change").over(by_day).alias("patient_count"))
    return present.filter("patient_count > 0").select(
        HOSPITAL, F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias(CENSUS_DATE), "patient_count")
