"""Episodes of care: hospital stays that follow each other without a day outside.

A transfer ends one stay and begins another, so counting stays counts
admissions too often. Stays of a patient that share a day, or of which one
begins on the day after another ends, belong to one episode, directly or
through other stays.

Everything here is computed per patient with windows and aggregations whose
shuffles all use the patient's key, so Spark shuffles the stays once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise import schemas as S
from cohortwise.functions.codes import prefix_match
from cohortwise.operators.filters import valid_patient_predicate
from cohortwise.operators.projection import quoted

EPISODE_START, EPISODE_END = "episode_start", "episode_end"
DIGEST_TYPE = "struct<part_0: bigint, part_1: bigint>"
EPISODE_KEY = [S.PATIENT_KEY, EPISODE_START]


def _dated_stays(stays: DataFrame) -> DataFrame:
    """Stays of valid patients that have both dates, in order."""
    return stays.filter(valid_patient_predicate() & (F.col(S.SEPARATION_DATE) >= F.col(S.ADMISSION_DATE)))


def _with_episode(stays: DataFrame) -> DataFrame:
    """``stays`` with the number of its episode among the patient's."""
    by_admission = Window.partitionBy(S.PATIENT_KEY).orderBy(S.ADMISSION_DATE, S.SEPARATION_DATE)
    # The latest end so far, not the last stay's: a short stay inside a long one breaks nothing.
    before = F.max(S.SEPARATION_DATE).over(by_admission.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col(S.ADMISSION_DATE) > F.date_add(before, 1), F.lit(True))
    return stays.withColumn("_begins", begins).withColumn(
        "_episode", F.count_if("_begins").over(by_admission.rowsBetween(Window.unboundedPreceding, 0)))


def care_episodes(stays: DataFrame, **measures: Column) -> DataFrame:
    """One row per episode: patient key, episode_start, episode_end, stay_count,
    hospital_count and ``measures``, aggregates over the episode's stays.

    Stays count for valid patient keys and with both dates, the separation not
    before the admission. A stay loaded twice counts once.
    """
    numbered = _with_episode(_dated_stays(stays))
    return numbered.groupBy(S.PATIENT_KEY, "_episode").agg(
        F.min(S.ADMISSION_DATE).alias(EPISODE_START), F.max(S.SEPARATION_DATE).alias(EPISODE_END),
        F.size(F.collect_set(S.STAY_ID)).cast("bigint").alias("stay_count"),
        F.size(F.collect_set("hospital")).cast("bigint").alias("hospital_count"),
        *[measure.alias(name) for name, measure in measures.items()]).drop("_episode")


def _with_next_start(episodes: DataFrame) -> DataFrame:
    following = Window.partitionBy(S.PATIENT_KEY).orderBy(EPISODE_START)
    return episodes.withColumn("next_start", F.lead(EPISODE_START).over(following))


def _row_digest(df: DataFrame) -> Column:
    """128 bits that are the same for rows that are equal in every column, NULLs included."""
    names = [quoted(name) for name in df.columns]
    cells = [*[F.isnull(name) for name in names], *names]
    return F.struct(*[F.xxhash64(F.lit(part), *cells).alias(f"part_{part}") for part in range(2)])


def episode_claims(stays: DataFrame, claims: DataFrame) -> DataFrame:
    """What was billed during each episode, and when care after it began.

    One row per episode with ``claim_count``, the sum of ``pmepd_amt`` in cents
    exactly, and ``follow_up_date``, the first service after the episode and
    before the patient's next one. Claims that are equal in every column count
    once; amounts that aren't numbers count as 0.

    Episodes don't overlap, so a claim belongs to the last one that began by
    its date, during it or after it. Episodes and claims are put into one table
    and read in date order per patient, which needs no join on a range. Equal
    claims stand next to each other there, by a digest of their columns, so the
    columns themselves are neither shuffled nor kept in memory.
    """
    episodes = _with_next_start(care_episodes(stays)).select(
        S.PATIENT_KEY, F.col(EPISODE_START).alias("on_date"), F.struct(EPISODE_START, EPISODE_END).alias("episode"),
        F.lit(None).cast("decimal(20,2)").alias("amount"), F.lit(None).cast(DIGEST_TYPE).alias("digest"))
    amount = F.col("pmepd_amt")
    usable = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) < float("inf"))
    cents = F.when(usable, F.round(amount, 2)).otherwise(F.lit(0))
    billed = claims.filter(valid_patient_predicate() & F.col(S.SERVICE_DATE).isNotNull()).select(
        S.PATIENT_KEY, F.col(S.SERVICE_DATE).alias("on_date"), F.lit(None).cast(episodes.schema["episode"].dataType).alias("episode"),
        cents.cast("decimal(20,2)").alias("amount"), _row_digest(claims).alias("digest"))
    # On its first day, an episode comes before the claims.
    in_order = Window.partitionBy(S.PATIENT_KEY).orderBy("on_date", F.col("episode").isNull(), "digest")
    own = F.last("episode", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    repeats = F.coalesce(F.col("digest") == F.lag("digest").over(in_order), F.lit(False))
    placed = episodes.unionByName(billed).withColumns({"own": own, "repeats": repeats}).filter("own IS NOT NULL AND NOT repeats")
    inside = F.col("amount").isNotNull() & (F.col("on_date") <= F.col(f"own.{EPISODE_END}"))
    after = F.col("amount").isNotNull() & (F.col("on_date") > F.col(f"own.{EPISODE_END}"))
    return placed.groupBy(S.PATIENT_KEY, "own").agg(
        F.count_if(inside).alias("claim_count"),
        F.coalesce(F.sum(F.when(inside, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("pmepd_amt"),
        F.min(F.when(after, F.col("on_date"))).alias("follow_up_date")).select(
        S.PATIENT_KEY, f"own.{EPISODE_START}", f"own.{EPISODE_END}", "claim_count", "pmepd_amt", "follow_up_date")


def readmission_curve(stays: DataFrame, codes: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """The share of patients not yet back in hospital, by days since discharge.

    Patients count from their first episode that ended in the window and holds
    a stay with a diagnosis under ``codes``, until their next episode begins or
    the window ends. One row per day on which someone returns: ``day``,
    ``at_risk``, ``readmitted`` and the product-limit estimate ``share_free``.
    """
    has_code = F.coalesce(F.bool_or(prefix_match(S.DIAGNOSIS_SLOTS, codes)), F.lit(False))
    episodes = _with_next_start(care_episodes(stays, has_code=has_code))
    index = episodes.filter(F.col("has_code") & F.col(EPISODE_END).between(start, end)).groupBy(S.PATIENT_KEY).agg(
        F.min(F.struct(EPISODE_START, EPISODE_END, "next_start")).alias("index")).select("index.*")
    returned = F.coalesce(F.col("next_start") <= F.lit(end), F.lit(False))
    until = F.when(returned, F.col("next_start")).otherwise(F.lit(end))
    days = index.groupBy(F.date_diff(until, EPISODE_END).alias("day")).agg(F.count(F.lit(1)).alias("leaving"), F.count_if(returned).alias("readmitted"))
    # One row per day of the window, so a single partition is small.
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    events = days.withColumn("at_risk", F.sum("leaving").over(later)).filter("readmitted > 0")
    staying = F.collect_list(1 - F.col("readmitted") / F.col("at_risk")).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return events.select("day", "at_risk", "readmitted", F.aggregate(staying, F.lit(1.0), lambda share, one: share * one).alias("share_free"))
