"""What a study asks of its cohorts: when patients became cases, what else they
suffer from, how many there are, and whom to compare them with.

Cohorts are the code lists of a code-list table. A record belongs to a cohort
by its codes, as in :mod:`cohortwise.operators.cohort_match`; patients need a
valid key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise import schemas as S
from cohortwise.functions.codes import prefix_match
from cohortwise.operators.cohort_match import cohort_matches_claims, cohort_matches_discharges
from cohortwise.operators.filters import episode_within_predicate, valid_patient_predicate

COHORT = "cohort_id"
COHORT_PATIENT = [COHORT, S.PATIENT_KEY]
# Parts in which the patients of one gender and age are numbered, so that none is a task's own.
STRATUM_PARTS = 256


def cohort_cases(stays: DataFrame, claims: DataFrame, codes: DataFrame, within_days: int = 365) -> DataFrame:
    """The day each patient became a case of a cohort, and by what.

    That is the first day with a matching stay, or with a matching claim that
    another one precedes by at most ``within_days``. Claims of one day count as
    one. ``case_source`` is ``stay`` if a stay began that day, else ``claims``.
    """
    admitted = cohort_matches_discharges(stays, codes, keep=(S.PATIENT_KEY, S.ADMISSION_DATE), once=False)
    by_stay = admitted.groupBy(COHORT_PATIENT).agg(F.min(S.ADMISSION_DATE).alias("stay_date"))
    served = cohort_matches_claims(claims, codes, keep=(S.PATIENT_KEY, S.SERVICE_DATE)).filter(F.col(S.SERVICE_DATE).isNotNull()).distinct()
    last = F.lag(S.SERVICE_DATE).over(Window.partitionBy(COHORT_PATIENT).orderBy(S.SERVICE_DATE))
    confirmed = served.withColumn("last", last).filter(F.date_diff(S.SERVICE_DATE, "last") <= within_days)
    by_claims = confirmed.groupBy(COHORT_PATIENT).agg(F.min(S.SERVICE_DATE).alias("claim_date"))
    both = by_stay.join(by_claims, COHORT_PATIENT, "full").withColumn("case_date", F.least("stay_date", "claim_date"))
    source = F.when(F.col("stay_date") == F.col("case_date"), "stay").otherwise("claims")
    return both.filter("case_date IS NOT NULL").select(
        F.col(COHORT).cast("bigint").alias(COHORT), S.PATIENT_KEY, "case_date", source.alias("case_source"))


def cohort_comorbidities(stays: DataFrame, claims: DataFrame, codes: DataFrame) -> DataFrame:
    """How much more common each diagnosis group is among a cohort's hospital patients than among all.

    A diagnosis group is a code's first three characters. ``ratio`` divides the
    share of members with the group by that of all patients with it.
    """
    members = cohort_matches_discharges(stays, codes, keep=(S.PATIENT_KEY,), once=False).unionByName(
        cohort_matches_claims(claims, codes, keep=(S.PATIENT_KEY,))).distinct()
    valid = stays.filter(valid_patient_predicate())
    patients = valid.select(S.PATIENT_KEY).distinct()
    members = members.join(patients, S.PATIENT_KEY)
    group = F.explode(F.array_distinct(F.transform(F.array_compact(F.array(*S.DIAGNOSIS_SLOTS)), lambda code: F.substring(code, 1, 3))))
    having = valid.select(S.PATIENT_KEY, group.alias("diagnosis_group")).distinct()
    overall = having.groupBy("diagnosis_group").agg(F.count(F.lit(1)).alias("patient_count"))
    within = members.join(having, S.PATIENT_KEY).groupBy(COHORT, "diagnosis_group").agg(F.count(F.lit(1)).alias("member_count"))
    sizes = members.groupBy(COHORT).agg(F.count(F.lit(1)).alias("members"))
    ratio = (F.col("member_count") / F.col("members")) / (F.col("patient_count") / F.col("patients"))
    return (within.join(sizes, COHORT).join(overall, "diagnosis_group").join(F.broadcast(patients.agg(F.count(F.lit(1)).alias("patients"))))
            .select(F.col(COHORT).cast("bigint").alias(COHORT), "diagnosis_group", "member_count", "patient_count", ratio.alias("ratio")))


def cohort_patient_counts(stays: DataFrame, claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Each cohort's different patients by month, sex and age group, with all subtotals.

    ``by_month``, ``by_gender`` and ``by_age`` say whether a row is for one value
    of the column, which may be NULL, or for all. An age group spans ten years
    and is named by its first.

    A patient's records are brought together once and read in three orders. Any
    choice of columns begins one of them, so the first record of each value
    follows another value and is the one that counts.
    """
    columns = {"month": "by_month", "gender": "by_gender", "age_group": "by_age"}

    def described(found: DataFrame, date: str, gender: str, age) -> DataFrame:
        return found.select(*COHORT_PATIENT, F.trunc(date, "MM").alias("month"), F.col(gender).alias("gender"),
                            (F.floor(age / 10) * 10).cast("int").alias("age_group"))

    admitted = cohort_matches_discharges(stays, codes, keep=(S.PATIENT_KEY, S.ADMISSION_DATE, "gender", S.AGE_YEAR), once=False)
    served = cohort_matches_claims(claims, codes, keep=(S.PATIENT_KEY, S.SERVICE_DATE, "clnt_gndr", S.BIRTH_YEAR))
    seen = described(admitted, S.ADMISSION_DATE, "gender", F.col(S.AGE_YEAR)).unionByName(
        described(served, S.SERVICE_DATE, "clnt_gndr", F.year(S.SERVICE_DATE) - F.col(S.BIRTH_YEAR))).repartition(*COHORT_PATIENT).distinct()
    rows = []
    # Sorting is faster with the patient first, as it has the most values.
    for shortest, order in ((0, ["month", "age_group", "gender"]), (1, ["gender", "month"]), (1, ["age_group", "gender"])):
        before = f"before_by_{order[0]}"
        seen = seen.withColumn(before, F.lag(F.struct(*order)).over(Window.partitionBy(S.PATIENT_KEY, COHORT).orderBy(*order)))
        for length in range(shortest, len(order) + 1):
            chosen = order[:length]
            first = F.col(before).isNull()
            for name in chosen:
                first = first | ~F.col(name).eqNullSafe(F.col(f"{before}.{name}"))
            rows.append(F.struct(first.alias("first"), *[F.lit(name in chosen).alias(flag) for name, flag in columns.items()],
                                 *[F.when(F.lit(name in chosen), F.col(name)).alias(name) for name in columns]))
    counted = seen.select(COHORT, F.inline(F.array(*rows))).filter("first").groupBy(COHORT, *columns.values(), *columns).agg(
        F.count(F.lit(1)).alias("patient_count"))
    return counted.withColumn(COHORT, F.col(COHORT).cast("bigint"))


def _numbered(patients: DataFrame) -> DataFrame:
    """``patients`` numbered from 1 within each gender, age and side (case or control).

    A gender and age may hold very many patients, so they are numbered in parts,
    each of which begins where the parts before it end.
    """
    side = ["gender", S.AGE_YEAR, "is_case"]
    dealt = patients.withColumn("part", F.pmod(F.xxhash64(S.PATIENT_KEY), F.lit(STRATUM_PARTS)))
    sizes = dealt.groupBy(*side, "part").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy(*side).orderBy("part")) - F.col("size")
    within = F.row_number().over(Window.partitionBy(*side, "part").orderBy(S.PATIENT_KEY))
    return dealt.withColumn("number", within).join(sizes.select(*side, "part", before.alias("before")), [*side, "part"]).select(
        *side, S.PATIENT_KEY, (F.col("before") + F.col("number")).alias("number"))


def matched_controls(stays: DataFrame, codes: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """A control patient of the same gender and age for each case, as far as there are any.

    Cases have a stay inside the window with a diagnosis under ``codes``; other
    patients of the window are controls, and none serves twice. Patients of
    several genders, or of none, are left out, as are those without an age; the
    lowest recorded age counts. ``control_key`` is NULL where controls run out.
    """
    chosen = stays.filter(episode_within_predicate(start, end) & valid_patient_predicate())
    has_code = F.coalesce(F.bool_or(prefix_match(S.DIAGNOSIS_SLOTS, codes)), F.lit(False))
    patients = chosen.groupBy(S.PATIENT_KEY).agg(F.min("gender").alias("gender"), F.max("gender").alias("other"),
                                                 F.min(S.AGE_YEAR).alias(S.AGE_YEAR), has_code.alias("is_case"))
    numbered = _numbered(patients.filter(f"gender = other AND {S.AGE_YEAR} IS NOT NULL"))
    match = ["gender", S.AGE_YEAR, "number"]
    controls = numbered.filter("NOT is_case").select(*match, F.col(S.PATIENT_KEY).alias("control_key"))
    return numbered.filter("is_case").join(controls, match, "left").select(S.PATIENT_KEY, "gender", S.AGE_YEAR, "control_key")
