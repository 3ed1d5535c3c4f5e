"""Row filters of the two extracts, as predicates and as DataFrame operators.

Every ``*_predicate`` function returns a ``Column`` so that the extractions
can AND them into one filter, which Catalyst merges and pushes to the scan.
The DataFrame operators apply one predicate each. None of them reads rows
to build its predicate, and none changes, adds or de-duplicates rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise import schemas as S
from cohortwise.functions.ages import AgeBand, parse_age_filter
from cohortwise.functions.codes import (
    check_codes,
    exact_match,
    normalize_cci,
    normalize_icd,
    prefix_match,
)
from cohortwise.functions.dates import parse_date
from cohortwise.functions.logic import any_of
from cohortwise.operators.projection import require_columns


# Predicates ------------------------------------------------------------------

def episode_within_predicate(start: str | dt.date, end: str | dt.date,
                             admission: str = S.ADMISSION_DATE,
                             separation: str = S.SEPARATION_DATE) -> Column:
    """Stay contained in the window: admitted on or after ``start`` and
    separated on or before ``end``.

    This is containment, not overlap. The columns are not cast: on a
    timestamp source each bound means midnight at the start of its day, so
    a separation at 09:00 on the end day is outside. Admission after
    separation is not checked.
    """
    first = parse_date(start, "start_date")
    last = parse_date(end, "end_date")
    return (F.col(admission) >= F.lit(first)) & (F.col(separation) <= F.lit(last))


def service_between_predicate(start: str | dt.date, end: str | dt.date,
                              service: str = S.SERVICE_DATE) -> Column:
    """Service date in the inclusive window ``[start, end]``."""
    first = parse_date(start, "start_date")
    last = parse_date(end, "end_date")
    column = F.col(service)
    return (column >= F.lit(first)) & (column <= F.lit(last))


def valid_patient_predicate(key: str = S.PATIENT_KEY) -> Column:
    """Patient key strictly between 0 and 2,000,000,000; NULL fails."""
    column = F.col(key)
    return (column > F.lit(S.MIN_PATIENT_KEY)) & (column < F.lit(S.MAX_PATIENT_KEY))


def _bound(value: int | float) -> Column:
    return F.lit(value)


def recorded_age_predicate(age: object, column: str = S.AGE_YEAR) -> Column:
    """Recorded age inside the band (inclusive); NULL age fails."""
    band = parse_age_filter(age)
    if band is None:
        return F.lit(True)
    value = F.col(column)
    if band.open_ended:
        return value >= _bound(band.lower)
    return (value >= _bound(band.lower)) & (value <= _bound(band.upper))


def service_age_predicate(age: object, service: str = S.SERVICE_DATE,
                          birth_year: str = S.BIRTH_YEAR) -> Column:
    """Age by service year inside the band: birth year between
    ``year(service) - upper`` and ``year(service) - lower``.

    The age is a calendar-year difference, so it can exceed completed age
    by one; birthdays are not considered. NULL service date or birth year
    fails.
    """
    band = parse_age_filter(age)
    if band is None:
        return F.lit(True)
    born = F.col(birth_year)
    year = F.year(F.col(service))
    test = born <= year - _bound(band.lower)
    if not band.open_ended:
        test = test & (born >= year - _bound(band.upper))
    return test


def implied_birth_year_bounds(age: object, start: str | dt.date, end: str | dt.date,
                              service: str = S.SERVICE_DATE, birth_year: str = S.BIRTH_YEAR) -> Column:
    """The age test of a service window, with constant bounds for each year.

    ``service_age_predicate`` compares two columns, which no source can
    evaluate. Within one service year it only asks for a birth year between
    ``year - upper`` and ``year - lower``. So one pair of bounds for each
    calendar year of the window says the same of all rows served in it, and
    can be pushed to the scan.
    """
    band = parse_age_filter(age)
    if band is None:
        return F.lit(True)
    first = parse_date(start, "start_date")
    last = parse_date(end, "end_date")
    born, served = F.col(birth_year), F.col(service)

    def born_for(year: int) -> Column:
        test = born <= _bound(year - band.lower)
        return test if band.open_ended else test & (born >= _bound(year - band.upper))

    if first.year >= last.year:
        return born_for(first.year)
    return any_of([(served >= F.lit(dt.date(year, 1, 1))) & (served < F.lit(dt.date(year + 1, 1, 1))) & born_for(year)
                   for year in range(first.year, last.year + 1)])


def diagnosis_prefix_predicate(codes: Sequence[str],
                               slots: Sequence[str] = S.DIAGNOSIS_SLOTS) -> Column:
    """Some diagnosis slot starts with some ICD-10-CA code (dots removed)."""
    cleaned = check_codes(codes, what="ICD-10-CA", normalize=normalize_icd) or []
    return prefix_match(slots, cleaned)


def intervention_prefix_predicate(codes: Sequence[str],
                                  slots: Sequence[str] = S.INTERVENTION_SLOTS) -> Column:
    """Some intervention slot starts with some CCI code (dots and hyphens removed)."""
    cleaned = check_codes(codes, what="CCI", normalize=normalize_cci) or []
    return prefix_match(slots, cleaned)


def diagnosis_or_intervention_predicate(icd_codes: Sequence[str] | None,
                                        cci_codes: Sequence[str] | None) -> Column | None:
    """ICD-10-CA prefix match OR CCI prefix match.

    An absent or empty list contributes nothing; when both are absent there
    is no code filter and ``None`` is returned.
    """
    icd = check_codes(icd_codes, what="ICD-10-CA", normalize=normalize_icd)
    cci = check_codes(cci_codes, what="CCI", normalize=normalize_cci)
    tests = []
    if icd:
        tests.append(prefix_match(S.DIAGNOSIS_SLOTS, icd))
    if cci:
        tests.append(prefix_match(S.INTERVENTION_SLOTS, cci))
    if not tests:
        return None
    return tests[0] if len(tests) == 1 else tests[0] | tests[1]


def diagnosis_exact_predicate(codes: Sequence[str],
                              slots: Sequence[str] = S.CLAIM_DIAGNOSIS_SLOTS) -> Column:
    """Some claim diagnosis slot equals some ICD-9 code exactly."""
    cleaned = check_codes(codes, what="ICD-9") or []
    return exact_match(slots, cleaned)


# DataFrame operators -----------------------------------------------------------

def episode_within(df: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Keep stays that lie wholly inside ``[start, end]``."""
    require_columns(df, [S.ADMISSION_DATE, S.SEPARATION_DATE], "window filter")
    return df.filter(episode_within_predicate(start, end))


def service_between(df: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Keep claims served in ``[start, end]``."""
    require_columns(df, [S.SERVICE_DATE], "window filter")
    return df.filter(service_between_predicate(start, end))


def valid_patients(df: DataFrame) -> DataFrame:
    """Drop rows of test, placeholder or invalid patient keys."""
    require_columns(df, [S.PATIENT_KEY], "patient key filter")
    return df.filter(valid_patient_predicate())


def age_between(df: DataFrame, lower: int | float, upper: int | float) -> DataFrame:
    """Keep stays with ``lower <= age_year <= upper``."""
    require_columns(df, [S.AGE_YEAR], "age filter")
    return df.filter(recorded_age_predicate((lower, upper)))


def age_at_least(df: DataFrame, lower: int | float | str) -> DataFrame:
    """Keep stays with ``age_year >= lower``; accepts ``65`` or ``"65+"``."""
    require_columns(df, [S.AGE_YEAR], "age filter")
    band = parse_age_filter(lower) if isinstance(lower, str) else AgeBand(lower, None)
    return df.filter(recorded_age_predicate(band))


def service_age_between(df: DataFrame, lower: int | float, upper: int | float) -> DataFrame:
    """Keep claims whose age by service year is in ``[lower, upper]``."""
    require_columns(df, [S.SERVICE_DATE, S.BIRTH_YEAR], "age filter")
    return df.filter(service_age_predicate((lower, upper)))


def service_age_at_least(df: DataFrame, lower: int | float | str) -> DataFrame:
    """Keep claims whose age by service year is at least ``lower``."""
    require_columns(df, [S.SERVICE_DATE, S.BIRTH_YEAR], "age filter")
    band = parse_age_filter(lower) if isinstance(lower, str) else AgeBand(lower, None)
    return df.filter(service_age_predicate(band))


def diagnosis_prefix(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Keep stays where some of the 25 diagnosis slots starts with some code."""
    require_columns(df, S.DIAGNOSIS_SLOTS, "diagnosis filter")
    if not check_codes(codes, what="ICD-10-CA", normalize=normalize_icd):
        return df
    return df.filter(diagnosis_prefix_predicate(codes))


def intervention_prefix(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Keep stays where some of the 20 intervention slots starts with some code."""
    require_columns(df, S.INTERVENTION_SLOTS, "intervention filter")
    if not check_codes(codes, what="CCI", normalize=normalize_cci):
        return df
    return df.filter(intervention_prefix_predicate(codes))


def diagnosis_or_intervention(df: DataFrame, icd_codes: Sequence[str] | None,
                              cci_codes: Sequence[str] | None) -> DataFrame:
    """Keep stays matching the diagnosis list or the intervention list."""
    needed = []
    if icd_codes:
        needed += list(S.DIAGNOSIS_SLOTS)
    if cci_codes:
        needed += list(S.INTERVENTION_SLOTS)
    require_columns(df, needed, "code filter")
    test = diagnosis_or_intervention_predicate(icd_codes, cci_codes)
    return df if test is None else df.filter(test)


def diagnosis_exact(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Keep claims where some of the 3 diagnosis slots equals some code."""
    require_columns(df, S.CLAIM_DIAGNOSIS_SLOTS, "diagnosis filter")
    if not check_codes(codes, what="ICD-9"):
        return df
    return df.filter(diagnosis_exact_predicate(codes))

