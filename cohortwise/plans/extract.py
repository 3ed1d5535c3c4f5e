"""The two cohort extractions and the shipped run that produces both.

``extract_discharges`` and ``extract_claims`` check every argument against
the source schema first, then return one lazy ``filter().select()`` plan.
All criteria combine with AND, except the diagnosis and intervention lists
of a stay extract, which combine with OR. Filters run before the column
list is applied, so a filter column need not be listed.

The plan is a single scan-filter-project stage: no shuffle and no Python
worker. Date, key, age and short code predicates reach the Parquet or JDBC
scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise import schemas as S
from cohortwise.functions.ages import parse_age_filter
from cohortwise.functions.codes import check_codes, normalize_cci, normalize_icd
from cohortwise.functions.dates import parse_date
from cohortwise.functions.logic import all_of
from cohortwise.operators.filters import (
    diagnosis_exact_predicate,
    diagnosis_or_intervention_predicate,
    episode_within_predicate,
    implied_birth_year_bounds,
    recorded_age_predicate,
    service_age_predicate,
    service_between_predicate,
    valid_patient_predicate,
)
from cohortwise.operators.inspect import preview_rows, profile_extract
from cohortwise.operators.projection import require_columns, select_columns, unique_columns
from cohortwise.sources.database import DatabaseTable
from cohortwise.sources.sinks import write_extract

log = logging.getLogger(__name__)


def extract_discharges(df: DataFrame | DatabaseTable, start_date: str | dt.date, end_date: str | dt.date, *,
                       columns: Sequence[str] | None = None, age: object = None,
                       icd_codes: Sequence[str] | None = None,
                       cci_codes: Sequence[str] | None = None) -> DataFrame:
    """Stays of valid patients inside a window, optionally by age and code.

    * window: ``admission_date >= start_date`` and ``separation_date <= end_date``
    * patient key strictly between 0 and 2,000,000,000
    * ``age``: ``(lower, upper)`` on ``age_year``, inclusive, or ``"N+"``
    * ``icd_codes`` (ICD-10-CA prefixes over 25 slots, dots removed) OR
      ``cci_codes`` (CCI prefixes over 20 slots, dots and hyphens removed);
      an absent or empty list adds nothing
    * ``columns``: output columns in order, ``None`` for all

    Malformed arguments raise before any row is read. A
    :class:`~cohortwise.sources.database.DatabaseTable` tests the codes
    itself, however many there are.
    """
    first = parse_date(start_date, "start_date")
    last = parse_date(end_date, "end_date")
    band = parse_age_filter(age)
    icd = check_codes(icd_codes, what="ICD-10-CA", normalize=normalize_icd)
    cci = check_codes(cci_codes, what="CCI", normalize=normalize_cci)
    names = unique_columns(columns)
    if isinstance(df, DatabaseTable):
        lists = [(S.DIAGNOSIS_SLOTS, icd or []), (S.INTERVENTION_SLOTS, cci or [])]
        df = df.matching(lists) if icd or cci else df.rows()

    needed = [S.PATIENT_KEY, S.ADMISSION_DATE, S.SEPARATION_DATE]
    if band is not None:
        needed.append(S.AGE_YEAR)
    if icd:
        needed += S.DIAGNOSIS_SLOTS
    if cci:
        needed += S.INTERVENTION_SLOTS
    require_columns(df, needed, "stay extract filter")
    if names is not None:
        require_columns(df, names, "column list")

    tests = [episode_within_predicate(first, last), valid_patient_predicate()]
    if band is not None:
        tests.append(recorded_age_predicate(band))
    codes = diagnosis_or_intervention_predicate(icd, cci)
    if codes is not None:
        tests.append(codes)
    log.info("stay extract: %s to %s, age=%s, %d ICD-10-CA and %d CCI codes",
             first, last, band, len(icd or []), len(cci or []))
    return select_columns(df.filter(all_of(tests)), names)


def extract_claims(df: DataFrame | DatabaseTable, start_date: str | dt.date, end_date: str | dt.date, *,
                   columns: Sequence[str] | None = None, age: object = None,
                   diag_codes: Sequence[str] | None = None) -> DataFrame:
    """Claims of valid patients served inside a window, optionally by age and code.

    * window: ``start_date <= serv_dt <= end_date``
    * patient key strictly between 0 and 2,000,000,000
    * ``age``: band on ``year(serv_dt) - clnt_birth_year``, a calendar-year
      difference; ``(lower, upper)`` inclusive or ``"N+"``
    * ``diag_codes``: ICD-9 codes matched exactly over 3 slots
    * ``columns``: output columns in order, ``None`` for all

    The age test compares two columns and cannot be pushed to the scan, so
    the constant birth-year bounds of each service year in the window are
    added as well; they change no result.
    """
    first = parse_date(start_date, "start_date")
    last = parse_date(end_date, "end_date")
    band = parse_age_filter(age)
    codes = check_codes(diag_codes, what="ICD-9")
    names = unique_columns(columns)
    if isinstance(df, DatabaseTable):
        df = df.rows()

    needed = [S.PATIENT_KEY, S.SERVICE_DATE]
    if band is not None:
        needed.append(S.BIRTH_YEAR)
    if codes:
        needed += S.CLAIM_DIAGNOSIS_SLOTS
    require_columns(df, needed, "claim extract filter")
    if names is not None:
        require_columns(df, names, "column list")

    tests = [service_between_predicate(first, last), valid_patient_predicate()]
    if band is not None:
        tests.append(implied_birth_year_bounds(band, first, last))
        tests.append(service_age_predicate(band))
    if codes:
        tests.append(diagnosis_exact_predicate(codes))
    log.info("claim extract: %s to %s, age=%s, %d ICD-9 codes",
             first, last, band, len(codes or []))
    return select_columns(df.filter(all_of(tests)), names)


# The shipped run: a 15-day window, ages 18 to 40, the two presets, no codes.
SHIPPED_START = dt.date(2020, 12, 1)
SHIPPED_END = dt.date(2020, 12, 15)
SHIPPED_AGE = (18, 40)


def shipped_stay_extract(discharges: DataFrame) -> DataFrame:
    """Stays inside 2020-12-01..2020-12-15 of valid patients aged 18 to 40, stay preset."""
    return extract_discharges(discharges, SHIPPED_START, SHIPPED_END,
                              columns=S.DISCHARGE_COLUMNS, age=SHIPPED_AGE)


def shipped_claim_extract(claims: DataFrame) -> DataFrame:
    """Claims served 2020-12-01..2020-12-15 of valid patients aged 18 to 40, claim preset."""
    return extract_claims(claims, SHIPPED_START, SHIPPED_END,
                          columns=S.CLAIM_COLUMNS, age=SHIPPED_AGE)


@dataclass
class RunReport:
    """Outcome of :func:`run_extracts`."""

    counts: DataFrame
    extracts: dict[str, str] = field(default_factory=dict)
    profiles: dict[str, DataFrame] = field(default_factory=dict)
    previews: dict[str, DataFrame] = field(default_factory=dict)


def _count_of(df: DataFrame, dataset: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(dataset).alias("dataset"), F.col("row_count").cast("bigint"))


def run_extracts(discharges: DataFrame, claims: DataFrame, out_dir: str, *,
                 stay_extract=shipped_stay_extract,
                 claim_extract=shipped_claim_extract) -> RunReport:
    """Extract both cohorts, write each to its own folder and report them.

    The two extracts are independent plans and are never joined. Each is
    written as a new snapshot under ``out_dir/discharges`` and
    ``out_dir/claims`` (a rerun replaces what readers see, never appends),
    with rows sorted inside each file by their date column. Counts, profiles
    and previews (a few rows of each) are taken from the written files, so
    they describe exactly what was stored.
    """
    stays = stay_extract(discharges)
    billed = claim_extract(claims)
    spark = discharges.sparkSession
    stay_path = write_extract(stays, f"{out_dir.rstrip('/')}/{S.DISCHARGES}",
                              sort_within=[S.ADMISSION_DATE] if S.ADMISSION_DATE in stays.columns else None)
    claim_path = write_extract(billed, f"{out_dir.rstrip('/')}/{S.CLAIMS}",
                               sort_within=[S.SERVICE_DATE] if S.SERVICE_DATE in billed.columns else None)
    stored_stays = spark.read.parquet(stay_path)
    stored_claims = spark.read.parquet(claim_path)
    counts = _count_of(stored_stays, S.DISCHARGES).unionByName(_count_of(stored_claims, S.CLAIMS))
    return RunReport(
        counts=counts,
        extracts={S.DISCHARGES: stay_path, S.CLAIMS: claim_path},
        profiles={S.DISCHARGES: profile_extract(stored_stays),
                  S.CLAIMS: profile_extract(stored_claims)},
        previews={S.DISCHARGES: preview_rows(stored_stays),
                  S.CLAIMS: preview_rows(stored_claims)},
    )
