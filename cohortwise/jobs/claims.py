"""Jobs over the claim table of a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads ``claims`` from ``data_dir`` and
returns a lazy DataFrame. Beside each job, a ``*_SQL`` constant states the
same result as DuckDB SQL over a view named ``claims``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortwise import schemas as S
from cohortwise.functions.ages import age_at_service as service_age
from cohortwise.functions.codes import exact_match
from cohortwise.functions.logic import all_of
from cohortwise.jobs.sql_text import (
    VALID_KEY,
    claim_age,
    claim_window,
    claims_where,
    exact_any,
    prefix_any,
    stay_window,
)
from cohortwise.operators import filters
from cohortwise.operators.inspect import preview_rows, profile_extract
from cohortwise.operators.projection import claim_columns as project_claim_preset
from cohortwise.operators.projection import select_columns
from cohortwise.plans.code_lists import collect_code_lists
from cohortwise.plans.extract import extract_claims, extract_discharges, shipped_claim_extract
from cohortwise.sources.tables import read_table, scan_claims as scan_billing, table_path

YEAR_2021 = (dt.date(2021, 1, 1), dt.date(2021, 12, 31))
ALL_COLUMNS = "*"


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_billing(spark, table_path(data_dir, S.CLAIMS))


# Sources and projections -------------------------------------------------------

def scan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim, unfiltered, with the source's own schema."""
    return _claims(spark, data_dir)


SCAN_CLAIMS_SQL = "SELECT * FROM claims"


def claim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim projected onto the 26-column claim preset."""
    return project_claim_preset(_claims(spark, data_dir))


CLAIM_COLUMNS_SQL = claims_where("TRUE")

REPEATED_CLAIM_COLUMNS = ("msp_id", "serv_dt", "msp_id")


def select_columns_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim with a column list that names ``msp_id`` twice; the repeat collapses."""
    return select_columns(_claims(spark, data_dir), REPEATED_CLAIM_COLUMNS)


SELECT_COLUMNS_REPEATED_SQL = "SELECT msp_id, serv_dt FROM claims"


# Single filters ----------------------------------------------------------------

def service_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims served 2020-12-01..2020-12-15, all columns."""
    return filters.service_between(_claims(spark, data_dir), "2020-12-01", "2020-12-15")


SERVICE_BETWEEN_SQL = claims_where(claim_window("2020-12-01", "2020-12-15"), columns=ALL_COLUMNS)


def valid_patient_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims of valid patient keys only."""
    return filters.valid_patients(_claims(spark, data_dir))


VALID_PATIENT_CLAIMS_SQL = claims_where(VALID_KEY, columns=ALL_COLUMNS)


def service_age_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose age by service year is 18 to 40."""
    return filters.service_age_between(_claims(spark, data_dir), 18, 40)


SERVICE_AGE_BETWEEN_SQL = claims_where(claim_age(18, 40), columns=ALL_COLUMNS)


def service_age_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose age by service year is 65 or more."""
    return filters.service_age_at_least(_claims(spark, data_dir), "65+")


SERVICE_AGE_AT_LEAST_SQL = claims_where(claim_age(65, None), columns=ALL_COLUMNS)


def diagnosis_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with ICD-9 code 493 or 496 in some diagnosis slot."""
    return filters.diagnosis_exact(_claims(spark, data_dir), ["493", "496"])


DIAGNOSIS_EXACT_SQL = claims_where(exact_any(S.CLAIM_DIAGNOSIS_SLOTS, ["493", "496"]),
                                   columns=ALL_COLUMNS)


def age_at_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim's age by service year: year(serv_dt) - clnt_birth_year."""
    return _claims(spark, data_dir).select(
        "msp_id", "serv_dt", "clnt_birth_year", service_age().alias("age_at_service"))


AGE_AT_SERVICE_SQL = ("SELECT msp_id, serv_dt, clnt_birth_year, "
                      "CAST(year(serv_dt) - clnt_birth_year AS INTEGER) AS age_at_service FROM claims")


# Extractions -------------------------------------------------------------------

def extract_claims_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped claim cohort: served 2020-12-01..15, valid patients aged 18 to 40, preset."""
    return shipped_claim_extract(_claims(spark, data_dir))


SHIPPED_CLAIM_FILTERS = (claim_window("2020-12-01", "2020-12-15"), VALID_KEY, claim_age(18, 40))
SHIPPED_CLAIM_EXTRACT_SQL = claims_where(*SHIPPED_CLAIM_FILTERS)


def extract_claims_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped claim filters with no column list: every source column."""
    return extract_claims(_claims(spark, data_dir), "2020-12-01", "2020-12-15", age=(18, 40))


ALL_COLUMN_CLAIMS_SQL = claims_where(*SHIPPED_CLAIM_FILTERS, columns=ALL_COLUMNS)


def _december_claims(spark: SparkSession, data_dir: str, **criteria) -> DataFrame:
    return extract_claims(_claims(spark, data_dir), "2020-12-01", "2020-12-15",
                          columns=S.CLAIM_COLUMNS, **criteria)


def extract_claims_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims served 2020-12-01..15 with ICD-9 493 or 496."""
    return _december_claims(spark, data_dir, diag_codes=["493", "496"])


CODED_CLAIMS_SQL = claims_where(claim_window("2020-12-01", "2020-12-15"), VALID_KEY,
                                exact_any(S.CLAIM_DIAGNOSIS_SLOTS, ["493", "496"]))


def extract_claims_age_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims served 2020-12-01..15, ages 18 to 65 by service year, with ICD-9 493 or 496."""
    return _december_claims(spark, data_dir, age=(18, 65), diag_codes=["493", "496"])


AGE_CODED_CLAIMS_SQL = claims_where(claim_window("2020-12-01", "2020-12-15"), VALID_KEY,
                                    claim_age(18, 65),
                                    exact_any(S.CLAIM_DIAGNOSIS_SLOTS, ["493", "496"]))


def _claims_2021(spark: SparkSession, data_dir: str, **criteria) -> DataFrame:
    return extract_claims(_claims(spark, data_dir), *YEAR_2021, columns=S.CLAIM_COLUMNS, **criteria)


def extract_claims_65_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims of 2021 for patients aged 65 or more by service year."""
    return _claims_2021(spark, data_dir, age="65+")


SENIOR_CLAIMS_SQL = claims_where(claim_window("2021-01-01", "2021-12-31"), VALID_KEY,
                                 claim_age(65, None))


def extract_claims_cardiac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims of 2021 with ICD-9 410 or 428."""
    return _claims_2021(spark, data_dir, diag_codes=["410", "428"])


CARDIAC_CLAIMS_SQL = claims_where(claim_window("2021-01-01", "2021-12-31"), VALID_KEY,
                                  exact_any(S.CLAIM_DIAGNOSIS_SLOTS, ["410", "428"]))


ENTRY_ERRORS_LIST = "billing_entry_errors"


def extract_claims_entry_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims of 2021 that hold a code of the entry-error list exactly as it was typed; none without codes."""
    codes = collect_code_lists(read_table(spark, data_dir, "cohort_codes"), [S.ICD9], cohort_name=ENTRY_ERRORS_LIST)
    tests = [filters.service_between_predicate(*YEAR_2021), filters.valid_patient_predicate(),
             exact_match(S.CLAIM_DIAGNOSIS_SLOTS, codes[S.ICD9])]
    return project_claim_preset(_claims(spark, data_dir).filter(all_of(tests)))


ENTRY_ERROR_CLAIMS_SQL = claims_where(
    claim_window("2021-01-01", "2021-12-31"), VALID_KEY,
    "EXISTS (SELECT 1 FROM cohort_codes c WHERE c.cohort_name = 'billing_entry_errors'\n"
    "       AND c.code_system = 'ICD9' AND c.code IN (diag_cd, diag_cd_2, diag_cd_3))")


def extract_claims_of_stay_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims of 2021 for patients with a COPD or asthma stay (J44, J45) in 2021."""
    stays = extract_discharges(read_table(spark, data_dir, S.DISCHARGES), *YEAR_2021, columns=[S.PATIENT_KEY],
                               icd_codes=["J44", "J45"])
    return _claims_2021(spark, data_dir).join(stays.distinct(), S.PATIENT_KEY, "left_semi")


STAY_COHORT_CLAIMS_SQL = claims_where(
    claim_window("2021-01-01", "2021-12-31"),
    "patient_master_key IN (SELECT patient_master_key FROM discharges WHERE "
    + " AND ".join([stay_window("2021-01-01", "2021-12-31"), VALID_KEY, prefix_any(S.DIAGNOSIS_SLOTS, ["J44", "J45"])]) + ")")


# Inspection --------------------------------------------------------------------

def preview_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six rows of the shipped claim extract."""
    return preview_rows(shipped_claim_extract(_claims(spark, data_dir)))


def profile_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the shipped claim extract (26 columns)."""
    return profile_extract(shipped_claim_extract(_claims(spark, data_dir)))

