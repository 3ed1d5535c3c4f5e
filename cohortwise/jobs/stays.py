"""Jobs over the stay table of a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads ``discharges`` (and, where it
needs one, ``cohort_codes``) from ``data_dir`` and returns a lazy
DataFrame. Stay rows are presented with the 20 named columns followed by
the diagnosis and intervention slots as two ordered lists
(:func:`cohortwise.operators.projection.pack_code_slots`).

Beside each job, a ``*_SQL`` constant states the same result as DuckDB SQL
over views named after the tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise import schemas as S
from cohortwise.functions.codes import prefix_match
from cohortwise.functions.logic import all_of, any_of
from cohortwise.jobs.sql_text import VALID_KEY, prefix_any, stay_window, stays_where
from cohortwise.operators import filters
from cohortwise.operators.inspect import preview_rows, profile_extract
from cohortwise.operators.projection import discharge_columns as project_discharge_preset
from cohortwise.operators.projection import pack_code_slots, select_columns
from cohortwise.plans.code_lists import collect_code_lists
from cohortwise.plans.extract import extract_discharges, shipped_stay_extract
from cohortwise.sources.tables import read_table, scan_discharges as scan_stays, table_path

YEAR_2021 = (dt.date(2021, 1, 1), dt.date(2021, 12, 31))


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_stays(spark, table_path(data_dir, S.DISCHARGES))


# Sources and projections -------------------------------------------------------

def scan_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay, unfiltered, with the source's own schema."""
    return pack_code_slots(_stays(spark, data_dir))


SCAN_DISCHARGES_SQL = stays_where("TRUE")


def discharge_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay projected onto the 65-column stay preset."""
    return pack_code_slots(project_discharge_preset(_stays(spark, data_dir)))


DISCHARGE_COLUMNS_SQL = SCAN_DISCHARGES_SQL

SELECTED_STAY_COLUMNS = ("separation_date", "dad_id", "admission_date", "diag_code_1")


def select_stay_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay with a caller's column list, in the caller's order."""
    return select_columns(_stays(spark, data_dir), SELECTED_STAY_COLUMNS)


SELECT_STAY_COLUMNS_SQL = "SELECT separation_date, dad_id, admission_date, diag_code_1 FROM discharges"


def select_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped stay filters with no column list: every source column."""
    stays = _stays(spark, data_dir)
    return pack_code_slots(extract_discharges(stays, "2020-12-01", "2020-12-15", age=(18, 40)))


SHIPPED_STAY_FILTERS = (stay_window("2020-12-01", "2020-12-15"), VALID_KEY,
                        "age_year >= 18 AND age_year <= 40")
SELECT_ALL_COLUMNS_SQL = stays_where(*SHIPPED_STAY_FILTERS)


# Single filters ----------------------------------------------------------------

def episode_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays wholly inside 2020-12-01..2020-12-15 (containment, not overlap)."""
    return pack_code_slots(filters.episode_within(_stays(spark, data_dir), "2020-12-01", "2020-12-15"))


EPISODE_WITHIN_SQL = stays_where(stay_window("2020-12-01", "2020-12-15"))


def valid_patient_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of valid patient keys only."""
    return pack_code_slots(filters.valid_patients(_stays(spark, data_dir)))


VALID_PATIENT_DISCHARGES_SQL = stays_where(VALID_KEY)


def age_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with recorded age 18 to 40."""
    return pack_code_slots(filters.age_between(_stays(spark, data_dir), 18, 40))


AGE_BETWEEN_SQL = stays_where("age_year >= 18 AND age_year <= 40")


def age_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with recorded age 65 or more (the '65+' form)."""
    return pack_code_slots(filters.age_at_least(_stays(spark, data_dir), "65+"))


AGE_AT_LEAST_SQL = stays_where("age_year >= 65")


def diagnosis_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with a diagnosis slot starting with J44 or J45."""
    return pack_code_slots(filters.diagnosis_prefix(_stays(spark, data_dir), ["J44", "J45"]))


DIAGNOSIS_PREFIX_SQL = stays_where(prefix_any(S.DIAGNOSIS_SLOTS, ["J44", "J45"]))


def intervention_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with an intervention slot starting with 1WZ19 or 1WY19."""
    return pack_code_slots(filters.intervention_prefix(_stays(spark, data_dir), ["1WZ19", "1WY19"]))


INTERVENTION_PREFIX_SQL = stays_where(prefix_any(S.INTERVENTION_SLOTS, ["1WZ19", "1WY19"]))


def diagnosis_or_intervention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with diagnosis J44 or J45, or intervention 1WZ19."""
    return pack_code_slots(filters.diagnosis_or_intervention(
        _stays(spark, data_dir), ["J44", "J45"], ["1WZ19"]))


ICD_OR_CCI_SQL = ("(" + prefix_any(S.DIAGNOSIS_SLOTS, ["J44", "J45"]) + " OR "
                  + prefix_any(S.INTERVENTION_SLOTS, ["1WZ19"]) + ")")
DIAGNOSIS_OR_INTERVENTION_SQL = stays_where(ICD_OR_CCI_SQL)


# Extractions -------------------------------------------------------------------

def extract_discharges_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped stay cohort: 2020-12-01..15, valid patients aged 18 to 40, preset."""
    return pack_code_slots(shipped_stay_extract(_stays(spark, data_dir)))


SHIPPED_STAY_EXTRACT_SQL = stays_where(*SHIPPED_STAY_FILTERS)


def extract_discharges_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped stay extract with no column list."""
    return select_all_columns(spark, data_dir)


YEAR_2021_STAYS = (stay_window("2021-01-01", "2021-12-31"), VALID_KEY)


def _stays_2021(spark: SparkSession, data_dir: str, **criteria) -> DataFrame:
    stays = _stays(spark, data_dir)
    return pack_code_slots(extract_discharges(stays, *YEAR_2021, columns=S.DISCHARGE_COLUMNS,
                                              **criteria))


def extract_discharges_copd_asthma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of 2021 with COPD or asthma (ICD-10-CA J44, J45)."""
    return _stays_2021(spark, data_dir, icd_codes=["J44", "J45"])


COPD_ASTHMA_STAYS_SQL = stays_where(*YEAR_2021_STAYS, prefix_any(S.DIAGNOSIS_SLOTS, ["J44", "J45"]))


def extract_discharges_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of 2021 with a CCI 1WZ19 or 1WY19 intervention."""
    return _stays_2021(spark, data_dir, cci_codes=["1WZ19", "1WY19"])


INTERVENTION_STAYS_SQL = stays_where(*YEAR_2021_STAYS,
                                     prefix_any(S.INTERVENTION_SLOTS, ["1WZ19", "1WY19"]))


def extract_discharges_icd_or_cci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of 2021 with diagnosis J44/J45 or intervention 1WZ19."""
    return _stays_2021(spark, data_dir, icd_codes=["J44", "J45"], cci_codes=["1WZ19"])


ICD_OR_CCI_STAYS_SQL = stays_where(*YEAR_2021_STAYS, ICD_OR_CCI_SQL)


def extract_discharges_age_icd_cci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of 2021, ages 18 to 40, with diagnosis J44/J45 or intervention 1WZ19."""
    return _stays_2021(spark, data_dir, age=(18, 40), icd_codes=["J44", "J45"], cci_codes=["1WZ19"])


AGE_ICD_CCI_STAYS_SQL = stays_where(*YEAR_2021_STAYS, "age_year >= 18 AND age_year <= 40",
                                    ICD_OR_CCI_SQL)


def extract_discharges_dotted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of 2021 matching codes typed with separators: J44.0, I21, 1.LZ.19.HH-U7."""
    return _stays_2021(spark, data_dir, icd_codes=["J44.0", "I21"], cci_codes=["1.LZ.19.HH-U7"])


DOTTED_CODE_STAYS_SQL = stays_where(
    *YEAR_2021_STAYS,
    "(" + prefix_any(S.DIAGNOSIS_SLOTS, ["J440", "I21"]) + " OR "
    + prefix_any(S.INTERVENTION_SLOTS, ["1LZ19HHU7"]) + ")")


def extract_discharges_65_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of 2021 of patients aged 65 or more."""
    return _stays_2021(spark, data_dir, age="65+")


SENIOR_STAYS_SQL = stays_where(*YEAR_2021_STAYS, "age_year >= 65")


def extract_discharges_cardiac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of 2021, ages 18 to 65, with acute MI or heart failure (I21, I50)."""
    return _stays_2021(spark, data_dir, age=(18, 65), icd_codes=["I21", "I50"])


CARDIAC_STAYS_SQL = stays_where(*YEAR_2021_STAYS, "age_year >= 18 AND age_year <= 65",
                                prefix_any(S.DIAGNOSIS_SLOTS, ["I21", "I50"]))


# Inspection --------------------------------------------------------------------

def preview_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six rows of the shipped stay extract."""
    return pack_code_slots(preview_rows(shipped_stay_extract(_stays(spark, data_dir))))


def profile_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the shipped stay extract (65 columns)."""
    return profile_extract(shipped_stay_extract(_stays(spark, data_dir)))


# Code lists from the code-list table ---------------------------------------------

FOUR_STAY_COLUMNS = ("patient_master_key", "dad_id", "admission_date", "separation_date")


def _listed_code_search(spark: SparkSession, data_dir: str, cohort_name: str,
                        systems: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Valid stays of the window that match a code of the named list; none if it has no codes."""
    stays = _stays(spark, data_dir)
    codes = read_table(spark, data_dir, "cohort_codes")
    lists = collect_code_lists(codes, systems, cohort_name=cohort_name)
    slots = {S.ICD10CA: S.DIAGNOSIS_SLOTS, S.CCI: S.INTERVENTION_SLOTS}
    listed = any_of([prefix_match(slots[system], lists[system]) for system in systems])
    window = filters.episode_within_predicate(start, end)
    return stays.filter(all_of([window, filters.valid_patient_predicate(), listed])).select(*FOUR_STAY_COLUMNS)


LONG_LIST_NAME = "chronic_conditions_long_list"


def long_code_list_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of the whole span that match a 500-plus list of diagnosis and intervention prefixes."""
    return _listed_code_search(spark, data_dir, LONG_LIST_NAME, [S.ICD10CA, S.CCI],
                               dt.date(2019, 4, 1), dt.date(2022, 3, 31))


def _listed_codes_sql(cohort: str, system: str, slots, normalize: str) -> str:
    return (f"EXISTS (SELECT 1 FROM cohort_codes c, "
            f"unnest([{', '.join('d.' + s for s in slots)}]) AS t(v) "
            f"WHERE c.cohort_name = '{cohort}' AND c.code_system = '{system}' "
            f"AND c.code IS NOT NULL AND t.v IS NOT NULL "
            f"AND t.v LIKE replace({normalize}, '\\', '\\\\') || '%' ESCAPE '\\')")


ICD_NORMALISED_SQL = "replace(c.code, '.', '')"
CCI_NORMALISED_SQL = "replace(replace(c.code, '.', ''), '-', '')"

LONG_CODE_LIST_SEARCH_SQL = (
    "SELECT d.patient_master_key, d.dad_id, d.admission_date, d.separation_date\n"
    "FROM discharges d\nWHERE "
    + stay_window("2019-04-01", "2022-03-31") + " AND " + VALID_KEY + "\n  AND ("
    + _listed_codes_sql(LONG_LIST_NAME, S.ICD10CA, S.DIAGNOSIS_SLOTS, ICD_NORMALISED_SQL)
    + "\n   OR "
    + _listed_codes_sql(LONG_LIST_NAME, S.CCI, S.INTERVENTION_SLOTS, CCI_NORMALISED_SQL) + ")")

WILDCARD_LIST_NAME = "wildcard_codes"


def wildcard_prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of 2020-2021 matching a cohort's prefixes that contain '_' or '%'."""
    return _listed_code_search(spark, data_dir, WILDCARD_LIST_NAME, [S.ICD10CA, S.CCI],
                               dt.date(2020, 1, 1), dt.date(2021, 12, 31))


WILDCARD_PREFIX_SEARCH_SQL = (
    "SELECT d.patient_master_key, d.dad_id, d.admission_date, d.separation_date\n"
    "FROM discharges d\nWHERE "
    + stay_window("2020-01-01", "2021-12-31") + " AND " + VALID_KEY + "\n  AND ("
    + _listed_codes_sql(WILDCARD_LIST_NAME, S.ICD10CA, S.DIAGNOSIS_SLOTS, ICD_NORMALISED_SQL)
    + "\n   OR "
    + _listed_codes_sql(WILDCARD_LIST_NAME, S.CCI, S.INTERVENTION_SLOTS, CCI_NORMALISED_SQL) + ")")
