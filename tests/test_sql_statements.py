"""Every job with its companion SQL, compared with DuckDB over the same tables.

Runs over the smallest scale and over the odd copy of the tables, which
holds NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from cohortwise.jobs import claims, cohorts, outputs, requests, stays, studies
from compare import assert_same_rows

PAIRS = [
    (stays.scan_discharges, stays.SCAN_DISCHARGES_SQL),
    (stays.discharge_columns, stays.DISCHARGE_COLUMNS_SQL),
    (stays.select_stay_columns, stays.SELECT_STAY_COLUMNS_SQL),
    (stays.select_all_columns, stays.SELECT_ALL_COLUMNS_SQL),
    (stays.episode_within, stays.EPISODE_WITHIN_SQL),
    (stays.valid_patient_discharges, stays.VALID_PATIENT_DISCHARGES_SQL),
    (stays.age_between, stays.AGE_BETWEEN_SQL),
    (stays.age_at_least, stays.AGE_AT_LEAST_SQL),
    (stays.diagnosis_prefix, stays.DIAGNOSIS_PREFIX_SQL),
    (stays.intervention_prefix, stays.INTERVENTION_PREFIX_SQL),
    (stays.diagnosis_or_intervention, stays.DIAGNOSIS_OR_INTERVENTION_SQL),
    (stays.extract_discharges_shipped, stays.SHIPPED_STAY_EXTRACT_SQL),
    (stays.extract_discharges_copd_asthma, stays.COPD_ASTHMA_STAYS_SQL),
    (stays.extract_discharges_interventions, stays.INTERVENTION_STAYS_SQL),
    (stays.extract_discharges_icd_or_cci, stays.ICD_OR_CCI_STAYS_SQL),
    (stays.extract_discharges_age_icd_cci, stays.AGE_ICD_CCI_STAYS_SQL),
    (stays.extract_discharges_dotted_codes, stays.DOTTED_CODE_STAYS_SQL),
    (stays.extract_discharges_65_plus, stays.SENIOR_STAYS_SQL),
    (stays.extract_discharges_cardiac, stays.CARDIAC_STAYS_SQL),
    (stays.long_code_list_search, stays.LONG_CODE_LIST_SEARCH_SQL),
    (stays.wildcard_prefix_search, stays.WILDCARD_PREFIX_SEARCH_SQL),
    (claims.scan_claims, claims.SCAN_CLAIMS_SQL),
    (claims.claim_columns, claims.CLAIM_COLUMNS_SQL),
    (claims.select_columns_repeated, claims.SELECT_COLUMNS_REPEATED_SQL),
    (claims.service_between, claims.SERVICE_BETWEEN_SQL),
    (claims.valid_patient_claims, claims.VALID_PATIENT_CLAIMS_SQL),
    (claims.service_age_between, claims.SERVICE_AGE_BETWEEN_SQL),
    (claims.service_age_at_least, claims.SERVICE_AGE_AT_LEAST_SQL),
    (claims.diagnosis_exact, claims.DIAGNOSIS_EXACT_SQL),
    (claims.age_at_service, claims.AGE_AT_SERVICE_SQL),
    (claims.extract_claims_shipped, claims.SHIPPED_CLAIM_EXTRACT_SQL),
    (claims.extract_claims_all_columns, claims.ALL_COLUMN_CLAIMS_SQL),
    (claims.extract_claims_codes, claims.CODED_CLAIMS_SQL),
    (claims.extract_claims_age_codes, claims.AGE_CODED_CLAIMS_SQL),
    (claims.extract_claims_65_plus, claims.SENIOR_CLAIMS_SQL),
    (claims.extract_claims_cardiac, claims.CARDIAC_CLAIMS_SQL),
    (cohorts.normalize_icd, cohorts.NORMALIZE_ICD_SQL),
    (cohorts.normalize_cci, cohorts.NORMALIZE_CCI_SQL),
    (cohorts.cohort_matches_discharges, cohorts.COHORT_MATCHES_DISCHARGES_SQL),
    (cohorts.cohort_matches_claims, cohorts.COHORT_MATCHES_CLAIMS_SQL),
    (outputs.write_discharge_extract, outputs.WRITE_DISCHARGE_EXTRACT_SQL),
    (outputs.write_claim_extract, outputs.WRITE_CLAIM_EXTRACT_SQL),
    (outputs.run_extracts, outputs.RUN_EXTRACTS_SQL),
    (outputs.stream_discharge_extract, outputs.STREAM_DISCHARGE_EXTRACT_SQL),
    (outputs.stream_claim_extract, outputs.STREAM_CLAIM_EXTRACT_SQL),
    (requests.run_extract_requests, requests.RUN_EXTRACT_REQUESTS_SQL),
    (requests.extract_request_counts, requests.EXTRACT_REQUEST_COUNTS_SQL),
    (requests.request_extract_columns, requests.REQUEST_EXTRACT_COLUMNS_SQL),
    (claims.extract_claims_entry_errors, claims.ENTRY_ERROR_CLAIMS_SQL),
    (claims.extract_claims_of_stay_cohort, claims.STAY_COHORT_CLAIMS_SQL),
    (cohorts.cohort_patient_registry, cohorts.COHORT_PATIENT_REGISTRY_SQL),
    (cohorts.code_list_hits, cohorts.CODE_LIST_HITS_SQL),
    (outputs.stream_coded_stay_extract, outputs.STREAM_CODED_STAY_EXTRACT_SQL),
    (outputs.stream_hospital_census, outputs.STREAM_HOSPITAL_CENSUS_SQL),
    (studies.care_episodes, studies.CARE_EPISODES_SQL),
    (studies.episode_claims, studies.EPISODE_CLAIMS_SQL),
    (studies.readmission_curve, studies.READMISSION_CURVE_SQL),
    (studies.cohort_cases, studies.COHORT_CASES_SQL),
    (studies.cohort_comorbidities, studies.COHORT_COMORBIDITIES_SQL),
    (studies.cohort_patient_counts, studies.COHORT_PATIENT_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not there")
    return path


@pytest.mark.parametrize("job, sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_its_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), sql, tables) >= 0


def test_flagship_cohort_is_not_empty(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    assert stays.extract_discharges_age_icd_cci(spark, tables).count() > 0
    assert claims.extract_claims_age_codes(spark, tables).count() > 0
