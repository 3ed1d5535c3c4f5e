"""Cohort extraction from hospital stay and physician claim tables on Spark."""

__version__ = "0.1.3"

from cohortwise.functions.ages import AgeBand, age_at_service, parse_age_filter
from cohortwise.functions.codes import normalize_cci, normalize_icd, prefix_match
from cohortwise.operators.cohort_match import cohort_matches_claims, cohort_matches_discharges
from cohortwise.operators.filters import (
    age_at_least,
    age_between,
    diagnosis_exact,
    diagnosis_or_intervention,
    diagnosis_prefix,
    episode_within,
    intervention_prefix,
    service_age_at_least,
    service_age_between,
    service_between,
    valid_patients,
)
from cohortwise.operators.inspect import preview_rows, profile_extract
from cohortwise.operators.projection import (
    claim_columns,
    discharge_columns,
    pack_code_slots,
    select_columns,
)
from cohortwise.plans.extract import (
    extract_claims,
    extract_discharges,
    run_extracts,
    shipped_claim_extract,
    shipped_stay_extract,
)
from cohortwise.schemas import CLAIM_COLUMNS, DISCHARGE_COLUMNS
from cohortwise.sources.database import DatabaseTable, scan_database
from cohortwise.sources.sinks import read_extract, write_extract
from cohortwise.sources.tables import scan, scan_claims, scan_discharges
from cohortwise.streaming.extract_stream import stream_claim_extract, stream_discharge_extract

__all__ = [
    "AgeBand", "age_at_service", "parse_age_filter",
    "normalize_cci", "normalize_icd", "prefix_match",
    "cohort_matches_claims", "cohort_matches_discharges",
    "age_at_least", "age_between", "diagnosis_exact", "diagnosis_or_intervention",
    "diagnosis_prefix", "episode_within", "intervention_prefix", "service_age_at_least",
    "service_age_between", "service_between", "valid_patients",
    "preview_rows", "profile_extract",
    "claim_columns", "discharge_columns", "pack_code_slots", "select_columns",
    "extract_claims", "extract_discharges", "run_extracts",
    "shipped_claim_extract", "shipped_stay_extract",
    
    "CLAIM_COLUMNS", "DISCHARGE_COLUMNS",
    "DatabaseTable", "scan_database", "read_extract", "write_extract",
    "scan", "scan_claims", "scan_discharges",
    "stream_claim_extract", "stream_discharge_extract",
]
