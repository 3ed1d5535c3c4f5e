"""Column-level building blocks: dates, ages, code normalisation and code predicates."""

from cohortwise.functions.ages import AgeBand, age_at_service, parse_age_filter
from cohortwise.functions.codes import (
    exact_match,
    normalize_cci,
    normalize_cci_column,
    normalize_icd,
    normalize_icd_column,
    prefix_match,
    reduce_prefixes,
)
from cohortwise.functions.dates import parse_date
from cohortwise.functions.logic import all_of, any_of

__all__ = [
    "AgeBand", "age_at_service", "parse_age_filter",
    "exact_match", "normalize_cci", "normalize_cci_column", "normalize_icd",
    "normalize_icd_column", "prefix_match", "reduce_prefixes",
    "parse_date", "all_of", "any_of",
]
