"""Column names of the two administrative sources and the extract presets.

Stays (hospital discharge abstracts) carry 25 diagnosis slots and 20
intervention slots; claims (physician billing records) carry 3 diagnosis
slots. Slots are flat string columns in the source, numbered from 1.
"""

from __future__ import annotations

# Stay columns read by the filters.
PATIENT_KEY = "patient_master_key"
ADMISSION_DATE = "admission_date"
SEPARATION_DATE = "separation_date"
AGE_YEAR = "age_year"
STAY_ID = "dad_id"

# Claim columns read by the filters.
SERVICE_DATE = "serv_dt"
BIRTH_YEAR = "clnt_birth_year"
CLAIM_ID = "msp_id"

# Patient keys outside the open interval (0, 2,000,000,000) are test or
# placeholder records.
MIN_PATIENT_KEY = 0
MAX_PATIENT_KEY = 2_000_000_000

DIAGNOSIS_SLOTS: tuple[str, ...] = tuple(f"diag_code_{i}" for i in range(1, 26))
INTERVENTION_SLOTS: tuple[str, ...] = tuple(f"interv_code_{i}" for i in range(1, 21))
CLAIM_DIAGNOSIS_SLOTS: tuple[str, ...] = ("diag_cd", "diag_cd_2", "diag_cd_3")

# The 20 named columns of the stay preset, in preset order.
STAY_NAMED_COLUMNS: tuple[str, ...] = (
    "patient_master_key", "dad_id", "gender", "age_year",
    "admission_date", "separation_date",
    "file_year", "hospital",
    "hosp_from", "hosp_to", "care_level",
    "alc_days", "grpr_mthd_label", "cmg_mcc_label", "cmg_cmg_label", "cmg_expct_stay_days",
    "grpr_riw", "cmgp_riw_atpcl_label", "cacs_mac_label", "cacs_cd_label",
)

# Stay preset: 20 named columns, 25 diagnosis slots, 20 intervention slots.
DISCHARGE_COLUMNS: tuple[str, ...] = STAY_NAMED_COLUMNS + DIAGNOSIS_SLOTS + INTERVENTION_SLOTS

# Claim preset: 23 named columns and 3 diagnosis slots.
CLAIM_COLUMNS: tuple[str, ...] = (
    "patient_master_key", "msp_id", "paye_num",
    "clnt_gndr", "clnt_a_grp", "clnt_birth_year",
    "serv_dt",
    "paye_stat", "fitm", "paid_serv",
    "clm_tp", "clm_spec", "first_paid_date", "last_paid_date",
    "pmepd_amt", "pmeni_amt", "pmerl_amt", "expd_amt", "billed_service",
    "int_amt", "bcp_amt", "billed_service_clfn_code", "msp_claim_payment_category",
    "diag_cd", "diag_cd_2", "diag_cd_3",
)

# Names of the packed slot lists in presentation output.
DIAGNOSIS_LIST = "diag_codes"
INTERVENTION_LIST = "interv_codes"

# Code systems as they are spelled in code-list tables.
ICD10CA = "ICD10CA"
CCI = "CCI"
ICD9 = "ICD9"

DISCHARGES = "discharges"
CLAIMS = "claims"
