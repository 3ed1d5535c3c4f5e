"""Fragments for the companion SQL kept beside each job.

Each job states what it returns a second time as plain SQL over views named
after the tables (``discharges``, ``claims``, ``cohort_codes``,
``extract_requests``). The SQL spells the predicates out slot by slot, the
literal way, so that it does not share the DataFrame code's predicate
design; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from cohortwise import schemas as S

STAY_PACKED_COLUMNS = ",\n  ".join(
    list(S.STAY_NAMED_COLUMNS)
    + ["[" + ", ".join(S.DIAGNOSIS_SLOTS) + "] AS diag_codes",
       "[" + ", ".join(S.INTERVENTION_SLOTS) + "] AS interv_codes"])

CLAIM_PRESET_COLUMNS = ",\n  ".join(S.CLAIM_COLUMNS)

VALID_KEY = "patient_master_key > 0 AND patient_master_key < 2000000000"


def stay_window(start: str, end: str) -> str:
    return f"admission_date >= DATE '{start}' AND separation_date <= DATE '{end}'"


def claim_window(start: str, end: str) -> str:
    return f"serv_dt >= DATE '{start}' AND serv_dt <= DATE '{end}'"


def claim_age(lower: int, upper: int | None) -> str:
    test = f"clnt_birth_year <= CAST(year(serv_dt) AS INTEGER) - {lower}"
    if upper is not None:
        test += f" AND clnt_birth_year >= CAST(year(serv_dt) AS INTEGER) - {upper}"
    return test


def prefix_any(slots, codes) -> str:
    """OR of ``slot LIKE 'code%'`` over every slot and code."""
    terms = [f"{slot} LIKE '{code}%'" for code in codes for slot in slots]
    return "(" + " OR ".join(terms) + ")"


def exact_any(slots, codes) -> str:
    listed = ", ".join(f"'{c}'" for c in codes)
    return "(" + " OR ".join(f"{slot} IN ({listed})" for slot in slots) + ")"


def stays_where(*tests: str) -> str:
    return f"SELECT\n  {STAY_PACKED_COLUMNS}\nFROM discharges\nWHERE " + "\n  AND ".join(tests)


def claims_where(*tests: str, columns: str = CLAIM_PRESET_COLUMNS) -> str:
    return f"SELECT\n  {columns}\nFROM claims\nWHERE " + "\n  AND ".join(tests)
