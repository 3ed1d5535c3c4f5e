import math

import pytest

from cohortwise import schemas as S
from cohortwise.plans.extract import extract_claims, extract_discharges
from fixtures import claim_frame, ids, source_schema, stay_frame

START, END = "2020-12-01", "2020-12-15"


@pytest.fixture(scope="module")
def stays(spark, small_dir):
    frame = stay_frame(spark, source_schema(spark, small_dir, S.DISCHARGES)).cache()
    yield frame
    frame.unpersist()


@pytest.fixture(scope="module")
def claims(spark, small_dir):
    frame = claim_frame(spark, source_schema(spark, small_dir, S.CLAIMS)).cache()
    yield frame
    frame.unpersist()


@pytest.mark.parametrize("case, age, icd, cci, expected", [
    ("D1", None, None, None, [1, 2, 3, 4, 5, 6, 7, 8, 9, 16]),
    ("D2", (18, 40), None, None, [1, 2, 7]),
    ("D3", "65+", None, None, [5, 9]),
    ("D4", (40, 18), None, None, []),
    ("D5", None, ["J44", "J45"], None, [1, 2, 5, 6, 9]),
    ("D6", None, ["J44.0"], None, [1]),
    ("D7", None, None, ["1.WZ.19"], [3, 5]),
    ("D8", None, None, ["1.LZ.19.HH-U7"], [4]),
    ("D9", None, ["J45"], ["1WZ"], [2, 3, 5, 6]),
    ("D10", (18, 40), ["J44", "J45"], ["1WZ19"], [1, 2]),
    ("D11", None, ["J4_0"], None, [1, 6]),
    ("D12", None, ["J44-0"], None, []),
])
def test_stay_cases(stays, case, age, icd, cci, expected):
    result = extract_discharges(stays, START, END, age=age, icd_codes=icd, cci_codes=cci)
    assert ids(result, S.STAY_ID) == expected, case


@pytest.mark.parametrize("case, age, codes, end, expected", [
    ("M1", None, None, END, [1, 2, 3, 4, 5, 6, 7]),
    ("M2", (18, 40), None, END, [1, 2]),
    ("M3", "65+", None, END, [5]),
    ("M4", None, ["493", "496"], END, [1, 2, 3, 5]),
    ("M5", None, ["493.0"], END, []),
    ("M6", None, ["042", "V70"], END, [6, 7]),
    ("M7", None, ["42"], END, []),
    ("M8", (18, 40), ["493"], "2021-01-31", [1, 9, 13]),
])
def test_claim_cases(claims, case, age, codes, end, expected):
    result = extract_claims(claims, START, end, age=age, diag_codes=codes)
    assert ids(result, S.CLAIM_ID) == expected, case


def test_a_row_with_several_matches_appears_once(stays):
    result = extract_discharges(stays, START, END, icd_codes=["J44", "J441", "J449"],
                                cci_codes=["1WZ19"])
    assert ids(result, S.STAY_ID).count(5) == 1


@pytest.mark.parametrize("codes", [None, []])
def test_absent_or_empty_code_list_is_no_filter(stays, claims, codes):
    assert ids(extract_discharges(stays, START, END, icd_codes=codes, cci_codes=codes),
               S.STAY_ID) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 16]
    assert ids(extract_claims(claims, START, END, diag_codes=codes), S.CLAIM_ID) == [1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("open_form", [(65, math.inf), (65, None), [65, float("inf")]])
def test_open_upper_bound_equals_plus_form(stays, claims, open_form):
    assert ids(extract_discharges(stays, START, END, age=open_form), S.STAY_ID) == \
        ids(extract_discharges(stays, START, END, age="65+"), S.STAY_ID)
    assert ids(extract_claims(claims, START, END, age=open_form), S.CLAIM_ID) == \
        ids(extract_claims(claims, START, END, age="65+"), S.CLAIM_ID)


@pytest.mark.parametrize("age", [65, "65", "18-65", (1, 2, 3), "abc+", "+", (None, 65), (18,), True])
def test_malformed_age_is_rejected(stays, claims, age):
    with pytest.raises(ValueError):
        extract_discharges(stays, START, END, age=age)
    with pytest.raises(ValueError):
        extract_claims(claims, START, END, age=age)


@pytest.mark.parametrize("code, error", [("", ValueError), (".", ValueError), (None, TypeError),
                                         (493, TypeError)])
def test_malformed_prefix_code_is_rejected(stays, code, error):
    with pytest.raises(error):
        extract_discharges(stays, START, END, icd_codes=["J44", code])
    with pytest.raises(error):
        extract_discharges(stays, START, END, cci_codes=[code])


def test_cci_hyphen_only_code_is_rejected(stays):
    with pytest.raises(ValueError):
        extract_discharges(stays, START, END, cci_codes=["-.-"])


@pytest.mark.parametrize("code", [None, 493])
def test_non_string_exact_code_is_rejected(claims, code):
    with pytest.raises(TypeError):
        extract_claims(claims, START, END, diag_codes=["493", code])


def test_unknown_column_is_rejected(stays, claims):
    with pytest.raises(ValueError):
        extract_discharges(stays, START, END, columns=["dad_id", "Admission_Date"])
    with pytest.raises(ValueError):
        extract_claims(claims, START, END, columns=["msp_id", "diag_code_1"])
    with pytest.raises(ValueError):
        extract_discharges(stays, START, END, columns=[])


def test_filter_columns_need_not_be_listed(stays):
    result = extract_discharges(stays, START, END, columns=["dad_id"], age=(18, 90),
                                icd_codes=["J44"], cci_codes=["1WZ19"])
    assert result.columns == ["dad_id"]
    assert ids(result, "dad_id") == [1, 5, 9]


def test_repeated_column_collapses(claims):
    result = extract_claims(claims, START, END, columns=["msp_id", "serv_dt", "msp_id"])
    assert result.columns == ["msp_id", "serv_dt"]


@pytest.mark.parametrize("bad", ["2020-12", "2020/12/01", "12/01/2020", 20201201])
def test_malformed_dates_are_rejected(stays, bad):
    with pytest.raises((ValueError, TypeError)):
        extract_discharges(stays, bad, END)


def test_missing_filter_column_fails_before_reading(stays):
    narrow = stays.select("dad_id", "admission_date", "separation_date")
    with pytest.raises(ValueError, match="patient_master_key"):
        extract_discharges(narrow, START, END)


def test_repeated_source_rows_stay_repeated(stays):
    doubled = stays.unionByName(stays)
    assert ids(extract_discharges(doubled, START, END, age=(18, 40)), S.STAY_ID) == [1, 1, 2, 2, 7, 7]
