"""Physical plans: one scan-filter-project stage, filters at the scan, no Python."""

import os

import pytest

from cohortwise import schemas as S
from cohortwise.operators.cohort_match import cohort_matches_discharges
from cohortwise.plans.extract import extract_claims, extract_discharges

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df, mode="formatted") -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode)


def pushed_filters(plan: str) -> str:
    return "\n".join(line for line in plan.splitlines() if "PushedFilters" in line)


@pytest.fixture(scope="module")
def stays(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "discharges.parquet"))


@pytest.fixture(scope="module")
def claims(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "claims.parquet"))


def test_stay_extract_is_one_stage_with_pushed_filters(stays):
    df = extract_discharges(stays, "2021-01-01", "2021-12-31", columns=S.DISCHARGE_COLUMNS,
                            age=(18, 40), icd_codes=["J44", "J45"], cci_codes=["1WZ19"])
    plan = plan_of(df)
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    pushed = pushed_filters(plan)
    for column in ("admission_date", "separation_date", "patient_master_key", "age_year"):
        assert column in pushed
    assert "StringStartsWith(diag_code_1,J44)" in pushed


def test_claim_extract_pushes_window_key_and_implied_birth_years(claims):
    df = extract_claims(claims, "2020-12-01", "2020-12-15", columns=S.CLAIM_COLUMNS,
                        age=(18, 40), diag_codes=["493", "496"])
    plan = plan_of(df)
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    pushed = pushed_filters(plan)
    for column in ("serv_dt", "patient_master_key", "clnt_birth_year", "diag_cd"):
        assert column in pushed
    assert "LessThanOrEqual(clnt_birth_year,2002)" in pushed
    assert "GreaterThanOrEqual(clnt_birth_year,1980)" in pushed


def test_projection_reaches_the_scan(stays):
    df = extract_discharges(stays, "2021-01-01", "2021-12-31", columns=["dad_id"])
    read_schema = [line for line in plan_of(df).splitlines() if "ReadSchema" in line][0]
    assert "diag_code_1" not in read_schema and "hospital" not in read_schema


def test_long_code_list_plan_stays_small(stays):
    codes = [f"{letter}{n:02d}" for letter in "ABCDEFGHIJ" for n in range(50)]
    df = extract_discharges(stays, "2021-01-01", "2021-12-31", icd_codes=codes)
    plan = plan_of(df, mode="simple")
    assert "exists" in plan
    assert len(plan) < 60_000
    df.count()


def test_code_table_is_broadcast_and_rows_are_not_shuffled_for_the_join(spark, small_dir, stays):
    codes = spark.read.parquet(os.path.join(small_dir, "cohort_codes.parquet"))
    plan = plan_of(cohort_matches_discharges(stays, codes))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
