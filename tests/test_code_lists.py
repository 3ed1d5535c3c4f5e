"""Searches by a named code list, and work kept under its inputs' state."""

import datetime as dt
import time

import pytest

from cohortwise import schemas as S
from cohortwise.__main__ import _codes
from cohortwise.functions.codes import reduce_prefixes
from cohortwise.jobs import claims, cohorts, requests, stays
from cohortwise.sources.database import prefix_query
from fixtures import claim_frame, source_schema, stay_frame

CODES = "code_row_id long, cohort_id long, cohort_name string, code_system string, code string, entered_at timestamp"


@pytest.fixture()
def folder(spark, small_dir, scratch):
    stay_frame(spark, source_schema(spark, small_dir, S.DISCHARGES)).write.parquet(f"{scratch}/discharges.parquet")
    claim_frame(spark, source_schema(spark, small_dir, S.CLAIMS)).write.parquet(f"{scratch}/claims.parquet")
    return scratch


def write_codes(spark, folder, *rows, mode="errorifexists"):
    made = [(i, 1, name, system, code, None) for i, (name, system, code) in enumerate(rows)]
    spark.createDataFrame(made, CODES).write.mode(mode).parquet(f"{folder}/cohort_codes.parquet")


def found(frame):
    return sorted(row["dad_id"] for row in frame.collect())


def test_search_without_codes_finds_nothing(spark, folder):
    write_codes(spark, folder, (stays.LONG_LIST_NAME, "ICD10CA", None))
    assert found(stays.long_code_list_search(spark, folder)) == []
    assert found(stays.wildcard_prefix_search(spark, folder)) == []


def test_list_search_uses_codes_of_both_systems(spark, folder):
    write_codes(spark, folder, (stays.LONG_LIST_NAME, "ICD10CA", "J44.0"), (stays.LONG_LIST_NAME, "CCI", "1.WZ"),
                (stays.WILDCARD_LIST_NAME, "ICD10CA", "J4_0"), (stays.WILDCARD_LIST_NAME, "CCI", "1.WZ.19"))
    assert found(stays.long_code_list_search(spark, folder)) == [1, 3, 5, 10, 11]
    assert found(stays.wildcard_prefix_search(spark, folder)) == [1, 3, 5, 6, 10, 11]


def test_long_lists_are_reduced_quickly():
    codes = [f"A{i}" for i in range(100_000, 220_000)] + ["A1", "B_1", "A1_", "A20%"]
    began = time.monotonic()
    reduced = reduce_prefixes(codes)
    assert time.monotonic() - began < 5
    assert reduced.wildcards == ("B_1", "A20%")
    assert reduced.literals[0] == "A1" and len(reduced.literals) == 10_001


def test_changed_requests_are_answered_anew(spark, folder):
    write_codes(spark, folder, ("any", "ICD10CA", "J44"))
    schema = ("request_id long, requested_at timestamp, dataset string, start_date date, end_date date, age_lower int, "
              "age_upper int, cohort_id long, columns array<string>")
    window = dt.date(2020, 12, 1), dt.date(2020, 12, 15)
    rows = [(1, None, "discharges", *window, None, None, 1, ["dad_id"])]
    answers = []
    for more in ([], [(2, None, "discharges", *window, 65, None, None, None)]):
        rows += more
        spark.createDataFrame(rows, schema).write.mode("append" if more else "errorifexists").parquet(f"{folder}/extract_requests.parquet")
        answers.append(sorted((r["request_id"], r["record_id"]) for r in requests.run_extract_requests(spark, folder).collect()))
    assert answers == [[(1, 1), (1, 5), (1, 9)], [(1, 1), (1, 5), (1, 9), (2, 5), (2, 9)]]


def test_command_line_codes_are_trimmed():
    assert _codes("J44, J45") == ["J44", "J45"]


def test_each_code_counts_the_records_it_finds(spark, folder):
    write_codes(spark, folder, ("a", "ICD10CA", "J44.1"), ("a", "CCI", "1.WZ-19"), ("b", "ICD9", "493"), ("b", "ICD9", "493.0"),
                ("b", "ICD9", None), ("b", "other", "J44"))
    found = cohorts.code_list_hits(spark, folder).orderBy("code_row_id").collect()
    assert [(r["search_code"], r["record_count"]) for r in found] == [
        ("J441", 1), ("1WZ19", 2), ("493", 7), ("493.0", 0), (None, None), (None, None)]


def test_registry_joins_stays_and_claims_of_a_patient(spark, folder):
    write_codes(spark, folder, ("a", "ICD10CA", "J441"), ("a", "ICD9", "493"))
    found = {r["patient_master_key"]: tuple(r)[2:] for r in cohorts.cohort_patient_registry(spark, folder).collect()}
    assert found[12] == (1, 1, dt.date(2020, 12, 2), dt.date(2020, 12, 5))
    assert found[17] == (0, 1, None, None)
    assert sorted(found) == [1, 10, 12, 15, 16, 17, 18]


def test_claims_matching_codes_as_typed(spark, folder):
    write_codes(spark, folder, (claims.ENTRY_ERRORS_LIST, "ICD9", " 493"), (claims.ENTRY_ERRORS_LIST, "ICD9", "49_"))
    assert claims.extract_claims_entry_errors(spark, folder).count() == 0
    write_codes(spark, folder, (claims.ENTRY_ERRORS_LIST, "ICD9", "493"), mode="append")
    assert [r["msp_id"] for r in claims.extract_claims_entry_errors(spark, folder).collect()] == [13]


def test_database_query_holds_each_code_and_slot_once():
    query = prefix_query("stays", [(["a", "b"], ["J44", "J4_0", "O'1", "J44"]), (["c"], [])])
    assert query.count("J44%") == 1 and "'O''1%'" in query and query.count(" LIKE ") == 2
    assert "1 = 0" in prefix_query("stays", [(["a"], [])])
