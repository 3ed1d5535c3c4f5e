import os

import pytest

from cohortwise import schemas as S
from cohortwise.__main__ import main
from cohortwise.plans.extract import extract_claims, extract_discharges


def test_stay_extract_from_the_command_line(spark, small_dir, scratch):
    source = os.path.join(small_dir, "discharges.parquet")
    out = os.path.join(scratch, "copd")
    result = main(["extract-discharges", "--source", source, "--start", "2021-01-01",
                   "--end", "2021-12-31", "--age", "18,40", "--icd", "J44,J45", "--cci", "1WZ19",
                   "--out", out], spark=spark)
    written = spark.read.parquet(result["written"])
    expected = extract_discharges(spark.read.parquet(source), "2021-01-01", "2021-12-31",
                                  columns=S.DISCHARGE_COLUMNS, age=(18, 40),
                                  icd_codes=["J44", "J45"], cci_codes=["1WZ19"])
    assert written.columns == list(S.DISCHARGE_COLUMNS)
    assert sorted(written.collect()) == sorted(expected.collect())


def test_claim_extract_with_all_columns(spark, small_dir, scratch):
    source = os.path.join(small_dir, "claims.parquet")
    result = main(["extract-claims", "--source", source, "--start", "2020-12-01",
                   "--end", "2020-12-15", "--age", "65+", "--columns", "*",
                   "--out", os.path.join(scratch, "old")], spark=spark)
    written = spark.read.parquet(result["written"])
    expected = extract_claims(spark.read.parquet(source), "2020-12-01", "2020-12-15", age="65+")
    assert sorted(written.collect()) == sorted(expected.collect())


def test_shipped_run_from_the_command_line(spark, small_dir, scratch):
    result = main(["run-extracts", "--discharges", os.path.join(small_dir, "discharges.parquet"),
                   "--claims", os.path.join(small_dir, "claims.parquet"),
                   "--out", os.path.join(scratch, "run")], spark=spark)
    assert set(result["row_counts"]) == {S.DISCHARGES, S.CLAIMS}


def test_bad_age_stops_before_reading(spark, small_dir, scratch):
    with pytest.raises(SystemExit):
        main(["extract-claims", "--source", os.path.join(small_dir, "claims.parquet"),
              "--start", "2020-12-01", "--end", "2020-12-15", "--age", "18-65",
              "--out", os.path.join(scratch, "x")], spark=spark)


def test_request_batch_from_the_command_line(spark, small_dir, scratch):
    def table(name):
        return os.path.join(small_dir, f"{name}.parquet")

    result = main(["run-requests", "--requests", table("extract_requests"),
                   "--codes", table("cohort_codes"), "--discharges", table("discharges"),
                   "--claims", table("claims"), "--out", os.path.join(scratch, "batch")], spark=spark)
    rejected = {r["request_id"] for r in spark.read.parquet(result["quarantine"]).collect()}
    assert rejected and not rejected & {int(k) for k in result["extracts"]}
    for path in result["extracts"].values():
        assert spark.read.parquet(path).columns
