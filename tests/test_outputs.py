"""Sinks, the shipped run, streams, previews and profiles."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cohortwise import schemas as S
from cohortwise.operators.inspect import preview_rows, profile_extract
from cohortwise.plans.extract import run_extracts, shipped_claim_extract, shipped_stay_extract
from cohortwise.sources.sinks import committed_snapshots, read_extract, write_extract
from cohortwise.sources.tables import scan
from cohortwise.streaming.extract_stream import stream_claim_extract, stream_discharge_extract


@pytest.fixture(scope="module")
def stays(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "discharges.parquet"))


@pytest.fixture(scope="module")
def claims(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "claims.parquet"))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_writing_twice_replaces_instead_of_appending(spark, stays, scratch):
    extract = shipped_stay_extract(stays)
    target = os.path.join(scratch, "stays")
    os.makedirs(os.path.join(target, "snapshot-99999999T000000000000-cutoff"))
    write_extract(extract, target, sort_within=[S.ADMISSION_DATE])
    first = rows(read_extract(spark, target))
    write_extract(extract, target)
    back = read_extract(spark, target)
    assert rows(back) == first == rows(extract)
    assert back.schema == extract.schema
    assert len(committed_snapshots(spark, target)) == 2


def test_scan_accepts_a_catalog_table(spark, small_dir):
    spark.read.parquet(os.path.join(small_dir, "claims.parquet")).createOrReplaceTempView("claims_view")
    assert scan(spark, "claims_view").count() == scan(spark, os.path.join(small_dir, "claims.parquet")).count()


def test_run_extracts_reports_what_it_wrote(spark, stays, claims, scratch):
    report = run_extracts(stays, claims, os.path.join(scratch, "run"))
    counts = {r["dataset"]: r["row_count"] for r in report.counts.collect()}
    assert counts == {S.DISCHARGES: shipped_stay_extract(stays).count(),
                      S.CLAIMS: shipped_claim_extract(claims).count()}
    assert spark.read.parquet(report.extracts[S.DISCHARGES]).columns == list(S.DISCHARGE_COLUMNS)
    assert spark.read.parquet(report.extracts[S.CLAIMS]).columns == list(S.CLAIM_COLUMNS)
    profile = report.profiles[S.CLAIMS].collect()
    assert [r["column_name"] for r in profile] == list(S.CLAIM_COLUMNS)
    assert report.previews[S.DISCHARGES].count() == min(6, counts[S.DISCHARGES])
    again = run_extracts(stays, claims, os.path.join(scratch, "run"))
    assert {r["dataset"]: r["row_count"] for r in again.counts.collect()} == counts


def _land(table_path, landing, parts, order_column):
    table = pq.read_table(table_path).sort_by(order_column)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def test_stay_stream_resumes_without_losing_or_repeating_rows(spark, data_root, stays, scratch):
    landing = os.path.join(scratch, "landing")
    staging = os.path.join(scratch, "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    # Sorted by file year, so abstracts of old stays arrive in later files.
    files = _land(os.path.join(data_root, "sf0.01", "discharges.parquet"), staging, 4, "file_year")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    def arrive(name):
        os.link(name, os.path.join(landing, os.path.basename(name)))

    def run():
        query = stream_discharge_extract(spark, landing, out, checkpoint, "2020-12-01", "2020-12-15",
                                         age=(18, 40), max_files_per_trigger=1)
        query.awaitTermination()

    arrive(files[0])
    arrive(files[1])
    run()
    arrive(files[2])
    arrive(files[3])
    run()
    run()
    assert rows(spark.read.parquet(out)) == rows(shipped_stay_extract(stays))


def test_claim_stream_over_a_single_file(spark, data_root, claims, scratch):
    source = os.path.join(data_root, "sf0.01", "claims.parquet")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for _ in range(2):
        stream_claim_extract(spark, source, out, checkpoint, "2020-12-01", "2020-12-15",
                             age=(18, 40)).awaitTermination()
    assert rows(spark.read.parquet(out)) == rows(shipped_claim_extract(claims))


def test_stream_rejects_bad_arguments_before_starting(spark, small_dir, scratch):
    with pytest.raises(ValueError):
        stream_claim_extract(spark, os.path.join(small_dir, "claims.parquet"),
                             os.path.join(scratch, "o"), os.path.join(scratch, "c"),
                             "2020-12-01", "2020-12-15", age="18-40")


def test_preview_is_a_few_rows_of_the_extract(stays, claims):
    extract = shipped_claim_extract(claims)
    shown = preview_rows(extract).collect()
    assert len(shown) == min(6, extract.count())
    assert not Counter(tuple(r) for r in shown) - rows(extract)
    assert preview_rows(extract.limit(2)).count() == 2


def test_profile_lists_every_column(stays):
    extract = shipped_stay_extract(stays)
    profile = profile_extract(extract).collect()
    assert [r["position"] for r in profile] == list(range(1, 66))
    assert [r["column_name"] for r in profile] == list(S.DISCHARGE_COLUMNS)
    types = {r["column_name"]: r["data_type"] for r in profile}
    assert types["patient_master_key"] == "bigint" and types["age_year"] == "int"
    assert types["admission_date"] == "date" and types["grpr_riw"] == "double"
    assert types["diag_code_1"] == "string"
    assert {r["row_count"] for r in profile} == {extract.count()}


def test_profile_of_an_empty_extract(stays):
    empty = shipped_stay_extract(stays).limit(0)
    profile = profile_extract(empty).collect()
    assert len(profile) == 65 and {r["row_count"] for r in profile} == {0}
