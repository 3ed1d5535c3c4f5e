"""Studies of cohorts on small stays and claims made up for the tests."""

import datetime as dt
import os
from collections import Counter
from itertools import product

from cohortwise import schemas as S
from cohortwise.jobs import cohorts
from cohortwise.jobs import studies as jobs
from cohortwise.plans import episodes, studies
from cohortwise.streaming.census_stream import daily_census, days_in_hospital, stream_hospital_census
from compare import duckdb_rows, shuffled_by
from fixtures import D, claim_frame, source_schema, stay_frame


def stays_of(spark, small_dir, *rows):
    """Stays as (patient, first day, last day[, slots]) in January 2021."""
    made = [(at, key, 30, D(2021, 1, first), D(2021, 1, last), codes[0] if codes else {}) for at, (key, first, last, *codes) in enumerate(rows)]
    return stay_frame(spark, source_schema(spark, small_dir, S.DISCHARGES), made)


def spans(frame):
    return sorted((row[S.PATIENT_KEY], row["episode_start"].day, row["episode_end"].day, row["stay_count"]) for row in frame.collect())


def test_episodes_end_only_with_a_whole_day_outside(spark, small_dir):
    table = stays_of(spark, small_dir, (1, 1, 20), (1, 3, 4), (1, 21, 22), (1, 24, 24), (2, 5, 5), (2, 6, 6), (2, 8, 7), (0, 1, 2))
    assert spans(episodes.care_episodes(table.unionByName(table))) == [(1, 1, 22, 3), (1, 24, 24, 1), (2, 5, 6, 2)]
    assert spans(episodes.care_episodes(table.limit(0))) == []


def test_claims_go_to_the_episode_they_follow(spark, small_dir):
    table = stays_of(spark, small_dir, (1, 5, 10), (1, 20, 21), (2, 5, 6))
    served = [(1, 4), (1, 5), (1, 10), (1, 11), (1, 12), (1, 20), (3, 5)]
    claims = claim_frame(spark, source_schema(spark, small_dir, S.CLAIMS), [(at, key, 1990, D(2021, 1, day), None, None, None) for at, (key, day) in enumerate(served)])
    found = {(row[S.PATIENT_KEY], row["episode_start"].day): (row["claim_count"], row["follow_up_date"]) for row in episodes.episode_claims(table, claims).collect()}
    assert found == {(1, 5): (2, D(2021, 1, 11)), (1, 20): (1, None), (2, 5): (0, None)}


def test_curve_is_the_product_of_those_who_stay_out(spark, small_dir):
    lung = {"diag_code_7": "J449"}
    rows = [(1, 1, 2, lung), (1, 5, 6), (2, 1, 2, lung), (2, 9, 9, lung), (3, 1, 2, lung), (4, 1, 2), (4, 4, 4)]
    found = episodes.readmission_curve(stays_of(spark, small_dir, *rows), ["J44"], D(2021, 1, 1), D(2021, 1, 31)).orderBy("day").collect()
    assert [tuple(row)[:3] for row in found] == [(3, 3, 1), (7, 2, 1)]
    assert [round(row["share_free"], 9) for row in found] == [round(2 / 3, 9), round(1 / 3, 9)]


def test_controls_match_and_none_serves_twice(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pairs = jobs.cohort_matched_controls(spark, folder).collect()
    used = [row["control_key"] for row in pairs if row["control_key"] is not None]
    assert used and len(used) == len(set(used)) and not set(used) & {row[S.PATIENT_KEY] for row in pairs}
    cases = Counter((row["gender"], row["age_year"]) for row in pairs)
    given = Counter((row["gender"], row["age_year"]) for row in pairs if row["control_key"] is not None)
    assert sorted((*group, n, given[group]) for group, n in cases.items()) == sorted(duckdb_rows(jobs.MATCHED_CONTROL_COUNTS_SQL, folder)[1])


def test_numbers_within_a_stratum_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(studies, "STRATUM_PARTS", 7)
    patients = [(key, "F", 50, key % 3 == 0) for key in range(100)]
    found = studies._numbered(spark.createDataFrame(patients, "patient_master_key long, gender string, age_year int, is_case boolean")).collect()
    for side, size in ((True, 34), (False, 66)):
        assert sorted(row["number"] for row in found if row["is_case"] == side) == list(range(1, size + 1))


def test_census_takes_late_and_repeated_stays_over_a_restart(spark, small_dir, scratch):
    landing, out, checkpoint = (os.path.join(scratch, name) for name in ("landing", "out", "checkpoint"))
    arrivals = [[(1, 10, 14), (2, 12, 13)], [(1, 12, 16), (3, 9, 9)], [(1, 10, 14), (2, 11, 12)]]
    for rows in arrivals:
        stays_of(spark, small_dir, *rows).coalesce(1).write.mode("append").parquet(landing)
        stream_hospital_census(spark, landing, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    found = {row["census_date"].day: row["patient_count"] for row in daily_census(spark.read.parquet(out)).collect()}
    assert found == {10: 1, 11: 2, 12: 2, 13: 1, 14: 1, 15: 1}
    assert daily_census(days_in_hospital(spark.read.parquet(landing))).count() == 6


def test_two_claims_within_a_year_make_a_case(spark, small_dir):
    day = D(2020, 1, 1)
    served = {1: [0, 0], 2: [0, 365], 3: [0, 366], 4: [0, 400, 500]}
    rows = [(at * 10 + key, key, 1990, day + dt.timedelta(days), "493", None, None) for key, gaps in served.items() for at, days in enumerate(gaps)]
    claims = claim_frame(spark, source_schema(spark, small_dir, S.CLAIMS), rows)
    codes = spark.createDataFrame([(1, "ICD9", "493"), (1, "ICD10CA", "J45")], "cohort_id long, code_system string, code string")
    stays = stays_of(spark, small_dir, (3, 5, 6, {"diag_code_1": "J450"}))
    found = {row[S.PATIENT_KEY]: (row["case_date"], row["case_source"]) for row in studies.cohort_cases(stays, claims, codes).collect()}
    assert found == {2: (day + dt.timedelta(365), "claims"), 3: (D(2021, 1, 5), "stay"), 4: (day + dt.timedelta(500), "claims")}


def test_patients_are_counted_for_each_choice_of_columns(spark, small_dir):
    asthma = {"diag_code_1": "J450", "diag_code_2": "J451"}
    people = [(1, 1, 30, "F"), (1, 1, 30, "F"), (1, 2, 30, "M"), (1, 3, 41, "F"), (1, 1, 41, None), (2, 1, None, "F"), (2, 2, 30, "F"), (2, 1, 30, "F")]
    rows = [(at, key, age, D(2021, month, 5), D(2021, month, 6), asthma | {"gender": gender}) for at, (key, month, age, gender) in enumerate(people)]
    claims = claim_frame(spark, source_schema(spark, small_dir, S.CLAIMS), []).limit(0)
    codes = spark.createDataFrame([(1, "ICD10CA", "J45")], "cohort_id long, code_system string, code string")
    counted = studies.cohort_patient_counts(stay_frame(spark, source_schema(spark, small_dir, S.DISCHARGES), rows), claims, codes)
    assert sum(S.PATIENT_KEY in line for line in shuffled_by(counted)) == 1
    expected = {}
    for key, month, age, gender in people:
        values = (D(2021, month, 1), gender, None if age is None else age // 10 * 10)
        for chosen in product([True, False], repeat=3):
            expected.setdefault((*chosen, *[value if one else None for value, one in zip(values, chosen, strict=True)]), set()).add(key)
    assert {tuple(row)[1:7]: row["patient_count"] for row in counted.collect()} == {row: len(keys) for row, keys in expected.items()}


def test_registry_shuffles_records_once(spark, small_dir):
    assert sum(S.PATIENT_KEY in line or "_row_id" in line for line in shuffled_by(cohorts.cohort_patient_registry(spark, small_dir))) == 1


def test_only_claims_equal_in_every_column_count_once(spark, small_dir):
    table = stays_of(spark, small_dir, (1, 5, 10))
    day = D(2021, 1, 6)
    rows = [(1, 1, 1990, day, "493", None, None), (1, 1, 1990, day, None, "493", None), (1, 1, 1990, day, None, None, "493"), (2, 1, 1990, day, None, None, None)]
    claims = claim_frame(spark, source_schema(spark, small_dir, S.CLAIMS), rows)
    found = episodes.episode_claims(table, claims.unionByName(claims))
    assert not any(S.CLAIM_ID in line for line in shuffled_by(found))
    assert [row["claim_count"] for row in found.collect()] == [4]


def test_census_stream_writes_a_row_for_each_stay(spark, small_dir, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    stays_of(spark, small_dir, (1, 1, 31), (2, 5, 25), (2, 7, 7)).write.parquet(landing)
    stream_hospital_census(spark, landing, out, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert spark.read.parquet(out).count() == 2
    assert daily_census(spark.read.parquet(out)).count() == 30
