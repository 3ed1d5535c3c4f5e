"""The join-based matcher of many code lists, against a brute-force matcher."""

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from cohortwise import schemas as S
from cohortwise.operators.cohort_match import cohort_matches_claims, cohort_matches_discharges
from compare import shuffled_by
from fixtures import source_schema

TS = dt.datetime(2021, 1, 4, tzinfo=dt.timezone.utc)
SLOT_CHARS = "J45.1W-_%"
CODE_SCHEMA = T.StructType([
    T.StructField("code_row_id", T.LongType()),
    T.StructField("cohort_id", T.LongType()),
    T.StructField("cohort_name", T.StringType()),
    T.StructField("code_system", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
])


def like_prefix(value, code):
    pattern = "".join("." if c == "_" else ".*" if c == "%" else re.escape(c) for c in code)
    return value is not None and re.match(pattern, value, re.DOTALL) is not None


def normal(system, code):
    if system == S.ICD10CA:
        return code.replace(".", "")
    if system == S.CCI:
        return code.replace(".", "").replace("-", "")
    return code


slot_value = st.one_of(st.none(), st.text(alphabet=SLOT_CHARS, max_size=4))
stay = st.tuples(st.sampled_from([5, 0, None]), slot_value, slot_value, slot_value, slot_value)
code_row = st.tuples(st.integers(1, 3), st.sampled_from([S.ICD10CA, S.CCI, S.ICD9]),
                     st.one_of(st.none(), st.text(alphabet=SLOT_CHARS, max_size=3)))


def build_codes(spark, rows):
    return spark.createDataFrame(
        [(i, cid, f"list{cid}", system, code, TS) for i, (cid, system, code) in enumerate(rows)],
        CODE_SCHEMA)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stays=st.lists(stay, min_size=1, max_size=10), codes=st.lists(code_row, min_size=1, max_size=8))
def test_stay_matches_equal_brute_force(spark, small_dir, stays, codes):
    schema = source_schema(spark, small_dir, S.DISCHARGES)
    names = schema.fieldNames()
    records = []
    for i, (key, d1, d25, i1, i20) in enumerate(stays):
        row = dict.fromkeys(names)
        row.update(dad_id=i % 4, patient_master_key=key, diag_code_1=d1, diag_code_25=d25,
                   interv_code_1=i1, interv_code_20=i20)
        records.append(tuple(row[n] for n in names))
    df = spark.createDataFrame(records, schema)
    expected = Counter()
    for i, (key, d1, d25, i1, i20) in enumerate(stays):
        if key is None or not 0 < key < 2_000_000_000:
            continue
        for cid in sorted({c for c, _, _ in codes}):
            hit = any(
                code is not None and any(like_prefix(v, normal(system, code)) for v in
                                         ((d1, d25) if system == S.ICD10CA else (i1, i20)))
                for c, system, code in codes if c == cid and system in (S.ICD10CA, S.CCI))
            if hit:
                expected[(cid, i % 4, key)] += 1
    got = Counter(tuple(r) for r in cohort_matches_discharges(df, build_codes(spark, codes)).collect())
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(claims=st.lists(st.tuples(st.sampled_from([7, -1]), slot_value, slot_value, slot_value),
                       min_size=1, max_size=10),
       codes=st.lists(code_row, min_size=1, max_size=8))
def test_claim_matches_equal_brute_force(spark, small_dir, claims, codes):
    schema = source_schema(spark, small_dir, S.CLAIMS)
    names = schema.fieldNames()
    records = []
    for i, (key, a, b, c) in enumerate(claims):
        row = dict.fromkeys(names)
        row.update(msp_id=i % 3, patient_master_key=key, diag_cd=a, diag_cd_2=b, diag_cd_3=c)
        records.append(tuple(row[n] for n in names))
    df = spark.createDataFrame(records, schema)
    expected = Counter()
    for i, (key, a, b, c) in enumerate(claims):
        if key <= 0:
            continue
        for cid in sorted({x for x, _, _ in codes}):
            listed = {code for x, system, code in codes if x == cid and system == S.ICD9 and code is not None}
            if listed & {v for v in (a, b, c) if v is not None}:
                expected[(cid, i % 3, key)] += 1
    got = Counter(tuple(r) for r in cohort_matches_claims(df, build_codes(spark, codes)).collect())
    assert got == expected


def test_claims_are_matched_without_shuffling_them(spark, small_dir):
    claims = spark.read.parquet(f"{small_dir}/claims.parquet")
    found = cohort_matches_claims(claims, build_codes(spark, [(1, S.ICD9, "493")]))
    assert all("value" in line for line in shuffled_by(found))
