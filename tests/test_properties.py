"""Laws of the code predicates, checked against a brute-force Python matcher."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise import schemas as S
from cohortwise.functions.codes import exact_match, prefix_match, reduce_prefixes
from cohortwise.operators.filters import (
    diagnosis_or_intervention_predicate,
    diagnosis_prefix_predicate,
    intervention_prefix_predicate,
)
from cohortwise.plans.extract import extract_discharges
from fixtures import ids, source_schema

SLOTS = ["s1", "s2", "s3", "s4"]
VALUE_CHARS = "J45.0jX _%\\"
CODE_CHARS = "J45.0X_%\\"


def brute_prefix(value, code):
    if value is None:
        return False
    pattern = "".join("." if c == "_" else ".*" if c == "%" else re.escape(c) for c in code)
    return re.match(pattern, value, re.DOTALL) is not None


values = st.one_of(st.none(), st.text(alphabet=VALUE_CHARS, max_size=5))
rows = st.lists(st.tuples(*[values] * len(SLOTS)), min_size=1, max_size=12)
codes = st.lists(st.text(alphabet=CODE_CHARS, min_size=0, max_size=4), min_size=1, max_size=6)


def frame(spark, data):
    schema = T.StructType([T.StructField("rid", T.IntegerType())]
                          + [T.StructField(s, T.StringType()) for s in SLOTS])
    return spark.createDataFrame([(i, *r) for i, r in enumerate(data)], schema)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, code_list=codes)
def test_both_prefix_forms_agree_with_brute_force(spark, data, code_list):
    df = frame(spark, data)
    expected = [i for i, r in enumerate(data) if any(brute_prefix(v, c) for v in r for c in code_list)]
    tree = df.filter(prefix_match(SLOTS, code_list, max_terms=10_000))
    scan = df.filter(prefix_match(SLOTS, code_list, max_terms=0))
    assert ids(tree, "rid") == expected
    assert ids(scan, "rid") == expected


@settings(max_examples=300, deadline=None)
@given(value=st.text(alphabet=VALUE_CHARS, max_size=6), code_list=codes)
def test_reducing_a_prefix_list_keeps_its_matches(value, code_list):
    reduced = reduce_prefixes(code_list)
    kept = list(reduced.literals) + list(reduced.wildcards)
    assert any(brute_prefix(value, c) for c in code_list) == any(brute_prefix(value, c) for c in kept)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, code_list=st.lists(st.text(alphabet="J45.0", max_size=3), min_size=1, max_size=4))
def test_exact_match_agrees_with_brute_force(spark, data, code_list):
    df = frame(spark, data)
    expected = [i for i, r in enumerate(data) if any(v is not None and v in code_list for v in r)]
    assert ids(df.filter(exact_match(SLOTS, code_list)), "rid") == expected


@pytest.fixture(scope="module")
def real_stays(spark, small_dir):
    stays = spark.read.parquet(f"{small_dir}/discharges.parquet").cache()
    yield stays
    stays.unpersist()


def _ids(df, predicate):
    return ids(df.filter(predicate), S.STAY_ID)


def test_dotted_and_undotted_codes_agree(real_stays):
    assert _ids(real_stays, diagnosis_prefix_predicate(["J44.1", "I2.1"])) == \
        _ids(real_stays, diagnosis_prefix_predicate(["J441", "I21"]))
    assert _ids(real_stays, intervention_prefix_predicate(["1.WZ.19", "1.LZ.19.HH-U7"])) == \
        _ids(real_stays, intervention_prefix_predicate(["1WZ19", "1LZ19HHU7"]))


def test_icd_or_cci_is_the_union_of_both(real_stays):
    icd, cci = ["J44", "J45"], ["1WZ19"]
    both = set(_ids(real_stays, diagnosis_or_intervention_predicate(icd, cci)))
    union = set(_ids(real_stays, diagnosis_prefix_predicate(icd))) | set(
        _ids(real_stays, intervention_prefix_predicate(cci)))
    assert both == union and both


def test_adding_a_code_never_removes_a_row(real_stays):
    fewer = set(_ids(real_stays, diagnosis_prefix_predicate(["J44"])))
    more = set(_ids(real_stays, diagnosis_prefix_predicate(["J44", "K35", "E1_9"])))
    assert fewer <= more


def test_narrowing_window_or_age_never_adds_rows(real_stays):
    wide = ids(extract_discharges(real_stays, "2019-01-01", "2022-12-31", age=(10, 90)), S.STAY_ID)
    narrow = ids(extract_discharges(real_stays, "2020-06-01", "2021-06-30", age=(18, 40)), S.STAY_ID)
    assert set(narrow) <= set(wide)


def test_prefix_forms_agree_on_real_stays(real_stays):
    code_list = ["J44", "E1%9", "K3_", "I2", "Z00"]
    assert _ids(real_stays, prefix_match(S.DIAGNOSIS_SLOTS, code_list, max_terms=10_000)) == \
        _ids(real_stays, prefix_match(S.DIAGNOSIS_SLOTS, code_list, max_terms=0))


def test_stored_codes_are_not_normalised(spark, small_dir):
    schema = source_schema(spark, small_dir, S.DISCHARGES)
    names = schema.fieldNames()
    # Invented dirty stored values: lower case, a stored dot, a leading space.
    base = {n: None for n in names}
    records = []
    for i, code in enumerate(["j441", "J44.1", " J441", "J441"]):
        row = dict(base, dad_id=i, patient_master_key=5, diag_code_1=code)
        records.append(tuple(row[n] for n in names))
    df = spark.createDataFrame(records, schema)
    assert ids(df.filter(diagnosis_prefix_predicate(["J44"])), S.STAY_ID) == [1, 3]
    assert ids(df.filter(F.coalesce(diagnosis_prefix_predicate(["J441"]), F.lit(False))), S.STAY_ID) == [3]
