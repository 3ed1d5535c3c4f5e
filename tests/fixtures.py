"""Small invented stay and claim rows for edge cases; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from cohortwise import schemas as S

D = dt.date

# (dad_id, key, age, admission, separation, {slot: code})
STAY_ROWS = [
    (1, 1, 18, D(2020, 12, 1), D(2020, 12, 15), {"diag_code_1": "J440"}),
    (2, 1999999999, 40, D(2020, 12, 5), D(2020, 12, 5), {"diag_code_1": "I210", "diag_code_25": "J459"}),
    (3, 10, 17, D(2020, 12, 2), D(2020, 12, 3), {"diag_code_1": "K359", "interv_code_1": "1WZ19HHXXA"}),
    (4, 11, 41, D(2020, 12, 2), D(2020, 12, 3), {"diag_code_1": "E119", "interv_code_20": "1LZ19HHU7"}),
    (5, 12, 65, D(2020, 12, 2), D(2020, 12, 3),
     {"diag_code_1": "J441", "diag_code_2": "J449", "interv_code_1": "1WZ19AAJXA"}),
    (6, 13, None, D(2020, 12, 2), D(2020, 12, 3), {"diag_code_2": "J450"}),
    (7, 14, 30, D(2020, 12, 2), D(2020, 12, 3), {}),
    (8, 15, 64, D(2020, 12, 2), D(2020, 12, 3), {"diag_code_1": "j440", "diag_code_2": "XJ44"}),
    (9, 16, 90, D(2020, 12, 2), D(2020, 12, 3), {"diag_code_1": "J44.0"}),
    (10, 17, 30, D(2020, 11, 30), D(2020, 12, 3), {"diag_code_1": "J440"}),
    (11, 18, 30, D(2020, 12, 14), D(2020, 12, 16), {"diag_code_1": "J440"}),
    (12, 19, 30, D(2020, 12, 14), None, {"diag_code_1": "J440"}),
    (13, 0, 30, D(2020, 12, 2), D(2020, 12, 3), {"diag_code_1": "J440"}),
    (14, 2000000000, 30, D(2020, 12, 2), D(2020, 12, 3), {"diag_code_1": "J440"}),
    (15, None, 30, D(2020, 12, 2), D(2020, 12, 3), {"diag_code_1": "J440"}),
    (16, 20, 50, D(2020, 12, 20), D(2020, 12, 10), {"diag_code_1": "Z000"}),
]

# (msp_id, key, birth_year, serv_dt, diag_cd, diag_cd_2, diag_cd_3)
CLAIM_ROWS = [
    (1, 1, 2002, D(2020, 12, 1), "493", None, None),
    (2, 1999999999, 1980, D(2020, 12, 15), "250", "496", None),
    (3, 10, 2003, D(2020, 12, 5), None, None, "493"),
    (4, 11, 1979, D(2020, 12, 5), "4930", None, None),
    (5, 12, 1955, D(2020, 12, 5), "493", "493", "496"),
    (6, 13, None, D(2020, 12, 5), "V70", None, None),
    (7, 14, 1956, D(2020, 12, 5), "042", None, None),
    (8, 15, 1990, D(2020, 11, 30), "493", None, None),
    (9, 16, 1990, D(2020, 12, 16), "493", None, None),
    (10, 17, 1990, None, "493", None, None),
    (11, -1, 1990, D(2020, 12, 5), "493", None, None),
    (12, 2000000000, 1990, D(2020, 12, 5), "493", None, None),
    (13, 18, 2003, D(2021, 1, 1), "493", None, None),
]


def source_schema(spark: SparkSession, data_dir: str, table: str):
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")).schema


def stay_frame(spark: SparkSession, schema, rows=STAY_ROWS) -> DataFrame:
    names = schema.fieldNames()
    records = []
    for dad_id, key, age, admitted, separated, codes in rows:
        values = dict.fromkeys(names)
        values.update({S.STAY_ID: dad_id, S.PATIENT_KEY: key, S.AGE_YEAR: age,
                       S.ADMISSION_DATE: admitted, S.SEPARATION_DATE: separated})
        values.update(codes)
        records.append(tuple(values[n] for n in names))
    return spark.createDataFrame(records, schema)


def claim_frame(spark: SparkSession, schema, rows=CLAIM_ROWS) -> DataFrame:
    names = schema.fieldNames()
    records = []
    for msp_id, key, born, served, d1, d2, d3 in rows:
        values = dict.fromkeys(names)
        values.update({S.CLAIM_ID: msp_id, S.PATIENT_KEY: key, S.BIRTH_YEAR: born,
                       S.SERVICE_DATE: served, "diag_cd": d1, "diag_cd_2": d2, "diag_cd_3": d3})
        records.append(tuple(values[n] for n in names))
    return spark.createDataFrame(records, schema)


def ids(df: DataFrame, column: str) -> list[int]:
    return sorted(r[0] for r in df.select(column).collect())
