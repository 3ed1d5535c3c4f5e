"""Jobs that write extracts: to Parquet folders, as a whole shipped run, and
continuously from arriving files.

Every job writes under the shared work folder (``spark.checkpoint.dir``),
in a folder named after the job and its input folder, and returns the rows
read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise import schemas as S
from cohortwise.jobs.claims import SHIPPED_CLAIM_EXTRACT_SQL
from cohortwise.jobs.sql_text import VALID_KEY, claim_age, claim_window, stay_window
from cohortwise.jobs.stays import ICD_OR_CCI_STAYS_SQL, SHIPPED_STAY_EXTRACT_SQL, YEAR_2021
from cohortwise.operators.projection import pack_code_slots
from cohortwise.plans.extract import (
    SHIPPED_AGE,
    SHIPPED_END,
    SHIPPED_START,
    run_extracts as run_shipped_extracts,
    shipped_claim_extract,
    shipped_stay_extract,
)
from cohortwise.sources.sinks import first_file_state, job_dir, write_extract
from cohortwise.sources.tables import read_table, table_path
from cohortwise.streaming.census_stream import daily_census, stream_hospital_census as start_census_stream
from cohortwise.streaming.extract_stream import stream_claim_extract as start_claim_stream
from cohortwise.streaming.extract_stream import stream_discharge_extract as start_stay_stream


def write_discharge_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipped stay extract as Parquet and read it back."""
    extract = shipped_stay_extract(read_table(spark, data_dir, S.DISCHARGES))
    target = f"{job_dir(spark, 'write_discharge_extract', data_dir)}/extract"
    path = write_extract(extract, target, sort_within=[S.ADMISSION_DATE])
    return pack_code_slots(spark.read.parquet(path))


WRITE_DISCHARGE_EXTRACT_SQL = SHIPPED_STAY_EXTRACT_SQL


def write_claim_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipped claim extract as Parquet and read it back."""
    extract = shipped_claim_extract(read_table(spark, data_dir, S.CLAIMS))
    target = f"{job_dir(spark, 'write_claim_extract', data_dir)}/extract"
    path = write_extract(extract, target, sort_within=[S.SERVICE_DATE])
    return spark.read.parquet(path)


WRITE_CLAIM_EXTRACT_SQL = SHIPPED_CLAIM_EXTRACT_SQL


def run_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole shipped run: both cohorts extracted, written and counted."""
    report = run_shipped_extracts(read_table(spark, data_dir, S.DISCHARGES),
                                  read_table(spark, data_dir, S.CLAIMS),
                                  job_dir(spark, "run_extracts", data_dir))
    return report.counts


RUN_EXTRACTS_SQL = (
    "SELECT 'discharges' AS dataset, count(*) AS row_count FROM discharges\nWHERE "
    + stay_window("2020-12-01", "2020-12-15") + " AND " + VALID_KEY
    + " AND age_year >= 18 AND age_year <= 40\nUNION ALL\n"
    "SELECT 'claims' AS dataset, count(*) AS row_count FROM claims\nWHERE "
    + claim_window("2020-12-01", "2020-12-15") + " AND " + VALID_KEY + " AND " + claim_age(18, 40))


def _stream_dir(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """Where a stream over a table keeps its progress: the same folder until the table is written anew."""
    return job_dir(spark, job, data_dir, first_file_state(read_table(spark, data_dir, table)))


def stream_discharge_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped stay extract run as a stream over the stay files; returns
    the output after every file present has been processed."""
    base = _stream_dir(spark, "stream_discharge_extract", data_dir, S.DISCHARGES)
    query = start_stay_stream(spark, table_path(data_dir, S.DISCHARGES), f"{base}/out",
                              f"{base}/checkpoint", SHIPPED_START, SHIPPED_END, age=SHIPPED_AGE)
    query.awaitTermination()
    return pack_code_slots(spark.read.parquet(f"{base}/out"))


STREAM_DISCHARGE_EXTRACT_SQL = SHIPPED_STAY_EXTRACT_SQL


def stream_coded_stay_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of 2021 with diagnosis J44 or J45 or intervention 1WZ19, run as a
    stream over the stay files; returns the output after every file present
    has been processed."""
    source = table_path(data_dir, S.DISCHARGES)
    base = _stream_dir(spark, "stream_coded_stay_extract", data_dir, S.DISCHARGES)
    query = start_stay_stream(spark, source, f"{base}/out", f"{base}/checkpoint", *YEAR_2021,
                              icd_codes=["J44", "J45"], cci_codes=["1WZ19"])
    query.awaitTermination()
    return pack_code_slots(spark.read.parquet(f"{base}/out"))


STREAM_CODED_STAY_EXTRACT_SQL = ICD_OR_CCI_STAYS_SQL


def stream_claim_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped claim extract run as a stream over the claim files; returns
    the output after every file present has been processed."""
    base = _stream_dir(spark, "stream_claim_extract", data_dir, S.CLAIMS)
    query = start_claim_stream(spark, table_path(data_dir, S.CLAIMS), f"{base}/out",
                               f"{base}/checkpoint", SHIPPED_START, SHIPPED_END, age=SHIPPED_AGE)
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out")


STREAM_CLAIM_EXTRACT_SQL = SHIPPED_CLAIM_EXTRACT_SQL


def stream_hospital_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients in each hospital on each day, kept current by a stream over the
    stay files; returns the census after every file present has been processed."""
    base = _stream_dir(spark, "stream_hospital_census", data_dir, S.DISCHARGES)
    start_census_stream(spark, table_path(data_dir, S.DISCHARGES), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return daily_census(spark.read.parquet(f"{base}/out"))


STREAM_HOSPITAL_CENSUS_SQL = f"""
SELECT hospital, CAST(day AS DATE) AS census_date, count(DISTINCT patient_master_key) AS patient_count
FROM (SELECT hospital, patient_master_key,
        unnest(generate_series(admission_date, separation_date - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
      FROM discharges WHERE {VALID_KEY} AND admission_date < separation_date)
GROUP BY ALL
"""
