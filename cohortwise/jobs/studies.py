"""Jobs for cohort studies: episodes of care, cases, comorbidities, controls and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise import schemas as S
from cohortwise.jobs.cohorts import CODE_HITS_SQL
from cohortwise.jobs.sql_text import VALID_KEY, prefix_any, stay_window
from cohortwise.jobs.stays import YEAR_2021
from cohortwise.plans import episodes, studies
from cohortwise.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in (S.DISCHARGES, S.CLAIMS, "cohort_codes")]


# Episodes of care ------------------------------------------------------------------

def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays joined into episodes, so that transfers and next-day returns aren't new admissions."""
    return episodes.care_episodes(read_table(spark, data_dir, S.DISCHARGES))


# A day on which an episode begins has no other stay on it or on the day before. Ends are found likewise.
_EPISODES_SQL = f"""
WITH stays AS (SELECT * FROM discharges WHERE {VALID_KEY} AND separation_date >= admission_date),
begins AS (
  SELECT DISTINCT patient_master_key, admission_date AS episode_start FROM stays s
  WHERE NOT EXISTS (SELECT 1 FROM stays o WHERE o.patient_master_key = s.patient_master_key
    AND o.admission_date < s.admission_date AND o.separation_date >= s.admission_date - 1)),
ends AS (
  SELECT DISTINCT patient_master_key, separation_date AS episode_end FROM stays s
  WHERE NOT EXISTS (SELECT 1 FROM stays o WHERE o.patient_master_key = s.patient_master_key
    AND o.separation_date > s.separation_date AND o.admission_date <= s.separation_date + 1)),
episodes AS (
  SELECT patient_master_key, episode_start,
    (SELECT min(episode_end) FROM ends e WHERE e.patient_master_key = b.patient_master_key AND episode_end >= episode_start) AS episode_end,
    lead(episode_start) OVER (PARTITION BY patient_master_key ORDER BY episode_start) AS next_start
  FROM begins b)
"""

CARE_EPISODES_SQL = _EPISODES_SQL + """
SELECT patient_master_key, episode_start, episode_end, count(DISTINCT dad_id) AS stay_count, count(DISTINCT hospital) AS hospital_count
FROM episodes JOIN stays USING (patient_master_key) WHERE admission_date BETWEEN episode_start AND episode_end
GROUP BY ALL
"""


def episode_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was billed during each episode of care, and when follow-up care began."""
    stays, claims, _ = _tables(spark, data_dir)
    return episodes.episode_claims(stays, claims)


EPISODE_CLAIMS_SQL = _EPISODES_SQL + """,
billed AS (
  SELECT patient_master_key, serv_dt, CASE WHEN isfinite(pmepd_amt) THEN CAST(pmepd_amt AS DECIMAL(20, 2)) ELSE 0 END AS amount
  FROM (SELECT DISTINCT * FROM claims))
SELECT e.patient_master_key, episode_start, episode_end, count(*) FILTER (serv_dt BETWEEN episode_start AND episode_end) AS claim_count,
  CAST(coalesce(sum(amount) FILTER (serv_dt BETWEEN episode_start AND episode_end), 0) AS DECIMAL(20, 2)) AS pmepd_amt,
  min(serv_dt) FILTER (serv_dt > episode_end AND (next_start IS NULL OR serv_dt < next_start)) AS follow_up_date
FROM episodes e LEFT JOIN billed b ON b.patient_master_key = e.patient_master_key
GROUP BY e.patient_master_key, episode_start, episode_end
"""

LUNG_CODES = ["J44", "J45"]


def readmission_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon patients discharged in 2021 after a COPD or asthma stay return to hospital."""
    return episodes.readmission_curve(read_table(spark, data_dir, S.DISCHARGES), LUNG_CODES, *YEAR_2021)


READMISSION_CURVE_SQL = _EPISODES_SQL + f""",
indexed AS (
  SELECT patient_master_key, min(struct_pack(episode_start, episode_end, next_start)) AS i FROM episodes e
  WHERE episode_end BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' AND EXISTS (
    SELECT 1 FROM stays s WHERE s.patient_master_key = e.patient_master_key AND s.admission_date BETWEEN episode_start AND episode_end
      AND {prefix_any(S.DIAGNOSIS_SLOTS, LUNG_CODES)})
  GROUP BY patient_master_key),
times AS (
  SELECT coalesce(i.next_start <= DATE '2021-12-31', FALSE) AS back,
    CAST(CASE WHEN coalesce(i.next_start <= DATE '2021-12-31', FALSE) THEN i.next_start ELSE DATE '2021-12-31' END - i.episode_end AS INTEGER) AS day
  FROM indexed),
days AS (
  SELECT day, (SELECT count(*) FROM times o WHERE o.day >= t.day) AS at_risk, count(*) AS readmitted
  FROM times t WHERE back GROUP BY day)
SELECT day, at_risk, readmitted,
  (SELECT product(1 - o.readmitted / o.at_risk) FROM days o WHERE o.day <= days.day) AS share_free
FROM days
"""


# Studies of cohorts ----------------------------------------------------------------

def cohort_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each patient became a case: by one stay, or by two claims within a year."""
    return studies.cohort_cases(*_tables(spark, data_dir))


COHORT_CASES_SQL = CODE_HITS_SQL + """,
days AS (
  SELECT cohort_id, patient_master_key, on_date, bool_or(is_stay) AS by_stay,
    bool_or(NOT is_stay AND EXISTS (
      SELECT 1 FROM hits o WHERE o.cohort_id = h.cohort_id AND o.patient_master_key = h.patient_master_key AND NOT o.is_stay
        AND o.on_date BETWEEN h.on_date - 365 AND h.on_date - 1)) AS by_claims
  FROM hits h WHERE on_date IS NOT NULL GROUP BY cohort_id, patient_master_key, on_date)
SELECT cohort_id, patient_master_key, min(on_date) AS case_date,
  CASE WHEN min_by(by_stay, on_date) THEN 'stay' ELSE 'claims' END AS case_source
FROM days WHERE by_stay OR by_claims GROUP BY cohort_id, patient_master_key
"""


def cohort_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses that are more or less common among a cohort's patients than among all."""
    return studies.cohort_comorbidities(*_tables(spark, data_dir))


COHORT_COMORBIDITIES_SQL = CODE_HITS_SQL + f""",
coded AS (SELECT DISTINCT patient_master_key, left(code, 3) AS diagnosis_group
  FROM (SELECT patient_master_key, unnest([{', '.join(S.DIAGNOSIS_SLOTS)}]) AS code FROM discharges WHERE {VALID_KEY}) WHERE code IS NOT NULL),
patients AS (SELECT DISTINCT patient_master_key FROM discharges WHERE {VALID_KEY}),
members AS (SELECT DISTINCT cohort_id, patient_master_key FROM hits SEMI JOIN patients USING (patient_master_key)),
counts AS (SELECT cohort_id, diagnosis_group, count(*) AS member_count FROM members JOIN coded USING (patient_master_key) GROUP BY ALL)
SELECT cohort_id, diagnosis_group, member_count, patient_count,
  (member_count / (SELECT count(*) FROM members m WHERE m.cohort_id = counts.cohort_id)) / (patient_count / (SELECT count(*) FROM patients)) AS ratio
FROM counts JOIN (SELECT diagnosis_group, count(*) AS patient_count FROM coded GROUP BY ALL) USING (diagnosis_group)
"""


def cohort_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort's different patients by month, sex and age group, with all subtotals."""
    return studies.cohort_patient_counts(*_tables(spark, data_dir))


COHORT_PATIENT_COUNTS_SQL = CODE_HITS_SQL + """,
seen AS (
  SELECT DISTINCT cohort_id, patient_master_key, CAST(date_trunc('month', on_date) AS DATE) AS month, gender,
    CAST(floor(age / 10) * 10 AS INTEGER) AS age_group FROM hits)
SELECT cohort_id, grouping(month) = 0 AS by_month, grouping(gender) = 0 AS by_gender, grouping(age_group) = 0 AS by_age,
  month, gender, age_group, count(DISTINCT patient_master_key) AS patient_count
FROM seen GROUP BY cohort_id, CUBE (month, gender, age_group)
"""

HEART_CODES = ["I21", "I50"]


def cohort_matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A control of the same sex and age for each heart attack or heart failure patient of 2021."""
    return studies.matched_controls(read_table(spark, data_dir, S.DISCHARGES), HEART_CODES, *YEAR_2021)


# Which control a case gets is open; this states how many cases of each gender and age get one.
MATCHED_CONTROL_COUNTS_SQL = f"""
WITH patients AS (
  SELECT patient_master_key, min(gender) AS gender, min(age_year) AS age_year,
    coalesce(bool_or({prefix_any(S.DIAGNOSIS_SLOTS, HEART_CODES)}), FALSE) AS is_case
  FROM discharges WHERE {stay_window("2021-01-01", "2021-12-31")} AND {VALID_KEY}
  GROUP BY patient_master_key HAVING count(DISTINCT gender) = 1 AND min(age_year) IS NOT NULL)
SELECT gender, age_year, count(*) FILTER (is_case) AS cases, least(count(*) FILTER (is_case), count(*) FILTER (NOT is_case)) AS controls
FROM patients GROUP BY gender, age_year HAVING count(*) FILTER (is_case) > 0
"""
