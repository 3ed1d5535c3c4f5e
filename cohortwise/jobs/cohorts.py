"""Jobs over the code-list table: normalising entered codes, and matching
every cohort's list against all stays or claims at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise import schemas as S
from cohortwise.jobs.sql_text import VALID_KEY
from cohortwise.operators import cohort_match
from cohortwise.plans.code_lists import normalized_code, normalized_codes
from cohortwise.sources.tables import read_table


def normalize_icd(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICD-10-CA code-list rows with the code as matched (dots removed)."""
    return normalized_codes(read_table(spark, data_dir, "cohort_codes"), S.ICD10CA)


NORMALIZE_ICD_SQL = ("SELECT code_row_id, cohort_id, code, replace(code, '.', '') AS normalized_code\n"
                     "FROM cohort_codes WHERE code_system = 'ICD10CA'")


def normalize_cci(spark: SparkSession, data_dir: str) -> DataFrame:
    """CCI code-list rows with the code as matched (dots and hyphens removed)."""
    return normalized_codes(read_table(spark, data_dir, "cohort_codes"), S.CCI)


NORMALIZE_CCI_SQL = ("SELECT code_row_id, cohort_id, code, "
                     "replace(replace(code, '.', ''), '-', '') AS normalized_code\n"
                     "FROM cohort_codes WHERE code_system = 'CCI'")


def cohort_matches_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort's ICD-10-CA and CCI prefix lists against all stays of valid patients."""
    stays = read_table(spark, data_dir, S.DISCHARGES)
    codes = read_table(spark, data_dir, "cohort_codes")
    return cohort_match.cohort_matches_discharges(stays, codes).select(
        F.col("cohort_id").cast("bigint"), S.STAY_ID, S.PATIENT_KEY)


def _cohort_prefix_sql(system: str, slots, normalize: str) -> str:
    return (f"EXISTS (SELECT 1 FROM cohort_codes k, "
            f"unnest([{', '.join('d.' + s for s in slots)}]) AS t(v) "
            f"WHERE k.cohort_id = c.cohort_id AND k.code_system = '{system}' "
            f"AND k.code IS NOT NULL AND t.v IS NOT NULL "
            f"AND t.v LIKE replace({normalize}, '\\', '\\\\') || '%' ESCAPE '\\')")


COHORT_MATCHES_DISCHARGES_SQL = (
    "SELECT c.cohort_id, d.dad_id, d.patient_master_key\n"
    "FROM discharges d,\n"
    "  (SELECT DISTINCT cohort_id FROM cohort_codes\n"
    "   WHERE code_system IN ('ICD10CA', 'CCI') AND code IS NOT NULL) c\n"
    "WHERE " + VALID_KEY.replace("patient_master_key", "d.patient_master_key") + "\n  AND ("
    + _cohort_prefix_sql(S.ICD10CA, S.DIAGNOSIS_SLOTS, "replace(k.code, '.', '')")
    + "\n   OR "
    + _cohort_prefix_sql(S.CCI, S.INTERVENTION_SLOTS, "replace(replace(k.code, '.', ''), '-', '')")
    + ")")


def cohort_matches_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort's exact ICD-9 list against all claims of valid patients."""
    claims = read_table(spark, data_dir, S.CLAIMS)
    codes = read_table(spark, data_dir, "cohort_codes")
    return cohort_match.cohort_matches_claims(claims, codes).select(
        F.col("cohort_id").cast("bigint"), S.CLAIM_ID, S.PATIENT_KEY)


COHORT_MATCHES_CLAIMS_SQL = (
    "SELECT c.cohort_id, m.msp_id, m.patient_master_key\n"
    "FROM claims m,\n"
    "  (SELECT DISTINCT cohort_id FROM cohort_codes\n"
    "   WHERE code_system = 'ICD9' AND code IS NOT NULL) c\n"
    "WHERE " + VALID_KEY.replace("patient_master_key", "m.patient_master_key") + "\n"
    "  AND EXISTS (SELECT 1 FROM cohort_codes k\n"
    "     WHERE k.cohort_id = c.cohort_id AND k.code_system = 'ICD9'\n"
    "       AND k.code IN (m.diag_cd, m.diag_cd_2, m.diag_cd_3))")


def cohort_patient_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who appears under each cohort's codes: counts of stays and claims, first and last date."""
    codes = read_table(spark, data_dir, "cohort_codes")
    stays = cohort_match.cohort_matches_discharges(
        read_table(spark, data_dir, S.DISCHARGES), codes, keep=(S.PATIENT_KEY, S.STAY_ID, S.ADMISSION_DATE), once=False)
    claims = cohort_match.cohort_matches_claims(
        read_table(spark, data_dir, S.CLAIMS), codes, keep=(S.PATIENT_KEY, S.CLAIM_ID, S.SERVICE_DATE))
    found = stays.toDF("cohort_id", S.PATIENT_KEY, "record_id", "on_date").withColumn("is_stay", F.lit(True)).unionByName(
        claims.toDF("cohort_id", S.PATIENT_KEY, "record_id", "on_date").withColumn("is_stay", F.lit(False)))
    # Both steps below group by patient, so one shuffle serves them.
    by_patient = found.repartition("cohort_id", S.PATIENT_KEY)
    # A record loaded twice counts once.
    records = by_patient.groupBy("cohort_id", S.PATIENT_KEY, "is_stay", "record_id").agg(
        F.min("on_date").alias("first_date"), F.max("on_date").alias("last_date"))
    patients = records.groupBy("cohort_id", S.PATIENT_KEY).agg(
        F.count_if("is_stay").alias("stay_count"), F.count_if(~F.col("is_stay")).alias("claim_count"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    return patients.withColumn("cohort_id", F.col("cohort_id").cast("bigint"))


def code_list_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entered code with the form it is searched in and the records it finds by itself."""
    codes = read_table(spark, data_dir, "cohort_codes")
    known = F.col("code_system").isin(S.ICD10CA, S.CCI, S.ICD9)
    entered = codes.select("code_row_id", "cohort_id", "code_system", "code",
                           F.when(known, normalized_code(F.col("code_system"), F.col("code"))).alias("search_code"))
    # Every distinct code is matched as a cohort of its own.
    own = F.concat_ws(":", "code_system", "search_code").alias("cohort_id")
    single = entered.filter(F.col("search_code").isNotNull()).select(own, "code_system", "code")
    stays = cohort_match.cohort_matches_discharges(read_table(spark, data_dir, S.DISCHARGES), single, keep=())
    claims = cohort_match.cohort_matches_claims(read_table(spark, data_dir, S.CLAIMS), single, keep=())
    counts = stays.unionByName(claims).groupBy(F.col("cohort_id").alias("_own")).agg(F.count("*").alias("_found"))
    joined = entered.withColumn("_own", own).join(counts, "_own", "left")
    found = F.when(F.col("search_code").isNotNull(), F.coalesce("_found", F.lit(0).cast("bigint")))
    return joined.select("code_row_id", F.col("cohort_id").cast("bigint"), "code_system", "code", "search_code",
                         found.alias("record_count"))


def _cells_sql(slots_by_system) -> str:
    return ", ".join(f"{{'system': '{system}', 'value': {slot}}}" for system, slots in slots_by_system.items() for slot in slots)


# Each code with each record that it finds; a record is one row of a table.
CODE_HITS_SQL = f"""
WITH entered AS (
  SELECT *, CASE code_system WHEN 'ICD10CA' THEN replace(code, '.', '')
                             WHEN 'CCI' THEN replace(replace(code, '.', ''), '-', '')
                             WHEN 'ICD9' THEN code END AS search_code FROM cohort_codes),
records AS (
  SELECT TRUE AS is_stay, row_number() OVER () AS row_no, patient_master_key, dad_id AS record_id, admission_date AS on_date, gender, age_year AS age,
    [{_cells_sql({S.ICD10CA: S.DIAGNOSIS_SLOTS, S.CCI: S.INTERVENTION_SLOTS})}] AS cells FROM discharges WHERE {VALID_KEY}
  UNION ALL
  SELECT FALSE, row_number() OVER (), patient_master_key, msp_id, serv_dt, clnt_gndr, year(serv_dt) - clnt_birth_year,
    [{_cells_sql({S.ICD9: S.CLAIM_DIAGNOSIS_SLOTS})}] FROM claims WHERE {VALID_KEY}),
slots AS (SELECT is_stay, row_no, patient_master_key, record_id, on_date, gender, age, unnest(cells) AS cell FROM records),
hits AS (
  SELECT DISTINCT e.code_row_id, e.cohort_id, s.is_stay, s.row_no, s.patient_master_key, s.record_id, s.on_date, s.gender, s.age
  FROM entered e JOIN slots s ON e.code_system = s.cell.system
   AND CASE WHEN e.code_system = 'ICD9' THEN s.cell.value = e.search_code
            ELSE s.cell.value LIKE replace(e.search_code, '\\', '\\\\') || '%' ESCAPE '\\' END)
"""

COHORT_PATIENT_REGISTRY_SQL = CODE_HITS_SQL + """
SELECT cohort_id, patient_master_key,
  count(DISTINCT CASE WHEN is_stay THEN record_id END) AS stay_count,
  count(DISTINCT CASE WHEN NOT is_stay THEN record_id END) AS claim_count,
  min(on_date) AS first_date, max(on_date) AS last_date
FROM hits GROUP BY cohort_id, patient_master_key
"""

CODE_LIST_HITS_SQL = CODE_HITS_SQL + """
SELECT e.code_row_id, e.cohort_id, e.code_system, e.code, e.search_code,
  CASE WHEN e.search_code IS NOT NULL THEN coalesce(h.n, 0) END AS record_count
FROM entered e LEFT JOIN (SELECT code_row_id, count(*) AS n FROM hits GROUP BY code_row_id) h USING (code_row_id)
"""
