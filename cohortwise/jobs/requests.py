"""Jobs over the extraction-request table: validate, run, and count a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise import schemas as S
from cohortwise.jobs.sql_text import VALID_KEY
from cohortwise.plans import requests as batch
from cohortwise.sources.sinks import files_fingerprint, job_dir, latest_snapshot, write_extract
from cohortwise.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    requests = read_table(spark, data_dir, "extract_requests")
    codes = read_table(spark, data_dir, "cohort_codes")
    sources = {S.DISCHARGES: read_table(spark, data_dir, S.DISCHARGES),
               S.CLAIMS: read_table(spark, data_dir, S.CLAIMS)}
    return requests, codes, sources


def validate_extract_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request marked valid or rejected, with the reason.

    Rejected requests are also kept, with their reason, in a quarantine
    folder under the shared work folder.
    """
    requests, codes, sources = _inputs(spark, data_dir)
    table_columns = {ds: df.columns for ds, df in sources.items()}
    validation = batch.validate_extract_requests(requests, codes, table_columns)
    files = files_fingerprint(requests, codes, *sources.values())
    target = f"{job_dir(spark, 'validate_extract_requests', data_dir, files)}/quarantine"
    if latest_snapshot(spark, target) is None:
        write_extract(validation.filter("NOT is_valid"), target)
    return validation.select("request_id", "is_valid", "reason")


def _run(spark: SparkSession, data_dir: str) -> batch.RequestRun:
    requests, codes, sources = _inputs(spark, data_dir)
    files = files_fingerprint(requests, codes, *sources.values())
    return batch.run_extract_requests(requests, codes, sources, job_dir(spark, "run_extract_requests", data_dir, files))


def run_extract_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request answered: one row per request and qualifying record.

    Writes the quarantine, the staged rows and one extract per request under
    the shared work folder. A rerun resumes from what is already committed,
    unless a file of the requests, code lists or records has changed.
    """
    return _run(spark, data_dir).matches


def request_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request, the columns of its extract in order, read from the extract as written.

    Runs the batch first, or takes the extracts of an earlier run over the same files.
    """
    run = _run(spark, data_dir)
    written = [(request, spark.read.parquet(path).columns) for request, path in run.extracts.items()]
    names = spark.createDataFrame(written, "request_id bigint, column_names array<string>")
    return run.validation.filter("is_valid").select("request_id", "dataset").join(names, "request_id")


def extract_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request: accepted or not, and how many rows its extract holds."""
    requests, codes, sources = _inputs(spark, data_dir)
    table_columns = {ds: df.columns for ds, df in sources.items()}
    validation = batch.checkpointed(batch.validate_extract_requests(requests, codes, table_columns))
    matches = batch.request_matches(batch.request_rows(validation, codes, sources))
    return batch.request_counts(validation, matches)


def _codes_exist(systems: str) -> str:
    return (f"EXISTS (SELECT 1 FROM cohort_codes k WHERE k.cohort_id = v.cohort_id "
            f"AND k.code_system IN ({systems}) AND k.code IS NOT NULL)")


def _prefix_exists(system: str, slots, normalize: str) -> str:
    return (f"EXISTS (SELECT 1 FROM cohort_codes k, "
            f"unnest([{', '.join('d.' + s for s in slots)}]) AS t(x) "
            f"WHERE k.cohort_id = v.cohort_id AND k.code_system = '{system}' "
            f"AND k.code IS NOT NULL AND t.x IS NOT NULL "
            f"AND t.x LIKE replace({normalize}, '\\', '\\\\') || '%' ESCAPE '\\')")


VALIDATED_REQUESTS_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM extract_requests ORDER BY request_id),
cols AS (SELECT table_name, column_name FROM information_schema.columns
         WHERE table_name IN ('discharges', 'claims'))
SELECT r.*,
  (r.dataset IN ('discharges', 'claims')
   AND NOT (r.age_upper IS NOT NULL AND r.age_lower IS NULL)
   AND NOT (r.cohort_id IS NOT NULL
            AND r.cohort_id NOT IN (SELECT cohort_id FROM cohort_codes))
   AND NOT (r.columns IS NOT NULL AND len(r.columns) = 0)
   AND NOT EXISTS (SELECT 1 FROM unnest(r.columns) AS u(c)
                   WHERE u.c NOT IN (SELECT column_name FROM cols
                                     WHERE table_name = r.dataset))) AS is_valid
FROM req r
"""

REQUEST_MATCHES_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL})
SELECT v.request_id, 'discharges' AS dataset, d.dad_id AS record_id, d.patient_master_key
FROM v JOIN discharges d
  ON v.is_valid AND v.dataset = 'discharges'
 AND d.admission_date >= v.start_date AND d.separation_date <= v.end_date
 AND {VALID_KEY.replace('patient_master_key', 'd.patient_master_key')}
 AND (v.age_lower IS NULL OR (d.age_year >= v.age_lower
      AND (v.age_upper IS NULL OR d.age_year <= v.age_upper)))
 AND (NOT {_codes_exist("'ICD10CA', 'CCI'")}
      OR {_prefix_exists(S.ICD10CA, S.DIAGNOSIS_SLOTS, "replace(k.code, '.', '')")}
      OR {_prefix_exists(S.CCI, S.INTERVENTION_SLOTS, "replace(replace(k.code, '.', ''), '-', '')")})
UNION ALL
SELECT v.request_id, 'claims' AS dataset, d.msp_id AS record_id, d.patient_master_key
FROM v JOIN claims d
  ON v.is_valid AND v.dataset = 'claims'
 AND d.serv_dt >= v.start_date AND d.serv_dt <= v.end_date
 AND {VALID_KEY.replace('patient_master_key', 'd.patient_master_key')}
 AND (v.age_lower IS NULL OR (
      CAST(year(d.serv_dt) AS INTEGER) - d.clnt_birth_year >= v.age_lower
      AND (v.age_upper IS NULL
           OR CAST(year(d.serv_dt) AS INTEGER) - d.clnt_birth_year <= v.age_upper)))
 AND (NOT {_codes_exist("'ICD9'")}
      OR EXISTS (SELECT 1 FROM cohort_codes k WHERE k.cohort_id = v.cohort_id
                 AND k.code_system = 'ICD9'
                 AND k.code IN (d.diag_cd, d.diag_cd_2, d.diag_cd_3)))
"""

RUN_EXTRACT_REQUESTS_SQL = REQUEST_MATCHES_SQL

EXTRACT_REQUEST_COUNTS_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL}),
m AS ({REQUEST_MATCHES_SQL})
SELECT v.request_id, v.is_valid,
  CASE WHEN v.is_valid THEN (SELECT count(*) FROM m WHERE m.request_id = v.request_id) END
    AS row_count
FROM v
"""

REQUEST_EXTRACT_COLUMNS_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL}),
every_column AS (SELECT table_name, list(column_name ORDER BY ordinal_position) AS names
                 FROM information_schema.columns GROUP BY table_name),
listed AS (SELECT request_id, unnest(columns) AS name, generate_subscripts(columns, 1) AS place FROM v),
first_places AS (SELECT request_id, name, min(place) AS place FROM listed GROUP BY request_id, name),
own AS (SELECT request_id, list(name ORDER BY place) AS names FROM first_places GROUP BY request_id)
SELECT v.request_id, v.dataset, coalesce(own.names, every_column.names) AS column_names
FROM v JOIN every_column ON every_column.table_name = v.dataset LEFT JOIN own USING (request_id)
WHERE v.is_valid
"""
