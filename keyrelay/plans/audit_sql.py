"""Checking SQL (DuckDB dialect) for the audit-table jobs whose result is fixed."""

from __future__ import annotations

ADD_AUDIT_COLUMN_SQL = """
SELECT job_id, object, party_type, status, error, start_time, end_time,
       CAST(NULL AS VARCHAR) AS new_column_name
FROM job_execution
"""

QUALIFY_OBJECT_NAME_SQL = """
SELECT job_id, object, party_type,
       CASE WHEN party_type = 'premier_private' THEN object || '_' || party_type
            ELSE object END AS object_name
FROM job_execution
"""

UPSERT_JOB_STATUS_SQL = """
WITH u AS (
  SELECT DISTINCT job_id, object FROM processing_information
  WHERE batch_status = 'IN_PROGRESS' AND object IS NOT NULL)
SELECT j.job_id, j.object, j.party_type,
       CASE WHEN u.job_id IS NOT NULL THEN 'RUNNING' ELSE j.status END AS status,
       CASE WHEN u.job_id IS NOT NULL THEN NULL ELSE j.error END AS error,
       CASE WHEN u.job_id IS NOT NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00'
            ELSE j.start_time END AS start_time,
       j.end_time
FROM job_execution j LEFT JOIN u ON j.job_id = u.job_id AND j.object = u.object
UNION ALL
SELECT u.job_id, u.object, NULL, 'RUNNING', NULL, TIMESTAMPTZ '2026-07-01 00:00:00+00', NULL
FROM u
WHERE NOT EXISTS (SELECT 1 FROM job_execution j WHERE j.job_id = u.job_id AND j.object = u.object)
"""

CONSOLIDATE_EXECUTIONS_SQL = """
SELECT p.job_id, p.object, p.batch_scn, p.batch_end_scn, j.start_time, j.end_time, p.batch_status
FROM processing_information p
JOIN job_execution j ON p.job_id = j.job_id AND p.object = j.object
"""

EXECUTION_DURATIONS_SQL = """
SELECT job_id, object, status, end_time - start_time AS elapsed FROM job_execution
"""

UNMATCHED_EXECUTIONS_SQL = """
SELECT 'job_execution' AS side, j.job_id, j.object FROM job_execution j
WHERE NOT EXISTS (SELECT 1 FROM processing_information p
                  WHERE p.job_id = j.job_id AND p.object = j.object)
UNION ALL
SELECT 'processing_information', p.job_id, p.object FROM processing_information p
WHERE NOT EXISTS (SELECT 1 FROM job_execution j
                  WHERE j.job_id = p.job_id AND j.object = p.object)
"""

LATEST_JOB_STATUS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY job_id, object
    ORDER BY start_time DESC,
             coalesce(end_time, TIMESTAMPTZ '9999-12-31 00:00:00+00') DESC,
             status DESC) AS n
  FROM job_execution)
SELECT job_id, object, party_type, status, upper(trim(status)) AS status_normalized,
       start_time, end_time
FROM ranked WHERE n = 1
"""

# Records per run and start after the backfill of all past runs.
BACKFILLED_RUNS_SQL = """
WITH runs AS (
  SELECT job_id, min(start_time) AS run_start FROM job_execution
  WHERE object = 'case' AND upper(trim(status, ' ')) = 'SUCCEEDED' GROUP BY job_id),
records AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS t FROM case_messages),
picked AS (
  SELECT r.*, (SELECT min((run_start, job_id)) FROM runs WHERE run_start >= t) AS run FROM records r),
stats AS (
  SELECT 'run-00-0000001-202603010000' AS batch_id, topic, "partition", "offset",
         TIMESTAMPTZ '2026-03-01 00:00:00+00' AS start, 0 AS later FROM records
  UNION ALL
  SELECT run[2], topic, "partition", "offset", run[1], 1 FROM picked WHERE run IS NOT NULL),
kept AS (
  SELECT batch_id, arg_max(start, later) AS start FROM stats
  GROUP BY batch_id, topic, "partition", "offset")
SELECT batch_id, start AS batch_start_time, count(*) AS records FROM kept GROUP BY ALL
"""
