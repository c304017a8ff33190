"""Checking SQL (DuckDB dialect) for the change-extraction jobs whose result is fixed."""

from __future__ import annotations

REPORT_HISTORY_SQL = """
WITH times AS (
  SELECT report_rk, valid_from AS t FROM report_version
  UNION SELECT report_rk, valid_from FROM report_attribute),
version AS (
  SELECT times.*, v.valid_from AS version_from, v.subcategory
  FROM times LEFT JOIN report_version v ON v.report_rk = times.report_rk AND v.valid_from <= t
  QUALIFY row_number() OVER (PARTITION BY times.report_rk, t
    ORDER BY v.valid_from DESC NULLS LAST, v.scn DESC, v.subcategory DESC NULLS LAST) = 1),
value AS (
  SELECT times.*, a.attribute_name, a.attribute_value
  FROM times JOIN report_attribute a ON a.report_rk = times.report_rk AND a.valid_from <= t
  QUALIFY row_number() OVER (PARTITION BY times.report_rk, t, a.attribute_name
    ORDER BY a.valid_from DESC, a.scn DESC, a.attribute_value DESC) = 1),
maps AS (
  SELECT report_rk, t, map(list(attribute_name), list(attribute_value)) AS attributes
  FROM value GROUP BY report_rk, t)
SELECT report_rk, t AS valid_from, version_from, subcategory, coalesce(attributes, MAP {}) AS attributes
FROM version LEFT JOIN maps USING (report_rk, t)
"""

#: Reports whose case was mixed at one of two times only.
RECONCILED_REPORTS_SQL = """
WITH times(outcome, t) AS (VALUES ('released', TIMESTAMP '2025-07-01'), ('withheld', TIMESTAMP '2026-07-01')),
mixed AS (
  SELECT outcome, x.case_rk
  FROM times, party_dim d JOIN party_live l ON l.party_id = d.party_number
  JOIN case_x_party x ON x.party_rk = l.party_rk
  WHERE valid_from_dttm <= t AND (valid_to_dttm IS NULL OR valid_to_dttm > t)
  GROUP BY outcome, x.case_rk
  HAVING count(DISTINCT coalesce(segment = 'PRV', false)) = 2),
once AS (SELECT case_rk, min(outcome) AS outcome FROM mixed GROUP BY case_rk HAVING count(*) = 1)
SELECT report_rk, parent_case_rk, outcome
FROM report_live JOIN once ON case_rk = parent_case_rk WHERE subcategory = 'STR'
"""
