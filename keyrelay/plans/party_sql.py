"""Checking SQL (DuckDB dialect) for the party-table reports and counts.

Each constant states, over a view named ``case_party``, what the query of
the same name in :mod:`keyrelay.plans.party` returns.  They are used as
independent checks of the Spark plans; the rewrites, whose JSON text Spark
re-serialises in its own normal form, are checked in the tests by parsing.
"""

from __future__ import annotations

KEY = "party_name"


def _usable(c: str) -> str:
    return (f"(CASE WHEN {c} IS NOT NULL AND json_valid({c}) "
            f"THEN json_type({c}::JSON) = 'OBJECT' "
            f"AND len(json_keys({c})) = len(list_distinct(json_keys({c}))) ELSE false END)")


def _has(c: str) -> str:
    return f"(CASE WHEN {_usable(c)} THEN list_contains(json_keys({c}), '{KEY}') END)"


def _txt(c: str) -> str:
    return f"(CASE WHEN {_usable(c)} THEN json_extract_string({c}, '$.{KEY}') END)"


_DOCS = f"""
WITH docs AS (
  SELECT *,
    {_usable('case_party_details')} AS d_ok,
    {_usable('case_party_fc_profile')} AS p_ok,
    coalesce({_has('case_party_details')}, false) AS d_has,
    coalesce({_has('case_party_fc_profile')}, false) AS p_has,
    {_txt('case_party_details')} AS d_txt,
    {_txt('case_party_fc_profile')} AS p_txt
  FROM case_party
),
flags AS (
  SELECT *,
    d_has AND (case_party_fc_profile IS NULL OR (p_ok AND p_txt IS NULL)) AS needs_fill,
    d_has AND (case_party_fc_profile IS NULL OR p_ok)
      AND (p_txt IS NULL OR p_txt IS DISTINCT FROM d_txt) AS needs_sync,
    coalesce(d_txt = p_txt, false) AS in_sync,
    d_has AND p_has AND d_txt IS DISTINCT FROM p_txt AS in_conflict
  FROM docs
)
"""

_ALL = "row_id, case_id, relationship_type, case_party_details, case_party_fc_profile, updated_at"

ROWS_NEEDING_FILL_SQL = _DOCS + f"SELECT {_ALL} FROM flags WHERE needs_fill"

ROWS_NEEDING_SYNC_SQL = _DOCS + (
    "SELECT row_id, case_id, d_txt AS source_party_name, p_txt AS target_party_name "
    "FROM flags WHERE needs_sync")

ROWS_IN_SYNC_SQL = _DOCS + (
    "SELECT row_id, case_id, d_txt AS source_party_name, p_txt AS target_party_name "
    "FROM flags WHERE in_sync")

ROWS_IN_CONFLICT_SQL = _DOCS + (
    "SELECT row_id, case_id, d_txt AS details_party_name, p_txt AS profile_party_name "
    "FROM flags WHERE in_conflict")

PENDING_FILL_COUNT_SQL = _DOCS + (
    "SELECT CAST(count(*) FILTER (WHERE needs_fill) AS BIGINT) AS pending_count FROM flags")

PENDING_SYNC_COUNT_SQL = _DOCS + (
    "SELECT CAST(count(*) FILTER (WHERE needs_sync) AS BIGINT) AS pending_count FROM flags")

IN_SYNC_COUNT_SQL = _DOCS + (
    "SELECT CAST(count(*) FILTER (WHERE in_sync) AS BIGINT) AS migrated_count FROM flags")

KEY_PRESENCE_COUNTS_SQL = _DOCS + (
    "SELECT CAST(count(*) FILTER (WHERE d_has) AS BIGINT) AS source_key_rows, "
    "CAST(count(*) FILTER (WHERE p_has) AS BIGINT) AS target_key_rows FROM flags")

ANY_PENDING_FILL_SQL = _DOCS + (
    "SELECT count(*) FILTER (WHERE needs_fill) > 0 AS any_pending FROM flags")

STAGED_UNDO_WORK_SET_SQL = _DOCS + "SELECT row_id FROM flags WHERE in_sync"

ROWS_IN_WORK_SET_SQL = _DOCS + f"SELECT {_ALL} FROM flags WHERE in_sync"

DOCUMENT_STATUS_SQL = """
SELECT row_id,
  CASE WHEN case_party_details IS NULL THEN 'null'
       WHEN NOT json_valid(case_party_details) THEN 'malformed'
       WHEN json_type(case_party_details::JSON) <> 'OBJECT' THEN 'not_object'
       WHEN len(json_keys(case_party_details))
            <> len(list_distinct(json_keys(case_party_details))) THEN 'duplicate_key'
       ELSE 'object' END AS details_status,
  CASE WHEN case_party_fc_profile IS NULL THEN 'null'
       WHEN NOT json_valid(case_party_fc_profile) THEN 'malformed'
       WHEN json_type(case_party_fc_profile::JSON) <> 'OBJECT' THEN 'not_object'
       WHEN len(json_keys(case_party_fc_profile))
            <> len(list_distinct(json_keys(case_party_fc_profile))) THEN 'duplicate_key'
       ELSE 'object' END AS profile_status
FROM case_party
"""

BACKUP_ROWS_SQL = f"SELECT {_ALL} FROM case_party"

BACKUP_COUNTS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS original_count, "
    "CAST(count(*) AS BIGINT) AS backup_count FROM case_party")

def _value(c: str) -> str:
    return f"(CASE WHEN {_usable(c)} THEN CAST(json_extract({c}, '$.{KEY}') AS VARCHAR) END)"


PARTY_NAME_FIELDS_SQL = _DOCS + (
    f"SELECT row_id, {_has('case_party_details')} AS details_has_key, d_txt AS details_text, "
    f"{_value('case_party_details')} AS details_value, "
    f"{_has('case_party_fc_profile')} AS profile_has_key, p_txt AS profile_text FROM docs")


def _batches(condition: str) -> str:
    return _DOCS + f"""
, n AS (SELECT count(*) AS n FROM flags WHERE {condition})
SELECT CAST(i AS INT) AS batch_no, CAST(least(10000, n - (i - 1) * 10000) AS BIGINT) AS rows
FROM n, range(1, CAST(ceil(n / 10000.0) AS BIGINT) + 1) r(i)
"""


FILL_BATCH_COUNTS_SQL = _batches("needs_fill").replace("AS rows", "AS rows_updated")
SYNC_BATCH_COUNTS_SQL = _batches("needs_sync").replace("AS rows", "AS rows_updated")
CLEANUP_BATCH_COUNTS_SQL = _batches("d_has").replace("AS rows", "AS rows_cleaned")

RUNBOOK_SUMMARY_SQL = _DOCS + """
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE in_conflict) AS BIGINT) AS conflicts_before,
       CAST(count(*) FILTER (WHERE needs_sync) AS BIGINT) AS pending_before,
       CAST(count(*) FILTER (WHERE in_sync) AS BIGINT) AS migrated_before,
       CAST(count(*) FILTER (WHERE needs_sync AND d_txt IS NULL) AS BIGINT) AS pending_after,
       CAST(count(*) FILTER (WHERE in_sync OR (needs_sync AND d_txt IS NOT NULL)) AS BIGINT)
         AS migrated_after,
       CAST(0 AS BIGINT) AS source_key_rows_after,
       CAST(count(*) FILTER (WHERE p_has OR needs_sync) AS BIGINT) AS target_key_rows_after
FROM flags
"""

RELOCATION_STATUS_SUMMARY_SQL = _DOCS + """
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE in_sync) AS BIGINT) AS migrated_records,
       CAST(count(*) FILTER (WHERE needs_sync) AS BIGINT) AS pending_records
FROM flags
"""

DOCUMENT_STATUS_COUNTS_SQL = f"""
WITH s AS ({DOCUMENT_STATUS_SQL})
SELECT 'case_party_details' AS document, details_status AS status, CAST(count(*) AS BIGINT) AS rows
FROM s GROUP BY details_status
UNION ALL
SELECT 'case_party_fc_profile', profile_status, CAST(count(*) AS BIGINT) FROM s GROUP BY profile_status
"""

CONFLICTS_BY_CASE_SQL = _DOCS + """
SELECT case_id, CAST(count(*) AS BIGINT) AS conflicts FROM flags WHERE in_conflict GROUP BY case_id
"""

COSMETIC_CONFLICTS_SQL = _DOCS + """
SELECT row_id, case_id, d_txt AS details_party_name, p_txt AS profile_party_name
FROM flags
WHERE in_conflict
  AND lower(nfc_normalize(trim(d_txt))) = lower(nfc_normalize(trim(p_txt)))
"""

PARTY_CHANGES_SQL = """
SELECT coalesce(n.row_id, o.row_id) AS row_id,
       CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       n.case_id, n.relationship_type, n.case_party_details, n.case_party_fc_profile, n.updated_at
FROM case_party n FULL JOIN case_party_backup o ON n.row_id = o.row_id
WHERE n.row_id IS NULL OR o.row_id IS NULL
   OR (n.case_id, n.relationship_type, n.case_party_details, n.case_party_fc_profile, n.updated_at)
      IS DISTINCT FROM
      (o.case_id, o.relationship_type, o.case_party_details, o.case_party_fc_profile, o.updated_at)
"""

CONFLICT_SAMPLE_SQL = _DOCS + """
, drawn AS (
  SELECT c.relationship_type, row_id, f.case_id, d_txt AS details_party_name,
         p_txt AS profile_party_name, count(*) OVER (PARTITION BY c.relationship_type) AS group_rows,
         row_number() OVER (PARTITION BY c.relationship_type
                            ORDER BY sha256('20260301:' || row_id)) AS place
  FROM flags f JOIN case_party c USING (row_id) WHERE in_conflict)
SELECT * EXCLUDE (place) FROM drawn WHERE place <= 50
"""

RESTORED_PROFILES_SQL = """
SELECT row_id, n.case_id, n.relationship_type, n.case_party_details,
       CASE WHEN o.case_id IS NULL THEN n.case_party_fc_profile ELSE o.case_party_fc_profile END
         AS case_party_fc_profile, n.updated_at
FROM case_party n LEFT JOIN case_party_backup o USING (row_id)
"""
