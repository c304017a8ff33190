"""Checking SQL (DuckDB dialect) for the alert and case message statistics.

Views ``alert_messages`` and ``case_messages`` hold the decoded topics.
Multisets are returned sorted, as the Spark plans return them.
"""

from __future__ import annotations

_RELATED = """
  SELECT key.id AS message_id, CAST(i - 1 AS INT) AS position,
         rel[i].alertId AS alertId, rel[i].transactionId AS transactionId
  FROM (SELECT key, value.fcAlertTransactionRelationship AS rel
        FROM alert_messages WHERE value.fcAlertTransactionRelationship IS NOT NULL) m,
       range(1, len(rel) + 1) r(i)
"""

MESSAGE_TRANSACTION_STATS_SQL = """
SELECT key.id AS kafka_message_id,
       list_transform(value.fcAlertedTransaction, lambda x: x.transactionId) AS transactions,
       CAST(len(value.fcAlertedTransaction) AS INT) AS txn_count
FROM alert_messages
"""

MESSAGE_ALERT_STATS_SQL = """
SELECT value.fcAlertTransactionRelationship[1].alertId AS alert_id,
       list_transform(value.fcAlertTransactionRelationship, lambda x: x.transactionId) AS transactions,
       CAST(len(value.fcAlertTransactionRelationship) AS INT) AS txn_count
FROM alert_messages
"""

EXPLODED_RELATIONSHIPS_SQL = _RELATED

TRANSACTIONS_BY_MESSAGE_SQL = """
WITH e AS (
  SELECT key.id AS kafka_message_id, unnest(value.fcAlertedTransaction).transactionId AS t
  FROM alert_messages WHERE len(value.fcAlertedTransaction) > 0)
SELECT kafka_message_id,
       coalesce(list_sort(list(t) FILTER (WHERE t IS NOT NULL)), []::VARCHAR[]) AS transactions,
       CAST(count(t) AS BIGINT) AS txn_count
FROM e GROUP BY kafka_message_id
"""

TRANSACTIONS_BY_ALERT_SQL = f"""
WITH e AS ({_RELATED})
SELECT alertId,
       coalesce(list_sort(list(transactionId) FILTER (WHERE transactionId IS NOT NULL)),
                []::VARCHAR[]) AS transactionIds
FROM e GROUP BY alertId
"""

TRANSACTIONS_BY_MESSAGE_ALERT_SQL = f"""
WITH e AS ({_RELATED})
SELECT alertId,
       coalesce(list_sort(list(transactionId) FILTER (WHERE transactionId IS NOT NULL)),
                []::VARCHAR[]) AS transactions,
       CAST(count(transactionId) AS INT) AS txn_count
FROM e GROUP BY message_id, alertId
"""

PAIR_MULTIPLICITY_SQL = f"""
WITH e AS ({_RELATED})
SELECT alertId, transactionId,
       coalesce(list(transactionId) FILTER (WHERE transactionId IS NOT NULL),
                []::VARCHAR[]) AS transactionIds,
       CAST(count(transactionId) AS BIGINT) AS txn_count
FROM e GROUP BY alertId, transactionId
"""

PAIR_MESSAGES_SQL = f"""
WITH p AS ({PAIR_MULTIPLICITY_SQL})
SELECT alertId, transactionIds, txn_count,
       MAP {{'alertId_transactionId': {{'alertId': alertId, 'transactionIds': transactionIds,
                                        'txn_count': txn_count}}}} AS message
FROM p
"""

RANK_TRANSACTIONS_SQL = f"""
WITH e AS ({_RELATED})
SELECT message_id, alertId, transactionId,
       CAST(rank() OVER w AS INT) AS txn_rank,
       CAST(dense_rank() OVER w AS INT) AS txn_dense_rank,
       CAST(rank() OVER w - dense_rank() OVER w AS INT) AS rank_gap
FROM e
WINDOW w AS (PARTITION BY alertId ORDER BY transactionId ASC NULLS FIRST)
"""

TRANSACTIONS_BY_RANK_GAP_SQL = f"""
WITH r AS ({RANK_TRANSACTIONS_SQL})
SELECT alertId,
       coalesce(list_sort(list(transactionId) FILTER (WHERE transactionId IS NOT NULL)),
                []::VARCHAR[]) AS transactions,
       CAST(count(transactionId) AS BIGINT) AS txn_count
FROM r GROUP BY alertId, rank_gap
"""

ALERT_ARRAY_MISMATCHES_SQL = """
WITH m AS (
  SELECT key.id AS kafka_message_id, topic, "partition", "offset",
         value.fcAlertedTransaction AS a, value.fcAlertTransactionRelationship AS r
  FROM alert_messages)
SELECT kafka_message_id, topic, "partition", "offset",
       CAST(len(a) AS INT) AS alerted_count, CAST(len(r) AS INT) AS related_count
FROM m
WHERE (a IS NULL) <> (r IS NULL)
   OR (a IS NOT NULL AND r IS NOT NULL AND
       list_sort(list_transform(a, lambda x: x.transactionId), 'ASC', 'NULLS FIRST')
       IS DISTINCT FROM
       list_sort(list_transform(r, lambda x: x.transactionId), 'ASC', 'NULLS FIRST'))
"""

EXACT_TRANSACTIONS_PER_ALERT_SQL = f"""
WITH e AS ({_RELATED})
SELECT alertId, CAST(count(DISTINCT transactionId) AS BIGINT) AS distinct_transactions,
       CAST(count(*) AS BIGINT) AS elements
FROM e GROUP BY alertId
"""

CASE_STATS_SQL = """
SELECT MAP {
  'CASE_ID': value.fcCase.caseId,
  'CASE_VERSION': CAST(value.fcCase.caseVersion AS VARCHAR),
  'PARTY_RELATIONSHIP_SIZE': CAST(coalesce(len(value.fcCase.fcCasePartyRelationship), 0) AS VARCHAR),
  'CASE_RELATIONSHIP_SIZE': CAST(coalesce(len(value.fcCase.fcCaseCaseRelationship), 0) AS VARCHAR),
  'ALERT_RELATIONSHIP_SIZE': CAST(coalesce(len(value.fcCase.fcCaseAlertRelationship), 0) AS VARCHAR)
} AS stats,
value.metadata.correlationId AS correlation_Id
FROM case_messages
"""

TOP_ALERT_ELEMENTS_SQL = f"""
WITH e AS ({_RELATED})
SELECT alertId, CAST(count(*) AS BIGINT) AS elements
FROM e WHERE alertId IS NOT NULL
GROUP BY alertId ORDER BY elements DESC, alertId ASC LIMIT 20
"""
