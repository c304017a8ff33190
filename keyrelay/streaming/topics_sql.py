"""Checking SQL (DuckDB dialect) for what the streams' sinks hold once every
record is processed: the batch statistics, with each record's position."""

from __future__ import annotations

from keyrelay.plans import messages_sql as M


def _with_position(sql: str) -> str:
    body = sql.strip()
    return 'SELECT topic, "partition", "offset", ' + body[len("SELECT"):]


STREAMED_TRANSACTION_STATS_SQL = _with_position(M.MESSAGE_TRANSACTION_STATS_SQL)
STREAMED_ALERT_STATS_SQL = _with_position(M.MESSAGE_ALERT_STATS_SQL)
STREAMED_CASE_STATS_SQL = _with_position(M.CASE_STATS_SQL)
RUNNING_ALERT_LISTS_SQL = (
    "SELECT alertId, transactionIds, CAST(len(transactionIds) AS BIGINT) AS txn_count "
    f"FROM ({M.TRANSACTIONS_BY_ALERT_SQL})")
QUARANTINED_MISMATCHES_SQL = M.ALERT_ARRAY_MISMATCHES_SQL
