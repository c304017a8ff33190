"""Jobs over the decoded alert and case topics.

Each function takes a session and the folder of tables and returns a
DataFrame.  The topics are read with their declared nested schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyrelay.operators import case_stats as C
from keyrelay.operators import messages as M
from keyrelay.sources.tables import read_table
from keyrelay.sources.workspace import new_run_dir

# Length of the hottest-alerts report.
TOP_ALERTS = 20


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded alert topic, read with its declared schema."""
    return read_table(spark, tables_dir, "alert_messages")


def case_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded case topic, read with its declared schema."""
    return read_table(spark, tables_dir, "case_messages")


def message_transaction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert record: its alerted transaction ids in order, and their count."""
    return M.message_transaction_stats(alert_messages(spark, tables_dir))


def message_alert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert record: the first alert id, the related ids in order, their count."""
    return M.message_alert_stats(alert_messages(spark, tables_dir))


def transactions_by_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message id: every alerted transaction id across its records."""
    return M.transactions_by_message(alert_messages(spark, tables_dir))


def transactions_by_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert id: every related transaction id across all messages."""
    return M.transactions_by_alert(alert_messages(spark, tables_dir))


def transactions_by_message_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per (message, alert), the message id dropped."""
    return M.transactions_by_message_alert(alert_messages(spark, tables_dir))


def pair_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each (alert, transaction) pair occurs."""
    return M.pair_multiplicity(alert_messages(spark, tables_dir))


def pair_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's statistics wrapped in a one-entry map for downstream messages."""
    return M.pair_messages(alert_messages(spark, tables_dir))


def explode_alert_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per relationship element, with its position."""
    return M.explode_relationships(alert_messages(spark, tables_dir))


def rank_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element with its transaction's rank, dense rank and their gap."""
    return M.rank_transactions(alert_messages(spark, tables_dir))


def transactions_by_rank_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert's transactions grouped by rank gap."""
    return M.transactions_by_rank_gap(alert_messages(spark, tables_dir))


def approx_transactions_per_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct transactions per alert, for alerts too large to list."""
    return M.approx_transactions_per_alert(alert_messages(spark, tables_dir))


def quarantine_mismatches(messages: DataFrame, dest: str) -> DataFrame:
    """Write the records whose two transaction lists disagree to ``dest``; return them."""
    M.alert_array_mismatches(messages).write.mode("errorifexists").parquet(dest)
    return messages.sparkSession.read.parquet(dest)


def alert_array_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert records whose alerted and related transaction lists disagree, quarantined."""
    dest = os.path.join(new_run_dir(spark, "alert-mismatches"), "quarantine")
    return quarantine_mismatches(alert_messages(spark, tables_dir), dest)


def case_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case record: the five-entry statistics map and the correlation id."""
    return C.case_stats(case_messages(spark, tables_dir))


def top_alerts_by_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 hottest alerts: exact element counts, estimated distinct transactions."""
    return M.top_alerts(alert_messages(spark, tables_dir), TOP_ALERTS)


def group_linked_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of alerts that share transactions, directly or through other alerts."""
    return M.linked_alerts(read_table(spark, tables_dir, "alert_messages"))
