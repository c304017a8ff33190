"""Structured Streaming jobs over the decoded alert and case topics.

The per-record statistics are stateless projections, so the batch operators
run unchanged on a stream and append to a Parquet sink; the file sink's
commit log and the query checkpoint make a stop and restart lose or repeat
nothing.  No watermark is set: late records are processed like any other.

Running per-alert transaction lists are kept as Spark streaming state of
(alert, transaction) counts, never as per-alert lists, so a hot alert's
state is spread over the state store's partitions.  Each micro-batch
appends the pairs it changed, with their new running totals, to a pair
log partitioned by micro-batch; totals only grow, so replaying a
micro-batch after a failure re-appends the same totals and the result, read
as the largest total per pair, is unchanged.  Compaction folds the logged
micro-batches into a versioned snapshot of totals, after which readers
skip the folded partitions.

Batch statistics and current case versions are appended per micro-batch to a
log and reduced to the newest row per key when read, so a micro-batch costs
its own size only, and one that is replayed after a failure changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrelay.operators import case_stats as C
from keyrelay.operators import messages as M
from keyrelay.plans import audit as A
from keyrelay.sources.sinks import VersionedTable
from keyrelay.sources.tables import ALERT_MESSAGES_SCHEMA, CASE_MESSAGES_SCHEMA
from keyrelay.sources.workspace import new_run_dir

RECORD_POSITION = A.RECORD_POSITION


def read_topic(spark: SparkSession, folder: str, table: str, schema: str,
               files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``.

    ``<table>*.parquet`` may name single files, folders of part files or both.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(os.path.join(folder, f"{table}*.parquet"))


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available, appending to a Parquet sink, then stop."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_message_transaction_stats_to(spark: SparkSession, folder: str,
                                        run_dir: str) -> DataFrame:
    """Stream per-record transaction statistics into a sink under ``run_dir``."""
    stream = read_topic(spark, folder, "alert_messages", ALERT_MESSAGES_SCHEMA)
    out = M.message_transaction_stats(stream, extra=RECORD_POSITION)
    run_to_sink(out, os.path.join(run_dir, "sink"), os.path.join(run_dir, "checkpoint"))
    return spark.read.parquet(os.path.join(run_dir, "sink"))


def stream_message_alert_stats_to(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    """Stream per-record alert statistics into a sink under ``run_dir``."""
    stream = read_topic(spark, folder, "alert_messages", ALERT_MESSAGES_SCHEMA)
    out = M.message_alert_stats(stream, extra=RECORD_POSITION)
    run_to_sink(out, os.path.join(run_dir, "sink"), os.path.join(run_dir, "checkpoint"))
    return spark.read.parquet(os.path.join(run_dir, "sink"))


def stream_alert_array_mismatches_to(spark: SparkSession, folder: str,
                                     run_dir: str) -> DataFrame:
    """The alert validation run continuously: mismatching records go to a quarantine sink."""
    stream = read_topic(spark, folder, "alert_messages", ALERT_MESSAGES_SCHEMA)
    sink = os.path.join(run_dir, "quarantine")
    run_to_sink(M.alert_array_mismatches(stream), sink, os.path.join(run_dir, "checkpoint"))
    return spark.read.parquet(sink)


def stream_case_stats_to(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    """Stream per-record case statistics into a sink under ``run_dir``."""
    stream = read_topic(spark, folder, "case_messages", CASE_MESSAGES_SCHEMA)
    out = C.case_stats(stream, extra=RECORD_POSITION)
    run_to_sink(out, os.path.join(run_dir, "sink"), os.path.join(run_dir, "checkpoint"))
    return spark.read.parquet(os.path.join(run_dir, "sink"))


# Running per-alert lists --------------------------------------------------------------

def running_pair_counts(messages: DataFrame) -> DataFrame:
    """Streaming state: elements and non-null ids per (alert, transaction)."""
    elements = M.explode_relationships(messages)
    return elements.groupBy("alertId", "transactionId").agg(
        F.count("transactionId").cast("bigint").alias("n"))


def run_pair_log(stream: DataFrame, pair_log: str, checkpoint: str) -> None:
    """Append each micro-batch's changed pairs and running totals to ``pair_log``,
    partitioned by micro-batch (``epoch``)."""
    def append(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch).cast("bigint"))
         .write.mode("append").partitionBy("epoch").parquet(pair_log))

    query = (running_pair_counts(stream).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(append).trigger(availableNow=True).start())
    query.awaitTermination()


PAIR_SCHEMA = "alertId string, transactionId string, n bigint"


def _compacted_upto(compacted: VersionedTable | None) -> int:
    """The newest epoch folded into ``compacted`` (-1 when none is)."""
    if compacted is None or not compacted.exists():
        return -1
    note = compacted.current().note
    return int(note) if note and note.lstrip("-").isdigit() else -1


def current_pair_totals(spark: SparkSession, pair_log: str,
                        compacted: VersionedTable | None = None) -> DataFrame:
    """The largest running total per (alert, transaction): the compacted
    snapshot plus the log's newer epochs, which partition pruning selects."""
    upto = _compacted_upto(compacted)
    recent = spark.read.parquet(pair_log).filter(F.col("epoch") > F.lit(upto))
    parts = recent.select("alertId", "transactionId", "n")
    if upto >= 0:
        parts = compacted.read().select("alertId", "transactionId", "n").unionByName(parts)
    return parts.groupBy("alertId", "transactionId").agg(F.max("n").alias("n"))


def compact_pair_log(spark: SparkSession, pair_log: str, compacted: VersionedTable) -> int:
    """Fold every logged epoch into ``compacted``; return the newest epoch folded.

    The log itself is left as it is (its old epochs are no longer read), so
    retention of old epochs is a storage policy, not a job step.
    """
    done = _compacted_upto(compacted)
    newest = spark.read.parquet(pair_log).agg(F.max("epoch")).first()[0]
    if newest is None or newest <= done:
        return done
    compacted.publish(current_pair_totals(spark, pair_log, compacted), note=str(newest))
    return newest


def lists_from_pair_log(spark: SparkSession, pair_log: str,
                        compacted: VersionedTable | None = None) -> DataFrame:
    """Per alert: every non-null transaction id as a sorted multiset, and its size."""
    pairs = current_pair_totals(spark, pair_log, compacted).withColumnRenamed("n", "__n")
    entries = F.collect_list(F.when(F.col("__n") > 0, F.struct(
        F.col("transactionId").alias("v"), F.col("__n").alias("n"))))
    grouped = pairs.groupBy("alertId").agg(entries.alias("__e"),
                                           F.sum("__n").cast("bigint").alias("txn_count"))
    expanded = F.flatten(F.transform(F.array_sort(F.col("__e")),
                                     lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return grouped.select("alertId", expanded.alias("transactionIds"), "txn_count")


def stream_transactions_by_alert_to(spark: SparkSession, folder: str, run_dir: str,
                                    compact: bool = True,
                                    files_per_trigger: int | None = None) -> DataFrame:
    """Run the per-alert state over everything available, fold the log, and
    return the per-alert lists."""
    stream = read_topic(spark, folder, "alert_messages", ALERT_MESSAGES_SCHEMA,
                        files_per_trigger)
    pair_log = os.path.join(run_dir, "pair_log")
    run_pair_log(stream, pair_log, os.path.join(run_dir, "checkpoint"))
    compacted = VersionedTable.ensure(spark, os.path.join(run_dir, "pair_totals"), PAIR_SCHEMA)
    if compact:
        compact_pair_log(spark, pair_log, compacted)
    return lists_from_pair_log(spark, pair_log, compacted)


# Newest row per key ----------------------------------------------------------------------------

def newest(rows: DataFrame, keys: list[str], recency: list[str]) -> DataFrame:
    """The row of each key that is greatest by ``recency`` (NULL counts as lowest)."""
    others = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*recency)).alias("r")).select(
        *[F.col(c) if c in keys else F.col("r")[c].alias(c) for c in rows.columns])


def run_newest_log(stream: DataFrame, reduce_batch, log: str, checkpoint: str) -> None:
    """Append ``reduce_batch`` of each micro-batch to the Parquet table ``log``."""
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, _: reduce_batch(batch).write.mode("append").parquet(log))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_batch_stats(spark: SparkSession, folder: str, run_dir: str, batch_id: str = A.BATCH_ID,
                       batch_start=A.BATCH_START, event: str = A.EVENT,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Record stamped case statistics as they arrive; the statistics table under ``run_dir``."""
    def stats(batch: DataFrame) -> DataFrame:
        return A.stamped(A.distinct_records(C.case_stats(batch, extra=RECORD_POSITION)),
                         batch_id, batch_start, event)

    log = os.path.join(run_dir, "stats")
    run_newest_log(read_topic(spark, folder, "case_messages", CASE_MESSAGES_SCHEMA,
                              files_per_trigger), stats, log, os.path.join(run_dir, "checkpoint"))
    return newest(spark.read.schema(A.STATS_SCHEMA).parquet(log), A.STATS_KEYS, ["batch_end_time"])


CASE_RECENCY = ["case_version", "record_time", *RECORD_POSITION]
CURRENT_CASE_SCHEMA = ("case_id string, case_version int, topic string, partition int, "
                       "offset bigint, record_time timestamp, stats map<string,string>, "
                       "correlation_Id string")


def current_cases(messages: DataFrame) -> DataFrame:
    """The newest record of each case: its statistics, version and place in the topic."""
    records = messages.filter(F.col("value.fcCase.caseId").isNotNull())
    return newest(C.case_stats(records, extra=[
        F.col("value.fcCase.caseId").alias("case_id"),
        F.col("value.fcCase.caseVersion").alias("case_version"), *RECORD_POSITION,
        F.col("timestamp").alias("record_time")]), ["case_id"], CASE_RECENCY)


def stream_current_cases_to(spark: SparkSession, folder: str, run_dir: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Keep every case's newest version under ``run_dir``, in whatever order records arrive.

    The greatest version counts, then the latest record, so a late message
    replaces older versions only.
    """
    log = os.path.join(run_dir, "cases")
    run_newest_log(read_topic(spark, folder, "case_messages", CASE_MESSAGES_SCHEMA,
                              files_per_trigger), current_cases, log,
                   os.path.join(run_dir, "checkpoint"))
    rows = newest(spark.read.schema(CURRENT_CASE_SCHEMA).parquet(log), ["case_id"], CASE_RECENCY)
    return rows.select("case_id", "stats", "correlation_Id", "record_time")


# Entry points over a folder of tables ----------------------------------------------------------

def stream_message_transaction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction statistics stream over the alert topic, in a fresh run folder."""
    return stream_message_transaction_stats_to(spark, tables_dir,
                                               new_run_dir(spark, "stream-txn-stats"))


def stream_message_alert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert statistics stream over the alert topic, in a fresh run folder."""
    return stream_message_alert_stats_to(spark, tables_dir,
                                         new_run_dir(spark, "stream-alert-stats"))


def stream_alert_array_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert validation stream, in a fresh run folder."""
    return stream_alert_array_mismatches_to(spark, tables_dir,
                                            new_run_dir(spark, "stream-mismatches"))


def stream_case_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case statistics stream over the case topic, in a fresh run folder."""
    return stream_case_stats_to(spark, tables_dir, new_run_dir(spark, "stream-case-stats"))


def stream_transactions_by_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-alert lists over the alert topic, in a fresh run folder."""
    return stream_transactions_by_alert_to(spark, tables_dir,
                                           new_run_dir(spark, "stream-by-alert"))


def stream_record_case_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch statistics recorded as case messages arrive, in a fresh audit table."""
    return stream_batch_stats(spark, tables_dir, new_run_dir(spark, "stream-batch-stats"))


def stream_current_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case's newest version from the case topic, in a fresh run folder."""
    return stream_current_cases_to(spark, tables_dir, new_run_dir(spark, "stream-cases"))
