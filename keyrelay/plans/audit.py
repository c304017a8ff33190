"""Audit-table jobs: batch statistics, job status, execution summaries.

The job tables are :class:`VersionedTable` s, so every upsert or schema
change is published all at once; the statistics table is partitioned by batch id,
and an upsert rewrites only the batches it touches.  Upserts reject a source
that repeats a key, never match NULL keys, and are idempotent: replaying a
batch adds no rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrelay.functions import audit as A
from keyrelay.operators import case_stats as C
from keyrelay.operators import messages as M
from keyrelay.operators.schedules import picked_up, successful_runs
from keyrelay.operators.upsert import merge_upsert, read_partitioned, upsert_partitions
from keyrelay.sources.sinks import VersionedTable, append_rows, evolve_schema, path_exists
from keyrelay.sources.tables import read_table, table_path
from keyrelay.sources.workspace import materialize, new_run_dir

UTC = dt.timezone.utc

# The scheduler batch the statistics are recorded for.
BATCH_ID = "run-00-0000001-202603010000"
BATCH_START = dt.datetime(2026, 3, 1, tzinfo=UTC)
EVENT, ALERT_EVENT = "CASE", "ALERT"
RECORD_POSITION = ["topic", "partition", "offset"]
STATS_KEYS = ["batch_id", "processing_id", "event"]
STATS_COLUMNS = ["stats", "correlation_Id", "batch_start_time", "batch_end_time",
                 "batch_id", "processing_id", "event"]
STATS_SCHEMA = ("stats map<string,string>, correlation_Id string, batch_start_time timestamp, "
                "batch_end_time timestamp, batch_id string, processing_id string, event string")

# Party type whose runs name the object with a suffix.
SUFFIXED_PARTY_TYPES = ("premier_private",)
# Start time recorded for jobs found in progress.
JOB_START = dt.datetime(2026, 7, 1, tzinfo=UTC)

SUMMARY_COLUMNS = ["job_id", "object", "batch_scn", "batch_end_scn", "start_time", "end_time",
                   "batch_status"]


def _versioned(spark: SparkSession, tables_dir: str, run: str, name: str) -> VersionedTable:
    return VersionedTable.create(spark, os.path.join(run, name),
                                 initial_path=table_path(tables_dir, name))


# Batch statistics ------------------------------------------------------------------------

def stamped(stats: DataFrame, batch_id: str = BATCH_ID, batch_start: dt.datetime = BATCH_START,
            event: str = EVENT) -> DataFrame:
    """Statistics with batch columns and a processing id of (topic, partition, offset)."""
    return A.stamp_batch(stats, batch_id, batch_start, event).withColumn(
        "processing_id", A.record_id(*map(F.col, RECORD_POSITION))).select(*STATS_COLUMNS)


def stamped_case_stats(messages: DataFrame, batch_id: str = BATCH_ID,
                       batch_start: dt.datetime = BATCH_START, event: str = EVENT) -> DataFrame:
    """Case statistics of every record, stamped for one scheduler batch."""
    return stamped(C.case_stats(messages, extra=RECORD_POSITION), batch_id, batch_start, event)


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); rows sharing these are copies."""
    return messages.dropDuplicates(RECORD_POSITION)


def upsert_batch_stats(table: str, source: DataFrame) -> None:
    """Upsert statistics into the table at ``table``, rewriting only the batches they belong to."""
    upsert_partitions(table, source, STATS_KEYS, "batch_id")


def read_batch_stats(spark: SparkSession, table: str) -> DataFrame:
    """All recorded statistics; no rows before the first upsert."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], STATS_SCHEMA)
    stored = read_partitioned(spark, table, "batch_id")
    return stored.select(*STATS_COLUMNS, *(c for c in stored.columns if c not in STATS_COLUMNS))


def stamp_case_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case statistics with batch columns and a repeatable processing id."""
    return stamped_case_stats(read_table(spark, tables_dir, "case_messages"))


def _record_twice(table: str, stats: DataFrame) -> None:
    """Upsert stamped statistics, then replay them, which adds nothing.

    The source is written once for both upserts and their checks.
    """
    source = materialize(stats, "batch_stats_source")
    upsert_batch_stats(table, source)
    upsert_batch_stats(table, source)


def _case_batch_table(spark: SparkSession, tables_dir: str) -> str:
    """A fresh audit table with one batch of case statistics."""
    table = os.path.join(new_run_dir(spark, "batch-stats"), "stats")
    cases = read_table(spark, tables_dir, "case_messages")
    # Copies of a record are removed once its arrays are reduced to their sizes.
    _record_twice(table, stamped(distinct_records(C.case_stats(cases, extra=RECORD_POSITION))))
    return table


def record_case_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One batch of case statistics upserted into a fresh audit table, and replayed."""
    return read_batch_stats(spark, _case_batch_table(spark, tables_dir))


def record_alert_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert statistics upserted, and replayed, beside the batch's case statistics."""
    table = _case_batch_table(spark, tables_dir)
    alerts = read_table(spark, tables_dir, "alert_messages")
    _record_twice(table, stamped(distinct_records(
        M.alert_message_stats(alerts, extra=RECORD_POSITION)), event=ALERT_EVENT))
    return read_batch_stats(spark, table)


def stats_by_run(messages: DataFrame, jobs: DataFrame, object_name: str = "case") -> DataFrame:
    """Case statistics of every record, stamped with the scheduler run that picked it up.

    That is the first successful run of ``object_name`` that starts at or after the
    record's time; records later than every start are left out.
    """
    records = distinct_records(C.case_stats(messages, extra=[*RECORD_POSITION, "timestamp"]))
    found = picked_up(records, "timestamp", successful_runs(jobs, object_name))
    return found.select(
        "stats", "correlation_Id", F.col("run_start").alias("batch_start_time"),
        F.current_timestamp().alias("batch_end_time"), F.col("job_id").alias("batch_id"),
        A.record_id(*map(F.col, RECORD_POSITION)).alias("processing_id"),
        F.lit(EVENT).alias("event"))


def backfill_case_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case statistics of all past runs upserted at once, and replayed, beside a recorded batch."""
    table = _case_batch_table(spark, tables_dir)
    _record_twice(table, stats_by_run(read_table(spark, tables_dir, "case_messages"),
                                      read_table(spark, tables_dir, "job_execution")))
    return read_batch_stats(spark, table)


# Job execution tables ------------------------------------------------------------------------

def add_columns(table: VersionedTable, new_fields: dict[str, str]) -> bool:
    """Add missing nullable columns; publishes only when a column was missing."""
    current = table.read()
    if all(n in current.columns for n in new_fields):
        return False
    table.publish(evolve_schema(current, new_fields), note="add columns")
    return True


def add_audit_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widen the execution audit table by ``new_column_name``; a repeat changes nothing."""
    table = _versioned(spark, tables_dir, new_run_dir(spark, "add-column"), "job_execution")
    add_columns(table, {"new_column_name": "string"})
    add_columns(table, {"new_column_name": "string"})
    return table.read()


def qualify_object_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audited object named with its party-type suffix where designated."""
    jobs = read_table(spark, tables_dir, "job_execution")
    return jobs.select("job_id", "object", "party_type", A.qualified_object_name(
        F.col("object"), F.col("party_type"), SUFFIXED_PARTY_TYPES).alias("object_name"))


def in_progress_updates(processing: DataFrame, start: dt.datetime = JOB_START) -> DataFrame:
    """One RUNNING status per distinct (job, object) with a window in progress."""
    return (processing.filter((F.col("batch_status") == F.lit("IN_PROGRESS"))
                              & F.col("object").isNotNull())
            .select("job_id", "object").distinct()
            .select("job_id", "object", F.lit("RUNNING").alias("status"),
                    F.lit(None).cast("string").alias("error"),
                    F.lit(start).cast("timestamp").alias("start_time")))


def upsert_job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the start of in-progress jobs in the execution audit table."""
    table = _versioned(spark, tables_dir, new_run_dir(spark, "job-status"), "job_execution")
    updates = in_progress_updates(read_table(spark, tables_dir, "processing_information"))
    target = table.read()
    table.publish(merge_upsert(target, updates, ["job_id", "object"]).select(*target.columns),
                  note="job status")
    return table.read()


def join_executions(jobs: DataFrame, processing: DataFrame) -> DataFrame:
    """Job runs joined to their processed windows on (job, object); inner, NULLs never match."""
    p = processing.select("job_id", "object", "batch_scn", "batch_end_scn", "batch_status")
    j = jobs.select("job_id", "object", "start_time", "end_time")
    return p.join(j, ["job_id", "object"], "inner").select(*SUMMARY_COLUMNS)


def consolidate_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a fresh execution summary table by appending the joined rows."""
    dest = os.path.join(new_run_dir(spark, "summary"), "execution_summary")
    joined = join_executions(read_table(spark, tables_dir, "job_execution"),
                             read_table(spark, tables_dir, "processing_information"))
    append_rows(joined, dest, SUMMARY_COLUMNS)
    return spark.read.parquet(dest)


def execution_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed time of each job run and object."""
    jobs = read_table(spark, tables_dir, "job_execution")
    return jobs.select("job_id", "object", "status",
                       A.elapsed(F.col("start_time"), F.col("end_time")).alias("elapsed"))


def unmatched_execution_rows(jobs: DataFrame, processing: DataFrame) -> DataFrame:
    """Rows of either audit table with no partner on (job, object), as the
    execution summary's inner join drops them; NULL keys never match."""
    keys = ["job_id", "object"]
    j, p = jobs.select(*keys), processing.select(*keys)
    return (j.join(p, keys, "left_anti").select(F.lit("job_execution").alias("side"), *keys)
            .unionByName(p.join(j, keys, "left_anti")
                         .select(F.lit("processing_information").alias("side"), *keys)))


def unmatched_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job runs without a processed window, and windows without a job run."""
    return unmatched_execution_rows(read_table(spark, tables_dir, "job_execution"),
                                    read_table(spark, tables_dir, "processing_information"))


# End time standing for a run still in progress when ordering runs by recency.
STILL_RUNNING = dt.datetime(9999, 12, 31, tzinfo=UTC)


def latest_runs(jobs: DataFrame) -> DataFrame:
    """Per (job, object), its latest run: greatest start time, then end time (a run
    without an end counts as latest), then status text; with the status trimmed
    and upper-cased so that old clients' spellings agree.

    One ``max_by`` aggregate, combined map-side, so a job with many runs costs
    no more than others.
    """
    run = F.struct("party_type", "status", "error", "start_time", "end_time")
    recency = F.struct(F.col("start_time"),
                       F.coalesce(F.col("end_time"), F.lit(STILL_RUNNING).cast("timestamp")),
                       F.col("status"))
    latest = jobs.groupBy("job_id", "object").agg(F.max_by(run, recency).alias("r"))
    return latest.select("job_id", "object", "r.party_type", "r.status",
                         F.upper(F.trim(F.col("r.status"))).alias("status_normalized"),
                         "r.start_time", "r.end_time")


def latest_job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run of each job and object, with its status normalised."""
    return latest_runs(read_table(spark, tables_dir, "job_execution"))
