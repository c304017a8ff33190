"""Change extraction jobs over the report store.

The one-off queries take a fixed window; :func:`incremental_extract` is the
scheduled job, which resumes after the last window recorded as done, writes
its output all at once, and records its status and window in the audit
tables.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrelay.operators import changes as X
from keyrelay.operators.changes import ChangeWindow, ExtractParams
from keyrelay.operators.flag_counts import count_changes, reconciled_reports, update_counts
from keyrelay.operators.history import report_history
from keyrelay.operators.upsert import merge_upsert
from keyrelay.sources.sinks import PartitionedVersionedTable, VersionedTable
from keyrelay.sources.tables import read_table, table_path
from keyrelay.sources.workspace import new_run_dir

REPORT_TABLES = ("report_version", "report_live", "report_attribute", "report_comment")
PARTY_TABLES = ("case_x_party", "party_live", "party_dim")

# The fixed window of the one-off extraction queries, both ends included.
DEFAULT_WINDOW = ChangeWindow(84_100_000_000, 84_200_000_000)
DEFAULT_PARAMS = ExtractParams(subcategory="STR", segment="PRV", comment_object_type=710001)
# The times between which party segments changed.
RECONCILED_TIMES = (dt.datetime(2025, 7, 1), dt.datetime(2026, 7, 1))
# Where the scheduled extraction starts when no window has been recorded as done.
FIRST_SCN = 84_000_000_000


def load_tables(spark: SparkSession, tables_dir: str,
                names=REPORT_TABLES + PARTY_TABLES) -> dict[str, DataFrame]:
    """The report-store tables the extraction reads."""
    return {n: read_table(spark, tables_dir, n) for n in names}


def current_party_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current parties flagged Y for the designated segment, else N."""
    return X.current_party_flags(read_table(spark, tables_dir, "party_dim"),
                                 DEFAULT_PARAMS.segment)


def case_party_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's parties resolved to their current flags."""
    return X.resolved_flags(load_tables(spark, tables_dir, PARTY_TABLES), DEFAULT_PARAMS.segment)


def mixed_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases whose parties carry both flag values."""
    return X.mixed_cases(case_party_flags(spark, tables_dir))


def reports_on_mixed_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live reports whose parent case is mixed."""
    return X.reports_on_cases(read_table(spark, tables_dir, "report_live"),
                              mixed_cases(spark, tables_dir))


def excluded_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports left out of the extraction: live reports on mixed cases."""
    return X.excluded_reports(read_table(spark, tables_dir, "report_live"),
                              case_party_flags(spark, tables_dir))


def report_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report versions of the subcategory changed in the window."""
    return X.version_changes(read_table(spark, tables_dir, "report_version"),
                             DEFAULT_WINDOW, DEFAULT_PARAMS.subcategory)


def report_live_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live reports of the subcategory changed in the window."""
    return X.live_changes(read_table(spark, tables_dir, "report_live"),
                          DEFAULT_WINDOW, DEFAULT_PARAMS.subcategory)


def attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute changes in the window, once per version of the subcategory."""
    return X.attribute_changes(read_table(spark, tables_dir, "report_attribute"),
                               read_table(spark, tables_dir, "report_version"),
                               DEFAULT_WINDOW, DEFAULT_PARAMS.subcategory)


def comment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live reports of the subcategory whose comments changed in the window."""
    return X.comment_changes(read_table(spark, tables_dir, "report_live"),
                             read_table(spark, tables_dir, "report_comment"),
                             DEFAULT_WINDOW, DEFAULT_PARAMS.subcategory,
                             DEFAULT_PARAMS.comment_object_type)


def union_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four change feeds in the window, repeats kept."""
    return X.all_changes(load_tables(spark, tables_dir, REPORT_TABLES), DEFAULT_WINDOW,
                         DEFAULT_PARAMS)


def extract_changed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report changes in the fixed window, except reports on mixed cases."""
    return X.extract_changes(load_tables(spark, tables_dir), DEFAULT_WINDOW, DEFAULT_PARAMS)


# The scheduled, resumable extraction -------------------------------------------------------

def resume_window(processing: DataFrame, tables: dict[str, DataFrame], object_name: str,
                  first_scn: int = FIRST_SCN) -> ChangeWindow:
    """From one past the last done window of ``object_name`` to the newest change.

    Failed and in-progress windows do not move the start.  A window that a
    stopped run recorded there is redone exactly, and later changes are left to
    the next run.  At most three one-row aggregates reach the driver.
    """
    windows = processing.filter(F.col("object") == F.lit(object_name))
    done = windows.filter(F.col("batch_status") == F.lit("DONE"))
    last = done.agg(F.max("batch_end_scn")).first()[0]
    lo = first_scn if last is None else last + 1
    stopped = windows.filter((F.col("batch_status") == F.lit("IN_PROGRESS"))
                             & (F.col("batch_scn") == F.lit(lo)))
    recorded = stopped.agg(F.max("batch_end_scn")).first()[0]
    if recorded is not None:
        return ChangeWindow(lo, recorded)
    newest = X.union_changes(*[tables[n].select(F.col("scn").cast("bigint").alias("scn"))
                               for n in REPORT_TABLES])
    hi = newest.agg(F.max("scn")).first()[0]
    return ChangeWindow(lo, hi if hi is not None else lo - 1)


def _status_row(spark: SparkSession, job_id: str, object_name: str, status: str,
                error: str | None, start: dt.datetime, end: dt.datetime | None) -> DataFrame:
    return spark.createDataFrame(
        [(job_id, object_name, status, error, start, end)],
        "job_id string, object string, status string, error string, "
        "start_time timestamp, end_time timestamp")


def record_job_status(jobs: VersionedTable, row: DataFrame) -> None:
    """Upsert one status row (one job and object) into the execution audit table."""
    jobs.publish(merge_upsert(jobs.read(), row, ["job_id", "object"], source_unique=True),
                 note="job status")


OUTPUT_SCHEMA = "report_rk bigint, valid_from timestamp_ntz, window string"


def extract_output(spark: SparkSession, root: str) -> PartitionedVersionedTable:
    """The extraction output, one partition per window, named by its first change number."""
    return PartitionedVersionedTable(spark, root, "window", OUTPUT_SCHEMA)


def record_windows(processing: VersionedTable, windows: DataFrame, job_id: str,
                   object_name: str, status: str) -> None:
    """Add change-number windows (``lo, hi``) of a run to the processing table."""
    rows = windows.select(
        F.lit(job_id).alias("job_id"), F.lit(object_name).alias("object"),
        F.col("lo").alias("batch_scn"), F.col("hi").alias("batch_end_scn"),
        F.lit(status).alias("batch_status"))
    processing.publish(processing.read().unionByName(rows), note=f"windows {status}")


def incremental_extract(spark: SparkSession, tables: dict[str, DataFrame],
                        job_execution: VersionedTable, processing: VersionedTable,
                        output: PartitionedVersionedTable, job_id: str,
                        object_name: str = "report",
                        params: ExtractParams = DEFAULT_PARAMS) -> tuple[ChangeWindow, DataFrame]:
    """Extract the changes since the last done window and record the run.

    Order of effects: job status RUNNING; the window recorded as IN_PROGRESS;
    its output published all at once as its own partition of ``output``; the
    window recorded as DONE; job status SUCCEEDED.  On any error the status
    becomes FAILED and the error is raised again.  Wherever a run stops, the
    next one redoes exactly the recorded window and publishes a new version of
    the same partition, which replaces whatever the stopped run left.  A window with nothing new
    (``lo > hi``) publishes nothing.  Returns the window and its rows.
    """
    start = dt.datetime.now(dt.timezone.utc)
    record_job_status(job_execution, _status_row(spark, job_id, object_name, "RUNNING",
                                                 None, start, None))
    try:
        window = resume_window(processing.read(), tables, object_name)
        label = str(window.lo)
        if window.lo > window.hi:
            result = spark.createDataFrame([], "report_rk bigint, valid_from timestamp_ntz")
        else:
            bounds = spark.createDataFrame([(window.lo, window.hi)], "lo bigint, hi bigint")
            record_windows(processing, bounds, job_id, object_name, "IN_PROGRESS")
            output.publish(label, X.extract_changes(tables, window, params)
                           .withColumn("window", F.lit(label)), note=label)
            result = output.read_partition(label).drop("window")
            record_windows(processing, bounds, job_id, object_name, "DONE")
    except Exception as exc:
        record_job_status(job_execution, _status_row(
            spark, job_id, object_name, "FAILED", repr(exc), start,
            dt.datetime.now(dt.timezone.utc)))
        raise
    record_job_status(job_execution, _status_row(
        spark, job_id, object_name, "SUCCEEDED", None, start, dt.datetime.now(dt.timezone.utc)))
    return window, result


def incremental_report_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run over the given tables, with its own copy of the audit tables."""
    run = new_run_dir(spark, "incremental-extract")
    audit = {n: VersionedTable.create(spark, os.path.join(run, n),
                                      initial_path=table_path(tables_dir, n))
             for n in ("job_execution", "processing_information")}
    output = extract_output(spark, os.path.join(run, "report_extract"))
    job_id = f"extract-{uuid.uuid4().hex[:12]}"
    _, result = incremental_extract(spark, load_tables(spark, tables_dir),
                                    audit["job_execution"], audit["processing_information"],
                                    output, job_id)
    return result


def recover_missed_changes(tables: dict[str, DataFrame], processing: VersionedTable,
                           output: PartitionedVersionedTable, job_id: str,
                           object_name: str = "report",
                           params: ExtractParams = DEFAULT_PARAMS) -> DataFrame:
    """Extract the changes that lie in no finished window, then record their ranges as DONE.

    The output is published all at once.  A run that stops before recording the
    ranges is redone, and its output replaced; after a complete run nothing is missed.
    """
    missed = X.missed_ranges(processing.read(), object_name, FIRST_SCN).checkpoint()
    first = missed.agg(F.min("lo")).first()[0]
    label = f"missed-{first}"
    if first is not None:
        output.publish(label, X.extract_changes_in(tables, missed, params)
                       .withColumn("window", F.lit(label)), note=label)
        record_windows(processing, missed, job_id, object_name, "DONE")
    return output.read_partition(label).drop("window")


def extract_missed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report changes that the scheduled extraction passed over."""
    run = new_run_dir(spark, "missed-changes")
    processing = VersionedTable.create(spark, os.path.join(run, "processing_information"),
                                       initial_path=table_path(tables_dir, "processing_information"))
    return recover_missed_changes(load_tables(spark, tables_dir), processing,
                                  extract_output(spark, os.path.join(run, "report_extract")),
                                  f"recover-{uuid.uuid4().hex[:12]}")


def processed_window_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Done change-number windows that skip or repeat change numbers after the
    previous done window of the same object."""
    return X.window_gaps(read_table(spark, tables_dir, "processing_information"))


def rebuild_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's version and attribute values in force at every time something changed."""
    return report_history(read_table(spark, tables_dir, "report_version"),
                          read_table(spark, tables_dir, "report_attribute"))


def reconcile_excluded_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports to deliver or withhold since party segments changed their cases.

    The counts behind the mixed cases are built for the first time and then brought
    to the second from the changed party rows only.
    """
    counts = os.path.join(new_run_dir(spark, "mixed-cases"), "flag_counts")
    parties = [read_table(spark, tables_dir, t) for t in ("party_dim", "party_live", "case_x_party")]
    since = None
    for until in RECONCILED_TIMES:
        changes = count_changes(*parties, since, until, DEFAULT_PARAMS.segment)
        touched = update_counts(counts, changes, until)
        since = until
    return reconciled_reports(read_table(spark, tables_dir, "report_live"), touched,
                              DEFAULT_PARAMS.subcategory)
