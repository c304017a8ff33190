"""Jobs over the party table ``case_party``: reports, counts and guarded rewrites.

Each function takes a session and the folder holding the tables
(``<tables_dir>/case_party.parquet``) and returns a DataFrame.  Jobs that
write keep their backups, work sets and new snapshots in a fresh folder
under the session's shared checkpoint folder; the input table itself is
never modified, it is version 0 of the job's :class:`VersionedTable`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyrelay.functions import json_doc as J
from keyrelay.operators import party_docs as P
from keyrelay.operators import relocation as R
from keyrelay.operators import snapshots as S
from keyrelay.operators import work_sets as W
from keyrelay.operators.samples import draw_sample
from keyrelay.plans import relocate as jobs
from keyrelay.sources.bucketed import keep_bucketed
from keyrelay.sources.increments import back_up_changes, last_run, stored_changes
from keyrelay.sources.sinks import VersionedTable, backup_snapshot
from keyrelay.sources.tables import read_table, table_path
from keyrelay.sources.workspace import materialize, new_run_dir

TABLE = "case_party"
BATCH_SIZE = 10_000
BACKUP_BATCH_SIZE = 100_000
RESUMABLE_BATCH_SIZE = 1_000
SAMPLE_ROWS = 10
PREVIEW_ROWS = 100
# Conflicts of each relationship type that people review, and what their draw depends on.
REVIEWED_ROWS, REVIEW_SEED = 50, "20260301"


def party_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The party table."""
    return read_table(spark, tables_dir, TABLE)


def versioned_party_table(spark: SparkSession, tables_dir: str, job: str) -> VersionedTable:
    """A fresh versioned table for ``job`` whose version 0 is the input table."""
    root = os.path.join(new_run_dir(spark, job), TABLE)
    return VersionedTable.create(spark, root, initial_path=table_path(tables_dir, TABLE))


def _one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(values.values())], schema)


# Per-row fields and document checks ------------------------------------------------

def party_name_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: does each document have the party name, and its text and JSON value."""
    return P.key_fields(party_table(spark, tables_dir))


def set_party_name_in_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: the target with the source's party name set, other keys kept."""
    return R.set_key_preview(party_table(spark, tables_dir))


def drop_party_name_from_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: the source without the party name key."""
    return R.drop_key_preview(party_table(spark, tables_dir))


def validate_documents(df: DataFrame, quarantine_path: str,
                       spec: P.KeySpec = P.PARTY_NAME) -> tuple[DataFrame, dict[str, int]]:
    """Classify both documents of each row and quarantine rows that cannot be
    edited safely (all columns, to ``quarantine_path``).

    Only the quarantined rows are written; the rows per status are counted
    by an observation during that write, so the check costs one pass.  The
    returned per-row statuses are computed again when they are read.
    """
    bad = (J.STATUS_MALFORMED, J.STATUS_NOT_OBJECT, J.STATUS_DUPLICATE_KEY)
    classified = J.with_statuses(df, {"__d": spec.source, "__p": spec.target})
    statuses = (J.STATUS_NULL, J.STATUS_OBJECT, *bad)
    obs = Observation("document-status")
    observed = classified.observe(obs, *[
        F.count_if(F.col(c) == F.lit(st)).cast("bigint").alias(f"{side}:{st}")
        for c, side in (("__d", "details_status"), ("__p", "profile_status"))
        for st in statuses])
    # The observation sits between the classifying projection and this filter,
    # so the filter cannot be pushed below it and the statuses are computed once.
    unsafe = F.col("__d").isin(*bad) | F.col("__p").isin(*bad)
    observed.filter(unsafe).select(*df.columns).write.mode("errorifexists").parquet(
        quarantine_path)
    counts = {k: int(v) for k, v in obs.get.items()}
    return P.document_statuses(df, spec), counts


def validate_case_party_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row, the status of both documents; unsafe rows are quarantined."""
    run = new_run_dir(spark, "validate")
    statuses, _ = validate_documents(party_table(spark, tables_dir),
                                     os.path.join(run, "quarantine"))
    return statuses


# Row reports ---------------------------------------------------------------------------

def rows_needing_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the fill-only copy would change, all columns as stored."""
    return P.rows_needing_fill(party_table(spark, tables_dir))


def rows_needing_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the overwriting copy would change, with both party names."""
    return P.rows_needing_sync(party_table(spark, tables_dir))


def rows_in_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose target already holds the source's party name text."""
    return P.rows_in_sync(party_table(spark, tables_dir))


def rows_in_conflict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflict report: both documents carry the party name, with different values."""
    return P.rows_in_conflict(party_table(spark, tables_dir))


def sample_pending_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows that still need the fill-only copy, for inspection."""
    return P.sample_rows(P.rows_needing_fill(party_table(spark, tables_dir)), SAMPLE_ROWS,
                         ["row_id"])


def preview_sync_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the overwriting copy on up to 100 pending rows; nothing is written."""
    return R.preview_changes(party_table(spark, tables_dir), n=PREVIEW_ROWS)


def preview_fill_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the fill-only copy: every row it would change, before and after."""
    return R.preview_fill(party_table(spark, tables_dir))


# Counts -------------------------------------------------------------------------------

def pending_fill_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows the fill-only copy would still change."""
    return P.pending_count(party_table(spark, tables_dir), policy="fill")


def pending_sync_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows the overwriting copy would still change."""
    return P.pending_count(party_table(spark, tables_dir), policy="sync")


def key_presence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows holding the party name in the source and in the target."""
    return P.key_presence_counts(party_table(spark, tables_dir))


def any_pending_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any row still needs the fill-only copy: the exit test of a loop.

    Read unspread, since the scan stops at the first qualifying row.
    """
    return P.any_pending(read_table(spark, tables_dir, TABLE), policy="fill")


def in_sync_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows already hold the same party name in both documents."""
    return P.in_sync_count(party_table(spark, tables_dir))


# Backups -------------------------------------------------------------------------------

def count_pair(original: DataFrame, backup: DataFrame) -> DataFrame:
    """One row: ``original_count`` and ``backup_count``, from one aggregate over
    a tagged union (no join of the two tables)."""
    tagged = (original.select(F.lit(1).alias("o"), F.lit(0).alias("b"))
              .unionByName(backup.select(F.lit(0).alias("o"), F.lit(1).alias("b"))))
    return tagged.agg(F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("original_count"),
                      F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("backup_count"))


def backup_and_check(spark: SparkSession, live: DataFrame, dest: str) -> tuple[DataFrame, dict]:
    """Snapshot ``live`` to ``dest`` unless a backup exists, then compare counts."""
    written = backup_snapshot(live, dest)
    backup = spark.read.parquet(dest)
    counts = count_pair(live, backup).first().asDict()
    return backup, {"written": written, **counts}


def backup_case_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backup after snapshotting the party table (kept if one already exists)."""
    dest = os.path.join(new_run_dir(spark, "backup"), "case_party_backup")
    backup, _ = backup_and_check(spark, party_table(spark, tables_dir), dest)
    return backup


def back_up_party_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The party rows added, changed or removed since the last backup, stored as an increment.

    The backup folder starts from the last backup, which stays as it is.  A second run
    right after the first finds nothing to store.
    """
    store = os.path.join(new_run_dir(spark, "party-increments"), TABLE)
    back_up_changes(read_table(spark, tables_dir, "case_party_backup"), store)
    first = last_run(spark, store)
    live = party_table(spark, tables_dir)
    for _ in range(2):
        back_up_changes(live, store)
    return stored_changes(spark, store, first + 1).select(
        "row_id", "change", *(c for c in live.columns if c != "row_id"))


def verify_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the party table and of a fresh backup of it."""
    live = party_table(spark, tables_dir)
    dest = os.path.join(new_run_dir(spark, "verify"), "case_party_backup")
    backup, _ = backup_and_check(spark, live, dest)
    return count_pair(live, backup)


# Rewrites --------------------------------------------------------------------------------

def fill_party_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-only copy of the party name; existing target values win."""
    table = versioned_party_table(spark, tables_dir, "fill")
    jobs.fill(table)
    return table.read()


def sync_party_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwriting copy of the party name; the source wins."""
    table = versioned_party_table(spark, tables_dir, "sync")
    jobs.sync(table)
    return table.read()


def undo_party_name_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back out a copy: drop the party name from targets that equal the source."""
    table = versioned_party_table(spark, tables_dir, "undo")
    jobs.undo(table)
    return table.read()


def cleanup_source_party_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After relocation, drop the party name from every source document."""
    table = versioned_party_table(spark, tables_dir, "cleanup")
    jobs.cleanup(table)
    return table.read()


def cleanup_source_if_copied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe cleanup: drop the source party name only where the target holds it."""
    table = versioned_party_table(spark, tables_dir, "cleanup-if-copied")
    jobs.cleanup(table, only_if_copied=True)
    return table.read()


def fill_via_joined_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fill-only copy written as an update from a joined relation of values."""
    table = versioned_party_table(spark, tables_dir, "fill-via-update")
    jobs.fill_via_update(table)
    return table.read()


def fill_camel_key_on_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-only copy of ``partyName`` on a backup copy; the live table stays as it is."""
    run = new_run_dir(spark, "fill-camel-backup")
    live = party_table(spark, tables_dir)
    backup_path = os.path.join(run, "case_party_backup")
    backup_snapshot(live, backup_path)
    copy = VersionedTable.create(spark, os.path.join(run, "backup_table"),
                                 initial_path=backup_path)
    jobs.fill_in_batches(copy, P.CAMEL_PARTY_NAME, batch_size=BACKUP_BATCH_SIZE)
    return copy.read()


def fill_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of run metrics for a fill-only copy."""
    table = versioned_party_table(spark, tables_dir, "fill-metrics")
    report = jobs.fill(table)
    return _one_row(spark, {
        "rows_updated": report.rows_updated,
        "invalid_documents": report.invalid_documents,
        "start_time": report.start_time,
        "end_time": report.end_time,
        "elapsed": report.elapsed,
    }, "rows_updated bigint, invalid_documents bigint, start_time timestamp, "
       "end_time timestamp, elapsed interval day to second")


def relocate_party_name_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole runbook: back up, report conflicts, sync, verify, clean up."""
    run = new_run_dir(spark, "runbook")
    table = VersionedTable.create(spark, os.path.join(run, TABLE),
                                  initial_path=table_path(tables_dir, TABLE))
    live = table.read()
    backup_snapshot(live, jobs.backup_location(table))
    conflicts_path = os.path.join(run, "conflicts")
    counted = Observation("conflict-report")
    (P.rows_in_conflict(live).observe(counted, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").parquet(conflicts_path))
    conflicts = int(counted.get["rows"])
    report = jobs.sync(table)
    before, after = report.details["summary_before"], report.details["summary_after"]
    cleaned = jobs.cleanup(table)
    return _one_row(spark, {
        "total_records": before["total_records"],
        "conflicts_before": conflicts,
        "pending_before": before["pending_records"],
        "migrated_before": before["migrated_records"],
        "pending_after": after["pending_records"],
        "migrated_after": after["migrated_records"],
        "source_key_rows_after": cleaned.details["source_key_rows"],
        "target_key_rows_after": cleaned.details["target_key_rows"],
    }, ", ".join(f"{c} bigint" for c in (
        "total_records", "conflicts_before", "pending_before", "migrated_before",
        "pending_after", "migrated_after", "source_key_rows_after", "target_key_rows_after")))


# Batches and work sets ---------------------------------------------------------------------

def fill_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-only copy reported as exact batches of 10,000 rows."""
    table = versioned_party_table(spark, tables_dir, "fill-batches")
    _, per_batch = jobs.fill_in_batches(table, batch_size=BATCH_SIZE)
    return per_batch


def sync_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwriting copy reported as exact batches of 10,000 rows."""
    table = versioned_party_table(spark, tables_dir, "sync-batches")
    _, per_batch = jobs.sync_in_batches(table, batch_size=BATCH_SIZE)
    return per_batch


def cleanup_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source cleanup reported as exact batches of 10,000 rows."""
    table = versioned_party_table(spark, tables_dir, "cleanup-batches")
    _, per_batch = jobs.cleanup_in_batches(table, batch_size=BATCH_SIZE)
    return per_batch


def assign_fill_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row needing the fill-only copy with its batch number (at most 10,000 per batch)."""
    taken = P.keys_where(party_table(spark, tables_dir), P.PARTY_NAME, P.needs_fill(P.PARTY_NAME))
    return W.assign_batches(taken, "row_id", BATCH_SIZE)


def stage_undo_work_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row ids the undo will change, frozen as a table."""
    dest = os.path.join(new_run_dir(spark, "undo-work-set"), "work_set")
    in_sync = P.keys_where(party_table(spark, tables_dir), P.PARTY_NAME, P.in_sync(P.PARTY_NAME))
    return W.stage_work_set(in_sync, ["row_id"], dest)


def rows_in_work_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The party rows whose row id is in the staged undo work set."""
    work = stage_undo_work_set(spark, tables_dir)
    return W.rows_in_work_set(party_table(spark, tables_dir), work, ["row_id"])


def undo_with_work_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undo through a frozen work set of in-sync rows, drained once done."""
    table = versioned_party_table(spark, tables_dir, "undo-rounds")
    jobs.undo_with_work_set(table, os.path.dirname(table.root), batch_size=BATCH_SIZE)
    return table.read()


def relocation_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: all rows, rows already in sync and rows an overwriting copy would change."""
    return P.status_summary(party_table(spark, tables_dir))


def document_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (document column, status), for the validation report."""
    statuses = P.document_statuses(party_table(spark, tables_dir))
    stacked = statuses.select(F.explode(F.array(
        F.struct(F.lit("case_party_details").alias("document"),
                 F.col("details_status").alias("status")),
        F.struct(F.lit("case_party_fc_profile").alias("document"),
                 F.col("profile_status").alias("status")))).alias("s")).select("s.*")
    return stacked.groupBy("document", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def conflicts_by_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicting rows per case, so the cases holding most are settled first.

    A partial count per task before the shuffle keeps a case with a tenth of
    all rows as cheap as any other.
    """
    conflicts = P.rows_in_conflict(party_table(spark, tables_dir))
    return conflicts.groupBy("case_id").agg(F.count(F.lit(1)).cast("bigint").alias("conflicts"))


def cosmetic_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicting party names that differ only in case, surrounding spaces or
    Unicode normal form."""
    return P.cosmetic_conflicts(party_table(spark, tables_dir))


def sample_conflicts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fair, repeatable sample of conflicts for each relationship type, for people to review.

    ``group_rows`` counts all conflicts of the type, so that findings can be projected.
    """
    group = "relationship_type"
    conflicts = materialize(P.rows_in_conflict(party_table(spark, tables_dir), extra=(group,)),
                            "conflicts")
    counts = conflicts.groupBy(F.col(group).alias("type")).agg(F.count("*").alias("group_rows"))
    sample = draw_sample(conflicts, group, "row_id", REVIEWED_ROWS, REVIEW_SEED)
    return sample.join(counts, F.col(group).eqNullSafe(F.col("type"))).drop("type")


# Recovery and review -----------------------------------------------------------------------

def sync_cosmetic_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle conflicts in case, outer spaces or normal form; the rest goes to a review table."""
    table = versioned_party_table(spark, tables_dir, "sync-cosmetic")
    jobs.sync_cosmetic(table, os.path.join(table.root, "review"))
    return table.read()


def restore_case_party_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole party rows put back from the backup table; rows added since stay."""
    table = versioned_party_table(spark, tables_dir, "restore-rows")
    jobs.restore_rows(table, table_path(tables_dir, "case_party_backup"))
    return table.read()


def restore_profiles_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's target document as the backup has it, from tables kept in buckets of the row id.

    Writing the tables shuffles them once; this join and later ones move no rows.
    Rows that the backup lacks stay as they are.
    """
    run = new_run_dir(spark, "bucketed-restore")
    suffix = os.path.basename(run).replace("-", "_")
    live, backup = (keep_bucketed(read_table(spark, tables_dir, name), f"{name}_{suffix}",
                                  os.path.join(run, name), "row_id")
                    for name in (TABLE, "case_party_backup"))
    return R.restore_column(live, backup, "row_id", P.PARTY_NAME.target)


def verify_relocation(now: DataFrame, before: DataFrame,
                      review_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Per row, what changed since the backup, and the rows per outcome.

    Removed and otherwise changed rows are written to ``review_path`` as they
    are and as they were.
    """
    outcomes = materialize(S.relocation_outcomes(now, before), "relocation_outcomes")
    outcomes.filter(F.col("outcome").isin("removed", "other_change")).write.mode(
        "errorifexists").parquet(review_path)
    counts = {r["outcome"]: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    return outcomes.select("row_id", "outcome"), counts


def verify_relocation_against_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per party row, whether anything but the party name changed since the backup."""
    outcomes, _ = verify_relocation(
        party_table(spark, tables_dir), read_table(spark, tables_dir, "case_party_backup"),
        os.path.join(new_run_dir(spark, "verify-relocation"), "review"))
    return outcomes


def stopped_and_resumed_fill(table: VersionedTable, batch_size: int,
                             spec: P.KeySpec = P.PARTY_NAME) -> DataFrame:
    """Fill in batches, stop after half of them, resume; each changed row's batch and run."""
    run = "resumable-fill"
    frozen = jobs.freeze_batches(table, spec, P.needs_fill(spec), batch_size,
                                 os.path.join(table.root, "batches", run))
    half = (frozen.agg(F.max("batch_no")).first()[0] or 0) // 2
    for upto in (half, None):
        jobs.run_batches(table, spec, R.edit_fill, frozen, run, upto, on_empty="notice",
                         backup_path=jobs.backup_location(table))
    return table.read().join(frozen, spec.row_id).select(
        spec.row_id, spec.target, "batch_no",
        F.when(F.col("batch_no") <= half, 1).otherwise(2).alias("run_no"))


def resume_stopped_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fill-only copy in batches of 1,000, stopped halfway and resumed."""
    return stopped_and_resumed_fill(versioned_party_table(spark, tables_dir, "resumed-fill"),
                                    RESUMABLE_BATCH_SIZE)
