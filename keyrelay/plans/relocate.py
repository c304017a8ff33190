"""Relocating a key between the JSON columns of the party table, as guarded jobs.

Each job reads the current version of a :class:`VersionedTable`, optionally
backs it up first, rewrites it in one conditional projection, and writes the
result to a new snapshot while an observation counts the changed and the
invalid rows.  Only when the checks pass does the snapshot become current,
so a failed run leaves the previous table in place.  Every job returns a
:class:`RunReport` instead of printing notices.

Batched jobs freeze the qualifying rows with their batch numbers first, and
change exactly those.  One write may cover many batches, since Spark's tasks
already bound the work of a pass; the last batch published is part of the
commit record, so a stopped run leaves a valid table and the next one goes on
with the batches after it.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyrelay.operators import party_docs as P
from keyrelay.operators import relocation as R
from keyrelay.operators import snapshots as S
from keyrelay.operators import work_sets as W
from keyrelay.operators.party_docs import KeySpec
from keyrelay.sources.sinks import VersionedTable, backup_snapshot, path_exists

log = logging.getLogger(__name__)

Edit = Callable[[DataFrame, KeySpec], DataFrame]


class NothingToUpdate(RuntimeError):
    """Raised when a job that must change rows changed none; nothing is published."""


@dataclass
class RunReport:
    rows_updated: int
    invalid_documents: int
    start_time: dt.datetime
    end_time: dt.datetime
    version: int | None
    backup_written: bool = False
    details: dict = field(default_factory=dict)

    @property
    def elapsed(self) -> dt.timedelta:
        return self.end_time - self.start_time


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def run_rewrite(table: VersionedTable, spec: KeySpec, edit: Edit, *,
                backup_path: str | None = None, on_empty: str = "error",
                note: str | None = None, observe_before: bool = False,
                prepare: Callable[[DataFrame], DataFrame] | None = None,
                expected: int | None = None) -> RunReport:
    """Rewrite the current version of ``table`` with ``edit`` and publish it.

    ``on_empty="error"`` raises :class:`NothingToUpdate` when no row changed
    (the fill and sync jobs); ``"notice"`` logs it and keeps the current
    version (the cleanup jobs).  Invalid documents, and with
    ``observe_before`` the status summary of the input (total, in sync,
    pending sync), are counted on the parsed input during the same pass;
    changed rows are counted on the edit's output.  ``prepare`` runs before
    parsing (a join with the rows' new values or a work set), so parsed
    documents never cross a shuffle.  With ``expected``, another number of
    changed rows is an error and nothing is published.
    """
    start = _now()
    backup_written = False
    current = table.read()
    if backup_path is not None:
        backup_written = backup_snapshot(current, backup_path)
    columns = current.columns
    tag = note or "job"
    inputs, outputs = Observation(f"input-{tag}"), Observation(f"output-{tag}")
    measures = [F.count_if(P.invalid_documents(spec)).cast("bigint").alias("invalid_documents")]
    if observe_before:
        measures += [F.count(F.lit(1)).alias("total_records"),
                     F.count_if(P.in_sync(spec)).cast("bigint").alias("migrated_records"),
                     F.count_if(P.needs_sync(spec)).cast("bigint").alias("pending_records")]
    prepared = prepare(current) if prepare is not None else current
    edited = edit(P.parsed(prepared, spec).observe(inputs, *measures), spec)
    edited = edited.observe(outputs,
                            F.count_if(F.col(R.CHANGED)).cast("bigint").alias("rows_updated"))
    staged = table.stage(R.finish(edited, columns))
    seen, changed = inputs.get, outputs.get
    updated = int(changed["rows_updated"])
    invalid = int(seen["invalid_documents"])
    details = {}
    if observe_before:
        details["summary_before"] = {k: int(seen[k]) for k in
                                     ("total_records", "migrated_records", "pending_records")}
    version = None
    if expected is not None and updated != expected:
        raise RuntimeError(f"{note}: {expected} rows were due but {updated} changed")
    if updated == 0:
        if on_empty == "error":
            raise NothingToUpdate(f"{note or 'rewrite'}: no row qualified; nothing published")
        log.info("%s: no row changed; the current version stays", note or "rewrite")
    else:
        version = table.commit(staged, note).number
    return RunReport(updated, invalid, start, _now(), version, backup_written, details)


def pending_after(table: VersionedTable, spec: KeySpec, policy: str) -> int:
    """Rows of the published table that the copy would still change."""
    return int(P.pending_count(table.read(), spec, policy).first()[0])


def backup_location(table: VersionedTable) -> str:
    """Where a table's backup is kept unless a job is given another place."""
    return os.path.join(table.root, "backup")


def fill(table: VersionedTable, spec: KeySpec = P.PARTY_NAME,
         backup_path: str | None = None) -> RunReport:
    """Fill-only copy, backed up first; fails without publishing if nothing qualifies."""
    report = run_rewrite(table, spec, R.edit_fill, note="fill",
                         backup_path=backup_path or backup_location(table))
    report.details["pending_after"] = pending_after(table, spec, "fill")
    return report


def sync(table: VersionedTable, spec: KeySpec = P.PARTY_NAME,
         backup_path: str | None = None) -> RunReport:
    """Overwriting copy with the status summary before (counted while
    rewriting) and after (a verification pass over the published table)."""
    report = run_rewrite(table, spec, R.edit_sync, note="sync", observe_before=True,
                         backup_path=backup_path or backup_location(table))
    report.details["summary_after"] = P.status_summary(
        table.read(), spec).first().asDict()
    return report


def undo(table: VersionedTable, spec: KeySpec = P.PARTY_NAME) -> RunReport:
    """Remove the key from the target where it equals the source."""
    return run_rewrite(table, spec, R.edit_undo, note="undo", on_empty="notice")


def cleanup(table: VersionedTable, spec: KeySpec = P.PARTY_NAME,
            only_if_copied: bool = False) -> RunReport:
    """Remove the key from the source; zero rows is a notice, not an error."""
    report = run_rewrite(
        table, spec, lambda df, s: R.edit_cleanup(df, s, only_if_copied),
        note="cleanup", on_empty="notice")
    counts = P.key_presence_counts(table.read(), spec).first()
    report.details["source_key_rows"] = counts["source_key_rows"]
    report.details["target_key_rows"] = counts["target_key_rows"]
    return report


def fill_via_update(table: VersionedTable, spec: KeySpec = P.PARTY_NAME) -> RunReport:
    """Fill-only copy written as an update from a joined relation of values."""
    current = table.read()
    updates = R.fill_updates(current, spec).checkpoint(eager=True)
    n = updates.count()
    R.require_unique(updates, [spec.row_id], "the update relation")
    return run_rewrite(table, spec, R.edit_from_updates, note="fill-via-update",
                       prepare=lambda df: R.join_updates(df, updates, spec))


def restore_from_backup(table: VersionedTable, backup: DataFrame,
                        spec: KeySpec = P.PARTY_NAME) -> RunReport:
    """Put back every row's target document from ``backup`` by row id."""
    R.require_unique(backup, [spec.row_id], "the backup")
    return run_rewrite(
        table, spec, lambda df, s: R.edit_restored(df, s.target), note="restore",
        on_empty="notice", prepare=lambda df: R.join_backup(df, backup, spec.row_id, spec.target))


def sync_cosmetic(table: VersionedTable, review_path: str,
                  spec: KeySpec = P.PARTY_NAME) -> RunReport:
    """Overwrite conflicts that are other ways of writing a name; list the rest for review."""
    report = run_rewrite(table, spec, R.edit_cosmetic, note="sync-cosmetic", on_empty="notice")
    P.rows_in_conflict(table.read(), spec).write.mode("errorifexists").parquet(review_path)
    return report


def restore_rows(table: VersionedTable, snapshot_path: str, key: str = "row_id") -> dict[str, int]:
    """Put back all rows of a snapshot, published at once; rows ``replaced``, ``put_back``, ``kept``.

    Fails if there is no snapshot at the path or if it repeats a key.
    """
    if not path_exists(table.spark, snapshot_path):
        raise FileNotFoundError(f"no snapshot at {snapshot_path}")
    snapshot = table.spark.read.parquet(snapshot_path)
    R.require_unique(snapshot, [key], "the snapshot")
    counted = Observation("restored-rows")
    origins = ("replaced", "put_back", "kept")
    rows = S.restored_rows(table.read(), snapshot, key).observe(
        counted, *[F.count_if(F.col("origin") == o).alias(o) for o in origins])
    table.publish(rows.drop("origin"), note="restore-rows")
    return {o: int(counted.get[o]) for o in origins}


# Batched runs ----------------------------------------------------------------

def freeze_batches(table: VersionedTable, spec: KeySpec, pending: Column, batch_size: int,
                   path: str) -> DataFrame:
    """The pending rows' ids with their batch numbers, frozen once as a table at ``path``."""
    frozen = VersionedTable(table.spark, path)
    if not frozen.exists():
        frozen = VersionedTable.create(table.spark, path, initial=W.assign_batches(
            P.keys_where(table.read(), spec, pending), spec.row_id, batch_size))
    return frozen.read()


def published_batches(table: VersionedTable, run: str) -> int:
    """The last batch of ``run`` that the table's current version holds."""
    name, _, last = (table.current().note or "").rpartition(":")
    return int(last) if name == run else 0


def run_batches(table: VersionedTable, spec: KeySpec, edit: Edit, frozen: DataFrame, run: str,
                upto: int | None = None, on_empty: str = "error",
                backup_path: str | None = None) -> RunReport:
    """Change the frozen rows of the batches not yet published, up to batch ``upto``.

    ``run`` names the batched run in the commit records.  Nothing is published
    unless exactly the due rows changed.
    """
    done, last = published_batches(table, run), frozen.agg(F.max("batch_no")).first()[0] or 0
    last = last if upto is None else min(upto, last)
    due = frozen.filter(F.col("batch_no").between(done + 1, last))
    report = run_rewrite(
        table, spec, edit, backup_path=backup_path, on_empty=on_empty, note=f"{run}:{last}",
        expected=due.count(),
        prepare=lambda df: W.mark_work_set(df, due, [spec.row_id], R.DUE))
    report.details["batches"] = (done + 1, last)
    return report


def _batched(table: VersionedTable, spec: KeySpec, pending: Column, edit: Edit, batch_size: int,
             note: str, on_empty: str, backup_path: str | None) -> tuple[RunReport, DataFrame]:
    """All pending rows changed in frozen batches; the report and the rows per batch."""
    run = f"{note}-{uuid.uuid4().hex[:12]}"
    frozen = freeze_batches(table, spec, pending, batch_size,
                            os.path.join(table.root, "batches", run))
    report = run_batches(table, spec, edit, frozen, run, None, on_empty, backup_path)
    return report, W.batch_counts(frozen, count_col="rows_updated")


def fill_in_batches(table: VersionedTable, spec: KeySpec = P.PARTY_NAME,
                    batch_size: int = 10_000) -> tuple[RunReport, DataFrame]:
    """Fill-only copy in batches; returns the report and rows per batch."""
    report, per_batch = _batched(table, spec, P.needs_fill(spec), R.edit_fill, batch_size,
                                 "fill-batches", "error", backup_location(table))
    report.details["pending_after"] = pending_after(table, spec, "fill")
    return report, per_batch


def sync_in_batches(table: VersionedTable, spec: KeySpec = P.PARTY_NAME,
                    batch_size: int = 10_000) -> tuple[RunReport, DataFrame]:
    """Overwriting copy in batches; returns the report and rows per batch."""
    report, per_batch = _batched(table, spec, P.needs_sync(spec), R.edit_sync, batch_size,
                                 "sync-batches", "error", backup_location(table))
    report.details["pending_after"] = pending_after(table, spec, "sync")
    return report, per_batch


def cleanup_in_batches(table: VersionedTable, spec: KeySpec = P.PARTY_NAME,
                       batch_size: int = 10_000) -> tuple[RunReport, DataFrame]:
    """Source cleanup in batches; zero rows is a notice."""
    report, per_batch = _batched(
        table, spec, P.has_src(spec), lambda df, s: R.edit_cleanup(df, s), batch_size,
        "cleanup-batches", "notice", None)
    return report, per_batch.withColumnRenamed("rows_updated", "rows_cleaned")


def undo_with_work_set(table: VersionedTable, work_dir: str, spec: KeySpec = P.PARTY_NAME,
                       batch_size: int = 10_000) -> RunReport:
    """Freeze the in-sync rows, undo them in rounds, and drain the work set.

    The work set is itself a versioned table under ``work_dir``.  Ids leave it
    only after their rows are published, so a restart resumes with what is
    left; once it is empty, another undo freezes a new set.
    """
    spark = table.spark
    sets = VersionedTable(spark, os.path.join(work_dir, "work_set"))
    if not sets.exists() or sets.read().isEmpty():
        frozen = P.keys_where(table.read(), spec, P.in_sync(spec)).distinct()
        if sets.exists():
            sets.publish(frozen, note="frozen")
        else:
            sets = VersionedTable.create(spark, sets.root, initial=frozen)
    work = sets.read()
    rounds = W.batch_counts(W.assign_batches(work, spec.row_id, batch_size), count_col="ids")
    flag = "__in_work"
    report = run_rewrite(
        table, spec, lambda df, s: R.edit_undo_where(df, s, flag), note="undo-work-set",
        on_empty="notice", prepare=lambda df: W.mark_work_set(df, work, [spec.row_id], flag))
    sets.publish(W.drain_work_set(work, work, [spec.row_id]), note="drained")
    report.details["rounds"] = rounds
    report.details["remaining"] = sets.read().count()
    return report
