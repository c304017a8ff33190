"""Queries over the shipped tables against the SQL stating their results, and a brute force.

Runs on the smallest scale and on the copy with NULLs, repeated rows and
repeated keys.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

import brute_party as B
from compare import diff, duck, duck_rows, spark_rows
from keyrelay.plans import audit, audit_sql, extract, extract_sql, messages, messages_sql
from keyrelay.plans import party, party_sql
from keyrelay.streaming import topics, topics_sql


def backfilled_runs(spark, tables_dir):
    stats = audit.backfill_case_batch_stats(spark, tables_dir)
    return stats.groupBy("batch_id", "batch_start_time").agg(F.count("*").alias("records"))


CHECKED = [
    (party.party_name_fields, party_sql.PARTY_NAME_FIELDS_SQL),
    (party.validate_case_party_documents, party_sql.DOCUMENT_STATUS_SQL),
    (party.rows_needing_fill, party_sql.ROWS_NEEDING_FILL_SQL),
    (party.rows_needing_sync, party_sql.ROWS_NEEDING_SYNC_SQL),
    (party.rows_in_sync, party_sql.ROWS_IN_SYNC_SQL),
    (party.rows_in_conflict, party_sql.ROWS_IN_CONFLICT_SQL),
    (party.pending_fill_count, party_sql.PENDING_FILL_COUNT_SQL),
    (party.pending_sync_count, party_sql.PENDING_SYNC_COUNT_SQL),
    (party.key_presence_counts, party_sql.KEY_PRESENCE_COUNTS_SQL),
    (party.any_pending_fill, party_sql.ANY_PENDING_FILL_SQL),
    (party.in_sync_count, party_sql.IN_SYNC_COUNT_SQL),
    (party.relocation_status_summary, party_sql.RELOCATION_STATUS_SUMMARY_SQL),
    (party.document_status_counts, party_sql.DOCUMENT_STATUS_COUNTS_SQL),
    (party.conflicts_by_case, party_sql.CONFLICTS_BY_CASE_SQL),
    (party.cosmetic_conflicts, party_sql.COSMETIC_CONFLICTS_SQL),
    (party.backup_case_party, party_sql.BACKUP_ROWS_SQL),
    (party.verify_backup, party_sql.BACKUP_COUNTS_SQL),
    (party.back_up_party_changes, party_sql.PARTY_CHANGES_SQL),
    (backfilled_runs, audit_sql.BACKFILLED_RUNS_SQL),
    (party.sample_conflicts_by_type, party_sql.CONFLICT_SAMPLE_SQL),
    (party.restore_profiles_by_bucket, party_sql.RESTORED_PROFILES_SQL),
    (extract.rebuild_report_history, extract_sql.REPORT_HISTORY_SQL),
    (extract.reconcile_excluded_reports, extract_sql.RECONCILED_REPORTS_SQL),
    (party.relocate_party_name_end_to_end, party_sql.RUNBOOK_SUMMARY_SQL),
    (party.fill_in_batches, party_sql.FILL_BATCH_COUNTS_SQL),
    (party.sync_in_batches, party_sql.SYNC_BATCH_COUNTS_SQL),
    (party.cleanup_in_batches, party_sql.CLEANUP_BATCH_COUNTS_SQL),
    (party.stage_undo_work_set, party_sql.STAGED_UNDO_WORK_SET_SQL),
    (party.rows_in_work_set, party_sql.ROWS_IN_WORK_SET_SQL),
    (messages.message_transaction_stats, messages_sql.MESSAGE_TRANSACTION_STATS_SQL),
    (messages.message_alert_stats, messages_sql.MESSAGE_ALERT_STATS_SQL),
    (messages.transactions_by_message, messages_sql.TRANSACTIONS_BY_MESSAGE_SQL),
    (messages.transactions_by_alert, messages_sql.TRANSACTIONS_BY_ALERT_SQL),
    (messages.transactions_by_message_alert, messages_sql.TRANSACTIONS_BY_MESSAGE_ALERT_SQL),
    (messages.pair_multiplicity, messages_sql.PAIR_MULTIPLICITY_SQL),
    (messages.pair_messages, messages_sql.PAIR_MESSAGES_SQL),
    (messages.explode_alert_relationships, messages_sql.EXPLODED_RELATIONSHIPS_SQL),
    (messages.rank_transactions, messages_sql.RANK_TRANSACTIONS_SQL),
    (messages.transactions_by_rank_gap, messages_sql.TRANSACTIONS_BY_RANK_GAP_SQL),
    (messages.alert_array_mismatches, messages_sql.ALERT_ARRAY_MISMATCHES_SQL),
    (messages.case_stats, messages_sql.CASE_STATS_SQL),
    (topics.stream_message_transaction_stats, topics_sql.STREAMED_TRANSACTION_STATS_SQL),
    (topics.stream_message_alert_stats, topics_sql.STREAMED_ALERT_STATS_SQL),
    (topics.stream_case_stats, topics_sql.STREAMED_CASE_STATS_SQL),
    (topics.stream_alert_array_mismatches, topics_sql.QUARANTINED_MISMATCHES_SQL),
    (topics.stream_transactions_by_alert, topics_sql.RUNNING_ALERT_LISTS_SQL),
    (audit.add_audit_column, audit_sql.ADD_AUDIT_COLUMN_SQL),
    (audit.qualify_object_name, audit_sql.QUALIFY_OBJECT_NAME_SQL),
    (audit.upsert_job_status, audit_sql.UPSERT_JOB_STATUS_SQL),
    (audit.consolidate_executions, audit_sql.CONSOLIDATE_EXECUTIONS_SQL),
    (audit.execution_durations, audit_sql.EXECUTION_DURATIONS_SQL),
    (audit.unmatched_executions, audit_sql.UNMATCHED_EXECUTIONS_SQL),
    (audit.latest_job_status, audit_sql.LATEST_JOB_STATUS_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql", CHECKED, ids=[q.__name__ for q, _ in CHECKED])
def test_query_equals_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    got = spark_rows(query(spark, tables))
    want = duck_rows(duck(tables), sql)
    assert got == want, diff(got, want)


REWRITES = [
    (party.fill_party_name, "fill", "party_name"),
    (party.sync_party_name, "sync", "party_name"),
    (party.undo_party_name_copy, "undo", "party_name"),
    (party.cleanup_source_party_name, "cleanup", "party_name"),
    (party.cleanup_source_if_copied, "cleanup_if_copied", "party_name"),
    (party.fill_via_joined_values, "fill", "party_name"),
    (party.fill_camel_key_on_backup, "fill", "partyName"),
    (party.undo_with_work_set, "undo", "party_name"),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,job,key", REWRITES, ids=[q.__name__ for q, _j, _k in REWRITES])
def test_rewrite_equals_brute_force(spark, data_root, scale, query, job, key):
    tables = os.path.join(data_root, scale)
    base = [r.asDict() for r in party.party_table(spark, tables).collect()]
    want = {r["row_id"]: r for r in B.apply(base, job, key)}
    got = {r["row_id"]: r.asDict() for r in query(spark, tables).collect()}
    assert got.keys() == want.keys()
    bad = [i for i in want if any(not B.same_document(want[i][c], got[i][c]) for c in want[i])]
    assert not bad, [(want[i], got[i]) for i in bad[:3]]


@pytest.mark.parametrize("scale", SCALES)
def test_previews_are_pending_rows(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    pending = {r["row_id"] for r in party.rows_needing_sync(spark, tables).collect()}
    preview = party.preview_sync_changes(spark, tables).collect()
    assert len(preview) == min(100, len(pending))
    assert {r["row_id"] for r in preview} <= pending
    sample = party.sample_pending_fill(spark, tables).collect()
    fill = {r["row_id"] for r in party.rows_needing_fill(spark, tables).collect()}
    assert len(sample) == min(10, len(fill)) and {r["row_id"] for r in sample} <= fill


@pytest.mark.parametrize("scale", SCALES)
def test_batch_assignment(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    assigned = party.assign_fill_batches(spark, tables)
    fill = {r["row_id"] for r in party.rows_needing_fill(spark, tables).collect()}
    rows = assigned.collect()
    assert {r["row_id"] for r in rows} == fill and len(rows) == len(fill)
    again = party.assign_fill_batches(spark, tables)
    assert assigned.exceptAll(again).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_batch_stats_upsert(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    distinct = spark.read.parquet(os.path.join(tables, "case_messages.parquet")).select(
        "topic", "partition", "offset").distinct().count()
    recorded = audit.record_case_batch_stats(spark, tables)
    assert recorded.count() == distinct
    assert recorded.select("processing_id").distinct().count() == distinct
    streamed = topics.stream_record_case_batch_stats(spark, tables)
    assert streamed.count() == distinct


@pytest.mark.parametrize("scale", SCALES)
def test_alert_batch_stats_join_the_case_rows(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = audit.record_alert_batch_stats(spark, tables).collect()
    records = {n: spark.read.parquet(os.path.join(tables, f"{n}_messages.parquet")).select(
        "topic", "partition", "offset").distinct().count() for n in ("case", "alert")}
    alerts = [r for r in rows if r["event"] == "ALERT"]
    assert (len(rows) - len(alerts), len(alerts)) == (records["case"], records["alert"])
    assert {tuple(sorted(r["stats"])) for r in alerts} == {
        ("ALERTED_TRANSACTION_SIZE", "ALERT_ID", "MESSAGE_ID", "TRANSACTION_RELATIONSHIP_SIZE")}


@pytest.mark.parametrize("scale", SCALES)
def test_run_metrics(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    pending = party.pending_fill_count(spark, tables).first()[0]
    row = party.fill_run_metrics(spark, tables).first()
    assert row["rows_updated"] == pending
    assert row["start_time"] <= row["end_time"] and row["elapsed"] == row["end_time"] - row["start_time"]


@pytest.mark.parametrize("scale", SCALES)
def test_top_alerts(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = [(r["alertId"], r["elements"]) for r in
           messages.top_alerts_by_elements(spark, tables).collect()]
    want = [tuple(r) for r in duck(tables).sql(messages_sql.TOP_ALERT_ELEMENTS_SQL).fetchall()]
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_and_status_counts(spark, data_root, scale, tmp_path):
    tables = os.path.join(data_root, scale)
    table = party.party_table(spark, tables)
    statuses, counts = party.validate_documents(table, str(tmp_path / "quarantine"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    bad = ("malformed", "not_object", "duplicate_key")
    unsafe = statuses.filter(statuses.details_status.isin(*bad) | statuses.profile_status.isin(*bad))
    assert quarantined.columns == table.columns
    assert {r.row_id for r in quarantined.collect()} == {r.row_id for r in unsafe.collect()}
    by_status = {f"details_status:{r[0]}": r[1] for r in statuses.groupBy("details_status").count().collect()}
    assert all(counts[k] == v for k, v in by_status.items())
    assert sum(v for k, v in counts.items() if k.startswith("details")) == table.count()


@pytest.mark.parametrize("scale", SCALES)
def test_previews_equal_brute_force(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = [r.asDict() for r in party.party_table(spark, tables).collect()]
    want_set, want_drop = {}, {}
    for r in rows:
        d, p = B.parse(r["case_party_details"]), B.parse(r["case_party_fc_profile"])
        p_raw = r["case_party_fc_profile"]
        settable = B.has(d) and (p_raw is None or p is not None)
        want_set[r["row_id"]] = B._set(p, d, B.KEY) if settable else p_raw
        want_drop[r["row_id"]] = B._drop(d, B.KEY) if B.has(d) else r["case_party_details"]
    got_set = {r["row_id"]: r["new_profile"] for r in
               party.set_party_name_in_profile(spark, tables).collect()}
    got_drop = {r["row_id"]: r["new_details"] for r in
                party.drop_party_name_from_details(spark, tables).collect()}
    assert got_set.keys() == want_set.keys() and got_drop.keys() == want_drop.keys()
    assert all(B.same_document(want_set[i], got_set[i]) for i in want_set)
    assert all(B.same_document(want_drop[i], got_drop[i]) for i in want_drop)


@pytest.mark.parametrize("scale", SCALES)
def test_stamped_case_stats(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    stamped = audit.stamped_case_stats(
        spark.read.parquet(os.path.join(tables, "case_messages.parquet")))
    plain = messages.case_stats(spark, tables)
    assert stamped.count() == plain.count()
    assert spark_rows(stamped.select("stats", "correlation_Id")) == spark_rows(plain)
    constants = stamped.select("batch_id", "batch_start_time", "batch_end_time", "event").distinct()
    assert constants.count() == 1
    first = constants.first()
    assert first["batch_id"] == audit.BATCH_ID and first["event"] == audit.EVENT
    records = spark.read.parquet(os.path.join(tables, "case_messages.parquet"))
    triples = records.select("topic", "partition", "offset").distinct().count()
    assert stamped.select("processing_id").distinct().count() == triples
    again = audit.stamped_case_stats(records).select("processing_id")
    assert again.exceptAll(stamped.select("processing_id")).count() == 0


def test_scheduled_extract_resumes_and_accumulates(spark, data_root, tmp_path):
    from keyrelay.sources.sinks import VersionedTable
    from keyrelay.sources.tables import table_path
    tables = os.path.join(data_root, "sf0.001")
    audit_tables = {n: VersionedTable.create(spark, str(tmp_path / n),
                                             initial_path=table_path(tables, n))
                    for n in ("job_execution", "processing_information")}
    output = extract.extract_output(spark, str(tmp_path / "out"))
    loaded = extract.load_tables(spark, tables)
    first, rows = extract.incremental_extract(spark, loaded, audit_tables["job_execution"],
                                              audit_tables["processing_information"], output,
                                              "job-a")
    assert rows.count() > 0
    second, rest = extract.incremental_extract(spark, loaded, audit_tables["job_execution"],
                                               audit_tables["processing_information"], output,
                                               "job-b")
    assert second.lo == first.hi + 1 and rest.count() == 0
    assert len(output.partitions()) == 1
    statuses = {r["job_id"]: r["status"] for r in audit_tables["job_execution"].read()
                .filter("object = 'report'").collect() if r["job_id"] in ("job-a", "job-b")}
    assert statuses == {"job-a": "SUCCEEDED", "job-b": "SUCCEEDED"}


def test_scheduled_extract_failure_is_redone(spark, data_root, tmp_path, monkeypatch):
    from keyrelay.operators import changes as X
    from keyrelay.sources.sinks import VersionedTable
    from keyrelay.sources.tables import table_path
    tables = os.path.join(data_root, "sf0.001")
    audit_tables = {n: VersionedTable.create(spark, str(tmp_path / n),
                                             initial_path=table_path(tables, n))
                    for n in ("job_execution", "processing_information")}
    output = extract.extract_output(spark, str(tmp_path / "out"))
    loaded = extract.load_tables(spark, tables)
    real = X.extract_changes

    def broken(*args, **kwargs):
        raise RuntimeError("injected failure")

    monkeypatch.setattr(X, "extract_changes", broken)
    with pytest.raises(RuntimeError):
        extract.incremental_extract(spark, loaded, audit_tables["job_execution"],
                                    audit_tables["processing_information"], output, "job-f")
    failed = audit_tables["job_execution"].read().filter("job_id = 'job-f'").first()
    assert failed["status"] == "FAILED" and "injected failure" in failed["error"]
    assert output.partitions() == []
    monkeypatch.setattr(X, "extract_changes", real)
    window, rows = extract.incremental_extract(spark, loaded, audit_tables["job_execution"],
                                               audit_tables["processing_information"], output,
                                               "job-g")
    changes = X.extract_changes(loaded, window)
    assert rows.count() == changes.count() > 0


def test_stopped_extract_is_replaced_not_added_to(spark, data_root, tmp_path, monkeypatch):
    from pyspark.sql import functions as F
    from keyrelay.sources.sinks import VersionedTable
    from keyrelay.sources.tables import table_path
    tables = os.path.join(data_root, "sf0.001")
    jobs, processing = (VersionedTable.create(spark, str(tmp_path / n),
                                              initial_path=table_path(tables, n))
                        for n in ("job_execution", "processing_information"))
    output = extract.extract_output(spark, str(tmp_path / "out"))
    loaded = extract.load_tables(spark, tables)
    record = extract.record_windows

    def stop_before_done(*args):
        if args[-1] == "DONE":
            raise RuntimeError("stopped for the test")
        record(*args)

    monkeypatch.setattr(extract, "record_windows", stop_before_done)
    with pytest.raises(RuntimeError):
        extract.incremental_extract(spark, loaded, jobs, processing, output, "job-a")
    stopped = spark_rows(output.read())
    assert stopped
    monkeypatch.setattr(extract, "record_windows", record)
    newest = loaded["report_version"].filter("subcategory = 'STR'").limit(1)
    loaded["report_version"] = loaded["report_version"].unionByName(
        newest.withColumn("scn", F.lit(99_000_000_000)))
    first, _ = extract.incremental_extract(spark, loaded, jobs, processing, output, "job-b")
    assert spark_rows(output.read()) == stopped
    second, _ = extract.incremental_extract(spark, loaded, jobs, processing, output, "job-c")
    assert (second.lo, second.hi) == (first.hi + 1, 99_000_000_000)


def test_missed_changes_are_recovered_once(spark, data_root, tmp_path):
    from keyrelay.sources.sinks import VersionedTable
    tables = os.path.join(data_root, "sf0.001")
    loaded = extract.load_tables(spark, tables)
    first = extract.FIRST_SCN
    end = loaded["report_live"].agg({"scn": "max"}).first()[0]
    third = (end - first) // 3
    windows = [("a", "report", first + 10, first + third, "DONE"),
               ("b", "report", first + 20, first + 30, "DONE"),        # inside the one before
               ("c", "report", first + 2 * third, end, "DONE"),
               ("d", "report", first + third, first + 2 * third, "FAILED"),
               ("e", "other", first, end, "DONE"), ("f", "report", first, None, "DONE")]
    processing = VersionedTable.create(spark, str(tmp_path / "p"), initial=spark.createDataFrame(
        windows, "job_id string, object string, batch_scn bigint, batch_end_scn bigint, "
                 "batch_status string"))
    output = extract.extract_output(spark, str(tmp_path / "out"))
    got = spark_rows(extract.recover_missed_changes(loaded, processing, output, "r1"))
    want = sum((spark_rows(extract.X.extract_changes(loaded, extract.ChangeWindow(lo, hi)))
                for lo, hi in [(first, first + 9), (first + third + 1, first + 2 * third - 1)]),
               start=type(got)())
    assert got and got == want, diff(got, want)
    assert extract.recover_missed_changes(loaded, processing, output, "r2").isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_fill_preview_shows_what_the_fill_writes(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    shown = {r["row_id"]: json.loads(r["updated_json"])
             for r in party.preview_fill_changes(spark, tables).collect()}
    filled = {r["row_id"]: r["case_party_fc_profile"]
              for r in party.fill_party_name(spark, tables).collect()}
    assert len(shown) == party.pending_fill_count(spark, tables).first()[0]
    assert all(json.loads(filled[i]) == v for i, v in shown.items())
