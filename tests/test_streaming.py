"""Streams restart without loss or repeats and end equal to the batch results."""

import datetime as dt
import os

import pytest

from keyrelay.operators import messages as M
from keyrelay.plans import audit as A
from keyrelay.sources.tables import ALERT_MESSAGES_SCHEMA, CASE_MESSAGES_SCHEMA
from keyrelay.streaming import topics as S


def _alert(i, pairs):
    return ((f"m{i}",), ([(t,) for _a, t in pairs], [(a, t) for a, t in pairs]), "alerts", 0, i, None)


@pytest.fixture
def topic(spark, tmp_path):
    folder = str(tmp_path / "in")
    first = [_alert(i, [("A1", f"T{i % 3}"), ("A2", None)]) for i in range(20)]
    second = [_alert(i, [("A1", f"T{i % 4}")]) for i in range(20, 30)] + [first[0]]
    spark.createDataFrame(first, ALERT_MESSAGES_SCHEMA).coalesce(1).write.parquet(
        folder + "/part1")
    return folder, first, second


def _add(spark, folder, name, rows, schema):
    tmp = folder + f"/../stage-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, src), os.path.join(folder, f"alert_messages-{name}.parquet"))


def _flat(folder):
    for d in os.listdir(folder):
        p = os.path.join(folder, d)
        if os.path.isdir(p):
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(p, f), os.path.join(folder, f"alert_messages-{d}.parquet"))


def test_transaction_stats_restart(spark, topic, tmp_path):
    folder, first, second = topic
    _flat(folder)
    run = str(tmp_path / "run")
    S.stream_message_transaction_stats_to(spark, folder, run)
    _add(spark, folder, "b", second, ALERT_MESSAGES_SCHEMA)
    out = S.stream_message_transaction_stats_to(spark, folder, run)
    assert out.count() == len(first) + len(second)
    batch = M.message_transaction_stats(spark.createDataFrame(first + second, ALERT_MESSAGES_SCHEMA))
    assert out.drop("topic", "partition", "offset").exceptAll(batch).count() == 0


def test_running_alert_lists_restart(spark, topic, tmp_path):
    folder, first, second = topic
    _flat(folder)
    run = str(tmp_path / "run")
    S.stream_transactions_by_alert_to(spark, folder, run)
    _add(spark, folder, "b", second, ALERT_MESSAGES_SCHEMA)
    got = S.stream_transactions_by_alert_to(spark, folder, run)
    want = M.transactions_by_alert(spark.createDataFrame(first + second, ALERT_MESSAGES_SCHEMA))
    assert {r["alertId"]: r["transactionIds"] for r in got.collect()} == {
        r["alertId"]: r["transactionIds"] for r in want.collect()}
    assert {r["alertId"]: r["txn_count"] for r in got.collect()}["A2"] == 0


def test_batch_stats_stream_replay_adds_no_rows(spark, tmp_path):
    folder = str(tmp_path / "cases")
    rows = [((f"C{i}",), ((f"corr{i}",), (f"C{i}", 1, [(1,)], None, [])), "cases", 0, i, None)
            for i in range(10)]
    spark.createDataFrame(rows + rows[:3], CASE_MESSAGES_SCHEMA).coalesce(1).write.parquet(
        folder + "/x")
    for f in os.listdir(folder + "/x"):
        if f.endswith(".parquet"):
            os.rename(os.path.join(folder, "x", f), os.path.join(folder, "case_messages-1.parquet"))
    run = str(tmp_path / "run")
    first = S.stream_batch_stats(spark, folder, run)
    written = set(os.listdir(os.path.join(run, "stats")))
    assert first.count() == 10
    # A lost checkpoint makes the stream start over; what is stored stays as it is.
    os.rename(os.path.join(run, "checkpoint"), os.path.join(run, "lost"))
    assert S.stream_batch_stats(spark, folder, run).count() == 10
    assert written < set(os.listdir(os.path.join(run, "stats")))


def test_current_cases_survive_late_records_and_a_restart(spark, tmp_path):
    def case(offset, case_id, version, second, corr):
        return ((f"K{offset}",), ((corr,), (case_id, version, None, None, [])), "cases", 0, offset,
                dt.datetime(2026, 3, 1, 0, 0, second))

    folder, run = str(tmp_path / "cases"), str(tmp_path / "run")
    rows = [[case(0, "a", 2, 5, "new"), case(1, "b", None, 9, "none"), case(2, None, 7, 1, "x")],
            [case(3, "a", 1, 30, "late"), case(4, "b", 1, 1, "b1"), case(5, "c", 1, 1, "first")],
            [case(6, "c", 1, 2, None), case(0, "a", 2, 5, "new"), case(7, "d", None, 1, "d")]]
    for i, part in enumerate(rows):
        if i == 2:
            S.stream_current_cases_to(spark, folder, run, files_per_trigger=1)
        spark.createDataFrame(part, CASE_MESSAGES_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/case_messages-{i}.parquet")
    got = S.stream_current_cases_to(spark, folder, run)
    assert sorted((r.case_id, r.correlation_Id) for r in got.collect()) == [
        ("a", "new"), ("b", "b1"), ("c", None), ("d", "d")]


def test_pair_log_compaction_keeps_the_lists(spark, topic, tmp_path):
    from keyrelay.sources.sinks import VersionedTable
    folder, first, second = topic
    _flat(folder)
    run = str(tmp_path / "run")
    plain = S.stream_transactions_by_alert_to(spark, folder, run, compact=False)
    before = {r["alertId"]: r["transactionIds"] for r in plain.collect()}
    totals = VersionedTable.ensure(spark, run + "/pair_totals", S.PAIR_SCHEMA)
    assert S.compact_pair_log(spark, run + "/pair_log", totals) == 0
    _add(spark, folder, "b", second, ALERT_MESSAGES_SCHEMA)
    after = S.stream_transactions_by_alert_to(spark, folder, run)
    want = M.transactions_by_alert(spark.createDataFrame(first + second, ALERT_MESSAGES_SCHEMA))
    assert {r["alertId"]: r["transactionIds"] for r in after.collect()} == {
        r["alertId"]: r["transactionIds"] for r in want.collect()}
    assert VersionedTable(spark, run + "/pair_totals").current().note == "1"
    assert before.keys() <= {r["alertId"] for r in after.collect()}


def test_state_across_micro_batches_of_one_run(spark, topic, tmp_path):
    from keyrelay.sources.sinks import VersionedTable
    folder, first, second = topic
    _flat(folder)
    _add(spark, folder, "b", second, ALERT_MESSAGES_SCHEMA)
    _add(spark, folder, "c", first[:5], ALERT_MESSAGES_SCHEMA)
    run = str(tmp_path / "run")
    got = S.stream_transactions_by_alert_to(spark, folder, run, files_per_trigger=1)
    everything = first + second + first[:5]
    want = M.transactions_by_alert(spark.createDataFrame(everything, ALERT_MESSAGES_SCHEMA))
    assert {r["alertId"]: r["transactionIds"] for r in got.collect()} == {
        r["alertId"]: r["transactionIds"] for r in want.collect()}
    assert VersionedTable(spark, run + "/pair_totals").current().note == "2"


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    source = spark.read.parquet(f"{data_root}/sf0.001/alert_messages.parquet")
    source.repartition(3).write.parquet(str(tmp_path / "tables" / "alert_messages.parquet"))
    got = S.stream_message_transaction_stats(spark, str(tmp_path / "tables"))
    assert got.count() == source.count()
