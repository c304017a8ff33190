"""Sources and sinks: positional appends, the shared folder, versioned tables."""

import os

import pytest

from keyrelay.sources.sinks import (PartitionedVersionedTable, VersionedTable, append_rows,
                                    path_exists)
from keyrelay.sources.workspace import new_run_dir, shared_dir


def test_append_rows_matches_by_position_and_reruns_append(spark, tmp_path):
    dest = str(tmp_path / "summary")
    df = spark.createDataFrame([("j1", 5)], "a string, b int")
    append_rows(df, dest, ["job_id", "batch_scn"])
    append_rows(df, dest, ["job_id", "batch_scn"])
    back = spark.read.parquet(dest)
    assert back.columns == ["job_id", "batch_scn"]
    assert sorted(tuple(r) for r in back.collect()) == [("j1", 5), ("j1", 5)]
    with pytest.raises(ValueError):
        append_rows(df, dest, ["only_one"])


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_versioned_table_history(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path / "t"),
                                  initial=spark.createDataFrame([(1,)], "x int"))
    table.publish(spark.createDataFrame([(2,)], "x int"), note="second")
    reopened = VersionedTable(spark, table.root)
    assert reopened.current().number == 1 and reopened.current().note == "second"
    assert [r[0] for r in reopened.read().collect()] == [2]
    with pytest.raises(ValueError):
        VersionedTable.create(spark, table.root, initial=spark.createDataFrame([(3,)], "x int"))
    assert path_exists(spark, os.path.join(table.root, "_log"))


def test_partitioned_table_reads_all_partitions(spark, tmp_path):
    table = PartitionedVersionedTable(spark, str(tmp_path / "p"), "k", "k string, v int")
    assert table.read().count() == 0
    table.publish("a/b", spark.createDataFrame([("a/b", 1)], "k string, v int"))
    table.publish("c", spark.createDataFrame([("c", 2)], "k string, v int"))
    table.publish("c", spark.createDataFrame([("c", 3)], "k string, v int"))
    assert sorted(tuple(r) for r in table.read().collect()) == [("a/b", 1), ("c", 3)]
    assert table.read_partition("missing").count() == 0


def test_catalog_table_insert_and_add_columns(spark, tmp_path):
    from keyrelay.sources.sinks import add_table_columns, insert_into_table
    location = str(tmp_path / "summary_table")
    spark.sql(f"CREATE TABLE exec_summary (job_id string, batch_scn bigint) USING parquet "
              f"LOCATION '{location}'")
    try:
        insert_into_table(spark.createDataFrame([("j", 1)], "a string, b bigint"), "exec_summary")
        assert add_table_columns(spark, "exec_summary", {"note": "string", "job_id": "string"}) == [
            "note"]
        assert add_table_columns(spark, "exec_summary", {"note": "string"}) == []
        rows = [tuple(r) for r in spark.table("exec_summary").collect()]
        assert rows == [("j", 1, None)]
        from keyrelay.sources.tables import scan_table
        assert scan_table(spark, "exec_summary").columns == ["job_id", "batch_scn", "note"]
    finally:
        spark.sql("DROP TABLE IF EXISTS exec_summary")


def test_view_follows_the_current_version(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path / "v"),
                                  initial=spark.createDataFrame([(1,)], "x int"))
    table.as_view("current_x")
    assert spark.sql("SELECT x FROM current_x").first()[0] == 1
    table.publish(spark.createDataFrame([(2,)], "x int"))
    table.as_view("current_x")
    assert spark.sql("SELECT x FROM current_x").first()[0] == 2


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    from keyrelay.__main__ import main, resolve
    out = main(["party.pending_fill_count", os.path.join(data_root, "sf0.001"),
                str(tmp_path / "out")], spark=spark)
    assert spark.read.parquet(out).columns == ["pending_count"]
    assert resolve("streaming.topics.stream_case_stats") is resolve("topics.stream_case_stats")
    with pytest.raises(SystemExit):
        resolve("party.no_such_job")
    with pytest.raises(SystemExit):
        resolve("os.path.join")
    with pytest.raises(SystemExit):
        resolve("nojob")


def test_declared_schema_shapes_the_topic(spark, tmp_path):
    from keyrelay.sources.tables import ALERT_MESSAGES_SCHEMA, read_table
    folder = tmp_path / "tables"
    # A record made up for the test, written with reordered fields and an extra column.
    written = spark.createDataFrame(
        [(7, "t", ((("T1",),), [("A1", "T1")]), ("m1",), 3, None, "extra")],
        "offset bigint, topic string, value struct<fcAlertedTransaction: array<struct<"
        "transactionId: string>>, fcAlertTransactionRelationship: array<struct<alertId: string, "
        "transactionId: string>>>, key struct<id: string>, partition int, timestamp timestamp, "
        "unused string")
    written.write.parquet(str(folder / "alert_messages.parquet"))
    df = read_table(spark, str(folder), "alert_messages")
    assert df.schema.simpleString() == spark.createDataFrame([], ALERT_MESSAGES_SCHEMA).schema.simpleString()
    row = df.first()
    assert row["key"]["id"] == "m1" and row["offset"] == 7
