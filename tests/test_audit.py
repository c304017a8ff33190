"""Upserts, schema changes, batch stamps and object names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyrelay.functions import audit as A
from keyrelay.operators import upsert
from keyrelay.operators.schedules import picked_up
from keyrelay.operators.upsert import merge_upsert
from keyrelay.plans import audit as jobs
from keyrelay.sources.sinks import VersionedTable, evolve_schema

KEYS = ["batch_id", "processing_id", "event"]


def test_replay_adds_no_rows_and_other_event_inserts(spark):
    target = spark.createDataFrame([("b1", "p1", "CASE", "old")],
                                   "batch_id string, processing_id string, event string, v string")
    source = spark.createDataFrame([("b1", "p1", "CASE", "new"), ("b1", "p1", "ALERT", "x")],
                                   "batch_id string, processing_id string, event string, v string")
    once = merge_upsert(target, source, KEYS)
    twice = merge_upsert(once, source, KEYS)
    assert sorted(tuple(r) for r in twice.collect()) == [("b1", "p1", "ALERT", "x"),
                                                         ("b1", "p1", "CASE", "new")]


def test_repeated_source_key_is_rejected(spark):
    target = spark.createDataFrame([("j", "o", "DONE")], "job_id string, object string, status string")
    source = spark.createDataFrame([("j", "o", "A"), ("j", "o", "B")],
                                   "job_id string, object string, status string")
    with pytest.raises(ValueError):
        merge_upsert(target, source, ["job_id", "object"])


def test_null_keys_never_match_and_repeats_all_update(spark):
    target = spark.createDataFrame([("j", None, "x"), ("j", "o", "x"), ("j", "o", "x")],
                                   "job_id string, object string, status string")
    source = spark.createDataFrame([("j", None, "RUNNING"), ("j", "o", "RUNNING")],
                                   "job_id string, object string, status string")
    got = sorted((r["object"] or "", r["status"]) for r in
                 merge_upsert(target, source, ["job_id", "object"]).collect())
    assert got == [("", "RUNNING"), ("", "x"), ("o", "RUNNING"), ("o", "RUNNING")]


def test_missing_target_columns_keep_values(spark):
    target = spark.createDataFrame([("k", "a", "keep")], "id string, v string, extra string")
    source = spark.createDataFrame([("k", "b"), ("n", "c")], "id string, v string")
    got = {r["id"]: (r["v"], r["extra"]) for r in merge_upsert(target, source, ["id"]).collect()}
    assert got == {"k": ("b", "keep"), "n": ("c", None)}


def test_evolve_schema_is_additive(spark):
    df = spark.createDataFrame([("a", "stored")], "id string, note string")
    wider = evolve_schema(df, {"note": "string", "new_col": "string"})
    assert [tuple(r) for r in wider.collect()] == [("a", "stored", None)]
    assert evolve_schema(wider, {"new_col": "string"}).columns == wider.columns


def stats_row(batch, position, case="C1"):
    return ({"CASE_ID": case}, "c1", dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2), batch, position,
            "CASE")


def test_upsert_rewrites_only_touched_batches(spark, tmp_path):
    table = str(tmp_path / "stats")

    def upsert(*rows, **extra):
        source = spark.createDataFrame(list(rows), jobs.STATS_SCHEMA)
        jobs.upsert_batch_stats(table, source.withColumns({k: F.lit(v) for k, v in extra.items()}))

    def files(batch):
        return sorted(f.name for f in (tmp_path / "stats" / f"batch_id={batch}").iterdir())

    assert jobs.read_batch_stats(spark, table).count() == 0
    upsert(stats_row("007", "p1"), stats_row("b", "p1"), stats_row("c", "p1"))
    before = {b: files(b) for b in ("007", "b", "c")}
    for _ in range(2):
        upsert(stats_row("b", "p1", "new"), stats_row("b", "p2"), stats_row("d", "p1"), note="x")
    assert {b: files(b) for b in ("007", "c")} == {b: before[b] for b in ("007", "c")}
    assert files("b") != before["b"]
    got = {(r["batch_id"], r["processing_id"]): (r["stats"]["CASE_ID"], r["note"])
           for r in jobs.read_batch_stats(spark, table).collect()}
    assert got == {("007", "p1"): ("C1", None), ("b", "p1"): ("new", "x"), ("b", "p2"): ("C1", "x"),
                   ("c", "p1"): ("C1", None), ("d", "p1"): ("C1", "x")}


@pytest.mark.parametrize("named", [500, 1])
def test_upsert_leaves_batches_without_a_change(spark, tmp_path, monkeypatch, named):
    monkeypatch.setattr(upsert, "NAMED_PARTITIONS", named)
    table = str(tmp_path / "stats")

    def files():
        return {d.name[9:]: sorted(f.name for f in d.iterdir())
                for d in (tmp_path / "stats").iterdir() if d.is_dir()}

    def record(*rows):
        jobs.upsert_batch_stats(table, spark.createDataFrame(list(rows), jobs.STATS_SCHEMA))
        return files()

    rows = [stats_row(b, p) for b in ("007", "a", "b", "c") for p in ("p1", "p2")]
    listing = spark.conf.get(upsert.LISTING_CONF)
    first = record(*rows)
    assert record(*rows[2:]) == first
    # One value in a map, a new row and a new batch; "007" and "b" stay as they are.
    second = record(stats_row("a", "p1", "new"), *rows[3:], stats_row("c", "p3"), stats_row("d", "p1"))
    assert {b for b in second if second[b] != first.get(b)} == {"a", "c", "d"}
    got = {(r["batch_id"], r["processing_id"]): r["stats"]["CASE_ID"]
           for r in jobs.read_batch_stats(spark, table).collect()}
    assert got == {**{(r[4], r[5]): "C1" for r in rows}, ("a", "p1"): "new", ("c", "p3"): "C1",
                   ("d", "p1"): "C1"}
    assert spark.conf.get(upsert.LISTING_CONF) == listing


@pytest.mark.parametrize("rows", [[stats_row(None, "p1")], [stats_row("b", "p1")] * 2])
def test_bad_upserts_change_nothing(spark, tmp_path, rows):
    table = str(tmp_path / "stats")
    for stored in (0, 1):
        with pytest.raises(ValueError):
            jobs.upsert_batch_stats(table, spark.createDataFrame(rows, jobs.STATS_SCHEMA))
        assert jobs.read_batch_stats(spark, table).count() == stored
        jobs.upsert_batch_stats(table, spark.createDataFrame([stats_row("b", "p9")], jobs.STATS_SCHEMA))


def test_records_go_to_the_run_that_picked_them_up(spark):
    def at(hour):
        return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour)

    runs = [("late", 100), ("b", 10), ("a", 10), ("first", 3), ("again", 3.5)]
    records = [(i, h) for i, h in enumerate([-500, 3, 3.2, 3.5, 3.6, 10, 10.01, 99.9, 100, 100.1, 5, 5])]
    found = picked_up(
        spark.createDataFrame([(i, at(h)) for i, h in records] + [(99, None)], "id int, t timestamp"), "t",
        spark.createDataFrame([(j, at(h)) for j, h in runs], "job_id string, run_start timestamp"))
    assert found.columns == ["id", "t", "job_id", "run_start"]
    want = {i: min((start, job) for job, start in runs if start >= h)[1] for i, h in records if h <= 100}
    assert {r["id"]: r["job_id"] for r in found.collect()} == want and found.count() == len(want)
    none = spark.createDataFrame([], "job_id string, run_start timestamp")
    assert picked_up(found.select("id", "t"), "t", none).count() == 0


def test_record_id_is_repeatable_and_distinct(spark):
    df = spark.createDataFrame([("t", 0, 1), ("t", 0, 1), ("t", 1, 0), ("t|0", None, 1)],
                               "topic string, partition int, offset bigint")
    ids = [r[0] for r in df.select(A.record_id(F.col("topic"), F.col("partition"),
                                               F.col("offset"))).collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 3


@pytest.mark.parametrize("party_type,expected", [
    ("premier_private", "acct_premier_private"), ("retail", "acct"), (None, "acct"),
    ("Premier_Private", "acct"),
])
def test_qualified_object_name(spark, party_type, expected):
    df = spark.createDataFrame([("acct", party_type)], "object string, party_type string")
    got = df.select(A.qualified_object_name(F.col("object"), F.col("party_type"))).first()[0]
    assert got == expected


def test_elapsed(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2, 1)),
                                (dt.datetime(2026, 1, 1), None)], "s timestamp, e timestamp")
    got = [r[0] for r in df.select(A.elapsed(F.col("s"), F.col("e"))).collect()]
    assert got == [dt.timedelta(days=1, hours=1), None]


def test_failed_publish_leaves_previous_version(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path / "t"),
                                  initial=spark.createDataFrame([(1,)], "x int"))
    staged = table.stage(spark.createDataFrame([(2,)], "x int"))
    assert [r[0] for r in table.read().collect()] == [1]
    table.commit(staged)
    assert [r[0] for r in VersionedTable(spark, table.root).read().collect()] == [2]


def test_incomplete_backup_is_not_trusted(spark, tmp_path):
    from keyrelay.sources.sinks import IncompleteBackup, backup_snapshot
    dest = tmp_path / "backup"
    dest.mkdir()
    (dest / "part-0.parquet").write_bytes(b"")
    with pytest.raises(IncompleteBackup):
        backup_snapshot(spark.createDataFrame([(1,)], "x int"), str(dest))


def test_unmatched_execution_rows(spark):
    jobs_df = spark.createDataFrame([("j1", "a"), ("j2", "b"), ("j3", None)],
                                    "job_id string, object string")
    windows = spark.createDataFrame([("j1", "a"), ("j9", "a"), ("j3", None)],
                                    "job_id string, object string")
    got = sorted((r["side"], r["job_id"]) for r in
                 jobs.unmatched_execution_rows(jobs_df, windows).collect())
    assert got == [("job_execution", "j2"), ("job_execution", "j3"),
                   ("processing_information", "j3"), ("processing_information", "j9")]


def test_latest_runs(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    # Runs made up for the test: a rerun, an exact repeat, a running row.
    rows = [("j1", "o", None, "FAILED", "trace", t0, t1),
            ("j1", "o", None, "succeeded ", None, t1, t1),
            ("j2", "o", None, "SUCCEEDED", None, t0, t1),
            ("j2", "o", None, "SUCCEEDED", None, t0, t1),
            ("j3", "o", None, "SUCCEEDED", None, t0, t1),
            ("j3", "o", None, "RUNNING", None, t0, None)]
    df = spark.createDataFrame(rows, "job_id string, object string, party_type string, "
                                     "status string, error string, start_time timestamp, "
                                     "end_time timestamp")
    got = {r["job_id"]: (r["status"], r["status_normalized"]) for r in
           jobs.latest_runs(df).collect()}
    assert got == {"j1": ("succeeded ", "SUCCEEDED"), "j2": ("SUCCEEDED", "SUCCEEDED"),
                   "j3": ("RUNNING", "RUNNING")}
