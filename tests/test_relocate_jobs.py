"""Guarded jobs: backups, publishing, idempotence, batches and work sets."""

import json
import os

import pytest
from pyspark.sql import functions as F

import brute_party as B
from keyrelay.operators import party_docs as P
from keyrelay.operators import work_sets as W
from keyrelay.plans import relocate as jobs
from keyrelay.sources.sinks import VersionedTable, backup_snapshot

SCHEMA = ("row_id bigint, case_id bigint, relationship_type string, case_party_details string, "
          "case_party_fc_profile string, updated_at timestamp_ntz")


def _rows(n):
    out = []
    for i in range(n):
        src = json.dumps({"party_name": f"N{i}", "age": i}) if i % 4 else json.dumps({"age": i})
        tgt = None if i % 3 == 0 else json.dumps({"risk": i % 5})
        out.append((i, i // 10, "X", src, tgt, None))
    # Odd rows made up for the test: JSON null source, malformed target, array root.
    out += [(n, 0, None, '{"party_name": null}', None, None),
            (n + 1, 0, None, '{"party_name": "M"}', '{"risk": ', None),
            (n + 2, 0, None, '["party_name"]', '{}', None)]
    return out


@pytest.fixture
def table(spark, tmp_path):
    df = spark.createDataFrame(_rows(120), SCHEMA)
    return VersionedTable.create(spark, str(tmp_path / "case_party"), initial=df)


def _by_id(df):
    return {r["row_id"]: r.asDict() for r in df.collect()}


def test_fill_matches_brute_force_and_is_idempotent(spark, table):
    before = [r.asDict() for r in table.read().collect()]
    report = jobs.fill(table)
    assert report.backup_written and report.version == 1
    assert report.rows_updated == sum(
        B.needs_fill(B.parse(r["case_party_details"]), B.parse(r["case_party_fc_profile"]),
                     r["case_party_fc_profile"]) for r in before)
    want = {r["row_id"]: r for r in B.apply(before, "fill")}
    got = _by_id(table.read())
    assert all(B.same_document(want[i][c], got[i][c]) for i in want for c in want[i])
    again = jobs.fill(table)
    assert again.rows_updated == 1          # only the JSON-null source stays pending
    assert report.details["pending_after"] == 1
    assert _by_id(table.read()).keys() == got.keys()


def test_backup_is_kept_once_written(spark, table):
    dest = os.path.join(table.root, "backup")
    assert backup_snapshot(table.read(), dest)
    jobs.sync(table)
    assert not backup_snapshot(table.read(), dest)
    assert spark.read.parquet(dest).exceptAll(
        VersionedTable(spark, table.root).read().limit(0)).count() == table.read().count()


def test_zero_rows_is_an_error_for_fill_and_nothing_is_published(spark, tmp_path):
    df = spark.createDataFrame([(1, 1, None, '{"age": 1}', None, None)], SCHEMA)
    table = VersionedTable.create(spark, str(tmp_path / "t"), initial=df)
    with pytest.raises(jobs.NothingToUpdate):
        jobs.fill(table)
    assert VersionedTable(spark, table.root).current().number == 0
    report = jobs.cleanup(table)            # a notice, not an error
    assert report.rows_updated == 0 and report.version is None


def test_undo_twice_equals_once_and_cleanup_empties_source(spark, table):
    jobs.sync(table)
    jobs.undo(table)
    once = _by_id(table.read())
    jobs.undo(table)
    assert _by_id(table.read()) == once
    jobs.cleanup(table)
    counts = P.key_presence_counts(table.read()).first()
    assert counts["source_key_rows"] == 0


def test_batched_equals_one_pass(spark, tmp_path):
    df = spark.createDataFrame(_rows(120), SCHEMA)
    a = VersionedTable.create(spark, str(tmp_path / "a"), initial=df)
    b = VersionedTable.create(spark, str(tmp_path / "b"), initial=df)
    jobs.fill(a)
    report, per_batch = jobs.fill_in_batches(b, batch_size=7)
    sizes = [r["rows_updated"] for r in per_batch.orderBy("batch_no").collect()]
    n = report.rows_updated
    assert sizes == [7] * (n // 7) + ([n % 7] if n % 7 else [])
    assert a.read().exceptAll(b.read()).count() == 0 and b.read().exceptAll(a.read()).count() == 0


def test_assign_batches_is_exact_and_repeatable(spark):
    keys = spark.range(0, 1003).select(F.col("id").alias("row_id")).repartition(5)
    first = W.assign_batches(keys, "row_id", 100)
    counts = sorted((r["batch_no"], r["count"]) for r in first.groupBy("batch_no").count().collect())
    assert [b for b, _ in counts] == list(range(1, 12))
    assert all(c == 100 for _, c in counts[:-1]) and counts[-1][1] == 3
    second = W.assign_batches(keys.repartition(3), "row_id", 100)
    assert first.exceptAll(second).count() == 0


def test_undo_with_work_set_drains_it(spark, table):
    jobs.sync(table)
    expected = jobs.R.undo_copy(table.read())
    report = jobs.undo_with_work_set(table, os.path.dirname(table.root) + "/undo", batch_size=9)
    assert report.details["remaining"] == 0
    assert table.read().exceptAll(expected).count() == 0
    jobs.sync(table)                         # a second undo takes the rows copied since
    jobs.undo_with_work_set(table, os.path.dirname(table.root) + "/undo", batch_size=9)
    assert P.in_sync_count(table.read()).first()[0] == 0


def test_updates_keep_targets_that_cannot_be_edited(spark):
    row = (1, 1, None, '{"party_name":"A"}', '{"cut off', None)    # made up for the test
    df = spark.createDataFrame([row], SCHEMA)
    updates = spark.createDataFrame([(1, '"B"')], "row_id bigint, new_value_json string")
    marked = jobs.R.edit_undo_where(jobs.P.parsed(df.withColumn("f", F.lit(True)), P.PARTY_NAME),
                                    P.PARTY_NAME, "f")
    for edited in (jobs.R.update_from(df, updates), marked):
        assert edited.first()["case_party_fc_profile"] == '{"cut off'


def test_restore_puts_back_the_backup(spark, table):
    dest = os.path.join(table.root, "backup")
    backup_snapshot(table.read(), dest)
    original = table.read()
    jobs.sync(table, backup_path=dest)
    jobs.restore_from_backup(table, spark.read.parquet(dest))
    assert table.read().exceptAll(original).count() == 0


def test_update_relation_must_not_repeat_ids(spark, table):
    from keyrelay.operators import relocation as R
    dup = spark.createDataFrame([(1, '"x"'), (1, '"y"')], "row_id bigint, new_value_json string")
    with pytest.raises(ValueError):
        R.require_unique(dup, ["row_id"], "the update relation")


def test_update_from_and_restore_operators(spark):
    from keyrelay.operators import relocation as R
    target = spark.createDataFrame(_rows(12), SCHEMA)
    updates = R.fill_updates(target)
    filled = R.update_from(target, updates)
    assert filled.exceptAll(R.fill_key(target)).count() == 0
    assert filled.columns == target.columns
    restored = R.restore_column(filled, target, "row_id", "case_party_fc_profile")
    assert restored.exceptAll(target).count() == 0 and target.exceptAll(restored).count() == 0


def test_batch_counts_of_an_assignment(spark):
    keys = spark.range(0, 25).select(F.col("id").alias("row_id"))
    counts = W.batch_counts(W.assign_batches(keys, "row_id", 10))
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 10), (2, 10), (3, 5)]


def test_sync_leaves_only_json_null_sources_pending(spark, table):
    jobs.sync(table)
    pending = P.rows_needing_sync(table.read()).collect()
    assert pending and all(r["source_party_name"] is None for r in pending)
    again = jobs.sync(table)                 # only those rows are taken again
    assert again.rows_updated == len(pending)
    assert _by_id(table.read()).keys() == {r["row_id"] for r in table.read().collect()}


def test_cleanup_twice_is_a_notice(spark, table):
    first = jobs.cleanup(table)
    assert first.rows_updated > 0 and first.details["source_key_rows"] == 0
    second = jobs.cleanup(table)
    assert second.rows_updated == 0 and second.version is None
