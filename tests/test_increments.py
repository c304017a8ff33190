"""Incremental backups against a comparison of all rows."""

import os
import re

import pytest

from keyrelay.sources import increments as I

SCHEMA = "row_id long, a string, b string"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "backup")


def test_each_run_stores_what_changed(spark, store):
    first = [(i, f"a{i}", None) for i in range(300)]
    second = [(i, a, b) for i, a, b in first if i % 97] + [(1000, None, None), (-5, "", "x")]
    # A value that moves to a NULL neighbour, one that differs in space, one that becomes NULL.
    second[3], second[4], second[5] = (4, None, "a4"), (5, "a5 ", None), (6, None, None)
    third = first[:10]
    for rows, before in ((first, []), (second, first), (second, second), (third, second), ([], third)):
        now, old = table(spark, rows), table(spark, before)
        found = I.back_up_changes(now, store)
        keys, old_keys = {r[0] for r in rows}, {r[0] for r in before}
        new_rows = {r[0] for r in now.exceptAll(old).collect()}
        assert found == {"added": len(keys - old_keys), "removed": len(old_keys - keys),
                         "changed": len(new_rows & old_keys)}
        if any(found.values()):
            stored = I.stored_changes(spark, store, I.last_run(spark, store)).collect()
            assert {r["row_id"] for r in stored} == new_rows | (old_keys - keys)
            assert all((r["a"], r["b"]) == (None, None) for r in stored if r["change"] == "removed")
        state = I.backed_up_table(spark, store, "row_id")
        assert state.exceptAll(now).isEmpty() and now.exceptAll(state).isEmpty()
    assert I.last_run(spark, store) == 4


def test_only_differing_folders_are_read(spark, store):
    rows = [(i, "x", "y") for i in range(3000)]
    I.back_up_changes(table(spark, rows), store)
    before = spark.read.parquet(os.path.join(store, "sums"))
    changed = table(spark, [(7, "z", "y"), *(r for r in rows if r[0] != 7)])
    buckets = I.differing_buckets(I.bucket_sums(changed, "row_id"), before)
    assert len(buckets) == 1
    read = I.backed_up_table(spark, store, "row_id", buckets)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert f"IN ({buckets[0] // I.BUCKETS_A_GROUP})" in plan or re.search(
        rf"PartitionFilters: \[[^]]*group#\d+ = {buckets[0] // I.BUCKETS_A_GROUP}\b", plan)
    assert read.count() < 20


def test_leftovers_of_a_failed_run_are_never_read(spark, store):
    rows = [(1, "x", None), (2, "y", None)]
    I.back_up_changes(table(spark, rows), store)
    # What a run leaves that fails before its last step.
    leftover = table(spark, [(3, "never", None)]).selectExpr(
        "*", "'added' change", "1 bucket", "2 run", "0 `group`")
    leftover.write.mode("append").partitionBy("run", "group").parquet(os.path.join(store, "rows"))
    assert I.backed_up_table(spark, store, "row_id").count() == 2
    assert I.back_up_changes(table(spark, rows[:1]), store)["removed"] == 1
    assert I.last_run(spark, store) == 3 and I.backed_up_table(spark, store, "row_id").count() == 1


def test_reserved_names_are_refused(spark, store):
    with pytest.raises(ValueError, match="bucket"):
        I.back_up_changes(spark.range(3).selectExpr("id row_id", "1 bucket"), store)
