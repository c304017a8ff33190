"""Comparing with and restoring from a backup, cosmetic conflicts and resumed batches."""

import json
import os

import pytest

import brute_party as B
from keyrelay.functions import json_compare as C
from keyrelay.operators import party_docs as P
from keyrelay.operators import relocation as R
from keyrelay.plans import party
from keyrelay.plans import relocate as jobs
from keyrelay.sources.sinks import VersionedTable

SCHEMA = ("row_id bigint, case_id bigint, relationship_type string, case_party_details string, "
          "case_party_fc_profile string, updated_at timestamp_ntz")


@pytest.mark.parametrize("before,after,null_is_empty,want", [
    (None, None, False, C.SAME), (None, "{}", False, C.OTHER), (None, "{}", True, C.SAME_BUT_KEY),
    ('{"a":1,"b":[1,2]}', '{"b": [1.0, 2e0], "a": 1}', False, C.SAME),
    ('{"a":1}', '{"a":true}', False, C.OTHER), ('{"a":[1,2]}', '{"a":[2,1]}', False, C.OTHER),
    ('{"party_name":"x","a":1}', '{"a":1}', False, C.SAME_BUT_KEY),
    ('{"n":{"party_name":"x"}}', '{"n":{}}', False, C.OTHER),
    ('{"a":{"b":1,"b":1}}', '{"a": {"b":1,"b":1}}', False, C.OTHER),
    ("[1]", "[1] ", False, C.OTHER), ('{"a":NaN}', '{"a": NaN}', False, C.OTHER),
    (None, '{"party_name":"x"}', True, C.SAME_BUT_KEY), ("{", None, True, C.OTHER)])
def test_document_change(before, after, null_is_empty, want):
    assert C.document_change(before, after, "party_name", null_is_empty) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_relocation_outcomes_and_restore(spark, data_root, scale, tmp_path):
    tables = os.path.join(data_root, scale)
    now, before = ({r["row_id"]: tuple(r) for r in
                    spark.read.parquet(os.path.join(tables, f"{n}.parquet")).collect()}
                   for n in ("case_party", "case_party_backup"))
    got = {r["row_id"]: r["outcome"] for r in
           party.verify_relocation_against_backup(spark, tables).collect()}
    assert got.keys() == now.keys() | before.keys()
    assert {i for i, o in got.items() if o == "added"} == now.keys() - before.keys()
    assert {i for i, o in got.items() if o == "removed"} == before.keys() - now.keys()
    assert all(got[i] == "unchanged" for i in now.keys() & before.keys()
               if now[i][:5] == before[i][:5])
    restored = {r["row_id"]: tuple(r) for r in
                party.restore_case_party_from_snapshot(spark, tables).collect()}
    assert restored == now | before


def test_restore_needs_a_snapshot_with_unique_ids(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, "a", "{", None, None)], SCHEMA)
    table = VersionedTable.create(spark, str(tmp_path / "t"), initial=rows)
    with pytest.raises(FileNotFoundError):
        jobs.restore_rows(table, str(tmp_path / "none"))
    rows.union(rows).write.parquet(str(tmp_path / "twice"))
    with pytest.raises(ValueError):
        jobs.restore_rows(table, str(tmp_path / "twice"))
    assert table.current().number == 0


def test_only_other_spellings_are_overwritten(spark, tmp_path):
    names = [("Ana", " ANA "), ("Jos\u00e9", "Jose\u0301"), ("Stra\u00dfe", "STRASSE"),
             ("Unit 2", "Unit \u00b2"), ("Jose", "Jos\u00e9"), ("a  b", "a b"), (7, "8"),
             ("\u304b", "\u30ab"), ("soft", "so\u00adft"), ("same", "same"), (None, "x")]
    rows = [(i, 1, None, json.dumps({"party_name": a}), json.dumps({"party_name": b, "k": i}), None)
            for i, (a, b) in enumerate(names)]
    table = VersionedTable.create(spark, str(tmp_path / "t"),
                                  initial=spark.createDataFrame(rows, SCHEMA))
    assert jobs.sync_cosmetic(table, str(tmp_path / "review")).rows_updated == 3
    got = {r["row_id"]: json.loads(r["case_party_fc_profile"]) for r in table.read().collect()}
    assert got == {i: {"party_name": a if i < 3 else b, "k": i} for i, (a, b) in enumerate(names)}
    assert spark.read.parquet(str(tmp_path / "review")).count() == 7
    assert jobs.sync_cosmetic(table, str(tmp_path / "again")).rows_updated == 0


def test_stopped_fill_goes_on_where_it_stopped(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "case_party.parquet")
    table = VersionedTable.create(spark, str(tmp_path / "t"), initial_path=source)
    before = [r.asDict() for r in table.read().collect()]
    want = {r["row_id"]: r for r in B.apply(before, "fill")}
    frozen = jobs.freeze_batches(table, P.PARTY_NAME, P.needs_fill(P.PARTY_NAME), 50,
                                 str(tmp_path / "frozen"))
    first = jobs.run_batches(table, P.PARTY_NAME, R.edit_fill, frozen, "run", upto=2)
    assert first.rows_updated == 100 and jobs.published_batches(table, "run") == 2
    second = jobs.run_batches(table, P.PARTY_NAME, R.edit_fill, frozen, "run")
    assert first.rows_updated + second.rows_updated == frozen.count()
    got = {r["row_id"]: r.asDict() for r in table.read().collect()}
    assert got.keys() == want.keys()
    assert all(B.same_document(want[i][c], got[i][c]) for i in want for c in want[i])
    shown = party.stopped_and_resumed_fill(
        VersionedTable.create(spark, str(tmp_path / "u"), initial_path=source), 50).collect()
    assert {r["run_no"] for r in shown} == {1, 2} and len(shown) == frozen.count()
