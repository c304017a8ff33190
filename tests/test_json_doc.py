"""Predicates and rewrites on the twelve document states, plus edge cases."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyrelay.functions import json_doc as J
from keyrelay.operators import party_docs as P
from keyrelay.operators import relocation as R

K = "party_name"
SCHEMA = ("row_id bigint, case_id bigint, relationship_type string, case_party_details string, "
          "case_party_fc_profile string, updated_at timestamp_ntz")

# Party documents made up for the test, one per state of the key in the two
# documents: (source, target, fill, sync, in_sync, conflict).
STATES = [
    ('{"party_name":"Ann"}', None, True, True, False, False),
    ('{"party_name":"Ann"}', '{}', True, True, False, False),
    ('{"age":41,"party_name":"Ann"}', '{"risk":3,"tags":["x",null]}', True, True, False, False),
    ('{"party_name":"Ann"}', '{"party_name":null}', True, True, False, True),
    ('{"party_name":"Ann"}', '{"party_name":"Ann"}', False, False, True, False),
    ('{"party_name":"Ann"}', '{"party_name":"Bob"}', False, True, False, True),
    ('{"partyName":"Ann"}', '{"party_name":"Bob"}', False, False, False, False),
    (None, None, False, False, False, False),
    ('{"party_name":null}', '{}', True, True, False, False),
    ('{"party_name":null}', '{"party_name":"Bob"}', False, True, False, True),
    ('{"party_name":null}', '{"party_name":null}', True, True, False, False),
    ('{"party_name":7}', '{"party_name":"7"}', False, False, True, False),
]


@pytest.fixture(scope="module")
def states(spark):
    rows = [(i, i // 3, "X", s, t, None) for i, (s, t, *_flags) in enumerate(STATES)]
    return spark.createDataFrame(rows, SCHEMA)


def _ids(df):
    return sorted(r["row_id"] for r in df.select("row_id").collect())


def _expected(col):
    return [i for i, st_ in enumerate(STATES) if st_[col]]


def test_truth_table(states):
    assert _ids(P.rows_needing_fill(states)) == _expected(2)
    assert _ids(P.rows_needing_sync(states)) == _expected(3)
    assert _ids(P.rows_in_sync(states)) == _expected(4)
    assert _ids(P.rows_in_conflict(states)) == _expected(5)


def _docs(df, col):
    return {r["row_id"]: (json.loads(r[col]) if r[col] is not None else None)
            for r in df.select("row_id", col).collect()}


def test_fill_rewrites(states):
    out = _docs(R.fill_key(states), "case_party_fc_profile")
    assert out[0] == out[1] == out[3] == {K: "Ann"}
    assert out[2] == {K: "Ann", "risk": 3, "tags": ["x", None]}
    assert out[8] == {K: None}
    assert out[5] == {K: "Bob"} and out[9] == {K: "Bob"}
    assert out[7] is None


def test_sync_rewrites(states):
    out = _docs(R.sync_key(states), "case_party_fc_profile")
    assert out[5] == {K: "Ann"}
    assert out[9] == {K: None}
    assert out[6] == {K: "Bob"}


def test_undo_and_cleanup(states):
    undone = _docs(R.undo_copy(states), "case_party_fc_profile")
    assert undone[4] == {} and undone[11] == {}
    assert undone[5] == {K: "Bob"}
    cleaned = _docs(R.cleanup_source(states), "case_party_details")
    assert cleaned[2] == {"age": 41}
    assert cleaned[6] == {"partyName": "Ann"}
    assert cleaned[7] is None
    for i in (0, 1, 3, 4, 5, 8, 9, 10, 11):
        assert cleaned[i] == {}


def test_status_summary_moves(states):
    def summary(df):
        return tuple(P.status_summary(df).first())
    assert summary(states) == (12, 2, 8)
    filled = R.fill_key(states)
    assert summary(filled) == (12, 6, 4)
    assert summary(R.sync_key(filled)) == (12, 7, 3)


def test_untouched_rows_keep_their_text(states):
    before = {r["row_id"]: r for r in states.collect()}
    after = {r["row_id"]: r for r in R.fill_key(states).collect()}
    for i in (4, 5, 6, 7, 9, 11):
        assert after[i] == before[i]


@pytest.mark.parametrize("doc,status", [
    (None, "null"), ('{"a":1} junk', "malformed"), ('{"a":', "malformed"),
    ('[1,2]', "not_object"), ('"x"', "not_object"), ('{"a":1,"a":2}', "duplicate_key"),
    ('  {"a":1}  ', "object"), ('{}', "object"), ('{"a":1}]', "malformed"),
])
def test_document_status(spark, doc, status):
    df = spark.createDataFrame([(doc,)], "d string")
    assert df.select(J.document_status("d")).first()[0] == status


@pytest.mark.parametrize("doc,has,text", [
    ('{"party_name":"null"}', True, "null"),
    ('{"party_name":""}', True, ""),
    ('{"party_name":"O\'Brien \\"Jr\\""}', True, 'O\'Brien "Jr"'),
    ('{"party_name":"\\u0410\\u043d\\u043d\\u0430"}', True, "Анна"),
    ('{"party_name":{"first":"A"}}', True, '{"first":"A"}'),
    ('{"party.name":"dot"}', False, None),
    ('{"party_name":"x"', None, None),
    ('["party_name"]', None, None),
    ('{"party_name":"a","party_name":"b"}', None, None),
    ('{"party_name":1.50}', True, "1.5"),
])
def test_key_fields(spark, doc, has, text):
    df = spark.createDataFrame([(doc,)], "d string").select(J.parse_object("d").alias("o"))
    row = df.select(J.has_key(F.col("o"), K), J.key_text(F.col("o"), K)).first()
    assert (row[0], row[1]) == (has, text)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert P.pending_count(empty).first()[0] == 0
    assert P.any_pending(empty).first()[0] is False
    assert tuple(P.status_summary(empty).first()) == (0, 0, 0)


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=8),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=5), children, max_size=3),
    max_leaves=8,
)
documents = st.dictionaries(st.text(max_size=6), json_values, max_size=5)


@settings(max_examples=40, deadline=None)
@given(src=documents, tgt=documents, value=json_values)
def test_other_keys_survive(spark, src, tgt, value):
    src = dict(src, **{K: value})
    df = spark.createDataFrame([(json.dumps(src), json.dumps(tgt))], "d string, p string")
    row = df.select(
        J.set_key(J.parse_object("p"), K, J.key_value(J.parse_object("d"), K)).alias("set"),
        J.drop_key(J.parse_object("d"), K).alias("drop"),
    ).first()
    assert json.loads(row["set"]) == dict(tgt, **{K: value})
    assert json.loads(row["drop"]) == {k: v for k, v in src.items() if k != K}


def test_cosmetic_conflicts(spark):
    import unicodedata
    # Names made up for the test; the same name composed and decomposed.
    composed = unicodedata.normalize("NFC", "Zoë Brontë")
    decomposed = unicodedata.normalize("NFD", "Zoë Brontë")
    pairs = [(composed, decomposed), ("Ann", "ann"), ("Ann", "Ann "), ("Ann", "Bob"),
             ("Ann", None)]
    rows = [(i, 0, None, json.dumps({K: a}), json.dumps({K: b}), None)
            for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert _ids(P.cosmetic_conflicts(df)) == [0, 1, 2]
    assert _ids(P.rows_in_conflict(df)) == [0, 1, 2, 3, 4]


def test_usable_documents_at_the_edges(spark):
    docs = {"nested repeat": ('{"party_name":"x","n":{"a":1,"a":2}}', "object"),
            "text that closes the array": ('{"party_name":"x"},0] junk', "malformed"),
            "repeat and junk": ('{"a":1,"a":2} junk', "malformed"),
            "repeat": ('{"a":1,"a":2}', "duplicate_key")}
    df = spark.createDataFrame([(k, d) for k, (d, _) in docs.items()], "name string, doc string")
    got = df.select("name", J.document_status("doc").alias("status"),
                    J.parse_object("doc").isNotNull().alias("usable")).collect()
    assert {r["name"]: r["status"] for r in got} == {k: s for k, (_, s) in docs.items()}
    assert [r["name"] for r in got if r["usable"]] == ["nested repeat"]
