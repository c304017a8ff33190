"""Golden rows for every message variant, and the distributed ranks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyrelay.operators import case_stats as C
from keyrelay.operators import messages as M
from keyrelay.sources.tables import ALERT_MESSAGES_SCHEMA, CASE_MESSAGES_SCHEMA


def _msg(mid, pairs, offset):
    if pairs is None:
        value = (None, None)
    else:
        value = ([(t,) for _a, t in pairs], [(a, t) for a, t in pairs])
    return ((mid,), value, "alerts", 0, offset, None)


@pytest.fixture(scope="module")
def alerts(spark):
    rows = [
        _msg("m1", [("A1", "T1"), ("A1", "T1"), ("A1", "T2")], 1),
        _msg("m2", [("A1", "T3"), ("A2", "T4")], 2),
        _msg("m2", [("A2", "T5")], 3),
        _msg("m3", [("A3", None)], 4),
        _msg("m4", [], 5),
        _msg("m5", None, 6),
    ]
    return spark.createDataFrame(rows, ALERT_MESSAGES_SCHEMA)


def _rows(df, sort_lists=True):
    out = []
    for r in df.collect():
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return sorted(out, key=repr)


def test_message_alert_stats(alerts):
    assert _rows(M.message_alert_stats(alerts)) == sorted([
        ("A1", ("T1", "T1", "T2"), 3), ("A1", ("T3", "T4"), 2), ("A2", ("T5",), 1),
        ("A3", (None,), 1), (None, (), 0), (None, None, None)], key=repr)


def test_message_transaction_stats(alerts):
    got = _rows(M.message_transaction_stats(alerts))
    assert ("m5", None, None) in got and ("m4", (), 0) in got and ("m3", (None,), 1) in got


def test_transactions_by_message(alerts):
    assert _rows(M.transactions_by_message(alerts)) == sorted([
        ("m1", ("T1", "T1", "T2"), 3), ("m2", ("T3", "T4", "T5"), 3), ("m3", (), 0)], key=repr)


def test_transactions_by_alert(alerts):
    assert _rows(M.transactions_by_alert(alerts)) == sorted([
        ("A1", ("T1", "T1", "T2", "T3")), ("A2", ("T4", "T5")), ("A3", ())], key=repr)


def test_transactions_by_message_alert(alerts):
    assert _rows(M.transactions_by_message_alert(alerts)) == sorted([
        ("A1", ("T1", "T1", "T2"), 3), ("A1", ("T3",), 1), ("A2", ("T4", "T5"), 2),
        ("A3", (), 0)], key=repr)


def test_pair_multiplicity(alerts):
    assert _rows(M.pair_multiplicity(alerts)) == sorted([
        ("A1", "T1", ("T1", "T1"), 2), ("A1", "T2", ("T2",), 1), ("A1", "T3", ("T3",), 1),
        ("A2", "T4", ("T4",), 1), ("A2", "T5", ("T5",), 1), ("A3", None, (), 0)], key=repr)


def test_pair_messages_wrap_their_row(alerts):
    for r in M.pair_messages(alerts).collect():
        inner = r["message"][M.PAIR_MESSAGE_LABEL]
        assert (inner["alertId"], inner["transactionIds"], inner["txn_count"]) == (
            r["alertId"], r["transactionIds"], r["txn_count"])


def test_rank_gap_groups(alerts):
    assert _rows(M.transactions_by_rank_gap(alerts)) == sorted([
        ("A1", ("T1", "T1"), 2), ("A1", ("T2", "T3"), 2), ("A2", ("T4", "T5"), 2),
        ("A3", (), 0)], key=repr)


def test_rank_gap_example(spark):
    rows = [_msg(f"m{i}", [("A", t)], i) for i, t in enumerate(["1", "1", "2", "3", "3", "4"])]
    df = spark.createDataFrame(rows, ALERT_MESSAGES_SCHEMA)
    gaps = sorted((r["transactionId"], r["rank_gap"]) for r in M.rank_transactions(df).collect())
    assert [g for _t, g in gaps] == [0, 0, 1, 1, 1, 2]
    groups = sorted(tuple(r["transactions"]) for r in M.transactions_by_rank_gap(df).collect())
    assert groups == [("1", "1"), ("2", "3", "3"), ("4",)]


def test_ranks_match_a_window_across_partitions(spark):
    # A hot alert spread over many range partitions, with repeats and NULL ids.
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        rows = [(f"m{i}", "HOT" if i % 3 else f"A{i % 7}",
                 None if i % 17 == 0 else f"T{(i * 7919) % 211:04d}") for i in range(3000)]
        elements = spark.createDataFrame(rows, "message_id string, alertId string, "
                                               "transactionId string")
        got = M.pair_ranks(elements).select("alertId", "transactionId", "txn_rank",
                                            "txn_dense_rank")
        w = Window.partitionBy("alertId").orderBy(F.col("transactionId").asc_nulls_first())
        want = (elements.select("alertId", "transactionId", F.rank().over(w).alias("txn_rank"),
                                F.dense_rank().over(w).alias("txn_dense_rank")).distinct())
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_alert_array_mismatches(spark):
    rows = [
        (("same",), ([("T1",), ("T2",)], [("A", "T2"), ("A", "T1")]), "t", 0, 1, None),
        (("drift",), ([("T1",)], [("A", "T2")]), "t", 0, 2, None),
        (("one-null",), ([("T1",)], None), "t", 0, 3, None),
        (("both-null",), (None, None), "t", 0, 4, None),
        (("null-ids",), ([(None,)], [("A", None)]), "t", 0, 5, None),
        (("multiset",), ([("T1",), ("T1",)], [("A", "T1")]), "t", 0, 6, None),
    ]
    df = spark.createDataFrame(rows, ALERT_MESSAGES_SCHEMA)
    got = {r["kafka_message_id"]: (r["alerted_count"], r["related_count"])
           for r in M.alert_array_mismatches(df).collect()}
    assert got == {"drift": (1, 1), "one-null": (1, None), "multiset": (2, 1)}


def test_approximate_distinct_is_close(spark):
    rows = [_msg(f"m{i}", [("BIG", f"T{i % 5000}"), ("SMALL", f"T{i % 40}")], i)
            for i in range(20000)]
    df = spark.createDataFrame(rows, ALERT_MESSAGES_SCHEMA)
    got = {r["alertId"]: (r["distinct_transactions"], r["elements"])
           for r in M.approx_transactions_per_alert(df).collect()}
    assert abs(got["BIG"][0] - 5000) <= 250 and got["BIG"][1] == 20000
    assert abs(got["SMALL"][0] - 40) <= 2 and got["SMALL"][1] == 20000


def test_case_stats(spark):
    rows = [
        (("C1",), (("corr-1",), ("C1", 2, [(1,), (2,)], [(3,)], [(4,), (5,), (6,)])), "c", 0, 1, None),
        (("C2",), (("corr-2",), ("C2", 1, None, [], [(None,)])), "c", 0, 2, None),
        (("C3",), ((None,), None), "c", 0, 3, None),
    ]
    df = spark.createDataFrame(rows, CASE_MESSAGES_SCHEMA)
    keys = list(C.STAT_KEYS)
    got = [([r["stats"][k] for k in keys], r["correlation_Id"]) for r in
           C.case_stats(df).orderBy("correlation_Id").collect()]
    assert ([None, None, "0", "0", "0"], None) in got
    assert (["C1", "2", "2", "1", "3"], "corr-1") in got
    assert (["C2", "1", "0", "0", "1"], "corr-2") in got


def test_collect_pairs_needs_a_grouping(spark, alerts):
    pairs = M.explode_relationships(alerts)
    with pytest.raises(ValueError):
        M.collect_pairs(pairs, [], ["alertId", "transactionId"])
    grouped = M.collect_pairs(pairs, ["alertId"], ["alertId", "transactionId"])
    assert grouped.selectExpr("inline(pairs)").count() == pairs.count()


def test_project_fields(spark, alerts):
    out = M.project_fields(alerts, {"message_id": "key.id",
                                    "alerted": "value.fcAlertedTransaction"})
    assert out.columns == ["message_id", "alerted"]


def test_small_alerts_are_counted_exactly(spark):
    from pyspark.sql import functions as F
    ids = spark.range(40_000).select(
        F.struct(F.lit("m").alias("id")).alias("key"),
        F.struct(F.array(F.struct(F.lit("t").alias("transactionId"))).alias("fcAlertedTransaction"),
                 F.array(F.struct((F.col("id") % 10_000).cast("string").alias("alertId"),
                                  F.col("id").cast("string").alias("transactionId")))
                 .alias("fcAlertTransactionRelationship")).alias("value"))
    counts = M.approx_transactions_per_alert(ids)
    assert counts.filter("distinct_transactions != 4").count() == 0 and counts.count() == 10_000


def test_linked_alerts_follow_chains(spark):
    def record(offset, *pairs):
        return ((f"M{offset}",), (None, list(pairs)), "alerts", 0, offset, None)

    rows = [record(0, ("c", "1"), ("b", "1")), record(1, ("b", "2"), ("a", "2"), ("b", "2")),
            record(2, ("z", None), ("y", None)), record(3, (None, "1"), (None, "9"), ("w", "9")),
            record(4, ("W", "8")), record(5, ("c", "3"))]
    got = M.linked_alerts(spark.createDataFrame(rows, ALERT_MESSAGES_SCHEMA))
    assert sorted(map(tuple, got.collect())) == [
        ("W", "W", 1, 1), ("a", "a", 3, 3), ("b", "a", 3, 3), ("c", "a", 3, 3),
        ("w", "w", 1, 1), ("y", "y", 1, 0), ("z", "z", 1, 0)]
    empty = spark.createDataFrame([], ALERT_MESSAGES_SCHEMA)
    assert M.linked_alerts(empty).isEmpty()
