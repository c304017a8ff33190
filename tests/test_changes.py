"""The extraction's joins, window bounds and NOT IN rules on hand-made tables."""

import datetime as dt

import pytest

from keyrelay.operators import changes as X
from keyrelay.operators.changes import ChangeWindow, ExtractParams

T0 = dt.datetime(2026, 1, 1)
W = ChangeWindow(100, 599)
PARAMS = ExtractParams(subcategory="STR", segment="PRV", comment_object_type=710001)


@pytest.fixture(scope="module")
def tables(spark):
    # A small report store made up for the test; each case exercises one rule.
    dim = spark.createDataFrame([
        (1, "1", "PRV", "Y"), (2, "2", "RET", "Y"), (3, "3", "PRV", "Y"), (4, "4", None, "Y"),
        (5, "5", "PRV", "N"), (6, "5", "RET", "Y"), (7, "7", " PRV", "Y"),
    ], "party_dim_rk bigint, party_number string, segment string, is_current string")
    live_parties = spark.createDataFrame(
        [(10, "1"), (20, "2"), (30, "3"), (40, "4"), (50, "5"), (70, "7"), (80, "08"), (90, None)],
        "party_rk bigint, party_id string")
    bridge = spark.createDataFrame([
        (100, 10), (100, 20),   # mixed
        (200, 10), (200, 30),   # all flagged
        (300, 20),              # none flagged
        (400, 30), (400, 40),   # flagged and NULL segment: mixed
        (500, 50),              # flag only on a stale row: not flagged
        (600, 80), (600, 90),   # unresolved parties
    ], "case_rk bigint, party_rk bigint")
    live = spark.createDataFrame([
        (1, 100, "STR", T0, 100), (2, 200, "STR", T0, 599), (3, 300, "STR", T0, 600),
        (4, 400, "STR", T0, 99), (5, None, "STR", T0, 300), (12, 300, "STR", T0, 50),
    ], "report_rk bigint, parent_case_rk bigint, subcategory string, valid_from timestamp_ntz, "
       "scn bigint")
    versions = spark.createDataFrame([
        (1, "STR", T0, 150), (2, "STR", T0, 160), (2, "STR", T0, 700), (9, "STR", T0, 200),
        (3, "str", T0, 200), (3, "STR ", T0, 200),
    ], "report_rk bigint, subcategory string, valid_from timestamp_ntz, scn bigint")
    attrs = spark.createDataFrame([(2, T0, 300), (9, T0, 300), (7, T0, 300)],
                                  "report_rk bigint, valid_from timestamp_ntz, scn bigint")
    comments = spark.createDataFrame([
        ("12", 710001, 300), ("012", 710001, 300), ("abc", 710001, 300), (" 3", 710001, 300),
        ("RPT-3", 710001, 300), ("3", 710002, 300), ("3", 710001, 300),
    ], "object_id string, object_type_id int, scn bigint")
    return {"party_dim": dim, "party_live": live_parties, "case_x_party": bridge,
            "report_live": live, "report_version": versions, "report_attribute": attrs,
            "report_comment": comments}


def test_flags_and_mixed_cases(tables):
    flags = {r["party_number"]: r["flag"] for r in
             X.current_party_flags(tables["party_dim"], "PRV").collect()}
    assert flags["1"] == "Y" and flags["4"] == "N" and flags["7"] == "N" and flags["5"] == "N"
    mixed = {r["case_rk"] for r in X.mixed_cases(X.resolved_flags(tables, "PRV")).collect()}
    assert mixed == {100, 400}


def test_excluded_reports(tables):
    excluded = {r["report_rk"] for r in
                X.excluded_reports(tables["report_live"], X.resolved_flags(tables, "PRV")).collect()}
    assert excluded == {1, 4}


def test_feeds(tables):
    v = sorted(r["report_rk"] for r in X.version_changes(tables["report_version"], W, "STR").collect())
    assert v == [1, 2, 9]
    live = sorted(r["report_rk"] for r in X.live_changes(tables["report_live"], W, "STR").collect())
    assert live == [1, 2, 5]
    a = sorted(r["report_rk"] for r in X.attribute_changes(
        tables["report_attribute"], tables["report_version"], W, "STR").collect())
    assert a == [2, 2, 9]
    c = sorted(r["report_rk"] for r in X.comment_changes(
        tables["report_live"], tables["report_comment"], W, "STR", 710001).collect())
    assert c == [3, 12]


def test_extract_excludes_mixed_case_reports(tables):
    got = sorted(r["report_rk"] for r in X.extract_changes(tables, W, PARAMS).collect())
    # report 2: one version, one live row and an attribute change repeated per version
    assert got == [2, 2, 2, 2, 3, 5, 9, 9, 12]


def test_not_in_null_rules(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "report_rk bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "report_rk bigint")
    empty = spark.createDataFrame([], "report_rk bigint")
    plain = spark.createDataFrame([(1,)], "report_rk bigint")
    assert X.exclude_keys(rows, with_null, "report_rk").count() == 0
    assert sorted(r[0] is None for r in X.exclude_keys(rows, empty, "report_rk").collect()) == [
        False, False, True]
    assert [r[0] for r in X.exclude_keys(rows, plain, "report_rk").collect()] == [2]


def test_greatest_before_matches_a_window_across_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        # One hot object and a few small ones, made up for the test.
        rows = [("HOT" if i % 5 else f"o{i % 3}", f"j{i:05d}", (i * 7919) % 5000, i)
                for i in range(4000)]
        df = spark.createDataFrame(rows, "object string, job_id string, batch_scn bigint, "
                                         "batch_end_scn bigint")
        got = X.greatest_before(df, "object", ["batch_scn", "batch_end_scn", "job_id"],
                                ["batch_end_scn", "job_id"])
        w = (Window.partitionBy("object").orderBy("batch_scn", "batch_end_scn", "job_id")
             .rowsBetween(Window.unboundedPreceding, -1))
        most = F.max(F.struct("batch_end_scn", "job_id")).over(w)
        want = df.select("*", most["batch_end_scn"].alias("prev_batch_end_scn"),
                         most["job_id"].alias("prev_job_id"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_window_gaps(spark):
    rows = [("j1", "report", 1, 10, "DONE"), ("j2", "report", 11, 20, "DONE"),
            ("j3", "report", 25, 30, "DONE"), ("j4", "report", 28, 40, "DONE"),
            ("j5", "report", 41, None, "IN_PROGRESS"), ("j6", "report", 100, 120, "FAILED"),
            ("k1", "case", 5, 9, "DONE")]
    df = spark.createDataFrame(rows, "job_id string, object string, batch_scn bigint, "
                                     "batch_end_scn bigint, batch_status string")
    got = sorted((r["job_id"], r["previous_job_id"], r["gap"]) for r in X.window_gaps(df).collect())
    assert got == [("j3", "j2", 4), ("j4", "j3", -3)]


def test_window_inside_another_skips_nothing(spark):
    rows = [("j1", "report", 1, 100, "DONE"), ("j2", "report", 10, 20, "DONE"),
            ("j3", "report", 101, 200, "DONE")]
    df = spark.createDataFrame(rows, "job_id string, object string, batch_scn bigint, "
                                     "batch_end_scn bigint, batch_status string")
    assert [(r["job_id"], r["gap"]) for r in X.window_gaps(df).collect()] == [("j2", -91)]
