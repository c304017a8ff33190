"""Rows in force at a time, against a search through all of them."""

import random

from keyrelay.operators.history import in_force, report_history


def test_newest_row_counts_and_ties_go_to_the_greatest(spark):
    rng = random.Random(3)
    groups = ["hot"] * 20 + [None, "a", "b"]
    history = [(rng.choice(groups), rng.randint(0, 60), rng.randint(0, 3), rng.choice([None, "x", "y"]))
               for _ in range(400)]
    points = [(rng.choice([*groups, "unknown"]), rng.randint(-5, 65)) for _ in range(400)]
    found = in_force(spark.createDataFrame(points + points[:5], "g string, t int").repartition(4),
                     spark.createDataFrame(history, "g string, t int, scn int, v string"),
                     ["g"], "t", ["scn", "v"])
    want = []
    for g, t in points + points[:5]:
        past = [h[1:] for h in history if h[0] == g and h[1] <= t]
        best = max(past, key=lambda h: (h[0], h[1], h[2] or ""), default=(None, None, None))
        want.append((g, t, *best))
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, want))


def test_values_stay_until_replaced(spark):
    versions = spark.sql("""SELECT * FROM VALUES (1, timestamp_ntz'2026-01-02', 5, 'STR'),
        (1, timestamp_ntz'2026-01-02', 5, NULL), (1, timestamp_ntz'2026-01-05', 9, NULL),
        (2, timestamp_ntz'2026-01-01', 1, 'CTR') AS t(report_rk, valid_from, scn, subcategory)""")
    attributes = spark.sql("""SELECT * FROM VALUES (1, 'a', 'old', timestamp_ntz'2026-01-01', 1),
        (1, 'a', 'new', timestamp_ntz'2026-01-04', 7), (1, 'b', 'x', timestamp_ntz'2026-01-04', 7),
        (3, 'a', 'alone', timestamp_ntz'2026-01-09', 7), (3, 'a', 'alone', timestamp_ntz'2026-01-09', 7)
        AS t(report_rk, attribute_name, attribute_value, valid_from, scn)""")
    got = {(r["report_rk"], r["valid_from"].day): (
        r["version_from"] and r["version_from"].day, r["subcategory"], r["attributes"])
        for r in report_history(versions, attributes).collect()}
    assert got == {
        (1, 1): (None, None, {"a": "old"}), (1, 2): (2, "STR", {"a": "old"}),
        (1, 4): (2, "STR", {"a": "new", "b": "x"}), (1, 5): (5, None, {"a": "new", "b": "x"}),
        (2, 1): (1, "CTR", {}), (3, 9): (None, None, {"a": "alone"})}
    assert report_history(versions.limit(0), attributes.limit(0)).count() == 0
