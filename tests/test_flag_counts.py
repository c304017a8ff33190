"""Incremental counts of mixed cases against a full recount."""

import datetime as dt
import random

from pyspark.sql import functions as F

from keyrelay.operators import flag_counts as C
from keyrelay.operators.upsert import read_partitioned

DAY = dt.datetime(2026, 1, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def test_updates_equal_a_full_recount(spark, tmp_path):
    rng = random.Random(2)
    dim = [(f"p{rng.randint(0, 40)}", rng.choice(["PRV", "RET", None]), start,
            rng.choice([None, start, start + rng.randint(1, 30)])) for start in rng.choices(range(50), k=150)]
    links = [(rng.randint(0, 60), rng.randint(0, 45)) for _ in range(150)]
    tables = (spark.createDataFrame([(p, s, day(a), day(b)) for p, s, a, b in dim],
                                    "party_number string, segment string, valid_from_dttm timestamp_ntz, "
                                    "valid_to_dttm timestamp_ntz"),
              spark.createDataFrame([(i, f"p{i}") for i in range(41)], "party_rk long, party_id string"),
              spark.createDataFrame(links + links[:20], "case_rk long, party_rk long"))
    path, since, before = str(tmp_path / "counts"), None, set()
    for until in (10, 25, 26, 60):
        changes = C.count_changes(*tables, day(since), day(until), "PRV")
        for _ in range(2):  # a repeated run changes nothing twice
            touched = C.update_counts(path, changes, day(until)).collect()
        flags = {}
        for case, party in links:
            for number, segment, start, end in dim:
                if number == f"p{party}" and start <= until and (end is None or end > until):
                    flags.setdefault(case, set()).add(segment == "PRV")
        mixed = {case for case, found in flags.items() if len(found) == 2}
        assert {r[0] for r in C.mixed_now(read_partitioned(spark, path, "bucket")).collect()} == mixed
        assert {r["case_rk"] for r in touched if r["was_mixed"] != r["is_mixed"]} == before ^ mixed
        since, before = until, mixed
    assert mixed


def test_only_cases_of_changed_parties_are_touched(spark):
    dim = spark.createDataFrame([("a", "PRV", day(0), None), ("b", "RET", day(5), None)],
                                "party_number string, segment string, valid_from_dttm timestamp_ntz, "
                                "valid_to_dttm timestamp_ntz")
    live = spark.createDataFrame([(1, "a"), (2, "b")], "party_rk long, party_id string")
    links = spark.createDataFrame([(10, 1), (11, 2)], "case_rk long, party_rk long")
    assert [tuple(r) for r in C.count_changes(dim, live, links, day(1), day(9), "PRV").collect()] == [(11, 0, 1)]
    assert C.count_changes(dim, live, links, day(6), day(9), "PRV").count() == 0
    assert C.count_changes(dim.where(F.lit(False)), live, links, None, day(9), "PRV").count() == 0
