"""Hash trees against a plain statement of their rules."""

import hashlib

import pytest
from pyspark.sql import functions as F

from keyrelay.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The top and each leaf's siblings from the leaf up."""
    ways, level, owner = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for leaf, at in enumerate(owner):
            ways[leaf] += level[at ^ 1:(at ^ 1) + 1]
        owner = [at // 2 for at in owner]
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0], ways


def expected(rows):
    groups = {}
    for lang, doc_id, leaf in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, ways = tree([tops[g][0] for g in names])
    return {(g, doc_id): (tops[g][0], root, sha("".join(way + ways[n])))
            for n, g in enumerate(names)
            for (_, doc_id, _), way in zip(sorted(groups[g]), tops[g][1], strict=True)}


@pytest.mark.parametrize("sizes", [[1], [3], [1, 2, 5, 16, 17], [70, 1, 33]])
@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_follow_the_rules(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    langs = [None, "", "Z", "ä", "en"]
    rows = [(langs[g], 7 * i if i or g else None, sha(f"{g} {i}"))
            for g, n in enumerate(sizes) for i in range(n)]
    records = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").withColumn(
        "received", F.when(F.col("doc_id") % 5 == 1, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    ).withColumn("top", F.lit("kept")).withColumn("root", F.lit("replaced"))
    got, want = merkle.verify_received(records).collect(), expected(rows)
    langs_of = {leaf: (lang, doc_id) for lang, doc_id, leaf in rows}
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"], r["proof_sha256"]) == want[langs_of[r["leaf"]]]
        assert r["verified"] == (r["doc_id"] is None or r["doc_id"] % 5 != 1)


def test_repeated_rows_and_empty_tables(spark):
    records = spark.createDataFrame([("en", 1, sha("a"), "x")] * 3,
                                    "lang string, doc_id long, leaf string, top string")
    proven = merkle.prove_records(records)
    assert {r["root"] for r in proven.collect()} == {tree([sha("a")] * 3)[0]}
    assert proven.columns == ["lang", "doc_id", "leaf", "top", "subroot", "root", "path"]
    assert merkle.prove_records(records.limit(0)).count() == 0


def test_record_hash_tells_nulls_and_field_borders_apart(spark):
    rows = spark.createDataFrame([("a", "é", 1), (None, "", None)], "a string, b string, n long")
    assert [r[0] for r in rows.select(merkle.record_hash("a", "b", "n")).collect()] == [
        sha("1:a2:é1:1"), sha("-0:-")]
