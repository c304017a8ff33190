"""Repeatable samples, and joins of bucketed tables."""

import hashlib
import uuid

from pyspark.sql import functions as F

from keyrelay.operators.relocation import restore_column
from keyrelay.operators.samples import draw_sample
from keyrelay.operators.work_sets import rows_in_work_set
from keyrelay.sources.bucketed import keep_bucketed


def test_smallest_draws_win_in_any_layout(spark):
    rows = [(i, None if i % 3 == 0 else "ab"[i % 2]) for i in range(500)] + [(1000, "single")]
    df = spark.createDataFrame(rows, "id long, g string")
    want = set()
    for g in (None, "a", "b", "single"):
        draws = sorted((hashlib.sha256(f"s:{i}".encode()).hexdigest(), i) for i, x in rows if x == g)
        want |= {i for _, i in draws[:7]}

    def sample(part):
        return draw_sample(part, "g", "id", 7, "s")

    parts = sample(df.where("id < 200")).union(sample(df.where("id >= 200")))
    for found in (sample(df), sample(df.repartition(9).orderBy(F.desc("id"))), sample(parts)):
        assert {r["id"] for r in found.collect()} == want and found.columns == ["id", "g"]


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path):
    live = spark.range(1000).selectExpr("id row_id", "'now' doc")
    backup = spark.range(0, 1000, 2).selectExpr("id row_id", "if(id % 4 = 0, NULL, 'then') doc")
    tag = uuid.uuid4().hex[:8]
    kept = [keep_bucketed(df, f"{name}_{tag}", str(tmp_path / name), "row_id", 4)
            for name, df in (("live", live), ("backup", backup))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        restored = restore_column(*kept, "row_id", "doc")
        chosen = rows_in_work_set(*kept, ["row_id"])
        for df, count in ((restored, 1000), (chosen, 500)):
            assert df.count() == count
            assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r["doc"]: r["count"] for r in restored.groupBy("doc").count().collect()} == {
        "now": 500, None: 250, "then": 250}
