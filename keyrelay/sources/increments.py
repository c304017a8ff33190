"""Incremental backups: what changed in a table since its last backup, and only that.

A backup folder holds two Parquet datasets.  ``rows`` has the stored changes of each
run, ``sums`` the state that the run left: a count and a sum of row hashes for each
key bucket, which do not depend on the order of rows.  A run compares the table's sums
with the last ones, first for whole groups of buckets and then for their buckets, and
reads old rows only where they differ.  The first run stores every row as added.

A run counts once its sums are written, which is its last step.  What a failed run
left is never read, and the next run takes a new number.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyrelay.sources.sinks import path_exists

#: Key buckets, and how many of them share a folder.
BUCKETS, BUCKETS_A_GROUP = 4096, 64
ADDED, CHANGED, REMOVED = "added", "changed", "removed"
CHANGES = (ADDED, CHANGED, REMOVED)


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _row_hash(columns: list[str]) -> Column:
    # Spark's hash passes over NULLs, so it also needs to know which columns are NULL.
    return F.xxhash64(*columns, F.concat(*(F.isnull(c).cast("int").cast("string") for c in columns)))


def bucket_sums(table: DataFrame, key: str) -> DataFrame:
    """``bucket, n, low, high``: rows of each key bucket and the sums of both halves of their hashes."""
    hashed = table.select(_bucket(key).alias("bucket"), _row_hash(table.columns).alias("h"))
    sums = hashed.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.sum(F.shiftright("h", 32)).alias("high"))
    # An empty table has sums too.
    return sums.union(table.sparkSession.range(1).selectExpr("0", "0L", "0L", "0L"))


def differing_buckets(now: DataFrame, before: DataFrame) -> list[int]:
    """Buckets whose sums differ; those of equal groups are not looked at one by one.

    At most one small number a bucket reaches the driver.
    """
    sums = ["n", "low", "high"]
    sides = now.select("bucket", *sums).unionByName(
        before.select("bucket", *(-F.col(c) for c in sums)).toDF("bucket", *sums))
    group = F.floor(F.col("bucket") / BUCKETS_A_GROUP).alias("group")

    def unequal(rows: DataFrame, *by: Column | str) -> DataFrame:
        totals = rows.groupBy(*by).agg(*(F.sum(c).alias(c) for c in sums))
        return totals.where(" or ".join(f"{c} != 0" for c in sums))

    # Groups in which opposite changes cancel out in all three sums are as unlikely as equal hashes.
    groups = unequal(sides, group).select("group")
    found = unequal(sides.select("*", group).join(groups, "group", "left_semi"), "bucket")
    return [r["bucket"] for r in found.select("bucket").collect()]


def last_run(spark: SparkSession, store: str) -> int:
    """The number of the last complete run; 0 if there is none."""
    return _highest_run(spark, os.path.join(store, "sums"))


def _highest_run(spark: SparkSession, dataset: str) -> int:
    if not path_exists(spark, dataset):
        return 0
    return spark.read.parquet(dataset).agg(F.max("run")).first()[0] or 0


def stored_changes(spark: SparkSession, store: str, run: int | None = None) -> DataFrame:
    """The changes stored by one run, or by all complete ones, with ``run`` and ``change``."""
    runs = spark.read.parquet(os.path.join(store, "sums")).select("run").distinct()
    changes = spark.read.parquet(os.path.join(store, "rows")).join(F.broadcast(runs), "run", "left_semi")
    return changes if run is None else changes.where(F.col("run") == run)


def backed_up_table(spark: SparkSession, store: str, key: str,
                    buckets: list[int] | None = None) -> DataFrame:
    """The table as the last run found it, whole or for some key buckets only."""
    changes = stored_changes(spark, store)
    if buckets is not None:
        groups = sorted({b // BUCKETS_A_GROUP for b in buckets})
        changes = changes.where(F.col("group").isin(groups) & F.col("bucket").isin(buckets))
    columns = [c for c in changes.columns if c not in ("run", "group", "bucket", "change")]
    newest = changes.groupBy(key).agg(F.max_by(F.struct("change", *columns), "run").alias("row"))
    return newest.where(F.col("row.change") != REMOVED).select(*(F.col(f"row.{c}") for c in columns))


def table_changes(now: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two states of a table, with ``change``.

    Added and changed rows are as they are now; removed ones have only their key.
    Columns are compared as stored, and NULL equals only NULL.
    """
    columns = now.columns
    sides = [df.select(key, F.struct(*columns).alias(name))
             for df, name in ((now, "now"), (before.select(*columns), "before"))]
    change = (F.when(F.col("before").isNull(), ADDED).when(F.col("now").isNull(), REMOVED)
              .when(~F.col("now").eqNullSafe(F.col("before")), CHANGED))
    both = sides[0].join(sides[1], key, "full").withColumn("change", change).where("change is not null")
    return both.select(key, "change", *(F.col(f"now.{c}") for c in columns if c != key))


def back_up_changes(table: DataFrame, store: str, key: str = "row_id") -> dict[str, int]:
    """Store what changed in ``table`` since the last run; the rows stored for each kind of change.

    ``key`` must be unique and not NULL.  Without changes nothing is written.  The
    table may not have columns named ``run``, ``group``, ``bucket`` or ``change``.
    """
    spark = table.sparkSession
    taken = {"run", "group", "bucket", "change"}.intersection(table.columns)
    if taken:
        raise ValueError(f"the table uses column names of the backup: {sorted(taken)}")
    last = last_run(spark, store)
    sums = bucket_sums(table, key).cache()
    try:
        if last:
            old = spark.read.parquet(os.path.join(store, "sums")).where(F.col("run") == last)
            buckets = differing_buckets(sums, old)
            if not buckets:
                return dict.fromkeys(CHANGES, 0)
            changes = table_changes(table.where(_bucket(key).isin(buckets)),
                                    backed_up_table(spark, store, key, buckets), key)
        else:
            changes = table.withColumn("change", F.lit(ADDED))
        run = max(last, _highest_run(spark, os.path.join(store, "rows"))) + 1
        counted = Observation("stored-changes")
        changes = changes.observe(counted, *(F.count_if(F.col("change") == c).alias(c) for c in CHANGES))
        group = F.floor(F.col("bucket") / BUCKETS_A_GROUP).cast("int")
        (changes.withColumn("bucket", _bucket(key)).withColumn("group", group)
         .withColumn("run", F.lit(run)).hint("rebalance", "group")
         .write.mode("append").partitionBy("run", "group").parquet(os.path.join(store, "rows")))
        sums.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").partitionBy("run").parquet(
            os.path.join(store, "sums"))
        return {c: int(counted.get[c]) for c in CHANGES}
    finally:
        sums.unpersist()
