"""Frozen work sets and exact batch numbering.

A work set is the keys of the rows a job will change, written once as a
table so that later rewrites of the source cannot alter the work list.
Batches give every qualifying row a batch number so that no batch holds
more than ``batch_size`` rows and every number from 1 to ``ceil(n / b)`` is
used.  Numbering is exact and distributed: keys are range-sorted by a hash,
each partition's row count is gathered (one small number per partition,
never the rows), and each row's global position is its partition's offset
plus its position inside the partition.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def stage_work_set(df: DataFrame, keys: list[str], dest: str) -> DataFrame:
    """Freeze the distinct ``keys`` of ``df`` as a table at ``dest``; return it re-read."""
    df.select(*keys).distinct().write.mode("errorifexists").parquet(dest)
    return df.sparkSession.read.parquet(dest)


def rows_in_work_set(df: DataFrame, work: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``work``, each once (a semi join)."""
    return df.join(work.select(*keys), keys, "left_semi")


def drain_work_set(work: DataFrame, done: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of ``work`` not in ``done``, each once (an anti join)."""
    return work.select(*keys).distinct().join(done.select(*keys), keys, "left_anti")


def mark_work_set(df: DataFrame, work: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """``df`` with boolean column ``flag``: is the row's key in ``work``?"""
    marked = work.select(*keys).distinct().withColumn(flag, F.lit(True))
    return (df.join(marked, keys, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def assign_batches(df: DataFrame, key: str, batch_size: int,
                   batch_col: str = "batch_no") -> DataFrame:
    """Number the rows of ``df`` (keyed by unique ``key``) into batches.

    The same keys always get the same batches, whatever the file layout,
    because the order is a hash of the key with the key as tie-breaker.
    The sorted keys are checkpointed to the shared checkpoint folder, so
    the per-partition counts and the numbering read identical partitions,
    and a lost executor recomputes nothing.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    keyed = df.select(F.col(key), F.xxhash64(F.col(key)).alias("__h"))
    ordered = keyed.orderBy("__h", key).checkpoint(eager=True)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    numbered = ordered.select(F.col(key), pid.alias("__p"), local.alias("__local"))
    counts = {r["p"]: r["n"] for r in ordered.groupBy(pid.alias("p"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    spark = df.sparkSession
    if not counts:
        return numbered.select(F.col(key), F.lit(None).cast("int").alias(batch_col)).limit(0)
    sizes = [counts.get(i, 0) for i in range(max(counts) + 1)]
    starts = [0, *itertools.accumulate(sizes)][:len(sizes)]
    # One row per partition, so the broadcast is bounded by the partition count.
    offsets = spark.createDataFrame(list(enumerate(starts)), "__p int, __start bigint")
    position = F.col("__start") + F.col("__local")
    return numbered.join(F.broadcast(offsets), "__p").select(
        F.col(key), (F.floor(position / F.lit(batch_size)) + 1).cast("int").alias(batch_col))


def batch_counts(assigned: DataFrame, batch_col: str = "batch_no",
                 count_col: str = "rows") -> DataFrame:
    """Rows per batch, one row per batch number."""
    return assigned.groupBy(batch_col).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
