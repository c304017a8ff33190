"""Upserts expressed as joins, for tables stored as Parquet.

``merge_upsert`` gives the table a MERGE would leave: matched target rows
take the source's values, unmatched source rows are inserted, other target
rows stay.  NULL keys never match.  The source must not repeat a key (the
check is a single aggregate), so a merge can never multiply rows.

``upsert_partitions`` does this to a partitioned table in place: whatever number of
partitions the source changes, there is one write, and the files of all other
partitions stay as they are.  A replay finds nothing to change and writes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyrelay.operators.relocation import require_unique
from keyrelay.sources.sinks import path_exists

LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: The folders of a partitioned table are listed by at most so many tasks.
LISTING_TASKS = 64
#: Up to so many partitions are picked by a list of names, which is slow to plan when long.
NAMED_PARTITIONS = 500


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 source_unique: bool = False) -> DataFrame:
    """The target after upserting ``source`` on ``keys``, by one full join.

    Matched rows take every source column; target columns the source lacks keep their
    stored values, and inserted rows get NULL in them.  Source columns the target
    lacks are added to the result.  ``source_unique=True`` skips the uniqueness check
    for a source known to hold one row per key (a single status row).
    """
    if not source_unique:
        known = reduce(and_, (F.col(k).isNotNull() for k in keys))
        require_unique(source.filter(known), keys, "the upsert source")
    both = target.select(*keys, F.struct(*target.columns).alias("__old")).join(
        source.select(*keys, F.struct(*source.columns).alias("__new")), keys, "full")

    def value(column: str):
        if column not in source.columns:
            return F.col("__old")[column]
        if column not in target.columns:
            return F.col("__new")[column]
        return F.when(F.col("__new").isNotNull(), F.col("__new")[column]).otherwise(
            F.col("__old")[column])

    columns = dict.fromkeys([*target.columns, *source.columns])
    return both.select(*(value(c).alias(c) for c in columns))


@contextmanager
def listed_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Tables read inside have their folders listed by at most ``LISTING_TASKS`` tasks.

    By default Spark starts a task for each of up to 10,000 folders, which takes far
    longer than listing them.
    """
    before = spark.conf.get(LISTING_CONF)
    spark.conf.set(LISTING_CONF, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_CONF, before)


def read_partitioned(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """The table at ``path``, with its text partition column as written.

    Spark would read a column of numbers in folder names as integers.  Columns added
    later read NULL in older files.
    """
    with listed_in_few_tasks(spark):
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
        return spark.read.schema(T.StructType([
            T.StructField(f.name, T.StringType()) if f.name == partition else f
            for f in found])).parquet(path)


def in_partitions(rows: DataFrame, partition: str, names: list[str]) -> DataFrame:
    """The rows whose ``partition`` is one of ``names``, of which there is at least one.

    Of a stored table, Spark reads only the folders of these names or, if they are
    many, the folders from the first to the last of them.
    """
    if len(names) <= NAMED_PARTITIONS:
        return rows.where(F.col(partition).isin(names))
    listed = rows.sparkSession.createDataFrame(
        [(n,) for n in names], T.StructType([T.StructField(partition, T.StringType())]))
    return rows.where(F.col(partition).between(min(names), max(names))).join(
        F.broadcast(listed), partition, "left_semi")


def changing_rows(stored: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The keys of source rows that an upsert inserts, or writes over other values.

    At least one of ``keys`` is never NULL.
    """
    if not set(source.columns) <= set(stored.columns):
        return source.select(*keys)
    both = source.select(*keys, F.struct(*source.columns).alias("__new")).join(
        stored.select(*keys, F.struct(*source.columns).alias("__old")), keys, "left")

    def differs(field: T.StructField) -> Column:
        old, new = F.col("__old")[field.name], F.col("__new")[field.name]
        kind = field.dataType
        if isinstance(kind, T.MapType):  # maps don't compare, their entries do
            old, new, kind = F.map_entries(old), F.map_entries(new), kind.valueType
        if "map<" in kind.simpleString() or "variant" in kind.simpleString():
            return F.lit(True)
        return ~old.eqNullSafe(new)

    return both.where(reduce(or_, map(differs, source.schema))).select(*keys)


def upsert_partitions(path: str, source: DataFrame, keys: list[str], partition: str) -> None:
    """Upsert ``source`` on ``keys`` into the table at ``path``, kept by the text column ``partition``.

    ``keys`` include the partition column, which may not be NULL: such a row could
    match no partition.  Only partitions in which a row changes are written.  Spark
    moves the new files into place once all of them are written, so a job that fails
    before leaves the table as it was.  The names of the touched partitions reach the
    driver, and nothing else does.
    """
    spark = source.sparkSession

    def names(rows: DataFrame) -> list[str]:
        return [r[0] for r in rows.select(partition).distinct().collect()]

    touched = names(source)
    if None in touched:
        raise ValueError(f"the upsert source holds a NULL {partition}")
    if not touched:
        return
    merged = source
    if path_exists(spark, path):
        stored = in_partitions(read_partitioned(spark, path, partition), partition, touched)
        merged = merge_upsert(stored, source, keys)
        changed = names(changing_rows(stored, source, keys))
        if not changed:
            return
        if len(changed) < len(touched):
            merged = in_partitions(merged, partition, changed)
    else:
        require_unique(source, keys, "the upsert source")
    (merged.hint("rebalance", partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
