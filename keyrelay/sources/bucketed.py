"""Tables kept in buckets of a key, so that later joins on it move no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Tables joined with each other need the same number; a bucket should fit one task.
BUCKETS = 64


def keep_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``df`` at ``path`` as catalog table ``table``, one sorted file for each bucket of ``key``.

    Rows are shuffled once, here.  Joins, semi joins and aggregations on ``key``
    between tables with as many buckets then read matching files side by side.
    """
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).mode("errorifexists").saveAsTable(table))
    return df.sparkSession.table(table)
