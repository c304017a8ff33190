"""Partition counts for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyrelay.sources.workspace import shared_dir


def shuffle_width(df: DataFrame) -> int:
    """Partitions to use where Spark must not merge small-looking partitions."""
    shared_dir(df.sparkSession)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
