"""Fair samples that depend on nothing but the rows themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def draw_sample(rows: DataFrame, group: str, key: str, k: int, seed: str) -> DataFrame:
    """``k`` rows of each group, or all of a smaller one: those with the smallest draws.

    A row's draw is a hash of the seed and its key, so every row has the same chance,
    file layout and order change nothing, and a sample of samples equals the sample of
    all rows.  Each task passes on at most ``k`` rows of a group.  NULL is a group.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    place = F.row_number().over(Window.partitionBy(group).orderBy("__draw"))
    return rows.withColumn("__draw", draw).withColumn("__place", place).where(
        F.col("__place") <= k).drop("__draw", "__place")
