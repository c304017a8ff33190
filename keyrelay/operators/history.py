"""States at a time: which row of a history was in force when something else happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrelay.operators.changes import greatest_before


def in_force(points: DataFrame, history: DataFrame, group: list[str], time: str,
             values: list[str]) -> DataFrame:
    """``points`` with the ``values`` of the newest ``history`` row at or before their time.

    Both tables have the columns ``group`` and ``time``; only rows of the same group
    meet.  Of rows with the same time, the one that is greatest by ``values``, compared
    in turn, counts (NULL is lowest).  ``since`` is that row's time, NULL if none had
    begun.  Other columns of ``points`` are left out, and repeated points stay.

    Points and history are sorted together over all groups, and what is in force at the
    end of a partition is carried over to the next ones, so a group may be of any size.
    """
    key = F.struct(*group).alias("group")
    kinds = history.select(*values).schema
    rows = history.select(key, F.col(time).alias("at"), F.lit(0).alias("asked"),
                          F.col(time).alias("since"), *values)
    asked = points.select(key, F.col(time).alias("at"), F.lit(1).alias("asked"),
                          F.lit(None).cast(history.schema[time].dataType).alias("since"),
                          *(F.lit(None).cast(f.dataType).alias(f.name) for f in kinds))
    found = greatest_before(rows.unionByName(asked), "group", ["at", "asked"], ["since", *values])
    return found.where("asked = 1").select(
        "group.*", F.col("at").alias(time), F.col("prev_since").alias("since"),
        *(F.col(f"prev_{v}").alias(v) for v in values))


def report_history(versions: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every report's version and attribute values at each time one of them changed.

    Returns ``report_rk, valid_from, version_from, subcategory, attributes``.  A value
    stays in force until a newer one of its name replaces it.
    """
    key = ["report_rk", "valid_from"]
    times = versions.select(*key).union(attributes.select(*key)).distinct()
    version = in_force(times, versions, ["report_rk"], "valid_from", ["scn", "subcategory"])
    # Each attribute of a report is looked up at each of its times, as the result holds them.
    named = ["report_rk", "attribute_name"]
    asked = times.join(attributes.select(*named).distinct(), "report_rk")
    values = in_force(asked, attributes, named, "valid_from", ["scn", "attribute_value"]).where(
        "since is not null").groupBy(*key).agg(F.map_from_entries(F.collect_list(
            F.struct("attribute_name", "attribute_value"))).alias("attributes"))
    none = F.create_map().cast("map<string,string>")
    return version.join(values, key, "left").select(
        *key, F.col("since").alias("version_from"), "subcategory",
        F.coalesce("attributes", none).alias("attributes"))
