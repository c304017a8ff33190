"""Mixed cases kept up to date from the party rows that changed.

For each case the table of counts holds how many designated (``y``) and other (``n``)
party rows apply to it; a case is mixed while it has both.  A party row that begins
to apply adds one, a row that ends takes one away, so an update reads only the parties
that changed and the buckets of their cases, and still equals a full recount.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrelay.operators.upsert import read_partitioned, upsert_partitions
from keyrelay.sources.sinks import path_exists
from keyrelay.sources.workspace import materialize

#: Cases are stored in so many buckets, the smallest part an update rewrites.
BUCKETS = 64


def _applies(at: dt.datetime | None) -> Column:
    """Whether a party row applies at a time; at no time for None."""
    if at is None:
        return F.lit(False)
    when = F.lit(at).cast("timestamp_ntz")
    return (F.col("valid_from_dttm") <= when) & (
        F.col("valid_to_dttm").isNull() | (F.col("valid_to_dttm") > when))


def count_changes(party_dim: DataFrame, party_live: DataFrame, case_x_party: DataFrame,
                  since: dt.datetime | None, until: dt.datetime, segment: str) -> DataFrame:
    """``case_rk, dy, dn``: what party rows that began or ended between two times change."""
    step = _applies(until).cast("int") - _applies(since).cast("int")
    flag = F.coalesce(F.col("segment") == segment, F.lit(False))
    changed = party_dim.select(F.col("party_number").alias("party_id"), flag.alias("designated"),
                               step.alias("step")).where("step != 0")
    # Summed for each party first, so a party with a long history meets its cases once.
    parties = changed.groupBy("party_id").agg(
        F.sum(F.when(F.col("designated"), F.col("step")).otherwise(0)).alias("dy"),
        F.sum(F.when(F.col("designated"), 0).otherwise(F.col("step"))).alias("dn"),
    ).where("dy != 0 or dn != 0")
    return (party_live.join(parties, "party_id").join(case_x_party, "party_rk")
            .groupBy("case_rk").agg(F.sum("dy").alias("dy"), F.sum("dn").alias("dn")))


def update_counts(path: str, changes: DataFrame, until: dt.datetime) -> DataFrame:
    """Add ``changes`` to the counts at ``path``, which then hold for the time ``until``.

    Returns the touched cases: ``case_rk, was_mixed, is_mixed``.  A case remembers the
    time of its last update and what it was before, so a run that is repeated after a
    failure changes nothing twice and returns the same cases.
    """
    spark = changes.sparkSession
    bucket = F.pmod(F.xxhash64("case_rk"), F.lit(BUCKETS)).cast("string")
    changes = materialize(changes.withColumn("bucket", bucket), "flag_changes")
    when = F.lit(until).cast("timestamp_ntz")
    if path_exists(spark, path):
        buckets = [r["bucket"] for r in changes.select("bucket").distinct().collect()]
        stored = read_partitioned(spark, path, "bucket").where(F.col("bucket").isin(buckets))
        changes = changes.join(stored, ["case_rk", "bucket"], "left")
    else:
        changes = changes.selectExpr("*", "0L y", "0L n", "false was_mixed").withColumn(
            "updated", F.lit(None).cast("timestamp_ntz"))
    due = F.coalesce(F.col("updated") < when, F.lit(True))

    def count(total: str, change: str) -> Column:
        stored = F.coalesce(total, F.lit(0))
        return F.when(due, stored + F.col(change)).otherwise(stored).cast("long").alias(total)

    was = F.when(due, F.coalesce((F.col("y") > 0) & (F.col("n") > 0), F.lit(False))).otherwise(
        F.col("was_mixed"))
    updated = materialize(changes.select(
        "case_rk", "bucket", count("y", "dy"), count("n", "dn"), was.alias("was_mixed"),
        when.alias("updated")), "flag_counts")
    upsert_partitions(path, updated, ["case_rk", "bucket"], "bucket")
    return updated.select("case_rk", "was_mixed", ((F.col("y") > 0) & (F.col("n") > 0)).alias("is_mixed"))


def mixed_now(counts: DataFrame) -> DataFrame:
    """The cases that are mixed by the stored counts."""
    return counts.where("y > 0 and n > 0").select("case_rk")


def reconciled_reports(report_live: DataFrame, cases: DataFrame, subcategory: str) -> DataFrame:
    """Reports whose case became mixed (``withheld``) or stopped being so (``released``)."""
    turned = cases.where("was_mixed != is_mixed").select(
        F.col("case_rk").alias("parent_case_rk"),
        F.when(F.col("is_mixed"), "withheld").otherwise("released").alias("outcome"))
    reports = report_live.where(F.col("subcategory") == subcategory)
    return reports.join(turned, "parent_case_rk").select("report_rk", "parent_case_rk", "outcome")
