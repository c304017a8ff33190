"""Scheduler runs, and which run picked up which record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrelay.operators.changes import greatest_before


def successful_runs(jobs: DataFrame, object_name: str) -> DataFrame:
    """``job_id, run_start``: successful runs of an object, whatever case or outer spaces their status has."""
    done = (F.col("object") == object_name) & (F.upper(F.trim("status")) == "SUCCEEDED")
    return jobs.where(done).groupBy("job_id").agg(F.min("start_time").alias("run_start"))


def picked_up(records: DataFrame, time: str, runs: DataFrame) -> DataFrame:
    """``records`` with the ``job_id`` and ``run_start`` of the first run at or after their time.

    Of runs that start together, the smallest id counts.  Records later than every
    run, or without a time, are left out.  Each run owns the time since the run
    before it; these spans are cut into blocks, so records find their run by an
    equi-join.  A block is as long as the mean span, so that it holds about one run,
    however many runs there are.
    """
    starts = runs.groupBy("run_start").agg(F.min("job_id").alias("job_id"))
    spans = greatest_before(starts.withColumn("all", F.lit(0)), "all", ["run_start"], ["run_start"])
    first, last, count = starts.agg(F.min(F.unix_seconds("run_start")), F.max(F.unix_seconds("run_start")),
                                    F.count("run_start")).first()
    seconds = max(1, (last - first) // count) if count else 1

    def block(at: Column | str) -> Column:
        return F.floor(F.unix_seconds(at) / seconds)

    since = F.coalesce("prev_run_start", "run_start")
    cut = spans.select("job_id", "run_start", "prev_run_start", F.explode(
        F.sequence(block(since), block("run_start"))).alias("block"))
    after = F.col("prev_run_start").isNull() | (F.col(time) > F.col("prev_run_start"))
    # Records from before the first run look for it where it starts.
    placed = records.withColumn("block", F.greatest(
        block(time), F.floor(F.lit(first).cast("long") / seconds)))
    return placed.join(cut, "block").where(
        after & (F.col(time) <= F.col("run_start"))).drop("block", "prev_run_start")
