"""URL filters with dated list entries.

A block list changes over time.  Each page capture is judged by the entries
that were active when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of the periods into which validity intervals are cut for joining.
PERIOD_DAYS = 30


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; NULL if it has none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and all domains above it, down to two labels."""
    labels = F.split(host, r"\.")
    last = F.greatest(F.size(labels) - 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, category, valid_from, valid_to`` from dated changes of a list.

    ``entries`` has ``domain, category, listed`` (true: added, false: removed)
    and ``changed_at``.  A state lasts until the entry's next change; the last
    one is open (NULL).  Of changes at the same time a removal counts.  Rows
    with a NULL domain, state or time are ignored; a NULL category is one of its own.
    """
    entry = Window.partitionBy("domain", "category").orderBy("changed_at")
    changes = (entries.where("domain is not null and listed is not null and changed_at is not null")
               .groupBy(F.lower("domain").alias("domain"), "category", "changed_at")
               .agg(F.min("listed").alias("listed")))
    return changes.withColumn("valid_to", F.lead("changed_at").over(entry)).where("listed").select(
        "domain", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def _period(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / (86_400 * PERIOD_DAYS))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Per row of ``captures``: ``page_id, host, fetched_at, blocked, categories``.

    ``captures`` has ``page_id, url, fetched_at`` (timestamp).  A capture is
    blocked if its host or a domain above it was listed when it was fetched; an
    interval holds its start but not its end.  Captures without a readable host
    or time are not blocked.  Rows with equal page, host and time are one
    capture; an empty list blocks nothing.

    Intervals are cut into periods, so that captures and entries meet on domain
    and period: a host with many captures or changes is spread over its periods.
    """
    seen = captures.select("page_id", host_of(F.col("url")).alias("host"), "fetched_at").distinct()
    last = captures.agg(F.max("fetched_at")).first()[0]
    until = F.coalesce("valid_to", F.greatest(F.lit(last).cast("timestamp"), "valid_from"))
    listed = validity_intervals(entries).select("*", F.explode_outer(F.sequence(
        _period(F.col("valid_from")), _period(until))).alias("period"))
    asked = (seen.where("host is not null and fetched_at is not null")
             .select("*", F.explode_outer(domains_of(F.col("host"))).alias("domain"),
                     _period(F.col("fetched_at")).alias("period")))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (asked.join(listed, ["domain", "period"]).where(active)
             .groupBy("page_id", "host", "fetched_at")
             .agg(F.sort_array(F.collect_set(F.coalesce("category", F.lit("")))).alias("categories")))
    key = ["page_id", "host", "fetched_at"]
    hits = found.select("categories", *(F.col(k).alias(f"hit_{k}") for k in key))
    same = [F.col(k).eqNullSafe(F.col(f"hit_{k}")) for k in key]
    return seen.join(hits, same, "left").select(
        *key, F.col("categories").isNotNull().alias("blocked"), "categories")
