"""Incremental extraction of changed reports from a store stamped with change numbers.

Every report table carries a change number (``scn``) from one growing
sequence.  An extraction takes a closed window ``[lo, hi]`` of change numbers
as typed bounds, gathers the report changes of four feeds (versions, live
rows, attribute values and comments), and leaves out reports on *mixed*
cases: cases whose resolved parties carry both flag values.

Plan notes: every window and subcategory test is a simple comparison on a
stored column, so Spark pushes it into the Parquet scan (or into each slice
of a JDBC read) and skips row groups outside the window.  The party flags
are resolved once and feed the mixed-case aggregate, a distinct count per
case whose map-side partial aggregation keeps a case with many parties
cheap.  The exclusion follows SQL ``NOT IN``, including its NULL rules, but
is planned as a hash anti join plus a two-flag summary of the excluded set,
not as the broadcast nested loop Spark would otherwise choose.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChangeWindow:
    """A closed window of change numbers, both ends included."""

    lo: int
    hi: int

    def contains(self, scn: Column) -> Column:
        return scn.between(F.lit(self.lo).cast("bigint"), F.lit(self.hi).cast("bigint"))


@dataclass(frozen=True)
class ExtractParams:
    """What to extract: the report subcategory, the party segment that flags a
    party, and the object type of report comments."""

    subcategory: str = "STR"
    segment: str = "PRV"
    comment_object_type: int = 710001


def current_rows(dim: DataFrame, flag_col: str = "is_current", value: str = "Y") -> DataFrame:
    """Rows of a type-2 dimension whose current-row flag equals ``value`` exactly."""
    return dim.filter(F.col(flag_col) == F.lit(value))


def current_party_flags(party_dim: DataFrame, segment: str) -> DataFrame:
    """Current parties: ``Y`` when the segment equals ``segment`` exactly, else ``N``."""
    flag = F.when(F.col("segment") == F.lit(segment), F.lit("Y")).otherwise(F.lit("N"))
    return current_rows(party_dim).select("party_number", flag.alias("flag"))


def case_party_flags(case_x_party: DataFrame, party_live: DataFrame,
                     flags: DataFrame) -> DataFrame:
    """Each bridge row resolved to its party's current flags; all joins inner."""
    bridge = case_x_party.select("case_rk", "party_rk")
    parties = party_live.select("party_rk", "party_id")
    resolved = bridge.join(parties, "party_rk", "inner")
    return (resolved.join(flags, resolved["party_id"] == flags["party_number"], "inner")
            .select("case_rk", "party_rk", "party_number", "flag"))


def mixed_cases(case_flags: DataFrame) -> DataFrame:
    """Cases with more than one distinct flag value."""
    return (case_flags.groupBy("case_rk")
            .agg(F.count_distinct("flag").cast("bigint").alias("distinct_flags"))
            .filter(F.col("distinct_flags") > 1))


def reports_on_cases(report_live: DataFrame, cases: DataFrame) -> DataFrame:
    """Live reports whose parent case is in ``cases`` (a semi join; NULL never matches)."""
    return (report_live.select("report_rk", "parent_case_rk")
            .join(cases.select(F.col("case_rk").alias("parent_case_rk")),
                  "parent_case_rk", "left_semi")
            .select("report_rk", "parent_case_rk"))


def excluded_reports(report_live: DataFrame, case_flags: DataFrame) -> DataFrame:
    """Distinct live reports on mixed cases that have a flagged party.

    A mixed case has both flags, so it always has a flagged party: the
    second condition is implied and the set is one semi join to the mixed
    cases, made distinct.
    """
    return reports_on_cases(report_live, mixed_cases(case_flags)).select("report_rk").distinct()


def _subcat(subcategory: str) -> Column:
    """The subcategory test: exact text, so case and spaces matter and NULL never matches."""
    return F.col("subcategory") == F.lit(subcategory)


def version_changes(report_version: DataFrame, window: ChangeWindow, subcategory: str) -> DataFrame:
    changed = _subcat(subcategory) & window.contains(F.col("scn"))
    return report_version.filter(changed).select("report_rk", "valid_from")


def live_changes(report_live: DataFrame, window: ChangeWindow, subcategory: str) -> DataFrame:
    changed = _subcat(subcategory) & window.contains(F.col("scn"))
    return report_live.filter(changed).select("report_rk", "valid_from")


def attribute_changes(report_attribute: DataFrame, report_version: DataFrame,
                      window: ChangeWindow, subcategory: str) -> DataFrame:
    """Attribute rows in the window, once per version of the subcategory.

    An inner join, not a semi join: each matching version repeats the
    attribute change.  The time is the attribute's.
    """
    attrs = (report_attribute.filter(window.contains(F.col("scn")))
             .select("report_rk", "valid_from"))
    versions = report_version.filter(_subcat(subcategory)).select("report_rk")
    return attrs.join(versions, "report_rk", "inner").select("report_rk", "valid_from")


def comment_changes(report_live: DataFrame, report_comment: DataFrame, window: ChangeWindow,
                    subcategory: str, object_type: int) -> DataFrame:
    """Live reports whose comments of ``object_type`` changed in the window.

    The numeric report key is written as plain decimal text and compared
    with the comment's text id, so ``'012'`` or ``'RPT-12'`` never match and
    no text raises an error.  The time is the report's.
    """
    live = (report_live.filter(_subcat(subcategory))
            .select("report_rk", "valid_from",
                    F.col("report_rk").cast("string").alias("__rk_text")))
    comments = (report_comment
                .filter((F.col("object_type_id") == F.lit(object_type))
                        & window.contains(F.col("scn")))
                .select(F.col("object_id").alias("__rk_text")))
    return live.join(comments, "__rk_text", "inner").select("report_rk", "valid_from")


def union_changes(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of the change feeds; repeats kept."""
    return reduce(DataFrame.unionByName, feeds)


def all_changes(tables: dict[str, DataFrame], window: ChangeWindow,
                params: ExtractParams) -> DataFrame:
    rv, rl = tables["report_version"], tables["report_live"]
    return union_changes(
        version_changes(rv, window, params.subcategory),
        live_changes(rl, window, params.subcategory),
        attribute_changes(tables["report_attribute"], rv, window, params.subcategory),
        comment_changes(rl, tables["report_comment"], window, params.subcategory,
                        params.comment_object_type),
    )


def exclude_keys(df: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN ``excluded``, with SQL's NULL rules.

    A NULL in the excluded set empties the result; a NULL key survives only
    an empty excluded set.  Two flags about the excluded set are computed
    first (one small aggregate); the rows then go through a hash anti join.
    """
    summary = excluded.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
    ).first()
    if summary["n"] == 0:
        return df
    if summary["nulls"] > 0:
        return df.limit(0)
    return df.filter(F.col(key).isNotNull()).join(excluded.select(key), key, "left_anti")


def resolved_flags(tables: dict[str, DataFrame], segment: str) -> DataFrame:
    return case_party_flags(tables["case_x_party"], tables["party_live"],
                            current_party_flags(tables["party_dim"], segment))


def without_mixed_cases(changes: DataFrame, tables: dict[str, DataFrame],
                        segment: str) -> DataFrame:
    """``changes`` without those of reports on mixed cases.

    The excluded set is checkpointed to the shared folder: its summary and
    the anti join then read it once instead of resolving the flags twice.
    """
    excluded = excluded_reports(tables["report_live"], resolved_flags(tables, segment))
    return exclude_keys(changes, excluded.checkpoint(eager=True), "report_rk")


def extract_changes(tables: dict[str, DataFrame], window: ChangeWindow,
                    params: ExtractParams = ExtractParams()) -> DataFrame:
    """Report changes in ``window``, except reports on mixed cases."""
    return without_mixed_cases(all_changes(tables, window, params), tables, params.segment)


def greatest_before(df: DataFrame, group: str, order: list[str], value: list[str]) -> DataFrame:
    """Each row with the greatest ``value`` columns among earlier rows of its group (``prev_*``).

    ``order`` must make the group's order total; ``value`` columns are compared
    in turn.  Rows are range-sorted and checkpointed; inside a partition the
    greatest comes from a running maximum over (partition, group), before it
    from one summary row per (partition, group).  No task ever holds more than
    a partition, however large a group.
    """
    from pyspark.sql import Window
    g = F.col(group)
    ordered = (df.orderBy(g.asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order])
               .withColumn("__p", F.spark_partition_id())
               .checkpoint(eager=True))
    before = (Window.unboundedPreceding, -1)
    local = Window.partitionBy("__p", group).orderBy(
        *[F.col(c).asc_nulls_first() for c in order]).rowsBetween(*before)
    earlier = Window.partitionBy("__g").orderBy("__q").rowsBetween(*before)
    values = F.struct(*value)
    summary = (ordered.groupBy(F.col("__p").alias("__q"), g.alias("__g"))
               .agg(F.max(values).alias("__most"))
               .withColumn("__before", F.max("__most").over(earlier)))
    most = F.greatest(F.max(values).over(local), F.col("__before"))
    joined = ordered.join(summary, (F.col("__p") == F.col("__q")) & g.eqNullSafe(F.col("__g")))
    return joined.withColumn("__prev", most).select(
        *df.columns, *[F.col("__prev")[c].alias(f"prev_{c}") for c in value])


#: Change numbers meet ranges within blocks of so many numbers (a power of two).
BLOCK_BITS = 22


def missed_ranges(processing: DataFrame, object_name: str, first_scn: int,
                  status: str = "DONE") -> DataFrame:
    """``lo, hi``: change numbers that no finished window of ``object_name`` holds.

    Ranges lie between ``first_scn`` and the greatest finished end and do not
    overlap.  Windows may nest, overlap or repeat; without any there is no range.
    """
    done = processing.filter(
        (F.col("object") == F.lit(object_name)) & (F.col("batch_status") == F.lit(status))
        & F.col("batch_scn").isNotNull() & F.col("batch_end_scn").isNotNull()).select(
        "object", "batch_scn", "batch_end_scn")
    last = done.agg(F.max("batch_end_scn")).first()[0]
    # The edges stand for everything before the first and after the last change number.
    edges = [] if last is None else [(object_name, None, first_scn - 1),
                                     (object_name, last + 1, last + 1)]
    windows = done.filter("batch_scn <= batch_end_scn").unionByName(
        processing.sparkSession.createDataFrame(
            edges, "object string, batch_scn bigint, batch_end_scn bigint"))
    lo, hi = F.col("prev_batch_end_scn") + 1, F.col("batch_scn") - 1
    return (greatest_before(windows, "object", ["batch_scn", "batch_end_scn"], ["batch_end_scn"])
            .filter(lo <= hi).select(lo.alias("lo"), hi.alias("hi")))


def changed_in(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows of ``df`` whose change number lies in one of the disjoint ``ranges``.

    Ranges are cut into blocks of change numbers, so that rows and ranges meet
    in an equi-join, which Spark plans by size.
    """
    cut = ranges.select("lo", "hi", F.explode(F.sequence(
        F.shiftright("lo", BLOCK_BITS), F.shiftright("hi", BLOCK_BITS))).alias("block"))
    return (df.withColumn("block", F.shiftright("scn", BLOCK_BITS)).join(cut, "block")
            .filter(F.col("scn").between(F.col("lo"), F.col("hi"))).select(*df.columns))


def extract_changes_in(tables: dict[str, DataFrame], ranges: DataFrame,
                       params: ExtractParams = ExtractParams()) -> DataFrame:
    """Report changes whose numbers lie in ``ranges``, except reports on mixed cases."""
    every = ChangeWindow(-1 << 63, (1 << 63) - 1)
    changed = {n: changed_in(tables[n], ranges) for n in
               ("report_version", "report_live", "report_attribute", "report_comment")}
    changes = union_changes(
        version_changes(changed["report_version"], every, params.subcategory),
        live_changes(changed["report_live"], every, params.subcategory),
        attribute_changes(changed["report_attribute"], tables["report_version"], every,
                          params.subcategory),
        comment_changes(tables["report_live"], changed["report_comment"], every,
                        params.subcategory, params.comment_object_type))
    return without_mixed_cases(changes, tables, params.segment)


def window_gaps(processing: DataFrame, status: str = "DONE") -> DataFrame:
    """Processed windows per object that leave a gap to the earlier ones or overlap them.

    Windows with ``status`` are ordered by start, end and job id; for each
    window after the first of its object, ``gap`` = start - greatest end so far - 1:
    positive when change numbers were skipped, negative when windows overlap.
    Only windows with a non-zero gap are returned.
    """
    done = processing.filter((F.col("batch_status") == F.lit(status))
                             & F.col("batch_end_scn").isNotNull()).select(
        "object", "job_id", "batch_scn", "batch_end_scn")
    with_prev = greatest_before(done, "object", ["batch_scn", "batch_end_scn", "job_id"],
                                ["batch_end_scn", "job_id"])
    gap = F.col("batch_scn") - F.col("prev_batch_end_scn") - F.lit(1)
    return (with_prev.filter(F.col("prev_batch_end_scn").isNotNull() & (gap != 0))
            .select("object", F.col("prev_job_id").alias("previous_job_id"),
                    F.col("prev_batch_end_scn").alias("previous_end_scn"), "job_id",
                    "batch_scn", "batch_end_scn", gap.cast("bigint").alias("gap")))
