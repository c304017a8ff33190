"""Predicates, projections and counts for moving one key between two JSON columns.

A :class:`KeySpec` names the source document column, the target document
column and the key.  ``parsed`` adds the two parsed objects once; every
predicate below reads them, so a query parses each document a single time.

With D the source, P the target and k the key:

* ``has(X)``: usable X has top-level k, also when it holds JSON null.
* ``txt(X)``: k's value as text (strings unquoted, other values as JSON text);
  NULL when absent, JSON null or X unusable.

=================  ========================================================
needs fill         has(D) and (P is NULL, or usable with txt(P) NULL)
needs sync         has(D) and P NULL-or-usable and txt(P) NULL or distinct
in sync            txt(D) and txt(P) non-null and equal
in conflict        has(D) and has(P) and txt(D) distinct from txt(P)
=================  ========================================================

Text compares exactly: case, spaces and Unicode normal form matter, and the
number 7 equals the string "7".  All of it is row-local: no predicate or count
here needs a shuffle, and the counts are partial aggregates merged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrelay.functions import json_doc as J
from keyrelay.functions.json_compare import same_but_case

SRC = "__src_obj"
TGT = "__tgt_obj"


@dataclass(frozen=True)
class KeySpec:
    """Which key moves from which document column to which."""

    source: str = "case_party_details"
    target: str = "case_party_fc_profile"
    key: str = "party_name"
    row_id: str = "row_id"


PARTY_NAME = KeySpec()
CAMEL_PARTY_NAME = KeySpec(key="partyName")


def parsed(df: DataFrame, spec: KeySpec) -> DataFrame:
    """Add the parsed source and target objects as hidden columns (once)."""
    if SRC in df.columns and TGT in df.columns:
        return df
    return df.withColumns({SRC: J.parse_object(spec.source), TGT: J.parse_object(spec.target)})


def src_obj() -> Column:
    return F.col(SRC)


def tgt_obj() -> Column:
    return F.col(TGT)


def has_src(spec: KeySpec) -> Column:
    return J.has_key_strict(src_obj(), spec.key)


def has_tgt(spec: KeySpec) -> Column:
    return J.has_key_strict(tgt_obj(), spec.key)


def src_text(spec: KeySpec) -> Column:
    return J.key_text(src_obj(), spec.key)


def tgt_text(spec: KeySpec) -> Column:
    return J.key_text(tgt_obj(), spec.key)


def target_null_or_usable(spec: KeySpec) -> Column:
    return F.col(spec.target).isNull() | tgt_obj().isNotNull()


def needs_fill(spec: KeySpec) -> Column:
    """Fill-only test: the source has the key and the target lacks a value."""
    return has_src(spec) & (
        F.col(spec.target).isNull() | (tgt_obj().isNotNull() & tgt_text(spec).isNull())
    )


def needs_sync(spec: KeySpec) -> Column:
    """Overwrite test: the target value is missing or differs from the source's."""
    t = tgt_text(spec)
    return (has_src(spec) & target_null_or_usable(spec)
            & (t.isNull() | J.values_differ(t, src_text(spec))))


def in_sync(spec: KeySpec) -> Column:
    """Both texts are non-null and equal (which implies both documents are usable)."""
    return F.coalesce(src_text(spec) == tgt_text(spec), F.lit(False))


def in_conflict(spec: KeySpec) -> Column:
    """Both documents carry the key with different values, compared null-safely."""
    return has_src(spec) & has_tgt(spec) & J.values_differ(src_text(spec), tgt_text(spec))


def invalid_documents(spec: KeySpec) -> Column:
    """A non-null source or target that is not a usable object."""
    return ((F.col(spec.source).isNotNull() & src_obj().isNull())
            | (F.col(spec.target).isNotNull() & tgt_obj().isNull()))


# Row-level reports -----------------------------------------------------------

def select_where(df: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    """``df.filter(cond).select(*cols)``, evaluated in a single projection.

    A plain filter over the parsed documents is pushed below the projection
    that parses them, and Catalyst substitutes the parse into every place
    the filter and the output refer to it, so each document would be parsed
    several times.  Emitting zero or one row per input from one generator
    keeps the condition and the outputs in the same projection, where Spark
    evaluates each common subexpression (each parse) once.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*cols)))))


def _all_columns(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in df.columns if c not in (SRC, TGT)]


def rows_needing_fill(df: DataFrame, spec: KeySpec = PARTY_NAME) -> DataFrame:
    """Rows the fill-only copy would change, all columns unchanged."""
    p = parsed(df, spec)
    return select_where(p, needs_fill(spec), _all_columns(df))


def rows_needing_sync(df: DataFrame, spec: KeySpec = PARTY_NAME,
                      case_col: str = "case_id") -> DataFrame:
    """Rows the overwriting copy would change, with both names."""
    return select_where(parsed(df, spec), needs_sync(spec),
                        [F.col(spec.row_id), F.col(case_col),
                         src_text(spec).alias("source_party_name"), tgt_text(spec).alias("target_party_name")])


def rows_in_sync(df: DataFrame, spec: KeySpec = PARTY_NAME,
                 case_col: str = "case_id") -> DataFrame:
    """Rows whose target already holds the source's text."""
    return select_where(parsed(df, spec), in_sync(spec),
                        [F.col(spec.row_id), F.col(case_col),
                         src_text(spec).alias("source_party_name"), tgt_text(spec).alias("target_party_name")])


def rows_in_conflict(df: DataFrame, spec: KeySpec = PARTY_NAME,
                     case_col: str = "case_id", extra: tuple[str, ...] = ()) -> DataFrame:
    """Conflict report: both documents carry the key, with different values; ``extra`` columns first."""
    return select_where(parsed(df, spec), in_conflict(spec),
                        [*map(F.col, extra), F.col(spec.row_id), F.col(case_col),
                         src_text(spec).alias("details_party_name"), tgt_text(spec).alias("profile_party_name")])


def is_cosmetic(spec: KeySpec) -> Column:
    """The documents conflict, but their texts differ in case, outer spaces or Unicode's
    canonical form only."""
    asked = in_conflict(spec)
    return same_but_case(F.when(asked, src_text(spec)), F.when(asked, tgt_text(spec)))


def both_strings(spec: KeySpec) -> Column:
    """Both documents hold a JSON string under the key, not a number or an object."""
    kinds = [F.schema_of_variant(J.key_value(obj, spec.key)) == F.lit("STRING")
             for obj in (src_obj(), tgt_obj())]
    return F.coalesce(kinds[0] & kinds[1], F.lit(False))


def cosmetic_conflicts(df: DataFrame, spec: KeySpec = PARTY_NAME,
                       case_col: str = "case_id") -> DataFrame:
    """Conflicts whose values differ only in case, surrounding spaces or Unicode
    normal form: safe to overwrite, unlike conflicts in substance."""
    return parsed(df, spec).filter(is_cosmetic(spec)).select(
        spec.row_id, case_col, src_text(spec).alias("details_party_name"),
        tgt_text(spec).alias("profile_party_name"))


def key_fields(df: DataFrame, spec: KeySpec = PARTY_NAME) -> DataFrame:
    """Per row: key presence, text and JSON value in both documents."""
    s, t = src_obj(), tgt_obj()
    return parsed(df, spec).select(
        spec.row_id,
        J.has_key(s, spec.key).alias("details_has_key"),
        J.key_text(s, spec.key).alias("details_text"),
        J.key_json(s, spec.key).alias("details_value"),
        J.has_key(t, spec.key).alias("profile_has_key"),
        J.key_text(t, spec.key).alias("profile_text"),
    )


def document_statuses(df: DataFrame, spec: KeySpec = PARTY_NAME) -> DataFrame:
    """Per row, the status of each document: null, malformed, not_object,
    duplicate_key or object."""
    statuses = J.with_statuses(df, {"details_status": spec.source,
                                    "profile_status": spec.target})
    return statuses.select(spec.row_id, "details_status", "profile_status")


# Counts ----------------------------------------------------------------------

def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def pending_count(df: DataFrame, spec: KeySpec = PARTY_NAME, policy: str = "fill") -> DataFrame:
    """Rows the fill-only (``policy="fill"``) or overwriting (``"sync"``) copy would change."""
    cond = needs_fill(spec) if policy == "fill" else needs_sync(spec)
    return parsed(df, spec).agg(_count_if(cond).alias("pending_count"))


def in_sync_count(df: DataFrame, spec: KeySpec = PARTY_NAME) -> DataFrame:
    return parsed(df, spec).agg(_count_if(in_sync(spec)).alias("migrated_count"))


def key_presence_counts(df: DataFrame, spec: KeySpec = PARTY_NAME) -> DataFrame:
    """Rows holding the key in the source and in the target; JSON null counts."""
    return parsed(df, spec).agg(_count_if(has_src(spec)).alias("source_key_rows"),
                                _count_if(has_tgt(spec)).alias("target_key_rows"))


def status_summary(df: DataFrame, spec: KeySpec = PARTY_NAME) -> DataFrame:
    """total, migrated (in sync) and pending (needing sync) rows, in one pass."""
    return parsed(df, spec).agg(
        F.count(F.lit(1)).alias("total_records"),
        _count_if(in_sync(spec)).alias("migrated_records"),
        _count_if(needs_sync(spec)).alias("pending_records"),
    )


def any_pending(df: DataFrame, spec: KeySpec = PARTY_NAME, policy: str = "fill") -> DataFrame:
    """One row: does any row still need the copy?  Never NULL.

    Spark stops scanning a partition at its first qualifying row, because
    the aggregate only asks whether one exists.
    """
    cond = needs_fill(spec) if policy == "fill" else needs_sync(spec)
    hit = select_where(parsed(df, spec), cond, [F.col(spec.row_id)]).limit(1)
    return hit.agg((F.count(F.lit(1)) > 0).alias("any_pending"))


def sample_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """Up to ``n`` rows for inspection, in a repeatable order.

    ``orderBy(...).limit(n)`` plans as a top-n per partition merged once, so
    only ``n`` rows per partition cross the network.
    """
    return df.orderBy(*order_by).limit(n)


def keys_where(df: DataFrame, spec: KeySpec, cond: Column) -> DataFrame:
    """The row ids of the rows meeting ``cond`` (a predicate of this module)."""
    return select_where(parsed(df, spec), cond, [F.col(spec.row_id)])
