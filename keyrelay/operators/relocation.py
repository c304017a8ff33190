"""Table rewrites that move, copy or remove one key in JSON document columns.

Each rewrite is a single conditional projection: rows that do not qualify
return their original text byte for byte, and only qualifying rows are
re-serialised.  There is no shuffle, so a rewrite scales with the scan.

``edit_*`` functions return the parsed frame with the new column value and a
hidden ``__changed`` flag; ``finish`` drops the helper columns.  Jobs observe
the flag while writing, so the count of changed rows costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrelay.functions import json_doc as J
from keyrelay.operators import party_docs as P
from keyrelay.operators.party_docs import KeySpec

CHANGED = "__changed"
#: Where an input has this boolean column, an edit changes only rows for which it is true.
DUE = "__due"


def _set_from_source(spec: KeySpec) -> Column:
    target = J.object_or_empty(spec.target, P.tgt_obj())
    return J.set_key(target, spec.key, J.key_value(P.src_obj(), spec.key))


def _edit(df: DataFrame, spec: KeySpec, cond: Column, column: str, new_value: Column) -> DataFrame:
    p = P.parsed(df, spec)
    if DUE in df.columns:
        cond = cond & F.col(DUE)
    return p.withColumns({
        CHANGED: cond,
        column: F.when(cond, new_value).otherwise(F.col(column)),
    })


def edit_fill(df: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    """Fill-only copy: set the key where the target lacks a value; targets win."""
    return _edit(df, spec, P.needs_fill(spec), spec.target, _set_from_source(spec))


def edit_sync(df: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    """Overwriting copy: the source value wins, even when it is JSON null."""
    return _edit(df, spec, P.needs_sync(spec), spec.target, _set_from_source(spec))


def edit_cosmetic(df: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    """Overwrite only target values that are another way of writing the source's string."""
    marked = P.parsed(df, spec).withColumn(
        "__cosmetic", P.both_strings(spec) & P.is_cosmetic(spec))
    return _edit(marked, spec, F.col("__cosmetic"), spec.target, _set_from_source(spec))


def edit_undo(df: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    """Back out a copy: drop the key from the target where it equals the source."""
    return _edit(df, spec, P.in_sync(spec), spec.target, J.drop_key(P.tgt_obj(), spec.key))


def edit_cleanup(df: DataFrame, spec: KeySpec = P.PARTY_NAME,
                 only_if_copied: bool = False) -> DataFrame:
    """Drop the key from the source wherever present, or only where copied."""
    cond = P.in_sync(spec) if only_if_copied else P.has_src(spec)
    return _edit(df, spec, cond, spec.source, J.drop_key(P.src_obj(), spec.key))


def edit_undo_where(df: DataFrame, spec: KeySpec, flag: str) -> DataFrame:
    """Drop the key from usable targets on rows whose boolean column ``flag`` is true."""
    cond = F.coalesce(F.col(flag), F.lit(False)) & P.tgt_obj().isNotNull()
    return _edit(df, spec, cond, spec.target, J.drop_key(P.tgt_obj(), spec.key)).drop(flag)


def finish(edited: DataFrame, columns: list[str]) -> DataFrame:
    """The rewritten table with only its own columns."""
    return edited.select(*columns)


def fill_key(df: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    return finish(edit_fill(df, spec), df.columns)


def sync_key(df: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    return finish(edit_sync(df, spec), df.columns)


def undo_copy(df: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    return finish(edit_undo(df, spec), df.columns)


def cleanup_source(df: DataFrame, spec: KeySpec = P.PARTY_NAME,
                   only_if_copied: bool = False) -> DataFrame:
    return finish(edit_cleanup(df, spec, only_if_copied), df.columns)


# Per-row previews --------------------------------------------------------------

def set_key_preview(df: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    """Per row, the target with the source's value set; otherwise the target as stored."""
    p = P.parsed(df, spec)
    cond = P.has_src(spec) & P.target_null_or_usable(spec)
    return p.select(spec.row_id, F.when(cond, _set_from_source(spec))
                    .otherwise(F.col(spec.target)).alias("new_profile"))


def drop_key_preview(df: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    """Per row, the source without the key; otherwise the source as stored."""
    p = P.parsed(df, spec)
    return p.select(spec.row_id, F.when(P.has_src(spec), J.drop_key(P.src_obj(), spec.key))
                    .otherwise(F.col(spec.source)).alias("new_details"))


def preview_changes(df: DataFrame, spec: KeySpec = P.PARTY_NAME, n: int = 100,
                    case_col: str = "case_id") -> DataFrame:
    """Dry run of the overwriting copy: up to ``n`` pending rows, before and after."""
    out = P.select_where(P.parsed(df, spec), P.needs_sync(spec),
                         [F.col(spec.row_id), F.col(case_col),
                          F.col(spec.target).alias("original_json"),
                          _set_from_source(spec).alias("updated_json")])
    return P.sample_rows(out, n, [spec.row_id])


def preview_fill(df: DataFrame, spec: KeySpec = P.PARTY_NAME,
                 case_col: str = "case_id") -> DataFrame:
    """Dry run of the fill-only copy: every pending row, before and after."""
    return P.select_where(P.parsed(df, spec), P.needs_fill(spec),
                          [F.col(spec.row_id), F.col(case_col),
                           F.col(spec.target).alias("original_json"),
                           _set_from_source(spec).alias("updated_json")])


# Update from a joined relation -------------------------------------------------

def fill_updates(df: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    """The update relation of the fill-only copy: row id and the source value as JSON."""
    return P.select_where(P.parsed(df, spec), P.needs_fill(spec),
                          [F.col(spec.row_id),
                           J.key_json(P.src_obj(), spec.key).alias("new_value_json")])


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise when ``df`` repeats a key; the check is one aggregate, not a collect."""
    repeated = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"{what} repeats a key on {keys}")


def join_updates(target: DataFrame, updates: DataFrame, spec: KeySpec = P.PARTY_NAME,
                 value_col: str = "new_value_json") -> DataFrame:
    """Attach each row's new value (JSON text) from ``updates`` with a match marker.

    A left join keeps every target row.  The caller checks that ``updates``
    has no repeated row id (``require_unique``), so the join cannot multiply rows.
    """
    marked = updates.select(F.col(spec.row_id), F.col(value_col).alias("__new"),
                            F.lit(True).alias("__matched"))
    return target.join(marked, spec.row_id, "left")


def edit_from_updates(joined: DataFrame, spec: KeySpec = P.PARTY_NAME) -> DataFrame:
    """UPDATE ... FROM: set the key in matched rows' targets; others keep their text,
    and so do targets that cannot be edited."""
    p = P.parsed(joined, spec)
    matched = F.coalesce(F.col("__matched"), F.lit(False)) & P.target_null_or_usable(spec)
    new_doc = J.set_key(J.object_or_empty(spec.target, P.tgt_obj()), spec.key,
                        F.try_parse_json(F.col("__new")))
    return p.withColumns({
        CHANGED: matched,
        spec.target: F.when(matched, new_doc).otherwise(F.col(spec.target)),
    })


def update_from(target: DataFrame, updates: DataFrame, spec: KeySpec = P.PARTY_NAME,
                value_col: str = "new_value_json") -> DataFrame:
    """The target after an update from a joined relation of row ids and values."""
    return finish(edit_from_updates(join_updates(target, updates, spec, value_col), spec),
                  target.columns)


def join_backup(current: DataFrame, backup: DataFrame, key: str, column: str) -> DataFrame:
    """Attach the backup's ``column`` text for every row whose key is in the backup."""
    b = backup.select(F.col(key), F.col(column).alias("__restored"),
                      F.lit(True).alias("__in_backup"))
    return current.join(b, key, "left")


def edit_restored(joined: DataFrame, column: str) -> DataFrame:
    """Put back ``column`` from the attached backup text, byte for byte, NULL included;
    rows absent from the backup keep their value."""
    hit = F.coalesce(F.col("__in_backup"), F.lit(False))
    return joined.withColumns({
        CHANGED: hit & J.values_differ(F.col(column), F.col("__restored")),
        column: F.when(hit, F.col("__restored")).otherwise(F.col(column)),
    })


def restore_column(current: DataFrame, backup: DataFrame, key: str, column: str) -> DataFrame:
    """``current`` with ``column`` restored from ``backup`` by ``key``."""
    return finish(edit_restored(join_backup(current, backup, key, column), column),
                  current.columns)
