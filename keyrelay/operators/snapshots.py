"""Comparing a table with its backup snapshot, and restoring whole rows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrelay.functions import json_compare as C
from keyrelay.operators.party_docs import PARTY_NAME, KeySpec

PLAIN_COLUMNS = ("case_id", "relationship_type")


def relocation_outcomes(now: DataFrame, before: DataFrame, spec: KeySpec = PARTY_NAME) -> DataFrame:
    """Every row of either table with ``outcome``: what happened to it since the backup.

    ``added`` and ``removed`` rows are in one table only.  ``unchanged`` rows are
    equal, ``party_name_only`` rows are once the moved key is left out, and all
    others are ``other_change``.  Columns are the key, ``outcome``, and both rows
    as structs ``now`` and ``before``.
    """
    sides = [df.select(F.col(spec.row_id), F.struct(*df.columns).alias(name))
             for df, name in ((now, "now"), (before, "before"))]
    both = sides[0].join(sides[1], spec.row_id, "full")
    changes = [C.document_changes(spec.key, null_is_empty)(F.col("before")[doc], F.col("now")[doc])
               for doc, null_is_empty in ((spec.source, False), (spec.target, True))]
    plain = F.lit(True)
    for c in PLAIN_COLUMNS:
        plain &= F.col("now")[c].eqNullSafe(F.col("before")[c])
    compared = both.withColumn("change", F.greatest(*changes))
    outcome = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed")
               .when(plain & (F.col("change") == C.SAME), "unchanged")
               .when(plain & (F.col("change") == C.SAME_BUT_KEY), "party_name_only")
               .otherwise("other_change"))
    return compared.select(spec.row_id, outcome.alias("outcome"), "now", "before")


def restored_rows(current: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """The snapshot's rows and those added since, with ``origin``.

    ``origin`` is ``replaced`` for rows in both tables, ``put_back`` for rows
    that were gone and ``kept`` for rows that the snapshot lacks.  Rows are
    never parsed or rewritten.  ``snapshot`` must not repeat a key.
    """
    present = current.select(key, F.lit("replaced").alias("origin")).distinct()
    back = snapshot.select(*current.columns).join(present, key, "left").fillna(
        "put_back", ["origin"])
    kept = current.join(snapshot.select(key), key, "left_anti").withColumn("origin", F.lit("kept"))
    return back.select(*current.columns, "origin").unionByName(kept)
