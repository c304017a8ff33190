"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson number of times whose mean is its source's
target share over its present share.  The number follows from a hash of the
document, so a rerun, a retried task or another partitioning gives the same mix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from keyrelay.llm.scratch import shuffle_width
from keyrelay.sources.workspace import materialize

SEED = 11
#: Exponent that flattens present shares into target shares: 1 keeps them, 0 levels them.
FLATTENING = 0.7
#: Sources up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_distribution(rates: pd.Series) -> pd.Series:
    """Cumulative probabilities of 0, 1, 2, ... for each mean, until nothing is left."""
    def cumulative(rate: float) -> np.ndarray:
        if not rate > 0:
            return np.ones(1)
        counts = np.arange(int(rate + 12 * math.sqrt(rate) + 30))
        logs = np.concatenate([[0.0], np.cumsum(np.log(counts[1:]))])
        return np.cumsum(np.exp(counts * math.log(rate) - rate - logs))
    return pd.Series([cumulative(r) for r in rates])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """``source, characters, rate``: mean repetitions that give the sources their weights.

    ``weights`` has ``source, weight``; sources that it leaves out get none.
    Without it, a source's weight is its size to the power ``FLATTENING``.  The
    mix is as large as the input.  NULL is a source like any other.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("characters"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("characters", F.lit(FLATTENING)))
    else:
        given = weights.select(F.col("source").alias("name"), "weight")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop(
            "name").fillna(0.0, ["weight"])
    weighted = materialize(weighted, "source_sizes")
    total = weighted.where("characters > 0").agg(F.sum("characters"), F.sum("weight")).first()
    scale = total[0] / total[1] if total[1] else 0.0
    return weighted.select("source", "characters", F.when(
        F.col("characters") > 0, F.col("weight") * scale / F.col("characters"))
        .otherwise(0.0).alias("rate"))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the given columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *parts), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """``docs`` replicated to the target weights in random order, with a ``copy`` number.

    Copies are numbered from 0; an input column ``copy`` is replaced, all others stay.  Rows with equal ids draw the same number of
    copies; a row with a NULL id draws by its text.  NULL and empty texts
    follow their source's rate, or none if the source has no text at all.  An
    empty table gives no rows.
    """
    rates = materialize(repetition_rates(docs, weights).select(
        F.col("source").alias("mixed_source"),
        poisson_distribution("rate").alias("distribution")), "mixing_rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # Rows travel as structs, so their columns may have any names.
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "copy")).alias("row"))
    unnamed = F.when(F.col("row.doc_id").isNull(), F.col("row.text"))
    drawn = _uniform(F.col("row.doc_id"), unnamed)
    copies = F.size(F.filter("distribution", lambda p: p <= drawn))
    repeated = (rows.join(rates, F.col("row.source").eqNullSafe(F.col("mixed_source")))
                .withColumn("copies", copies).where("copies > 0")
                .select("row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
                        .alias("copy")))
    place = F.xxhash64(F.lit(SEED + 1), F.col("row.doc_id"), F.col("copy"), unnamed)
    return (repeated.withColumn("place", place).repartition(shuffle_width(docs), "place")
            .sortWithinPartitions("place").select("row.*", "copy"))
