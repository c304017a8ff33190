"""Shards of randomly ordered documents by a two-pass external shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrelay.sources.workspace import materialize, new_run_dir

SHARDS, SEED = 40, 23
#: Bytes of documents shuffled in memory at once.
BUCKET_BYTES = 32_000_000


def shard_of(doc_id: Column, shards: int) -> Column:
    """The shard whose hash with the id is largest: one more shard takes rows only into itself."""
    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(
        F.xxhash64(F.lit(SEED), doc_id, s).alias("weight"), s.alias("shard"))))["shard"]


def _shuffled(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
    """A bucket's rows in an order drawn by a seeded Fisher-Yates shuffle."""
    bucket = bucket.sort_by([("doc_id", "ascending"), ("text_crc32", "ascending")])
    order = np.arange(len(bucket))
    np.random.default_rng([SEED, *(k.as_py() for k in key)]).shuffle(order)
    slots = pa.array(np.arange(len(bucket)) + bucket["slot"][0].as_py(), pa.int64())
    return bucket.take(order).set_column(bucket.schema.get_field_index("slot"), "slot", slots)


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """Write ``docs`` to ``folder`` in ``shard=N`` folders; returns the written table.

    The first pass scatters rows by seeded hashes into buckets that fit into
    memory, the second shuffles each bucket and writes it.  ``slot`` is a row's
    place in its shard's order, without gaps.  Ids and the number of shards
    alone decide on shards; ``grown_shard`` is where a row would go with one
    more.  NULL texts have no bytes, rows with equal or NULL ids share a shard,
    columns of ``docs`` with a name added here are replaced, and an empty table
    writes no rows.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    sized = docs.withColumns({
        "size": F.octet_length(text).cast("long") + 16, "text_crc32": F.crc32(text),
        "shard": shard_of(F.col("doc_id"), shards),
        "grown_shard": shard_of(F.col("doc_id"), shards + 1)})
    total = sized.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, -(-total // (shards * BUCKET_BYTES)))
    salt = F.xxhash64(F.lit(SEED + 1), F.col("doc_id"), F.when(F.col("doc_id").isNull(), text))
    placed = sized.withColumn("bucket", F.pmod(salt, F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    slots = materialize(placed.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slot")), "slots")
    scattered = placed.drop("slot").join(slots, ["shard", "bucket"])
    mixed = scattered.groupBy("shard", "bucket").applyInArrow(_shuffled, scattered.schema)
    mixed.drop("bucket").write.partitionBy("shard").parquet(folder)
    return spark.read.schema(mixed.drop("bucket").schema).parquet(folder)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Write ``docs`` as shards in a new shared folder; the written table."""
    return write_shards(docs, new_run_dir(docs.sparkSession, "shards"), shards)
