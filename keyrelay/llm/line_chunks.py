"""Removing multi-line passages that repeat across documents.

Every two neighbouring lines form a chunk, so chunks depend
on their own lines only: a passage gives the same chunks wherever it stands, and
each repeated passage of two lines or more consists of repeated chunks.

Chunks are compared by SHA-256 digests of their lines.  Only texts that lose lines
are shuffled; a bitmap, sent to all tasks, lets the others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrelay.sources.workspace import materialize

#: The break before a line with text; blank lines belong to the line above them.
LINE_BREAK = r"\n(?=[^\S\n]*\S)"
#: Bits of the bitmap for each document, bits in one of its rows, and rows at most (128 MB).
BITS_A_ROW, BITMAP_BITS, MOST_BITMAPS = 8, 32768, 32768


def _with_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, lines``; ``copy`` hashes the text, which tells rows with equal ids apart."""
    return docs.select("doc_id", F.xxhash64("text").alias("copy"),
                       F.split(F.coalesce("text", F.lit("")), LINE_BREAK, -1).alias("lines"))


def _bare(line: Column) -> Column:
    """A line without the blank lines below it."""
    return F.regexp_replace(line, r"\n\s*$", "")


def line_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, at, digest``: each two neighbouring lines with text; ``at`` counts from 0."""
    lines = _with_lines(docs).withColumn("lines", F.transform("lines", lambda x: F.when(
        x.rlike(r"\S"), F.sha2(_bare(x), 256))))
    pairs = F.zip_with("lines", F.slice("lines", 2, F.size("lines")),
                       lambda a, b: F.unhex(F.sha2(F.concat(a, b), 256)))
    return lines.select("doc_id", "copy", F.posexplode(pairs).alias("at", "digest")).where(
        "digest is not null")


def _marked(texts: DataFrame, rows: DataFrame, n_texts: int) -> DataFrame:
    """``texts`` with ``marked``: true for all texts in ``rows``, and by chance for a few others."""
    bitmaps = min(MOST_BITMAPS, n_texts * BITS_A_ROW // BITMAP_BITS + 1)
    spot = F.pmod(F.xxhash64("doc_id", "copy"), F.lit(bitmaps * BITMAP_BITS))
    number, bit = F.floor(spot / BITMAP_BITS).alias("bitmap"), (spot % BITMAP_BITS).alias("bit")
    # Places are shuffled before they become bitmaps, which are larger.
    bits = rows.select(number, bit).repartition("bitmap").groupBy("bitmap").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10)
    marked = F.getbit(byte.cast("int"), (F.col("bit") % 8).cast("int")) == 1
    return texts.select("*", number, bit).join(F.broadcast(bits), "bitmap", "left").withColumn(
        "marked", F.coalesce(marked, F.lit(False))).drop("bitmap", "bit", "bits")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, text, n_chunks, n_removed_chunks, n_removed_lines``.

    The lines of every chunk that occurs earlier (smaller ``doc_id``, then
    position) are removed, so the first occurrence of every line stays.  Blank lines
    go with the line above them and are not counted.  NULL texts count as empty, rows
    with a NULL id come first, exactly repeated rows count once, and an empty table
    gives no rows.
    """
    chunks = materialize(line_chunks(docs), "line_chunks")
    place = F.struct("doc_id", "copy", "at")
    repeated = chunks.groupBy("digest").agg(
        F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    # In a run of equal lines a chunk can overlap its own first occurrence, whose lines stay.
    overlaps = F.struct("doc_id", "copy", F.col("at") - 1).eqNullSafe(F.col("first"))
    removed = materialize(
        chunks.join(repeated, "digest").where(~place.eqNullSafe(F.col("first")))
        .groupBy(F.struct("doc_id", "copy").alias("row"))
        .agg(F.collect_set("at").alias("chunks"), F.array_distinct(F.flatten(F.collect_set(
            F.when(overlaps, F.array(F.col("at") + 1))
            .otherwise(F.array("at", F.col("at") + 1))))).alias("gone")), "removed_lines")
    texts = _with_lines(docs)
    copies = texts.groupBy("doc_id", "copy").count().where("count > 1").drop("count")
    texts = _marked(texts, removed.select("row.*").unionByName(copies), docs.count())
    shuffled = (texts.where("marked").withColumn("row", F.struct("doc_id", "copy"))
                .dropDuplicates(["row"]).join(removed, "row", "left").drop("row"))
    left = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda _, i: ~F.array_contains("gone", i)))
    with_text = F.size("lines") - F.when(F.get("lines", F.lit(0)).rlike(r"\S"), 0).otherwise(1)
    return (texts.where("not marked").unionByName(shuffled, allowMissingColumns=True)
            .select("doc_id", F.array_join(left, "\n").alias("text"),
                    F.greatest(with_text - 1, F.lit(0)).cast("long").alias("n_chunks"),
                    F.coalesce(F.size("chunks"), F.lit(0)).cast("long").alias("n_removed_chunks"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed_lines")))
