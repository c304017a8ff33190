"""Jobs over a folder of corpus tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrelay.llm import (
    collocations, line_chunks, line_frequency, mixing, piece_codec, quality_model,
    repeated_strings, sharding, simhash, templates, token_files)
from keyrelay.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other values."""
    return templates.leaked_items(read_table(spark, tables_dir, "documents"),
                                  read_table(spark, tables_dir, "benchmark"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token files, listed from the files."""
    return token_files.encode_documents(read_table(spark, tables_dir, "documents"),
                                        tokenizer_path())


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents replicated so that small sources weigh more, in random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_model.score_documents(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "labels"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return line_frequency.judge_documents(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without multi-line chunks that an earlier place holds already."""
    return line_chunks.drop_repeated_chunks(read_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the written shards."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes left after removing long strings that occur earlier."""
    found = repeated_strings.remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per text its number of pieces and digests of its ids and of the text decoded from them."""
    encoded = piece_codec.encode_pieces(docs, model_path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(piece_codec.decoded("ids", model_path), 256).alias("decoded_sha256"))


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents' SentencePiece ids and of what they decode to."""
    return piece_digests(read_table(spark, tables_dir, "documents"), os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def best_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
