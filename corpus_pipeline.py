"""From raw documents to token files: the stages of a training corpus.

Each stage takes ``(spark, docs, tables_dir)``; what it returns is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrelay.llm import mixing, quality_model, simhash, templates, token_files
from keyrelay.llm.queries import tokenizer_path
from keyrelay.sources.tables import read_table
from keyrelay.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return templates.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replicate the documents to the target weights of their sources, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files in the mixed order; list the documents in them."""
    return token_files.encode_documents(docs, tokenizer_path(), ordered=False)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("mixing to target weights", mix),
    ("token files", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
