"""Reading the input tables.

Tables are read by location (``scan_path``) or by catalog name
(``scan_table``).  The decoded message tables are read with their declared
nested schema, so a file written with extra or reordered fields still yields
the shape the statistics expect, and so that parquet column pruning can read
only the nested fields a query touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the decoded stream topics and the tables the jobs write.
ALERT_MESSAGES_SCHEMA = (
    "key struct<id: string>, "
    "value struct<"
    "fcAlertedTransaction: array<struct<transactionId: string>>, "
    "fcAlertTransactionRelationship: array<struct<alertId: string, transactionId: string>>>, "
    "topic string, partition int, offset bigint, timestamp timestamp"
)

CASE_MESSAGES_SCHEMA = (
    "key struct<id: string>, "
    "value struct<"
    "metadata: struct<correlationId: string>, "
    "fcCase: struct<caseId: string, caseVersion: int, "
    "fcCasePartyRelationship: array<struct<id: bigint>>, "
    "fcCaseCaseRelationship: array<struct<id: bigint>>, "
    "fcCaseAlertRelationship: array<struct<id: bigint>>>>, "
    "topic string, partition int, offset bigint, timestamp timestamp"
)

CASE_PARTY_SCHEMA = (
    "row_id bigint, case_id bigint, relationship_type string, "
    "case_party_details string, case_party_fc_profile string, updated_at timestamp_ntz"
)

JOB_EXECUTION_SCHEMA = (
    "job_id string, object string, party_type string, status string, error string, "
    "start_time timestamp, end_time timestamp"
)

PROCESSING_INFORMATION_SCHEMA = (
    "job_id string, object string, batch_scn bigint, batch_end_scn bigint, batch_status string"
)

DECLARED_SCHEMAS = {
    "alert_messages": ALERT_MESSAGES_SCHEMA,
    "case_messages": CASE_MESSAGES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_path(spark: SparkSession, path: str, fmt: str = "parquet",
              schema: str | None = None) -> DataFrame:
    """Read a table by location, optionally with a declared schema."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.read.table(name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, with its declared schema if it has one."""
    return scan_path(spark, table_path(tables_dir, name), schema=DECLARED_SCHEMAS.get(name))


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower: int, upper: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in parallel slices of an integral column.

    Filters on the result (for example a change-number window) are pushed
    into each slice's query by Spark's JDBC source.
    """
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=num_partitions, properties=properties or {},
    )

