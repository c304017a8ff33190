"""Statistics of decoded case messages, one five-entry map per record.

A plain projection: no shuffle, and it runs unchanged on a stream.  Values
are text, so the case id and the integers fit one ``map<string,string>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CASE = "value.fcCase"

# Keys of the statistics map, in the order they are written.
STAT_KEYS = ("CASE_ID", "CASE_VERSION", "PARTY_RELATIONSHIP_SIZE",
             "CASE_RELATIONSHIP_SIZE", "ALERT_RELATIONSHIP_SIZE")

RELATIONSHIP_ARRAYS = ("fcCasePartyRelationship", "fcCaseCaseRelationship",
                       "fcCaseAlertRelationship")


def relationship_size(array: Column) -> Column:
    """Element count with NULL elements counted and a NULL array as 0."""
    return F.coalesce(F.array_size(array), F.lit(0))


def columns_to_map(pairs: list[tuple[str, Column]]) -> Column:
    """A map from each label to its value as text."""
    args: list[Column] = []
    for label, value in pairs:
        args += [F.lit(label), value.cast("string")]
    return F.create_map(*args)


def case_stats(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per record: the statistics map and the correlation id (plus ``extra`` columns)."""
    case = F.col(CASE)
    values = [case.getField("caseId"), case.getField("caseVersion"),
              *[relationship_size(case.getField(a)) for a in RELATIONSHIP_ARRAYS]]
    stats = columns_to_map(list(zip(STAT_KEYS, values)))
    return messages.select(
        *(extra or []),
        stats.alias("stats"),
        F.col("value.metadata.correlationId").alias("correlation_Id"),
    )
