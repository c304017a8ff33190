"""Column expressions for audit tables: batch stamps, repeatable row ids,
object names and durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def qualified_object_name(name: Column, party_type: Column,
                          suffixed_types: tuple[str, ...] = ("premier_private",)) -> Column:
    """``<name>_<party type>`` for a designated party type, else the name unchanged."""
    return F.when(party_type.isin(*suffixed_types),
                  F.concat(name, F.lit("_"), party_type)).otherwise(name)


def record_id(*identity: Column) -> Column:
    """A text id determined only by the identity columns.

    SHA-256 of the columns as a JSON struct: equal identities give equal ids,
    distinct ones distinct ids, and a rerun on another cluster the same ids.
    """
    named = [c.alias(f"c{i}") for i, c in enumerate(identity)]
    return F.sha2(F.to_json(F.struct(*named)), 256)


def stamp_batch(df: DataFrame, batch_id: str, batch_start: dt.datetime, event: str,
                batch_end: dt.datetime | None = None) -> DataFrame:
    """Add constant batch columns; the end time defaults to the run's clock."""
    end = F.lit(batch_end) if batch_end is not None else F.current_timestamp()
    return df.withColumns({
        "batch_start_time": F.lit(batch_start).cast("timestamp"),
        "batch_end_time": end.cast("timestamp"),
        "batch_id": F.lit(batch_id),
        "event": F.lit(event),
    })


def elapsed(start: Column, end: Column) -> Column:
    """``end - start`` as a day-to-second interval; NULL while ``end`` is NULL."""
    return (end.cast("timestamp") - start.cast("timestamp")).cast("interval day to second")
