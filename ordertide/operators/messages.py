"""Message identity.

A Kafka message is identified by its position: (partition, offset) within a
topic.  Landing can copy a message; copies are identical, so keeping one per
position is exact.  A redelivered event is a *new* message (new offset, same
eventId) and is kept unless a job asks for event-level dedupe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_POSITION = ("partition", "offset")
TOPIC_POSITION = ("topic", "partition", "offset")


def unique_messages(df: DataFrame, keys=EVENT_POSITION) -> DataFrame:
    """One row per message position ``keys``.

    Copies of a message are identical in every column, so dropping copies is
    a plain ``distinct`` over the columns at hand: a hash aggregate that
    removes copies inside each task before the shuffle.  For the same reason
    row filters and projections commute with it -- callers apply them first,
    so the scan prunes nested fields, pushes predicates into Parquet and
    shuffles only the rows and columns that matter.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"message position columns {missing} must be kept")
    return df.distinct()


def dedupe_redelivered(events: DataFrame) -> DataFrame:
    """One row per eventId: the earliest delivery and the number of deliveries.

    ``min_by`` over a struct keeps the aggregation partial on the map side, so a
    hot event id never gathers its rows into one task.
    """
    first = F.min(F.struct("broker_ts", "partition", "offset"))
    return (
        unique_messages(events.select("eventId", "partition", "offset", "broker_ts").filter(F.col("eventId").isNotNull()))
        .groupBy(F.col("eventId").alias("event_id"))
        .agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
        .select(
            "event_id",
            F.col("first.partition").alias("partition"),
            F.col("first.offset").alias("offset"),
            "deliveries",
        )
    )

