"""The common order-event envelope: building, stamping, filtering, checking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions import iso_text, outcome_of, parse_time, round_half_away, stable_uuid, status_of
from ordertide.operators.messages import unique_messages

SOURCE = "order-service"
VERSION = "1.0"
CURRENCY = "RUB"


def build_events(changes: DataFrame) -> DataFrame:
    """Wrap each change-log row in the OrderEvent envelope.

    ``eventId`` is a UUID derived from the change's ``seq``, so reruns keep ids.
    Only exact ``OrderPaid`` changes carry an amount (rounded to cents, half
    away from zero); other changes carry 0.
    """
    paid = F.col("event_type") == "OrderPaid"
    amount = F.when(paid, F.coalesce(round_half_away("amount", 2), F.lit(0.0))).otherwise(F.lit(0.0))
    return changes.select(
        "seq",
        stable_uuid("order-change", "seq").alias("eventId"),
        F.col("event_type").alias("eventType"),
        F.col("order_id").alias("entityId"),
        iso_text("changed_at").alias("timestamp"),
        F.lit(SOURCE).alias("source"),
        F.lit(VERSION).alias("version"),
        F.struct(
            F.col("order_id").alias("orderId"),
            F.col("customer_id").alias("customerId"),
            amount.alias("amount"),
            F.lit(CURRENCY).alias("currency"),
            status_of("event_type").alias("status"),
        ).alias("payload"),
        F.col("changed_at"),
    )


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per change ``seq`` (landing copies are identical)."""
    return changes.dropDuplicates(["seq"])


def flat_envelope(events: DataFrame) -> DataFrame:
    """Envelope with the payload fields lifted to top-level columns."""
    return events.select(
        "seq", "eventId", "eventType", "entityId", "timestamp", "source", "version",
        F.col("payload.orderId").alias("orderId"),
        F.col("payload.customerId").alias("customerId"),
        F.col("payload.amount").alias("amount"),
        F.col("payload.currency").alias("currency"),
        F.col("payload.status").alias("status"),
    )


def stamp_processed(events: DataFrame, clock: Column | None = None) -> DataFrame:
    """Copy each event into the TransformedEvent form, adding ``processedAt``.

    ``clock`` defaults to the current time; checked runs pass a fixed value.
    Events without a payload give no row.  The amount is cast to double.
    """
    now = clock if clock is not None else F.current_timestamp().cast("timestamp_ntz")
    keep = [c for c in ("partition", "offset") if c in events.columns]
    return events.filter(F.col("payload").isNotNull()).select(
        *keep,
        "eventId", "eventType", "entityId", "timestamp",
        iso_text(now.cast("timestamp_ntz")).alias("processedAt"),
        "source", "version",
        F.col("payload").withField("amount", F.col("payload.amount").cast("double")).alias("payload"),
    )


def payments(events: DataFrame) -> DataFrame:
    """Payment events: ``eventType`` exactly ``OrderPaid``; status is not consulted."""
    return events.filter(F.col("eventType") == "OrderPaid")


def classify_events(events: DataFrame) -> DataFrame:
    """What a logging consumer reports per event: type, order, amount, outcome."""
    return events.select(
        "partition",
        "offset",
        F.col("eventType").alias("event_type"),
        F.col("entityId").alias("order_id"),
        F.col("payload.amount").alias("amount"),
        outcome_of("eventType").alias("outcome"),
    )


def with_event_time(events: DataFrame, name: str = "event_time", millis: bool = False) -> DataFrame:
    """Add the parsed event time (NULL when the text is not an ISO time)."""
    return events.withColumn(name, parse_time("timestamp", millis=millis))


def missing_fields(fields=schemas.ORDER_EVENT_FIELDS) -> Column:
    """Array of required OrderEvent fields that are NULL, in schema order.

    When the payload itself is NULL only ``payload`` is listed for it.
    """
    items = []
    payload_listed = False
    for f in fields:
        if f.startswith("payload."):
            if not payload_listed:
                items.append(F.when(F.col("payload").isNull(), F.lit("payload")))
                payload_listed = True
            items.append(F.when(F.col("payload").isNotNull() & F.col(f).isNull(), F.lit(f)))
        else:
            items.append(F.when(F.col(f).isNull(), F.lit(f)))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def check_contract(events: DataFrame) -> DataFrame:
    """Flag events missing a required OrderEvent field.

    Returns ``partition, offset, valid, missing``; invalid rows keep their
    reasons so they can be set aside.
    """
    flagged = events.select("partition", "offset", missing_fields().alias("missing"))
    return unique_messages(flagged).select("partition", "offset", (F.size("missing") == 0).alias("valid"), "missing")


def flat_events(events: DataFrame) -> DataFrame:
    """Events with payload fields as top-level columns (for handlers)."""
    return events.select(
        "partition", "offset", "eventId", "eventType", "entityId", "timestamp", "source", "version",
        F.col("payload.orderId").alias("orderId"),
        F.col("payload.customerId").alias("customerId"),
        F.col("payload.amount").alias("amount"),
        F.col("payload.currency").alias("currency"),
        F.col("payload.status").alias("status"),
        F.col("payload").isNull().alias("payload_missing"),
    )
