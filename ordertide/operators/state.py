"""Order state: the latest (customer, status) per order, merged into the shop's table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import epoch_micros, parse_time, status_of
from ordertide.operators.messages import unique_messages
from ordertide.operators.windows import prefix_aggregate

STATE_ORDER = ["event_time", "broker_ts", "partition", "offset"]


def order_messages(events: DataFrame, with_customer: bool = True) -> DataFrame:
    """Unique messages that carry an order and a parseable event time."""
    customer = [F.col("payload.customerId").alias("customer_id")] if with_customer else []
    flat = events.select(
        "partition", "offset", "broker_ts",
        F.col("eventType").alias("event_type"),
        F.col("payload.orderId").alias("order_id"),
        *customer,
        parse_time("timestamp").alias("event_time"),
    ).filter(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
    return unique_messages(flat)


def latest_per_order(msgs: DataFrame) -> DataFrame:
    """One row per order from its latest message (event time, then arrival).

    ``max`` over a struct that leads with the ordering columns is a partial
    aggregate, so even an order id with very many messages is combined on the
    map side.
    """
    last = F.max(F.struct(*STATE_ORDER, "customer_id", "event_type"))
    return msgs.groupBy("order_id").agg(last.alias("m")).select(
        "order_id",
        F.col("m.customer_id").alias("customer_id"),
        status_of("m.event_type").alias("status"),
        F.col("m.event_time").alias("updated_at"),
    )


def order_state(events: DataFrame) -> DataFrame:
    """Latest customer and status of every order; a reused order id replaces both."""
    return latest_per_order(order_messages(events))


def merge_order_store(store: DataFrame, events: DataFrame) -> DataFrame:
    """The shop's order table after the events: orders with messages take their
    latest message's customer and status (``changed`` true); others keep their
    stored row unchanged."""
    latest = order_state(events).select("order_id", F.col("customer_id").alias("new_customer"), F.col("status").alias("new_status"))
    merged = store.join(latest, "order_id", "full_outer")
    changed = F.col("new_status").isNotNull()
    return merged.select(
        "order_id",
        F.when(changed, F.col("new_customer")).otherwise(F.col("customer_id")).alias("customer_id"),
        F.when(changed, F.col("new_status")).otherwise(F.col("status")).alias("status"),
        changed.alias("changed"),
    )


def orders_with_status(store: DataFrame, status: str = "created", customer: str | None = None) -> DataFrame:
    """Orders whose stored status equals ``status`` exactly, optionally for one customer."""
    cond = F.col("status") == F.lit(status)
    if customer is not None:
        cond = cond & (F.col("customer_id") == F.lit(customer))
    return store.filter(cond).select("order_id", "customer_id")


def open_order_counts(merged: DataFrame) -> DataFrame:
    """Open orders (status exactly ``created``) per customer, NULL customer included."""
    return merged.filter(F.col("status") == "created").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_orders")
    )


def lifecycle_violations(store: DataFrame, events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Payments and cancellations of orders that were not open at that moment.

    The prior status of a message is its order's previous message's status or,
    for the first message, the stored status (trimmed, lower-cased; NULL when
    the order is not stored).  The previous message is a running ``max`` over
    ranges of messages, so a busy order is not handled by a single task.
    """
    msgs = order_messages(events, with_customer=False).withColumn("us", epoch_micros("event_time"))
    prev = prefix_aggregate(
        msgs, "order_id", ["us", "broker_ts", "partition", "offset"],
        {"prev": F.struct("us", "broker_ts", "partition", "offset", status_of("event_type").alias("status"))},
        how="max", inclusive=False, ranges=ranges,
    )
    targets = prev.filter(F.col("event_type").isin("OrderPaid", "OrderCancelled"))
    stored = store.select("order_id", F.lower(F.trim("status")).alias("stored_status"))
    joined = targets.join(stored, "order_id", "left")
    prior = F.when(F.col("prev").isNotNull(), F.col("prev.status")).otherwise(F.col("stored_status"))
    return joined.select("partition", "offset", "order_id", "event_type", prior.alias("prior_status")).filter(
        ~F.col("prior_status").eqNullSafe("created")
    )
