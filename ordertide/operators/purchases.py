"""Purchases: what became of each order since it was created, and how soon it was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions import epoch_micros, parse_time
from ordertide.operators.messages import unique_messages

ARRIVAL = ("broker_ts", "partition", "offset")


def first_deliveries(messages: DataFrame, event_id: str = "event_id") -> DataFrame:
    """One message per event id, the earliest to arrive; messages without id all stay.

    Copies of a message must be gone. A message without id is its own group,
    so rows without ids never meet in one task.
    """
    own = F.when(F.col(event_id).isNull(), F.struct("partition", "offset"))
    values = [c for c in messages.columns if c not in (event_id, *ARRIVAL)]
    first = F.min(F.struct(*ARRIVAL, *values)).alias("first")
    return messages.groupBy(event_id, own.alias("own")).agg(first).select(event_id, "first.*")


def purchases(events: DataFrame) -> DataFrame:
    """Each creation of an order with its outcome: (created_at, outcome, pay_micros).

    An order id can be used again: a creation opens a purchase that lasts until
    the next one, by event time and then arrival. The first payment or
    cancellation in it decides; ``outcome`` is ``paid``, ``cancelled`` or
    ``open``. Messages without order id or readable time are left out.
    """
    kinds = ("OrderCreated", "OrderPaid", "OrderCancelled")
    facts = events.filter(F.col("payload.orderId").isNotNull()).select(
        *ARRIVAL,
        F.col("eventId").alias("event_id"),
        F.col("payload.orderId").alias("order_id"),
        F.col("eventType").alias("kind"),
        parse_time("timestamp").alias("at"),
    )
    facts = first_deliveries(unique_messages(facts.filter(F.col("at").isNotNull()))).filter(F.col("kind").isin(*kinds))
    in_order = Window.partitionBy("order_id").orderBy("at", *ARRIVAL)
    created = F.col("kind") == "OrderCreated"
    numbered = facts.withColumn("purchase", F.count(F.when(created, 1)).over(in_order)).filter("purchase > 0")
    decision = F.min(F.when(~created, F.struct("at", *ARRIVAL, "kind")))
    return (
        numbered.groupBy("order_id", "purchase")
        .agg(F.min(F.when(created, F.col("at"))).alias("created_at"), decision.alias("decision"))
        .select(
            "created_at",
            F.when(F.col("decision.kind") == "OrderPaid", "paid").when(F.col("decision").isNotNull(), "cancelled").otherwise("open").alias("outcome"),
            F.when(F.col("decision.kind") == "OrderPaid", epoch_micros("decision.at") - epoch_micros("created_at")).alias("pay_micros"),
        )
    )


def exact_median(values: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """Median of the whole numbers ``value`` in each ``group``: (group, median).

    Values are counted in steps of ``width``; only those in the steps that
    hold the middle are put in order. No task thus sorts a whole group.
    """
    values = values.filter(F.col(value).isNotNull()).select(group, value, F.floor(F.col(value) / width).alias("step"))
    steps = values.groupBy(group, "step").agg(F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    before = F.sum("rows").over(whole.orderBy("step")) - F.col("rows")
    steps = steps.select(group, "step", "rows", before.alias("before"), F.sum("rows").over(whole).alias("total"))
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = steps.filter((F.col("before") <= high) & (F.col("before") + F.col("rows") > low)).select(group, "step", "before", low.alias("low"), high.alias("high"))
    place = F.col("before") + F.row_number().over(Window.partitionBy(group, "step").orderBy(value)) - 1
    ranked = values.join(middle, [group, "step"]).withColumn("place", place)
    return ranked.filter(F.col("place").between(F.col("low"), F.col("high"))).groupBy(group).agg(F.avg(value).alias("median"))


def funnel_daily(events: DataFrame) -> DataFrame:
    """Per day of creation: purchases by outcome, and the median time to payment in seconds."""
    bought = purchases(events).withColumn("day", F.to_date("created_at"))
    counts = bought.groupBy("day").agg(
        F.count("*").alias("created"),
        *[F.count(F.when(F.col("outcome") == outcome, 1)).alias(outcome) for outcome in ("paid", "cancelled", "open")],
    )
    middle = exact_median(bought, "day", "pay_micros", 1_000_000)
    return counts.join(middle, "day", "left").withColumn("median_pay_seconds", F.col("median") / 1_000_000).drop("median")
