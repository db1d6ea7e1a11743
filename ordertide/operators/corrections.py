"""Customer totals that count a redelivered payment only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import exact_sum
from ordertide.operators.envelope import CURRENCY, payments
from ordertide.operators.messages import unique_messages


def corrected_totals(events: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """Customers whose paid total holds a payment more than once, with the right total.

    Payments with one event id are deliveries of one payment: the earliest to
    arrive counts, the others are ``repeats``. Payments without event id all
    count. ``published_total`` sums everything, ``corrected_total`` what counts.
    """
    pay = payments(events).filter("payload.customerId is not null and payload.amount is not null").select(
        F.struct("broker_ts", "partition", "offset").alias("arrival"),
        "partition",
        "offset",
        F.col("eventId").alias("event_id"),
        F.col("payload.customerId").alias("customer_id"),
        F.col("payload.amount").alias("amount"),
    )
    pay = unique_messages(pay)
    again = pay.filter("event_id is not null").groupBy("event_id").agg(F.min("arrival").alias("first"), F.count("*").alias("deliveries"))
    known = pay.join(again.filter("deliveries > 1"), "event_id", "left")
    repeat = F.coalesce(F.col("arrival") != F.col("first"), F.lit(False))
    totals = known.groupBy("customer_id").agg(
        exact_sum("amount").alias("published_total"),
        exact_sum(F.when(~repeat, F.col("amount"))).alias("corrected_total"),
        F.count(F.when(repeat, 1)).alias("repeats"),
    )
    return totals.filter("repeats > 0").select(
        "customer_id",
        F.coalesce("published_total", F.lit(0.0)).alias("published_total"),
        F.coalesce("corrected_total", F.lit(0.0)).alias("corrected_total"),
        "repeats",
        F.lit(currency).alias("currency"),
    )
