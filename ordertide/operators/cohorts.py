"""Customers by the month of their first order: who came back, and what they paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions import money, month_key, parse_time
from ordertide.operators.messages import unique_messages
from ordertide.operators.purchases import ARRIVAL, first_deliveries


def cohorts_monthly(events: DataFrame) -> DataFrame:
    """Per cohort and month: active customers, their share of the cohort, and the amount paid.

    A customer is active by creating or paying an order; its first such month
    is its cohort. An event delivered again counts once. Amounts that are
    missing or no number add nothing. Messages without customer or readable
    time are left out.
    """
    facts = events.filter(F.col("eventType").isin("OrderCreated", "OrderPaid") & F.col("payload.customerId").isNotNull()).select(
        *ARRIVAL,
        F.col("eventId").alias("event_id"),
        F.col("payload.customerId").alias("customer_id"),
        month_key(parse_time("timestamp")).alias("month"),
        F.when(F.col("eventType") == "OrderPaid", money("payload.amount")).alias("paid"),
    )
    active = first_deliveries(unique_messages(facts.filter(F.col("month").isNotNull())))
    # one row for each customer and month is left before anything is ordered
    months = active.groupBy("customer_id", "month").agg(F.sum("paid").alias("paid"))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cohorts = months.groupBy("cohort", "month").agg(F.count("*").alias("customers"), F.coalesce(F.sum("paid").cast("double"), F.lit(0.0)).alias("paid_amount"))
    everyone = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return cohorts.select("cohort", "month", "customers", (F.col("customers") / everyone).alias("share"), "paid_amount")
