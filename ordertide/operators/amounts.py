"""Payments whose amount a stream cannot hold exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.envelope import payments

LIMIT = 1e18
"""Amounts from here on do not fit the decimals that streams add up."""


def misfit(amount: str, limit: float = LIMIT, places: int = 4) -> Column:
    """Why an amount does not fit ``places`` decimals below ``limit``; null when it does.

    A double fits when it is the nearest one to a number with that many
    places: 0.3 does, 0.30000000000000004 does not.
    """
    size = F.abs(amount)
    return (
        F.when(F.isnan(amount) | (size == float("inf")), "not_finite")
        .when(size >= limit, "too_large")
        .when(F.round(amount, places) != F.col(amount), "too_fine")
    )


def held_back(events: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Payments that do not fit, each with its reason; those without customer or amount are left out."""
    rows = payments(events).filter("payload.customerId is not null and payload.amount is not null").select(
        "offset",
        F.col("eventId").alias("event_id"),
        F.col("payload.customerId").alias("customer_id"),
        F.col("payload.amount").alias("amount"),
    )
    return rows.withColumn("reason", misfit("amount", limit)).filter(F.col("reason").isNotNull())
