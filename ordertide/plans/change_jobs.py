"""Jobs over the shop's change log ``order_changes`` (the producer side)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import money, parse_time
from ordertide.functions.money import MONEY_TYPE
from ordertide.operators import envelope, rollups
from ordertide.plans.event_jobs import DEFAULT_CLOCK
from ordertide.sources.tables import read_table


def build_order_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Every change wrapped in the OrderEvent envelope, payload flattened."""
    changes = envelope.unique_changes(read_table(spark, base, "order_changes"))
    return envelope.flat_envelope(envelope.build_events(changes))


def change_log_status_daily(spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Change log -> envelope -> transformed event -> raw row -> daily status rollup.

    Changes without a customer fail the contract and are left out.
    """
    changes = envelope.unique_changes(read_table(spark, base, "order_changes"))
    accepted = changes.filter(F.col("customer_id").isNotNull())
    events = envelope.build_events(accepted)
    stamped = envelope.stamp_processed(events, F.lit(clock).cast("timestamp_ntz"))
    facts = stamped.select(
        parse_time("timestamp").alias("event_time"),
        F.col("payload.status").alias("status"),
        F.col("payload.currency").alias("currency"),
        F.col("payload.customerId").alias("customer_id"),
        F.coalesce(money("payload.amount"), F.lit(0).cast(MONEY_TYPE)).alias("amount"),
    ).withColumn("day", F.to_date("event_time"))
    return rollups.finish_status_daily(rollups.status_daily_partials(facts))
