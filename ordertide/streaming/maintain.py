"""Tables kept current as events arrive, without rescanning history.

Each micro-batch stores its own partial result (a replay overwrites it), and
partials are merged on disk in tiers; readers merge the few that remain.  This
is the materialised-view pattern on plain Parquet: partial counts and sums
merge by sum, latest rows merge by the same ordering that picked them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import money, status_of
from ordertide.operators import history, rollups, state
from ordertide.operators.envelope import CURRENCY, payments
from ordertide.operators.rollups import event_facts
from ordertide.streaming.tiers import add_part, read_parts


def status_daily_batch(root: str):
    """``foreachBatch``: store the batch's partial (day, status, currency) rollup."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        part = rollups.status_daily_partials(event_facts(batch, ("status", "currency")))
        add_part(part, root, batch_id, rollups.merge_status_daily)

    return sink


def read_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored partials into the daily status rollup."""
    return rollups.finish_status_daily(read_parts(spark, root))


def customer_daily_batch(root: str):
    """``foreachBatch``: store the batch's partial (day, customer) rollup."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        part = rollups.customer_daily_partials(event_facts(batch, ("customer_id",)))
        add_part(part, root, batch_id, rollups.merge_customer_daily)

    return sink


def read_customer_daily(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored partials (sum, sum, max) into the daily customer rollup."""
    return rollups.finish_customer_daily(read_parts(spark, root))


def merge_latest(parts: DataFrame) -> DataFrame:
    """The latest message ``m`` of each order in partials of order state."""
    return parts.groupBy("order_id").agg(F.max("m").alias("m"))


def order_state_batch(root: str):
    """``foreachBatch``: store the latest message of each order seen in the batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        msgs = state.order_messages(batch)
        last = F.max(F.struct(*state.STATE_ORDER, "customer_id", "event_type")).alias("m")
        add_part(msgs.groupBy("order_id").agg(last), root, batch_id, merge_latest)

    return sink


def read_order_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: the latest stored message across all batches, so a
    late message older than the stored state never replaces it."""
    return merge_latest(read_parts(spark, root)).select(
        "order_id",
        F.col("m.customer_id").alias("customer_id"),
        status_of("m.event_type").alias("status"),
        F.col("m.event_time").alias("updated_at"),
    )


def merge_totals(parts: DataFrame) -> DataFrame:
    """Partial totals of customers added up."""
    return parts.groupBy("customer_id").agg(F.sum("total_units").cast("decimal(38,6)").alias("total_units"), F.sum("payments").alias("payments"))


def customer_totals_batch(root: str):
    """``foreachBatch``: store what each customer paid in the batch; others are not touched."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        pay = payments(batch).filter("payload.customerId is not null and payload.amount is not null")
        part = pay.groupBy(F.col("payload.customerId").alias("customer_id")).agg(
            F.sum(money("payload.amount")).cast("decimal(38,6)").alias("total_units"),
            F.count(F.lit(1)).alias("payments"),
        )
        add_part(part, root, batch_id, merge_totals)

    return sink


def read_customer_totals(spark: SparkSession, root: str, currency: str = CURRENCY) -> DataFrame:
    """Total and number of payments of each customer."""
    return merge_totals(read_parts(spark, root)).select(
        "customer_id",
        F.col("total_units").cast("double").alias("total_amount"),
        F.lit(currency).alias("currency"),
        "payments",
    )


def merge_changes(parts: DataFrame) -> DataFrame:
    """The last message of each order at each event time in stored parts."""
    return parts.groupBy("order_id", "event_time").agg(F.max("m").alias("m"))


def order_history_batch(root: str):
    """``foreachBatch``: store the changes of orders in the batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_part(history.last_at_each_time(state.order_messages(batch)), root, batch_id, merge_changes)

    return sink


def read_order_history(spark: SparkSession, root: str, store: DataFrame) -> DataFrame:
    """States of all orders with their periods.

    Periods follow from the stored changes, so an event that lands late
    corrects those around it.
    """
    return history.order_history(store, merge_changes(read_parts(spark, root)))
