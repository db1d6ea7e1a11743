"""History of orders: which customer and status each had, and from when to when."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import epoch_micros, from_epoch_micros, status_of
from ordertide.operators.windows import prefix_aggregate

STORED = -(1 << 62)
"""Time of the stored state, in microseconds: before every message."""


def last_at_each_time(messages: DataFrame) -> DataFrame:
    """Of an order's messages at one event time, the last to arrive: (order_id, event_time, m)."""
    last = F.max(F.struct("broker_ts", "partition", "offset", "customer_id", "event_type"))
    return messages.groupBy("order_id", "event_time").agg(last.alias("m"))


def order_history(store: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each state of an order: (order_id, version, customer_id, status, valid_from, valid_to).

    ``store`` holds the states before the first message, ``changes`` rows of
    :func:`last_at_each_time`. A message that changes neither customer nor
    status continues the state before. The work on an order with very many
    messages is split.
    """
    points = changes.select("order_id", epoch_micros("event_time").alias("us"), F.col("m.customer_id").alias("customer_id"), status_of("m.event_type").alias("status"))
    points = points.unionByName(store.select("order_id", F.lit(STORED).alias("us"), "customer_id", "status"))
    state = F.struct("us", "customer_id", "status")
    points = prefix_aggregate(points, "order_id", ["us"], {"before": state}, how="max", inclusive=False)
    same = F.col("before.customer_id").eqNullSafe(F.col("customer_id")) & F.col("before.status").eqNullSafe(F.col("status"))
    states = points.filter(F.col("before").isNull() | ~same).drop("before")
    states = prefix_aggregate(states, "order_id", ["us"], {"version": F.lit(1).cast("long")})
    # going back in time, the largest negative time so far is that of the next state
    states = prefix_aggregate(states, "order_id", [-F.col("us")], {"next": -F.col("us")}, how="max", inclusive=False)
    return states.select(
        "order_id",
        "version",
        "customer_id",
        "status",
        F.when(F.col("us") > STORED, from_epoch_micros("us")).alias("valid_from"),
        from_epoch_micros(-F.col("next")).alias("valid_to"),
    )


def orders_at(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """Customer and status of every order at a past moment."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("order_id", "customer_id", "status")
