"""Alerts for orders that are neither paid nor cancelled in time.

Time is what the topic shows: the latest broker time seen. State is kept by
order: creations that nothing has settled, and the payments and cancellations
that can still settle one. A payment may land after its alert was raised,
though it reached the broker in time; the alert is then withdrawn.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import epoch_micros, from_epoch_micros, parse_time
from ordertide.streaming.keyed import KeyState, each_key
from ordertide.streaming.runner import batch_path, write_batch

PLACE = ("partition", "offset")
OUTPUT = "partition int, offset long, order_id string, customer_id string, alert_us long, settled boolean"
CHANGE = namedtuple("Change", [column.split()[0] for column in OUTPUT.split(", ")])


def order_steps(events: DataFrame) -> DataFrame:
    """Creations, payments and cancellations by order; other messages only tell the time.

    ``created`` is null for those others: messages of another type, or without
    order id or readable time.
    """
    us = epoch_micros(parse_time("timestamp"))
    counts = F.col("eventType").isin("OrderCreated", "OrderPaid", "OrderCancelled") & F.col("payload.orderId").isNotNull() & us.isNotNull()
    return events.select(
        F.when(counts, F.col("payload.orderId")).alias("order_id"),
        F.when(counts, F.col("eventType") == "OrderCreated").alias("created"),
        epoch_micros("broker_ts").alias("arrived"),
        *PLACE,
        F.col("eventId").alias("event_id"),
        us.alias("us"),
        F.col("payload.customerId").alias("customer_id"),
    )


def _useful(closed: list[tuple]) -> list[tuple]:
    """Payments and cancellations that settle a creation which no earlier arrival settles."""
    kept: list[tuple] = []
    for arrived, us in sorted(closed, key=lambda x: (x[0], -x[1])):
        if not kept or us > kept[-1][1]:
            kept.append((arrived, us))
    return kept


class Deadlines:
    """Tells of each creation once, and again if it is settled later."""

    def __init__(self, wait_us: int):
        self._wait_us = wait_us

    def init(self, handle: KeyState) -> None:
        self._known = handle.getValueState("known", "")

    def handleInputRows(self, key: tuple, rows: Iterator[tuple], timerValues) -> Iterator[tuple]:
        created, closed = self._known.get() or ([], [])
        known = {tuple(x[:3]): tuple(x[3:]) for x in created}
        told, closed = set(known), [tuple(x) for x in closed]
        for row in rows:
            if row.created:
                known[row.arrived, row.partition, row.offset] = (row.event_id, row.us, row.customer_id)
            else:
                closed.append((row.arrived, row.us))
        closed, waiting, ids = _useful(closed), [], set()
        for place, (event_id, us, customer_id) in sorted(known.items()):
            alert_us = place[0] + self._wait_us
            settled = event_id in ids or any(arrived <= alert_us and at >= us for arrived, at in closed)
            if event_id is not None:
                ids.add(event_id)
            if not settled:
                waiting.append((*place, event_id, us, customer_id))
            if settled or place not in told:
                yield CHANGE(*place[1:], key[0], customer_id, alert_us, settled)
        self._known.update((waiting, closed))


def alerts_batch(root: str, state: str, wait_seconds: float) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` over rows of :func:`order_steps`: raise the alerts that are due, and keep the others for the next batch.

    What is kept are the creations of the last ``wait_seconds``, and the time;
    the state of the orders is kept in the folder ``state``.
    """

    def sink(steps: DataFrame, batch_id: int) -> None:
        spark = steps.sparkSession
        before = spark.read.schema(f"{OUTPUT}, clock_us long").parquet(batch_path(f"{root}/waiting", batch_id - 1)) if batch_id else None
        last = before.agg(F.max("clock_us")).first()[0] if before else None
        now = steps.agg(F.max("arrived")).first()[0]
        clock = max((time for time in (last, now) if time is not None), default=None)
        due = F.col("alert_us") <= F.lit(clock).cast("long")

        def raise_due(changes: DataFrame, batch_id: int) -> None:
            rows = before.filter("offset is not null").drop("clock_us").unionByName(changes) if before else changes
            # a creation that is settled stays so
            values = [F.first(name).alias(name) for name in ("order_id", "customer_id", "alert_us")]
            open_ = rows.groupBy(*PLACE).agg(*values, F.max("settled").alias("settled")).filter("not settled")
            write_batch(open_.filter(due).drop("settled"), f"{root}/raised", batch_id)
            write_batch(changes.filter(F.col("settled") & (F.col("alert_us") <= F.lit(last).cast("long"))).select(*PLACE), f"{root}/withdrawn", batch_id)
            time = spark.range(1).select(F.lit(clock).cast("long").alias("clock_us"))
            write_batch(open_.filter(~due).unionByName(time, allowMissingColumns=True), f"{root}/waiting", batch_id)

        orders = each_key(Deadlines(round(wait_seconds * 1_000_000)), "order_id", OUTPUT, state, raise_due)
        orders(steps.filter("order_id is not null"), batch_id)

    return sink


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised so far, without those withdrawn."""
    raised = spark.read.parquet(f"{root}/raised").join(spark.read.parquet(f"{root}/withdrawn"), list(PLACE), "left_anti")
    return raised.select(*PLACE, "order_id", "customer_id", from_epoch_micros("alert_us").alias("alert_at"))
