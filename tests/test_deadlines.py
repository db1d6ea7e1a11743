"""Alerts for made-up orders: each raised once, whatever the order in which files land."""

import datetime as dt
import random

import pytest
from pyspark.sql import Row

from ordertide import schemas
from ordertide.plans import stream_jobs
from ordertide.streaming.deadlines import Deadlines
from tests.events import event_row


def _land(spark, folder, number, rows):
    events = [event_row(seq, kind, order, "customer-1", time, 0, 0, dt.datetime.fromisoformat(broker)) for seq, kind, order, time, broker in rows]
    spark.createDataFrame(events, schemas.ORDER_EVENTS).write.parquet(f"{folder}/order_events-{number}.parquet")


def test_alerts_are_raised_once_and_withdrawn(spark, scratch):
    root = f"{scratch}/work"

    def alerts():
        return [(row.offset, row.alert_at) for row in stream_jobs.unpaid_order_alerts(spark, scratch, root=root).orderBy("offset").collect()]

    ten, half = dt.datetime(2025, 1, 1, 10), dt.timedelta(minutes=30)
    created = (1, "OrderCreated", "order-1", "2025-01-01T10:00:00", "2025-01-01T10:00:00")
    _land(spark, scratch, 0, [created, (2, "OrderCreated", "order-2", "2025-01-01T10:00:00", "2025-01-01T10:00:00")])
    assert alerts() == []
    # a message that is of no use otherwise tells the time, here to the microsecond
    _land(spark, scratch, 1, [created, (3, "other", "order-9", "no time", "2025-01-01T10:30:00")])
    assert alerts() == [(1, ten + half), (2, ten + half)]
    assert alerts() == [(1, ten + half), (2, ten + half)]
    # order-1 was paid in time but landed late; order-2 was paid too late
    _land(spark, scratch, 2, [
        (4, "OrderPaid", "order-1", "2025-01-01T10:20:00", "2025-01-01T10:30:00"),
        (5, "OrderPaid", "order-2", "2025-01-01T10:20:00", "2025-01-01T10:30:00.000001"),
        created,
    ])
    assert alerts() == [(2, ten + half)]
    assert len(spark.read.parquet(f"{root}/raised").collect()) == 2


class _Value:
    """Value state of one order, in memory."""

    value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def getValueState(self, name, schema):
        return self


@pytest.mark.parametrize("seed", range(60))
def test_any_order_and_any_cut_equal_brute_force(seed):
    dice = random.Random(seed)
    rows = []
    for i in range(25):
        created = dice.random() < 0.6
        rows.append(Row(created=created, arrived=dice.randrange(60), partition=0, offset=i, us=dice.randrange(60), event_id=f"e{i}" if dice.random() < 0.8 else None, customer_id="c"))
    # some creations are delivered again: the same event at a new position
    again = [Row(**{**row.asDict(), "arrived": row.arrived + dice.randrange(20), "offset": 100 + row.offset}) for row in rows if row.created and dice.random() < 0.3]
    rows += again
    landed = rows + dice.sample(rows, 8)
    dice.shuffle(landed)

    orders = Deadlines(wait_us=10)
    orders.init(_Value())
    settled = {}
    while landed:
        size = dice.randrange(1, 9)
        for row in orders.handleInputRows(("order-1",), iter(landed[:size]), None):
            if row.offset is not None:
                settled[row.offset] = settled.get(row.offset, False) or row.settled
        del landed[:size]

    first = {}
    for row in sorted(rows, key=lambda x: (x.arrived, x.offset)):
        if row.created:
            first.setdefault(row.event_id or row.offset, row)
    closed = [row for row in rows if not row.created]
    late = {c.offset for c in first.values() if not any(x.us >= c.us and x.arrived <= c.arrived + 10 for x in closed)}
    assert {offset for offset, done in settled.items() if not done} == late
