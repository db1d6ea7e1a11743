"""Small hand-built input for tests.

All rows here are made up for the tests: a short order history of two
customers with a window boundary, a timestamp tie across micro-batches, a
month change and a reused order id.
"""

from __future__ import annotations

import datetime as dt

from ordertide import schemas

# seq, event type, order, customer, event time text, amount
GOLDEN = [
    (1, "OrderCreated", "order-1001", "customer-1", "2024-01-31T23:58:00", 0.0),
    (2, "OrderCreated", "order-1002", "customer-1", "2024-01-31T23:58:01", 0.0),
    (3, "OrderCreated", "order-1003", "customer-1", "2024-01-31T23:58:02", 0.0),
    (4, "OrderCreated", "order-1004", "customer-1", "2024-01-31T23:58:03", 0.0),
    (5, "OrderCreated", "order-2001", "customer-2", "2024-01-31T23:58:04", 0.0),
    (6, "OrderCreated", "order-2002", "customer-2", "2024-01-31T23:58:05", 0.0),
    (7, "OrderPaid", "order-1001", "customer-1", "2024-01-31T23:59:00", 100.50),
    (8, "OrderPaid", "order-1002", "customer-1", "2024-01-31T23:59:30", 200.25),
    (9, "OrderPaid", "order-2001", "customer-2", "2024-01-31T23:59:30", 1000.00),
    (10, "OrderPaid", "order-1003", "customer-1", "2024-02-01T00:00:00", 300.00),
    (11, "OrderPaid", "order-1004", "customer-1", "2024-02-01T00:00:00", 400.00),
    (12, "OrderCancelled", "order-2002", "customer-2", "2024-02-01T00:00:10", 0.0),
    (13, "OrderCreated", "order-1001", "customer-2", "2024-02-01T00:00:20.123999", 0.0),
]

STATUS = {"OrderCreated": "created", "OrderPaid": "paid", "OrderCancelled": "cancelled"}


def event_row(seq, etype, order, customer, ts, amount, partition=0, broker=None, event_id=None, currency="RUB"):
    """One order_events row; the broker time defaults to the event time."""
    if broker is None:
        broker = dt.datetime.fromisoformat(ts.replace("Z", "")[:26]) if ts else dt.datetime(2024, 1, 1)
    return (
        event_id or f"evt-{seq}",
        etype,
        order,
        ts,
        "order-service",
        "1.0",
        (order, customer, float(amount), currency, STATUS.get(etype, "unknown")),
        partition,
        int(seq),
        broker,
    )


def golden_events(spark):
    """The golden stream as order_events rows (offset = seq, one partition)."""
    return spark.createDataFrame([event_row(*r) for r in GOLDEN], schemas.ORDER_EVENTS)


def write_table(df, folder: str, name: str) -> str:
    """Write ``df`` as table ``name`` (one Parquet file) in ``folder``."""
    import glob
    import os
    import shutil

    tmp = os.path.join(folder, f"_{name}_tmp")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    target = os.path.join(folder, f"{name}.parquet")
    shutil.copyfile(part, target)
    return target
