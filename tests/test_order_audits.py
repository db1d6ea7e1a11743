"""Audits of orders and payments on made-up rows, worked out by hand."""

import datetime as dt

from ordertide import schemas
from ordertide.operators import state, windows
from ordertide.plans import event_jobs
from tests.events import event_row, write_table

STORED = [("order-1", "customer-1", " Created "), ("order-4", "customer-4", "created"), ("order-5", "customer-4", "created ")]
STEPS = [
    (1, "OrderPaid", "order-1", "customer-1", "2025-01-01T10:00:00", 1),
    (2, "OrderPaid", "order-1", "customer-1", "2025-01-02T10:00:00", 1),  # already paid
    (3, "OrderCancelled", "order-2", "customer-2", "2025-01-01T10:00:00", 0),  # never created
    (4, "OrderCreated", "order-3", "customer-2", "2025-01-01T10:00:00", 0),
    (5, "OrderCancelled", "order-3", "customer-2", "2025-01-01T10:00:01", 0),
    (6, "OrderCreated", "order-6", None, "2025-01-01T10:00:00", 0),
]


def _events(spark, rows):
    return spark.createDataFrame([event_row(*row) for row in rows], schemas.ORDER_EVENTS)


def test_steps_of_orders_that_were_not_open(spark):
    store = spark.createDataFrame(STORED, schemas.ORDER_STORE)
    for ranges in (None, 4):
        got = {tuple(row) for row in state.lifecycle_violations(store, _events(spark, STEPS), ranges).collect()}
        assert got == {(0, 2, "order-1", "OrderPaid", "paid"), (0, 3, "order-2", "OrderCancelled", None)}


def test_open_orders_after_the_events(spark):
    merged = state.merge_order_store(spark.createDataFrame(STORED, schemas.ORDER_STORE), _events(spark, STEPS))
    assert {tuple(row) for row in state.open_order_counts(merged).collect()} == {("customer-4", 1), (None, 1)}


def test_late_payment_makes_the_stream_drift(spark):
    rows = [
        (1, "OrderPaid", "order-1", "customer-1", "2025-01-01T10:00:00", 1),
        (2, "OrderPaid", "order-2", "customer-1", "2025-01-01T10:01:30", 2),
        (3, "OrderPaid", "order-3", "customer-1", "2025-01-01T10:00:30", 4, 0, dt.datetime(2025, 1, 1, 10, 1, 31)),
    ]
    got = [tuple(row) for row in windows.stream_window_drift(_events(spark, rows)).collect()]
    paid, taken_as = dt.datetime(2025, 1, 1, 10, 0, 30), dt.datetime(2025, 1, 1, 10, 1, 30)
    assert got == [(0, 3, "customer-1", paid, taken_as, 5.0, 6.0, 1.0)]


def test_incomplete_event_is_published_with_an_error_header(spark, scratch):
    folder, path = scratch, f"{scratch}/topic"
    write_table(_events(spark, [STEPS[0], STEPS[5]]), folder, "order_events")
    event_jobs.write_keyed_topic(spark, folder, path=path)
    sent = {row.src_offset: row for row in spark.read.parquet(path).collect()}
    assert sent[1].headers is None and sent[1].value[0] == 0
    assert [(h.key, b"customerId" in bytes(h.value)) for h in sent[6].headers] == [("error", True)]
