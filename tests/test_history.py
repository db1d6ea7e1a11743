"""Periods of made-up orders, worked out by hand, also when files land late or a batch runs again."""

import datetime as dt

from ordertide import schemas
from ordertide.operators.history import orders_at
from ordertide.plans import store_jobs, stream_jobs
from tests.events import event_row, write_table


def _day(n, hour=0):
    return dt.datetime(2025, 1, n, hour)


def _land(spark, folder, number, rows):
    events = spark.createDataFrame([event_row(*row) for row in rows], schemas.ORDER_EVENTS)
    events.write.parquet(f"{folder}/order_events-{number}.parquet")


def _states(history):
    return [tuple(row) for row in history.orderBy("order_id", "version").collect()]


def test_late_event_splits_a_period(spark, scratch):
    stored = [("order-1", "customer-9", "created"), ("order-2", "customer-2", " Odd ")]
    write_table(spark.createDataFrame(stored, schemas.ORDER_STORE), scratch, "order_store")
    root = f"{scratch}/work"
    _land(spark, scratch, 0, [
        (1, "OrderCreated", "order-1", "customer-1", "2025-01-01", 0),
        (2, "OrderCreated", "order-1", "customer-1", "2025-01-02", 0),  # says nothing new
        (3, "OrderCancelled", "order-1", "customer-1", "2025-01-05", 0),
        (4, "OrderPaid", "order-1", None, "2025-01-05", 1),  # same time, arrives last
        (5, "OrderPaid", "order-3", "customer-3", "no time", 1, 0, _day(3)),
    ])
    first = _states(stream_jobs.maintain_order_history(spark, scratch, root=root))
    assert first == [
        ("order-1", 1, "customer-9", "created", None, _day(1)),
        ("order-1", 2, "customer-1", "created", _day(1), _day(5)),
        ("order-1", 3, None, "paid", _day(5), None),
        ("order-2", 1, "customer-2", " Odd ", None, None),
    ]
    # nothing new: nothing changes
    assert _states(stream_jobs.maintain_order_history(spark, scratch, root=root)) == first

    _land(spark, scratch, 1, [
        (4, "OrderPaid", "order-1", None, "2025-01-05", 1),  # a copy
        (6, "OrderCancelled", "order-1", "customer-1", "2025-01-01T12:00:00", 0),
    ])
    history = stream_jobs.maintain_order_history(spark, scratch, root=root)
    assert _states(history)[:5] == [
        ("order-1", 1, "customer-9", "created", None, _day(1)),
        ("order-1", 2, "customer-1", "created", _day(1), _day(1, 12)),
        ("order-1", 3, "customer-1", "cancelled", _day(1, 12), _day(2)),
        ("order-1", 4, "customer-1", "created", _day(2), _day(5)),
        ("order-1", 5, None, "paid", _day(5), None),
    ]
    at = {row.order_id: (row.customer_id, row.status) for row in orders_at(history, _day(1, 12)).collect()}
    assert at == {"order-1": ("customer-1", "cancelled"), "order-2": ("customer-2", " Odd ")}


def test_last_states_are_the_merged_order_table(spark, sf001):
    last = stream_jobs.maintain_order_history(spark, sf001).filter("valid_to is null").select("order_id", "customer_id", "status")
    merged = store_jobs.upsert_order_store(spark, sf001).select("order_id", "customer_id", "status")
    assert last.count() == merged.count()
    assert last.exceptAll(merged).isEmpty()
