"""Purchases of made-up orders, worked out by hand, and totals corrected after a redelivery."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.operators.corrections import corrected_totals
from ordertide.operators.purchases import exact_median, funnel_daily
from ordertide.plans import event_jobs
from ordertide.sources.avro import decode_records, load_catalogue
from tests.events import event_row


def _events(spark, rows):
    return spark.createDataFrame([event_row(*row, **more) for *row, more in rows], schemas.ORDER_EVENTS)


def test_reused_order_opens_a_second_purchase(spark):
    rows = [
        (1, "OrderCreated", "order-1", "customer-1", "2025-01-01T10:00:00", 0, {}),
        (2, "OrderPaid", "order-1", "customer-1", "2025-01-01T10:00:10", 5, {}),
        (3, "OrderCancelled", "order-1", "customer-1", "2025-01-01T11:00:00", 0, {}),  # too late to decide
        (4, "OrderCreated", "order-1", "customer-2", "2025-01-02T10:00:00", 0, {}),
        (5, "OrderCancelled", "order-1", "customer-2", "2025-01-02T10:00:01.5", 0, {}),
        (6, "OrderCreated", "order-2", "customer-1", "2025-01-01T23:59:59", 0, {"event_id": "twice"}),
        (7, "OrderCreated", "order-2", "customer-1", "2025-01-01T23:59:59", 0, {"event_id": "twice"}),
        (8, "OrderPaid", "order-2", "customer-1", "2025-01-02T00:00:20", 5, {}),
        (9, "OrderPaid", "order-3", "customer-1", "2025-01-02T00:00:20", 5, {}),  # never created
        (10, "OrderCreated", "order-4", "customer-1", "2025-01-02T00:00:20", 0, {}),
        (11, "orderpaid", "order-4", "customer-1", "2025-01-02T00:00:21", 5, {}),
    ]
    got = {x.day: tuple(x)[1:] for x in funnel_daily(_events(spark, rows)).collect()}
    assert got == {dt.date(2025, 1, 1): (2, 2, 0, 0, 15.5), dt.date(2025, 1, 2): (2, 0, 1, 1, None)}


def test_median_in_steps_is_exact(spark):
    draw = np.random.default_rng(1)
    rows = [(int(g), int(v)) for g in range(30) for v in draw.integers(-50, 50, size=1 + g)]
    df = spark.createDataFrame([*rows, (99, None)], "g int, v long")
    want = {g: float(np.median([v for h, v in rows if h == g])) for g in range(30)}
    for width in (1, 7, 1000):
        assert {x.g: x["median"] for x in exact_median(df, "g", "v", width).collect()} == want


def test_repeated_payment_counts_once(spark):
    rows = [
        (1, "OrderPaid", "order-1", "customer-1", "2025-01-01T10:00:00", 10.1, {"event_id": "a"}),
        (2, "OrderPaid", "order-1", "customer-1", "n/a", 10.1, {"event_id": "a", "broker": dt.datetime(2025, 1, 2)}),
        (3, "OrderPaid", "order-2", "customer-1", "2025-01-01T10:00:00", 0.2, {"event_id": "b"}),
        (4, "OrderPaid", "order-3", "customer-2", "2025-01-03T10:00:00", 7, {"event_id": "b"}),
        (5, "OrderPaid", "order-4", "customer-3", "2025-01-01T10:00:00", 3, {}),
    ]
    events = _events(spark, rows)
    got = {tuple(x) for x in corrected_totals(events.union(events)).collect()}
    assert got == {("customer-1", 20.4, 10.3, 1, "RUB"), ("customer-2", 7.0, 0.0, 1, "RUB")}


def test_each_correction_is_published_once(spark, sf001, scratch):
    path = f"{scratch}/topic"
    fixed = {x.customer_id: x.corrected_total for x in event_jobs.correct_customer_totals(spark, sf001, path=path).collect()}
    sent = spark.read.parquet(path).withColumn("topic", F.lit(schemas.TOTALS_TOPIC))
    records = decode_records(sent.select("topic", "key", "value"), load_catalogue(spark, sf001)).collect()
    assert len(records) == len(fixed) > 0
    assert {x.rec.customer_id: x.rec.total_amount for x in records} == fixed
    assert all(x.key.decode() == x.rec.customer_id and x.error is None for x in records)
