"""Hand-worked values over the made-up golden stream (see tests/events.py)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.operators import compaction, state, windows
from tests.events import golden_events


@pytest.fixture(scope="module")
def golden(spark):
    return golden_events(spark).cache()


def _by_offset(df, *cols):
    return {r["offset"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_running_totals(golden):
    got = _by_offset(windows.running_totals(golden), "total_amount")
    assert got == {7: (100.50,), 8: (300.75,), 9: (1000.0,), 10: (600.75,), 11: (1000.75,)}


def test_trailing_minute_sum_and_truncated_count(golden):
    got = _by_offset(windows.trailing_paid_sum(golden, 60), "amount", "count", "window")
    assert got == {
        7: (100.50, 100, "1min"),
        8: (300.75, 300, "1min"),
        9: (1000.0, 1000, "1min"),
        10: (500.25, 500, "1min"),  # row 7 is exactly 60 s old: out
        11: (900.25, 900, "1min"),  # the earlier tied row is in
    }


def test_trailing_five_minute_count(golden):
    got = _by_offset(windows.trailing_payment_count(golden, 300), "count", "window")
    assert got == {7: (1, "5min"), 8: (2, "5min"), 9: (1, "5min"), 10: (3, "5min"), 11: (4, "5min")}


def test_split_customers_have_the_same_frames(golden):
    want = _by_offset(windows.trailing_paid_sum(golden, 60), "amount")
    got = _by_offset(windows.trailing_paid_sum(golden, 60, ranges=5), "amount")
    assert got == want
    runs = _by_offset(windows.running_totals(golden, ranges=5), "total_amount")
    assert runs[11] == (1000.75,)


def test_order_state_reopens_reused_order(golden, spark):
    rows = {r["order_id"]: (r["customer_id"], r["status"]) for r in state.order_state(golden).collect()}
    assert rows["order-1001"] == ("customer-2", "created")
    assert {k for k, v in rows.items() if v[1] == "paid"} == {"order-1002", "order-1003", "order-1004", "order-2001"}
    assert rows["order-2002"][1] == "cancelled"
    store = spark.createDataFrame([(k, v[0], v[1]) for k, v in rows.items()], "order_id string, customer_id string, status string")
    assert [r["order_id"] for r in state.orders_with_status(store).collect()] == ["order-1001"]


def test_keep_latest_and_sum_by_key(golden):
    totals = windows.running_totals(golden)
    latest = compaction.keep_latest(totals, ["customer_id", "timestamp"], ["offset"], ["total_amount"])
    assert latest.count() == 4
    assert {r["total_amount"] for r in latest.collect()} >= {1000.75}
    win = windows.trailing_paid_sum(golden, 60).withColumn("count", F.col("count").cast("bigint"))
    summed = compaction.sum_by_key(win, ["window", "timestamp"], ["count"], ["customer_id"], ["offset"])
    assert sorted(r["count"] for r in summed.collect()) == [100, 1300, 1400]


def test_sum_by_key_drops_zero_sums(spark):
    df = spark.createDataFrame([("w", 1, 5, "a", 1), ("w", 1, -5, "b", 2), ("w", 2, 3, "c", 3)], "window string, ts int, count int, who string, seq int")
    out = compaction.sum_by_key(df, ["window", "ts"], ["count"], ["who"], ["seq"]).collect()
    assert [(r["ts"], r["count"], r["who"]) for r in out] == [(2, 3, "c")]


def test_busy_customer_is_split(spark):
    from ordertide import schemas
    from tests.events import event_row

    base = dt.datetime(2025, 1, 1)
    # made-up traffic: one customer pays 20,000 times, once a second; another once a day
    rows = [event_row(i, "OrderPaid", f"o{i}", "hot", (base + dt.timedelta(seconds=i)).isoformat(), 1.0) for i in range(20_000)]
    rows += [event_row(100_000 + d, "OrderPaid", f"q{d}", "calm", (base + dt.timedelta(days=d)).isoformat(), 1.0) for d in range(5)]
    df = spark.createDataFrame(rows, schemas.ORDER_EVENTS)
    got = {r["offset"]: r["total_amount"] for r in windows.running_totals(df, ranges=7).collect()}
    assert got == {**{i: i + 1.0 for i in range(20_000)}, **{100_000 + d: d + 1.0 for d in range(5)}}
    # frames narrower and wider than a range
    for seconds in (60, 9_000):
        got = {r["offset"]: r["n"] for r in windows.trailing_sums(df, seconds, ranges=7).collect()}
        assert got == {**{i: min(i + 1, seconds) for i in range(20_000)}, **{100_000 + d: 1 for d in range(5)}}
