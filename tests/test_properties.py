"""Trailing and running frames against brute force on random made-up
payments with many timestamp ties, and the stream frames against their
batch form."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordertide.operators import windows
from ordertide.plans import stream_jobs
from tests.events import event_row, write_table
from ordertide import schemas

BASE = dt.datetime(2025, 1, 1)

payment = st.tuples(
    st.sampled_from(["customer-1", "customer-2", "customer-3"]),
    st.integers(min_value=0, max_value=400),  # seconds after BASE: dense, many ties
    st.integers(min_value=0, max_value=50),  # arrival delay in seconds
    st.sampled_from([100.0, 0.01, 2.675, 4999.99, 0.0001, 1234.5]),
)


def _events(spark, pays):
    rows = []
    for i, (c, sec, delay, amount) in enumerate(pays):
        t = BASE + dt.timedelta(seconds=sec)
        rows.append(event_row(i, "OrderPaid", f"order-{i}", c, t.isoformat(), amount, partition=i % 2,
                              broker=t + dt.timedelta(seconds=delay)))
    return spark.createDataFrame(rows, schemas.ORDER_EVENTS), rows


def _brute(rows, seconds):
    out = {}
    for r in rows:
        c, t, b, p, o, a = r[6][1], dt.datetime.fromisoformat(r[3]), r[9], r[7], r[8], r[6][2]
        key = (t, b, p, o)
        win = [x for x in rows if x[6][1] == c
               and (dt.datetime.fromisoformat(x[3]), x[9], x[7], x[8]) <= key
               and dt.datetime.fromisoformat(x[3]) > t - dt.timedelta(seconds=seconds)]
        out[(p, o)] = (round(sum(x[6][2] for x in win), 6), len(win))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payment, min_size=1, max_size=40))
def test_trailing_frames_match_brute_force(spark, pays):
    df, rows = _events(spark, pays)
    want = _brute(rows, 60)
    for ranges in (None, 5):
        got = {(r["partition"], r["offset"]): (round(r["sum_amount"], 6), r["n"])
               for r in windows.trailing_sums(df, 60, ranges=ranges)
               .selectExpr("partition", "offset", "cast(sum_amount as double) sum_amount", "n").collect()}
        assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payment, min_size=1, max_size=40))
def test_running_totals_match_brute_force(spark, pays):
    df, rows = _events(spark, pays)
    want = {k: v[0] for k, v in _brute(rows, 10**9).items()}
    got = {(r["partition"], r["offset"]): round(r["total_amount"], 6) for r in windows.running_totals(df, ranges=5).collect()}
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pays=st.lists(payment, min_size=1, max_size=30))
def test_stream_window_equals_its_batch_form(spark, pays, tmp_path_factory):
    df, rows = _events(spark, pays)
    folder = str(tmp_path_factory.mktemp("prop"))
    write_table(df, folder, "order_events")
    streamed = {(r["partition"], r["offset"]): (round(r["amount"], 6), r["timestamp"])
                for r in stream_jobs.trailing_sum_stream(spark, folder, root=os.path.join(folder, "_w")).collect()}
    batch = windows.effective_trailing(df, 60, ranges=5)
    from ordertide.functions import from_epoch_micros

    want = {(r["partition"], r["offset"]): (round(float(r["s"]), 6), r["e"])
            for r in batch.select("partition", "offset", batch["sum_amount"].alias("s"), from_epoch_micros("e_us").alias("e")).collect()}
    assert streamed == want
