"""Compaction and retention of the loaded tables against plain Python over
the same decoded rows."""

import datetime as dt
from collections import defaultdict

import pytest

from ordertide.plans import topic_jobs
from ordertide.plans.event_jobs import DEFAULT_CLOCK


@pytest.fixture(scope="module")
def totals(spark, sf001):
    return [r.asDict() for r in topic_jobs._flat_totals(spark, sf001, DEFAULT_CLOCK).collect()]


@pytest.fixture(scope="module")
def windows_rows(spark, sf001):
    return [r.asDict() for r in topic_jobs._flat_windows(spark, sf001, DEFAULT_CLOCK).collect()]


def _arrival(r):
    return (r["_broker_ts"], r["partition"], r["offset"])


def test_latest_customer_totals(spark, sf001, totals):
    best = {}
    for r in totals:
        k = r["customer_id"]
        if k not in best or (r["timestamp"], *_arrival(r)) > (best[k]["timestamp"], *_arrival(best[k])):
            best[k] = r
    want = sorted((k, v["total_amount"], v["currency"], v["timestamp"]) for k, v in best.items())
    got = sorted(tuple(r) for r in topic_jobs.latest_customer_totals(spark, sf001).collect())
    assert got == want
    assert "" in best  # the empty customer id is kept as its own customer


def test_compact_customer_totals(spark, sf001, totals):
    best = {}
    for r in totals:
        k = (r["customer_id"], r["timestamp"])
        if k not in best or (r["_updated_at"], *_arrival(r)) > (best[k]["_updated_at"], *_arrival(best[k])):
            best[k] = r
    want = sorted((k[0], k[1], v["total_amount"], v["currency"]) for k, v in best.items())
    got = sorted(tuple(r) for r in topic_jobs.compact_customer_totals(spark, sf001).collect())
    assert got == want


def test_sum_window_counts(spark, sf001, windows_rows):
    sums, first = defaultdict(int), {}
    for r in windows_rows:
        k = (r["window"], r["timestamp"])
        sums[k] += r["count"]
        if k not in first or _arrival(r) < _arrival(first[k]):
            first[k] = r
    want = sorted((k[0], k[1], s, first[k]["customerId"]) for k, s in sums.items() if s != 0)
    got = sorted(tuple(r) for r in topic_jobs.sum_window_counts(spark, sf001).collect())
    assert got == want


def test_dedupe_window_counts(spark, sf001, windows_rows):
    last = {}
    for r in windows_rows:
        k = (r["customerId"], r["window"], r["timestamp"])
        if k not in last or _arrival(r) > _arrival(last[k]):
            last[k] = r
    want = sorted((*k, v["count"]) for k, v in last.items())
    got = sorted(tuple(r) for r in topic_jobs.dedupe_window_counts(spark, sf001).collect())
    assert got == want
    assert all(r["count"] >= 0 for r in windows_rows)


def test_retention_of_loaded_tables(spark, sf001, totals, windows_rows):
    as_of = dt.datetime(2025, 7, 1)
    want_t = sorted((r["partition"], r["offset"]) for r in totals if r["timestamp"] + dt.timedelta(days=365) > as_of)
    got_t = sorted((r["partition"], r["offset"]) for r in topic_jobs.expire_customer_totals(spark, sf001, as_of="2025-07-01 00:00:00").collect())
    assert got_t == want_t
    want_w = sorted((r["partition"], r["offset"]) for r in windows_rows if r["timestamp"] + dt.timedelta(days=30) > as_of)
    got_w = sorted((r["partition"], r["offset"]) for r in topic_jobs.expire_window_rows(spark, sf001, as_of="2025-07-01 00:00:00").collect())
    assert got_w == want_w
    assert 0 < len(got_w) < len(windows_rows)


def test_storage_upkeep_keeps_only_retained_months(spark, sf001):
    out = {(r["table"], r["month"]): r["rows"] for r in topic_jobs.maintain_analytics_storage(spark, sf001).collect()}
    assert {t for t, _ in out} == {"orders_raw", "customer_totals", "order_windows"}
    assert min(m for t, m in out if t == "order_windows") >= 202506
    assert min(m for t, m in out if t == "orders_raw") >= 202504
