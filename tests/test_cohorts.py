"""Cohorts, payments by nation and amounts that do not fit, on made-up rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ordertide import schemas
from ordertide.operators.amounts import misfit
from ordertide.operators.cohorts import cohorts_monthly
from ordertide.operators.regions import totals_by_nation
from ordertide.plans import event_jobs, stream_jobs
from tests.events import event_row


def test_customers_come_back(spark):
    rows = [
        (1, "OrderCreated", "order-1", "customer-1", "2024-12-31T23:59:59Z", 7, {}),
        (2, "OrderPaid", "order-1", "customer-1", "2025-02-01", 5, {"event_id": "a"}),
        (3, "OrderPaid", "order-1", "customer-1", "2025-02-01", 5, {"event_id": "a", "broker": dt.datetime(2025, 3, 1)}),
        (4, "OrderPaid", "order-2", "customer-2", "2024-12-01", 0.5, {}),
        (5, "OrderPaid", "order-2", "customer-2", "2024-12-02", float("nan"), {}),
        (6, "OrderCancelled", "order-3", "customer-3", "2024-11-01", 0, {}),  # not an activity
        (7, "OrderCreated", "order-3", "customer-3", "2025-02-03", 0, {}),
    ]
    events = spark.createDataFrame([event_row(*row, **more) for *row, more in rows], schemas.ORDER_EVENTS)
    got = {tuple(row) for row in cohorts_monthly(events.union(events)).collect()}
    assert got == {(202412, 202412, 2, 1.0, 0.5), (202412, 202502, 1, 0.5, 5.0), (202502, 202502, 1, 1.0, 0.0)}


@pytest.mark.parametrize(
    "amount, reason",
    [
        (0.3, None), (0.30000000000000004, "too_fine"), (0.1 + 0.2, "too_fine"), (0.00001, "too_fine"), (-0.0001, None), (-0.0, None), (5e-324, "too_fine"),
        (123456789012.3457, None), (123456789012.34567, "too_fine"), (999999999999999872.0, None), (1e18, "too_large"), (-1.7e308, "too_large"),
        (float("nan"), "not_finite"), (float("-inf"), "not_finite"),
    ],
)
def test_amounts_that_do_not_fit(spark, amount, reason):
    assert spark.createDataFrame([(amount,)], "amount double").select(misfit("amount")).first()[0] == reason


def test_held_back_payment_is_listed_once(spark, sf001, scratch):
    first = stream_jobs.payments_held_back(spark, sf001, root=scratch)
    again = stream_jobs.payments_held_back(spark, sf001, root=scratch)
    assert again.count() == first.count() == first.select("offset").distinct().count() > 0


def test_unknown_customers_keep_their_payments(spark):
    totals = spark.createDataFrame(
        [(name, Decimal(1), 2) for name in ("customer-7", "customer-07", "Customer-7", "customer-8", "customer-9")],
        "customer_id string, total_units decimal(38,6), payments long",
    )
    customers = spark.createDataFrame([(7, 1, "A"), (8, None, "A"), (9, 5, None)], "c_custkey long, c_nationkey int, c_mktsegment string")
    nations = spark.createDataFrame([(1, "PERU")], "n_nationkey int, n_name string")
    got = {tuple(row) for row in totals_by_nation(totals, customers, nations).collect()}
    assert got == {(True, "PERU", "A", 1, 2, 1.0), (True, None, "A", 1, 2, 1.0), (True, None, None, 1, 2, 1.0), (False, None, None, 2, 4, 2.0)}


def test_no_payment_is_lost(spark, sf001):
    by_nation = stream_jobs.paid_totals_by_nation(spark, sf001).groupBy().sum("payments", "customers").first()
    totals = event_jobs.customer_paid_totals(spark, sf001)
    assert tuple(by_nation) == (totals.groupBy().sum("payments").first()[0], totals.count())
