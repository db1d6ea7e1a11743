"""Late payments found in stored events, with hand-worked values."""

from datetime import date, datetime

from ordertide import schemas
from ordertide.plans import event_jobs


def test_late_payment_and_its_share(spark, tmp_path):
    # made-up payments: (offset, customer, seconds of event time), in arrival order
    rows = [(1, "c1", 0), (2, "c1", 30), (3, "c1", 10), (4, "c2", 5), (5, "c1", 30)]
    events = [
        {f.name: None for f in schemas.ORDER_EVENTS.fields}
        | {"eventId": f"e{offset}", "eventType": "OrderPaid", "timestamp": f"2025-01-01T10:00:{second:02}", "partition": 0,
           "payload": {"customerId": customer, "amount": 1.0}, "offset": offset, "broker_ts": datetime(2025, 1, 1, 10, 1, offset)}
        for offset, customer, second in rows
    ]
    spark.createDataFrame(events, schemas.ORDER_EVENTS).coalesce(1).write.parquet(f"{tmp_path}/order_events.parquet")

    late = event_jobs.late_payments(spark, str(tmp_path)).collect()
    assert [(x.offset, x.newest_time, x.lateness_seconds) for x in late] == [(3, datetime(2025, 1, 1, 10, 0, 30), 20.0)]
    share = event_jobs.late_payment_share_daily(spark, str(tmp_path)).first()
    assert (share.day, share.payments, share.late_payments, share.late_share) == (date(2025, 1, 1), 5, 1, 0.2)
    assert (share.mean_lateness_seconds, share.max_lateness_seconds) == (20.0, 20.0)
