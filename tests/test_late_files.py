"""Streams give the same rows when files land out of arrival order, with hand-worked values."""

import random
import shutil
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import Row

from ordertide import schemas
from ordertide.plans import stream_jobs
from ordertide.streaming.stateful import CustomerPayments


def _payment(offset, minute, second, time, amount, customer="c1"):
    """A made-up payment that reached the broker at 10:minute:second."""
    payload = {"orderId": f"o{offset}", "customerId": customer, "amount": amount}
    broker = datetime(2025, 1, 1, 10 + minute // 60, minute % 60, second)
    return {"eventId": f"e{offset}", "eventType": "OrderPaid", "timestamp": time, "payload": payload,
            "partition": 0, "offset": offset, "broker_ts": broker}


def _land(spark, folder, number, rows):
    full = [{f.name: row.get(f.name) for f in schemas.ORDER_EVENTS.fields} for row in rows]
    spark.createDataFrame(full, schemas.ORDER_EVENTS).coalesce(1).write.parquet(f"{folder}/order_events-{number}.parquet")


EARLY = _payment(1, 0, 1, "2025-01-01T10:00:00", 5.0)
NEXT = _payment(2, 0, 31, "2025-01-01T10:00:30", 10.0)
HUGE = _payment(3, 62, 0, "2025-01-01T11:02:00", 2e12)
LAST = _payment(4, 62, 1, "2025-01-01T11:01:59", 1.5)


@pytest.mark.parametrize(
    "job, column, expected",
    [
        (stream_jobs.running_totals_stream, "total_amount", [5.0, 15.0, 2e12 + 15, 2e12 + 16.5]),
        (stream_jobs.trailing_sum_stream, "amount", [5.0, 15.0, 2e12, 2e12 + 1.5]),
        (stream_jobs.trailing_count_stream, "count", [1, 2, 1, 2]),
    ],
    ids=["totals", "sums", "counts"],
)
def test_earlier_payment_lands_last(spark, tmp_path, job, column, expected):
    folder, root = str(tmp_path), str(tmp_path / "work")
    _land(spark, folder, 0, [HUGE, NEXT])
    job(spark, folder, root=root)
    # a copy of a known payment comes along with the earlier one and a newer one
    _land(spark, folder, 1, [NEXT, EARLY, LAST])
    rows = job(spark, folder, root=root).orderBy("offset").collect()
    assert [row[column] for row in rows] == expected


def test_copy_before_new_payment(spark, tmp_path):
    folder, root = str(tmp_path), str(tmp_path / "work")
    _land(spark, folder, 0, [EARLY, NEXT])
    stream_jobs.running_totals_stream(spark, folder, root=root)
    _land(spark, folder, 1, [EARLY, HUGE])
    rows = stream_jobs.running_totals_stream(spark, folder, root=root).orderBy("offset").collect()
    assert [row.total_amount for row in rows] == [5.0, 15.0, 2e12 + 15]


def test_times_before_1970_last(spark, tmp_path):
    folder, root = str(tmp_path), str(tmp_path / "work")
    _land(spark, folder, 0, [_payment(1, 0, 1, "1969-12-31T23:59:58", 1.0)])
    stream_jobs.trailing_sum_stream(spark, folder, root=root)
    _land(spark, folder, 1, [_payment(2, 0, 2, "1969-12-31T23:59:00", 2.0)])
    rows = stream_jobs.trailing_sum_stream(spark, folder, root=root).orderBy("offset").collect()
    assert [(row.timestamp, row.amount) for row in rows] == [(datetime(1969, 12, 31, 23, 59, 58), 1.0), (datetime(1969, 12, 31, 23, 59, 58), 3.0)]


def test_app_corrects_records(spark, tmp_path, sf001):
    folder, root = str(tmp_path), str(tmp_path / "work")
    shutil.copyfile(f"{sf001}/schema_subjects.parquet", f"{folder}/schema_subjects.parquet")
    _land(spark, folder, 0, [NEXT])
    stream_jobs.stream_order_outputs(spark, folder, root=root)
    _land(spark, folder, 1, [EARLY])
    rows = stream_jobs.stream_order_outputs(spark, folder, root=root).orderBy("topic", "offset").collect()
    assert [(row.topic, row.value) for row in rows] == [
        (schemas.TOTALS_TOPIC, 5.0),
        (schemas.TOTALS_TOPIC, 15.0),
        (schemas.TRANSFORMED_TOPIC, 5.0),
        (schemas.TRANSFORMED_TOPIC, 10.0),
        (schemas.WINDOWS_TOPIC, 5.0),
        (schemas.WINDOWS_TOPIC, 15.0),
    ]


STATE = {
    stream_jobs.trailing_count_stream: "checkpoint/customers",
    stream_jobs.running_totals_stream: "checkpoint/customers",
    stream_jobs.trailing_sum_stream: "checkpoint/customers",
    stream_jobs.stream_order_outputs: "checkpoints/orders-stream-app/state/customers",
}


@pytest.mark.parametrize("job", STATE, ids=lambda job: job.__name__)
def test_customers_without_new_payments_are_left_alone(spark, tmp_path, sf001, job):
    folder, root = str(tmp_path), str(tmp_path / "work")
    shutil.copyfile(f"{sf001}/schema_subjects.parquet", f"{folder}/schema_subjects.parquet")
    _land(spark, folder, 0, [EARLY, _payment(9, 0, 1, "2025-01-01T10:00:00", 1.0, "c2")])
    job(spark, folder, root=root)
    _land(spark, folder, 1, [NEXT])
    job(spark, folder, root=root)
    assert {row.customer_id for row in spark.read.parquet(f"{root}/{STATE[job]}/tier=0/first=1").collect()} == {"c1"}


class _State(dict):
    """Value and map state of one customer, in memory."""

    def get(self):
        return self[()] if self else None

    def update(self, value):
        self[()] = value

    def getValue(self, key):
        return super().get(key)

    def updateValue(self, key, value):
        self[key] = value

    def getValueState(self, name, *schemas):
        return _State()

    getMapState = getValueState


@pytest.mark.parametrize("seed", range(40))
def test_any_order_and_any_cut_equal_brute_force(seed):
    dice = random.Random(seed)
    rows = [
        Row(arrived=dice.randrange(40), partition=dice.randrange(2), offset=i, us=dice.choice([None, *range(-30, 30)]),
            amount=Decimal(dice.randrange(9)), amount4=Decimal(i))
        for i in range(60)
    ]
    customer = CustomerPayments(window_us=10, slice_rows=3)
    customer.init(_State())
    landed = rows + dice.sample(rows, 10)
    dice.shuffle(landed)
    found = {}
    while landed:
        size = dice.randrange(1, 20)
        for row in customer.handleInputRows(("c1",), iter(landed[:size]), None):
            found[row.offset] = (row.total, row.e_us, row.window_sum, row.window_sum4, row.n)
        del landed[:size]

    seen, newest = [], None
    for row in sorted(rows, key=lambda x: (x.arrived, x.partition, x.offset)):
        if row.us is not None:
            newest = row.us if newest is None else max(newest, row.us)
        seen.append((None if row.us is None else newest, row.amount, row.amount4))
        inside = [x for x in seen if x[0] is not None and x[0] > newest - 10] if row.us is not None else []
        window = (newest, sum(x[1] for x in inside), sum(x[2] for x in inside), len(inside)) if inside else (None,) * 4
        assert found[row.offset] == (sum(x[1] for x in seen), *window)
