"""Running totals and trailing windows per customer on live streams.

Both follow arrival order (broker time, partition, offset). Files can land out
of that order, so a customer's payments are kept, in slices of some length,
and a payment that turns up late corrects the rows after it: those are put
out again, and of rows with one position the newest is right. The results are
thus the same however the input is cut into micro-batches.

A batch in arrival order needs the newest slice of the customers in it, and
no other. Amounts are exact decimals, as in the batch jobs.
"""

from __future__ import annotations

import decimal
from bisect import bisect_right
from collections import deque, namedtuple
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import epoch_micros, money, parse_time
from ordertide.operators.envelope import payments
from ordertide.streaming.keyed import KeyState, each_key

MICRO = 10**6

FIRST = -(1 << 62)
"""Start of a customer's first slice: before any payment."""

OUTPUT = (
    "partition int, offset long, customer_id string, event_us long, total decimal(38,6), "
    "e_us long, window_sum decimal(38,6), window_sum4 decimal(38,4), n long"
)
RESULT = namedtuple("Result", [column.split()[0] for column in OUTPUT.split(", ")])


def stream_payments(events: DataFrame) -> DataFrame:
    """Payments with payload, customer and amount; ``us`` is null when the time does not parse.

    An amount that is no number, or too large for an exact decimal, is null
    and adds nothing.
    """
    return payments(events).filter("payload.customerId is not null and payload.amount is not null").select(
        "partition",
        "offset",
        F.col("payload.customerId").alias("customer_id"),
        epoch_micros("broker_ts").alias("arrived"),
        epoch_micros(parse_time("timestamp")).alias("us"),
        money("payload.amount").alias("amount"),
        money("payload.amount", 4).alias("amount4"),
    )


class Standing:
    """What a customer has paid so far, and the payments still inside the window.

    ``inside`` holds (effective time, amount, amount to 4 places, payments),
    one entry for each effective time.
    """

    def __init__(self, total=decimal.Decimal(0), newest: int | None = None, inside=()):
        self.total, self.newest = total, newest
        self.inside = deque(tuple(x) for x in inside)
        self.sums = [sum(x[k] for x in self.inside) for k in (1, 2, 3)]

    def pay(self, us: int | None, amount, amount4, window_us: int) -> tuple:
        """Take in the next payment: (total, effective time, window sums, payments in the window)."""
        amount, amount4 = amount or decimal.Decimal(0), amount4 or decimal.Decimal(0)
        self.total += amount
        if us is None:
            return self.total, None, None, None, None
        self.newest = us if self.newest is None else max(us, self.newest)
        entry = (self.newest, amount, amount4, 1)
        self.sums = [x + y for x, y in zip(self.sums, entry[1:])]
        if self.inside and self.inside[-1][0] == self.newest:
            entry = (self.newest, *(x + y for x, y in zip(self.inside.pop()[1:], entry[1:])))
        self.inside.append(entry)
        while self.inside[0][0] <= self.newest - window_us:
            self.sums = [x - y for x, y in zip(self.sums, self.inside.popleft()[1:])]
        return self.total, self.newest, *self.sums

    def state(self) -> tuple:
        return self.total, self.newest, list(self.inside)


def _load_slice(value: list) -> tuple:
    """A slice as :class:`CustomerPayments` stored it: (total, newest time, payments inside the window, payments)."""
    total, newest, inside, held = value
    number = decimal.Decimal
    return (
        number(total),
        newest,
        [(e, number(amount), number(amount4), n) for e, amount, amount4, n in inside],
        [(*place, None if amount is None else number(amount), None if amount4 is None else number(amount4)) for *place, amount, amount4 in held],
    )


class CustomerPayments:
    """State of one customer: slices of payments by arrival, each with the standing before it."""

    def __init__(self, window_us: int, slice_rows: int):
        self._window_us, self._slice_rows = window_us, slice_rows

    def init(self, handle: KeyState) -> None:
        decimal.getcontext().prec = 38
        self._slices = handle.getMapState("slices")

    def _starts(self, first: int) -> list[int]:
        """Starts of the slices that payments from ``first`` on can fall into or change."""
        starts = sorted(x[0] for x in self._slices.keys()) or [FIRST]
        return starts[max(0, bisect_right(starts, first) - 1) :]

    def handleInputRows(self, key: tuple, rows: Iterator[tuple], timerValues) -> Iterator[tuple]:
        places = {(x.arrived, x.partition, x.offset): (x.us, x.amount, x.amount4) for x in rows}
        arrived = deque((*place, *places[place]) for place in sorted(places))
        starts = self._starts(arrived[0][0])
        standing, changed = None, None
        for start, end in zip(starts, [*starts[1:], None]):
            *before, known = self._slices.getValue((start,)) or (decimal.Decimal(0), None, [], [])
            standing = standing or Standing(*before)
            paid = {tuple(x[:3]): tuple(x[3:]) for x in known}
            while arrived and (end is None or arrived[0][0] < end):
                payment = arrived.popleft()
                if payment[:3] not in paid:
                    paid[payment[:3]] = payment[3:]
                    changed = changed or payment[:3]
            if changed is None and not arrived:
                return  # nothing but copies of known payments
            slice_start, held, before = start, [], standing.state()
            for place, values in ((place, paid[place]) for place in sorted(paid)):
                if len(held) >= self._slice_rows and place[0] > held[-1][0]:
                    self._slices.updateValue((slice_start,), (*before, held))
                    slice_start, held, before = place[0], [], standing.state()
                held.append((*place, *values))
                result = standing.pay(*values, self._window_us)
                if changed and place >= changed:
                    yield RESULT(place[1], place[2], key[0], values[0], *result)
            self._slices.updateValue((slice_start,), (*before, held))


def customer_batches(
    handle: Callable[[DataFrame, int], None], root: str, seconds: float = 60, slice_rows: int = 1000
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch``: running total and trailing window of each customer's payments, one row per payment, passed to ``handle``.

    The stream has the rows of :func:`stream_payments`; copies of a message count
    once. ``total`` sums the customer's payments up to the row in arrival
    order. The effective time ``e_us`` is the latest event time so far;
    ``window_sum``, ``window_sum4`` (of amounts rounded to 4 places) and ``n``
    cover the payments with an effective time later than ``e_us`` less
    ``seconds``. A payment without event time counts in the total only.

    Rows after a late payment are put out again, corrected. A task holds one
    customer's payments of the micro-batch at a time, and the slices of about
    ``slice_rows`` payments that they fall into or change. State is kept under ``root``.
    """
    processor = CustomerPayments(round(seconds * MICRO), slice_rows)
    return each_key(processor, "customer_id", OUTPUT, root, handle, _load_slice, since="arrived")
