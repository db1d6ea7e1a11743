"""Per-customer running and trailing frames over payments.

Two orders matter:

* **event-time order** -- (event time, broker_ts, partition, offset): what a
  replay over stored data computes;
* **arrival order** -- (broker_ts, partition, offset): what a live stream
  sees.  Streams re-time a late payment to its customer's newest time, the
  *effective time* ``e`` = running maximum of event time in arrival order.

A hot customer may own a large share of all payments, and an analytic window
partitioned by customer alone runs that whole customer in one task.  Every
frame here is therefore a running aggregate in two passes over ranges of
about equal size (:func:`prefix_aggregate`): first within each range, then
with what earlier ranges of the same customer add.  A trailing frame is the
difference of two running sums, up to the row and up to the start of its
frame, whatever its width.

Money is summed as exact decimals, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions import epoch_micros, from_epoch_micros, money, parse_time
from ordertide.operators.envelope import CURRENCY, payments
from ordertide.operators.messages import unique_messages
from ordertide.session import work_dir

ARRIVAL = ["broker_ts", "partition", "offset"]
US = 1_000_000


def payment_rows(events: DataFrame, require_time: bool = True) -> DataFrame:
    """Unique payments with payload, customer and amount, one flat row each.

    Columns: partition, offset, broker_ts, customer_id, amount (double),
    amount_dec (exact), event_time, us (event time in epoch microseconds).
    """
    pay = payments(events).filter(
        F.col("payload").isNotNull()
        & F.col("payload.customerId").isNotNull()
        & F.col("payload.amount").isNotNull()
    )
    rows = pay.select(
        "partition", "offset", "broker_ts",
        F.col("payload.customerId").alias("customer_id"),
        F.col("payload.amount").alias("amount"),
        parse_time("timestamp").alias("event_time"),
    )
    if require_time:
        rows = rows.filter(F.col("event_time").isNotNull())
    rows = unique_messages(rows)
    return rows.withColumn("amount_dec", money("amount")).withColumn("us", epoch_micros("event_time"))


def _in_ranges(rows: DataFrame, order: list, ranges: int | None) -> DataFrame:
    """``rows`` with the number of their range in ``order``, of about equal size each.

    They are stored, as every reader must see the same ranges.
    """
    path = work_dir(rows.sparkSession, "ranges")
    split = rows.repartitionByRange(ranges, *order) if ranges else rows.repartitionByRange(*order)
    split = split.withColumn("_range", F.spark_partition_id())
    split.write.parquet(path)
    return rows.sparkSession.read.schema(split.schema).parquet(path)


def prefix_aggregate(
    df: DataFrame,
    key: str,
    order: list,
    values: dict,
    how: str = "sum",
    inclusive: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Running ``sum`` or ``max`` of each value per ``key`` in ``order``.

    Rows are split into ``ranges`` of (key, order), by default as many as
    Spark makes of their size, so no key is processed by a single task.  Adds
    one column per entry of ``values`` (name -> column).  With
    ``inclusive=False`` the current row is left out (NULL when nothing
    precedes it).  ``key`` must not be NULL.
    """
    agg = F.sum if how == "sum" else F.max
    rows = _in_ranges(df.withColumns({f"_v_{name}": column for name, column in values.items()}), [key, *order], ranges)
    # A key that began in an earlier range is the first one of its range, so
    # there is at most one total to carry into each range.
    first = rows.groupBy("_range").agg(F.min(key).alias(key)).select(key).distinct()
    totals = rows.join(F.broadcast(first), key, "left_semi").groupBy(key, "_range").agg(*[agg(f"_v_{name}").alias(name) for name in values])
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_range", F.count("*").over(earlier).alias("_n"), *[agg(name).over(earlier).alias(f"_p_{name}") for name in values])
    within = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    rows = rows.withColumns({f"_l_{name}": agg(f"_v_{name}").over(within) for name in values})
    rows = rows.join(F.broadcast(carried.filter("_n > 0")), [key, "_range"], "left")

    def both(name: str) -> Column:
        before, local = F.col(f"_p_{name}"), F.col(f"_l_{name}")
        return F.greatest(before, local) if how == "max" else F.coalesce(before + local, before, local)

    return rows.select(*df.columns, *[both(name).alias(name) for name in values])


def trailing_aggregate(df: DataFrame, key: str, time_us: str, tiebreak: list, seconds: float, values: dict, ranges: int | None = None) -> DataFrame:
    """Sum of each value over rows of the same key at or before the row (in
    ``(time_us, *tiebreak)`` order) whose time is later than ``t - seconds``.

    A row exactly ``seconds`` older is out; a later-ordered row with the same
    time is not yet in.  Adds one column per entry of ``values``.
    ``tiebreak`` must identify a row within its key.

    Each row goes in twice: as itself, and without values at the start of its
    frame, after the rows of that time.  The frame is the difference between
    the running sums at the two places.
    """
    rows = df.withColumns({f"_s_{name}": column for name, column in values.items()})
    ends = rows.withColumns({"_at": F.col(time_us), "_start": F.lit(False)})
    kept = {key, *tiebreak}
    nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in rows.schema if field.name not in kept]
    starts = rows.select(*kept, (F.col(time_us) - round(seconds * US)).alias("_at"), F.lit(True).alias("_start"), *nothing)
    sums = prefix_aggregate(ends.unionByName(starts), key, ["_at", "_start", *tiebreak], {f"_r_{name}": F.col(f"_s_{name}") for name in values}, ranges=ranges)
    carry = [F.first(name, ignorenulls=True).alias(name) for name in df.columns if name not in kept]
    # before the first row of a key there is no sum, only NULL
    frames = [F.sum(F.when(F.col("_start"), -F.col(f"_r_{name}")).otherwise(F.col(f"_r_{name}"))).alias(name) for name in values]
    return sums.groupBy(key, *tiebreak).agg(*carry, *frames).select(*df.columns, *values)


def running_totals(events: DataFrame, ranges: int | None = None, currency: str = CURRENCY) -> DataFrame:
    """For every payment, the customer's cumulative paid amount up to and
    including it in event-time order."""
    pay = payment_rows(events)
    out = prefix_aggregate(
        pay, "customer_id", ["us", *ARRIVAL], {"total": F.col("amount_dec")}, ranges=ranges,
    )
    return out.select(
        "partition", "offset", "customer_id",
        F.col("total").cast("double").alias("total_amount"),
        F.lit(currency).alias("currency"),
        F.col("event_time").alias("timestamp"),
    )


def trailing_sums(events: DataFrame, seconds: float, ranges: int | None = None) -> DataFrame:
    """Per payment: paid amount, exact 4-place amount and count of the
    customer's payments in the trailing ``seconds`` (event-time order)."""
    pay = payment_rows(events)
    return trailing_aggregate(
        pay, "customer_id", "us", ARRIVAL, seconds,
        {
            "sum_amount": F.col("amount_dec"),
            "sum_amount4": money("amount", 4),
            "n": F.lit(1).cast("bigint"),
        },
        ranges,
    )


def window_label(seconds: float) -> str:
    """``1min``, ``5min``, ``1day``... for a frame width."""
    if seconds % 86400 == 0:
        return f"{int(seconds // 86400)}day"
    if seconds % 60 == 0:
        return f"{int(seconds // 60)}min"
    return f"{seconds:g}s"


def trailing_paid_sum(events: DataFrame, seconds: float = 60, ranges: int | None = None) -> DataFrame:
    """The windowed payment record: amount over the trailing frame and its
    truncated integer ``count`` (exact sum of 4-place amounts)."""
    t = trailing_sums(events, seconds, ranges)
    return t.select(
        "partition", "offset", "customer_id",
        F.lit(window_label(seconds)).alias("window"),
        F.col("sum_amount").cast("double").alias("amount"),
        F.col("sum_amount4").try_cast("int").alias("count"),
        F.col("event_time").alias("timestamp"),
    )


def trailing_payment_count(events: DataFrame, seconds: float = 300, ranges: int | None = None) -> DataFrame:
    """How many payments the customer made in the trailing frame, current included."""
    t = trailing_sums(events, seconds, ranges)
    return t.select(
        "partition", "offset", "customer_id",
        F.lit(window_label(seconds)).alias("window"),
        F.col("n").cast("bigint").alias("count"),
        F.col("event_time").alias("timestamp"),
    )


def trailing_amount_and_count(events: DataFrame, seconds: float = 86400, ranges: int | None = None) -> DataFrame:
    """Paid amount and number of payments over the trailing frame."""
    t = trailing_sums(events, seconds, ranges)
    return t.select(
        "partition", "offset", "customer_id",
        F.col("sum_amount").cast("double").alias("amount"),
        F.col("n").cast("bigint").alias("payments"),
        F.col("event_time").alias("timestamp"),
    )


# ---- arrival order: what a live stream computes ---------------------------------


def with_effective_time(pay: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add ``e_us``/``effective_time``: the running max of event time in arrival order."""
    out = prefix_aggregate(pay, "customer_id", ARRIVAL, {"e_us": F.col("us")}, how="max", ranges=ranges)
    return out.withColumn("effective_time", from_epoch_micros("e_us"))


def arrival_running_totals(events: DataFrame, ranges: int | None = None, currency: str = CURRENCY) -> DataFrame:
    """Running paid total per customer in arrival order; the time column is the
    parsed event time (NULL when it does not parse, the payment still counts)."""
    pay = payment_rows(events, require_time=False)
    out = prefix_aggregate(pay, "customer_id", ARRIVAL, {"total": F.col("amount_dec")}, ranges=ranges)
    return out.select(
        "partition", "offset", "customer_id",
        F.col("total").cast("double").alias("total_amount"),
        F.lit(currency).alias("currency"),
        F.col("event_time").alias("timestamp"),
    )


def effective_trailing(events: DataFrame, seconds: float, ranges: int | None = None) -> DataFrame:
    """Trailing sums over effective time in arrival order (the streaming frame)."""
    pay = with_effective_time(payment_rows(events), ranges)
    return trailing_aggregate(
        pay, "customer_id", "e_us", ARRIVAL, seconds,
        {
            "sum_amount": F.col("amount_dec"),
            "sum_amount4": money("amount", 4),
            "n": F.lit(1).cast("bigint"),
        },
        ranges,
    )


def late_payments(events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Payments that arrive after a newer payment of the same customer, with the
    lateness a stream re-times them by."""
    pay = payment_rows(events)
    out = prefix_aggregate(
        pay, "customer_id", ARRIVAL, {"newest_us": F.col("us")}, how="max", inclusive=False, ranges=ranges
    )
    return out.filter(F.col("us") < F.col("newest_us")).select(
        "partition", "offset", "customer_id",
        F.col("event_time"),
        from_epoch_micros("newest_us").alias("newest_time"),
        ((F.col("newest_us") - F.col("us")) / F.lit(float(US))).alias("lateness_seconds"),
    )


def late_payment_share_daily(events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per day of event time: payments, how many of them a stream re-times
    (they arrive after a newer payment of the same customer), their share,
    and the mean and largest lateness in seconds."""
    pay = payment_rows(events)
    out = prefix_aggregate(
        pay, "customer_id", ARRIVAL, {"newest_us": F.col("us")}, how="max", inclusive=False, ranges=ranges
    )
    late = F.col("us") < F.col("newest_us")
    lateness = F.when(late, (F.col("newest_us") - F.col("us")) / F.lit(float(US)))
    return out.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(late, 1)).alias("late_payments"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("late_share"),
        F.avg(lateness).alias("mean_lateness_seconds"),
        F.max(lateness).alias("max_lateness_seconds"),
    )


def stream_window_drift(events: DataFrame, seconds: float = 60, ranges: int | None = None) -> DataFrame:
    """Payments whose trailing sum differs between event-time order (a replay
    over stored data) and the live stream's arrival order with re-timing.

    Both frames are computed here in batch, so the audit needs no stream run.
    """
    replay = trailing_sums(events, seconds, ranges).select(
        "partition", "offset", "customer_id", "event_time", F.col("sum_amount").alias("replay_sum")
    )
    live = effective_trailing(events, seconds, ranges).select(
        "partition", "offset", F.col("e_us"), F.col("sum_amount").alias("stream_sum")
    )
    both = replay.join(live, ["partition", "offset"])
    return both.filter(F.col("replay_sum") != F.col("stream_sum")).select(
        "partition", "offset", "customer_id", "event_time",
        from_epoch_micros("e_us").alias("effective_time"),
        F.col("replay_sum").cast("double").alias("replay_amount"),
        F.col("stream_sum").cast("double").alias("stream_amount"),
        (F.col("stream_sum") - F.col("replay_sum")).cast("double").alias("drift"),
    )
