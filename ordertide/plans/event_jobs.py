"""Batch jobs over the input topic ``order_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions import iso_text, parse_time
from ordertide.operators import cohorts, corrections, envelope, messages, purchases, reliability, rollups, state, windows
from ordertide.operators.loading import error_headers
from ordertide.session import work_dir
from ordertide.sources.avro import encode_or_keep, encode_records, load_catalogue
from ordertide.sources.tables import read_table
from ordertide.sources.topics import write_topic

# Fixed processing time used by checked runs of the jobs that stamp a clock.
DEFAULT_CLOCK = "2025-07-01 00:00:00"


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_events")


def customer_paid_totals(spark: SparkSession, base: str) -> DataFrame:
    """Final paid total and payment count per customer."""
    return rollups.customer_totals(_events(spark, base))


def current_order_state(spark: SparkSession, base: str) -> DataFrame:
    """Latest customer and status of every order."""
    return state.order_state(_events(spark, base))


def daily_status_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Events and money per day, status and currency."""
    return rollups.status_daily(_events(spark, base))


def daily_customer_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Events, spend and last event time per day and customer."""
    return rollups.customer_daily(_events(spark, base))


def paid_events(spark: SparkSession, base: str) -> DataFrame:
    """Unique payment messages, columns unchanged."""
    return messages.unique_messages(envelope.payments(_events(spark, base)))


def parse_event_times(spark: SparkSession, base: str) -> DataFrame:
    """Event time of every message, cut to milliseconds, with a validity flag."""
    ts = parse_time("timestamp", millis=True)
    ev = _events(spark, base).select("partition", "offset", ts.alias("ts"))
    return messages.unique_messages(ev).withColumn("valid", F.col("ts").isNotNull())


def check_event_contract(spark: SparkSession, base: str, aside: str | None = None) -> DataFrame:
    """Messages flagged against the OrderEvent contract.

    The flags are stored once under ``aside`` (a fresh work folder by
    default) split by validity, so invalid rows and their reasons sit apart
    in ``valid=false``; the stored table is returned.
    """
    path = aside or work_dir(spark, "event_contract")
    envelope.check_contract(_events(spark, base)).write.partitionBy("valid").parquet(path)
    return spark.read.parquet(path).select("partition", "offset", F.col("valid").cast("boolean").alias("valid"), "missing")


def dedupe_redelivered_events(spark: SparkSession, base: str) -> DataFrame:
    """First delivery and delivery count per event id."""
    return messages.dedupe_redelivered(_events(spark, base))


def stamp_processed_time(spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Transformed-event form of every message with a payload."""
    ev = messages.unique_messages(_events(spark, base).filter(F.col("payload").isNotNull()))
    return envelope.stamp_processed(ev, F.lit(clock).cast("timestamp_ntz"))


def running_paid_totals(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative paid amount per customer at every payment, in event-time order."""
    return windows.running_totals(_events(spark, base))


def trailing_minute_paid_sum(spark: SparkSession, base: str, seconds: float = 60) -> DataFrame:
    """Paid amount over the trailing minute at every payment."""
    return windows.trailing_paid_sum(_events(spark, base), seconds)


def trailing_five_minute_payment_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of payments in the trailing five minutes at every payment."""
    return windows.trailing_payment_count(_events(spark, base), 300)


def trailing_day_paid_sum(spark: SparkSession, base: str) -> DataFrame:
    """Paid amount and payment count over the trailing day at every payment."""
    return windows.trailing_amount_and_count(_events(spark, base), 86400)


def late_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments that arrive after a newer payment of the same customer."""
    return windows.late_payments(_events(spark, base))


def approx_daily_distinct_orders(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct orders per day and status."""
    return rollups.approx_daily_distinct_orders(_events(spark, base))



def encode_order_events(spark: SparkSession, base: str, schema_id: int = 1) -> DataFrame:
    """Every message as a framed Avro OrderEvent; NULL value and the first
    missing field's name when a required field is NULL."""
    ev = messages.unique_messages(_events(spark, base))
    return encode_records(ev, schemas.ORDER_EVENT_AVRO, schema_id).select("partition", "offset", "value", "error")


def write_keyed_topic(
    spark: SparkSession, base: str, key: str = "entityId", partitions: int = 3, schema_id: int = 1, path: str | None = None
) -> DataFrame:
    """Publish every message to a topic folder keyed by ``key``; equal keys share
    a partition and keep their source-offset order.  An event that lacks a field
    goes out as JSON text, with an ``error`` header that names the field.
    Returns what was written."""
    ev = messages.unique_messages(_events(spark, base))
    framed = encode_or_keep(ev, schemas.ORDER_EVENT_AVRO, schema_id).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), F.col(key).alias("_key"), "value",
        F.when(F.col("error").isNotNull(), error_headers(F.col("error"))).alias("headers"),
    )
    path = path or work_dir(spark, "keyed_topic")
    write_topic(framed, path, F.col("_key"), partitions, order=["src_offset", "src_partition"])
    back = spark.read.parquet(path)
    return back.select("src_partition", "src_offset", "key", F.col("partition").cast("int").alias("out_partition"))


def process_with_retry(spark: SparkSession, base: str, handler=None, attempts: int = 3, backoff: float = 1.0) -> DataFrame:
    """Run a handler on every message, retrying failures up to ``attempts`` tries."""
    ev = messages.unique_messages(envelope.flat_events(_events(spark, base)))
    done = reliability.process_with_retry(ev, handler or reliability.fail_cancelled, attempts, backoff)
    return done.select("partition", "offset", "attempts", "error")


def late_payment_share_daily(spark: SparkSession, base: str) -> DataFrame:
    """How much of each day's payment flow a stream has to re-time, and by how much."""
    return windows.late_payment_share_daily(_events(spark, base))


def stream_window_drift(spark: SparkSession, base: str, seconds: float = 60) -> DataFrame:
    """Payments whose live-stream trailing sum differs from the replayed one."""
    return windows.stream_window_drift(_events(spark, base), seconds)


def customer_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: active span, orders, payments, paid total and cancellation share."""
    return rollups.customer_lifetime(_events(spark, base))


def order_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """What became of the orders created each day, and how soon they were paid."""
    return purchases.funnel_daily(_events(spark, base))


def customer_cohorts_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Customers by the month of their first order: how many came back, and what they paid."""
    return cohorts.cohorts_monthly(_events(spark, base))


def correct_customer_totals(spark: SparkSession, base: str, path: str | None = None, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Totals that held a redelivered payment more than once, published again.

    Each corrected customer gets one CustomerTotal message in the topic folder
    ``path``, keyed by customer and stamped with ``clock``; it replaces the
    total published before. Returns the corrections.
    """
    path = path or work_dir(spark, schemas.TOTALS_TOPIC)
    subject, catalogue = f"{schemas.TOTALS_TOPIC}-value", load_catalogue(spark, base)
    fixed = corrections.corrected_totals(_events(spark, base))
    records = fixed.withColumns(
        {
            "customerId": F.col("customer_id"),
            "totalAmount": F.col("corrected_total"),
            "timestamp": iso_text(F.lit(clock).cast("timestamp_ntz")),
        }
    )
    framed = encode_records(records, catalogue.texts[subject], catalogue.schema_id(subject))
    write_topic(framed.select(*fixed.columns, "value"), path, F.col("customer_id"), order=["customer_id"])
    return spark.read.parquet(path).select(*fixed.columns)
