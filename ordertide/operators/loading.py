"""The sink side: decode output-topic messages, route, flatten, dead-letter.

Each stream-app output topic feeds one table:

====================== ==================
topic                  table
====================== ==================
orders-transformed     orders_raw
customer-order-totals  customer_totals
orders-windowed-count  order_windows
====================== ==================

A message loads when its frame and body decode with the subject of its topic,
its times parse as ISO date-times and a window count is not negative; every
other message is dead-lettered with its key and value untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions import parse_time
from ordertide.functions.times import cut_to_seconds
from ordertide.operators.messages import TOPIC_POSITION, unique_messages
from ordertide.sources.avro import Catalogue, decode_records

# Topics whose subject is not '<topic>-value': dead letters carry input events.
EVENT_SUBJECT_ALIASES = {
    schemas.INPUT_TOPIC: "orders-events-value",
    schemas.DLQ_TOPIC: "orders-events-value",
}


DECODE_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")


def decoded(messages: DataFrame, catalogue: Catalogue, aliases: dict | None = None, columns=DECODE_COLUMNS) -> DataFrame:
    """Unique messages with ``rec`` (decoded record) and ``error``.

    Only ``columns`` are kept (add ``key`` or ``headers`` when a job passes
    them on), so the scan and the copy-dropping shuffle carry nothing else.
    """
    return decode_records(unique_messages(messages.select(*columns), TOPIC_POSITION), catalogue, aliases)


def decode_summary(dec: DataFrame) -> DataFrame:
    """Decoded messages as flat typed columns, NULL where a record lacks a field."""
    fields = dec.schema["rec"].dataType.fieldNames()

    def rec(name: str, cast: str | None = None) -> Column:
        c = F.col(f"rec.{name}") if name in fields else F.lit(None)
        return c.cast(cast) if cast else c

    amount = F.coalesce(rec("amount", "double"), rec("total_amount", "double"))
    return dec.select(
        "topic", "partition", "offset", "value",
        rec("event_id", "string").alias("event_id"),
        rec("event_type", "string").alias("event_type"),
        rec("order_id", "string").alias("order_id"),
        rec("customer_id", "string").alias("customer_id"),
        amount.alias("amount"),
        rec("count", "int").alias("window_count"),
        rec("timestamp", "string").alias("timestamp"),
        "error",
    )


def _clock_seconds(clock: Column | None) -> Column:
    now = clock if clock is not None else F.current_timestamp().cast("timestamp_ntz")
    return cut_to_seconds(now.cast("timestamp_ntz"))


def flatten_transformed(dec: DataFrame, clock: Column | None = None) -> DataFrame:
    """orders_raw rows from decoded ``orders-transformed`` messages.

    Times are parsed and cut to milliseconds; messages whose ``timestamp`` or
    ``processedAt`` does not parse are left out.
    """
    d = dec.filter((F.col("topic") == schemas.TRANSFORMED_TOPIC) & F.col("error").isNull())
    out = d.select(
        "partition", "offset", F.col("timestamp").alias("_broker_ts"),
        F.col("rec.event_id").alias("event_id"),
        F.col("rec.event_type").alias("event_type"),
        F.col("rec.entity_id").alias("entity_id"),
        parse_time("rec.timestamp", millis=True).alias("timestamp"),
        parse_time("rec.processed_at", millis=True).alias("processed_at"),
        F.col("rec.source").alias("source"),
        F.col("rec.version").alias("version"),
        F.col("rec.order_id").alias("order_id"),
        F.col("rec.customer_id").alias("customer_id"),
        F.col("rec.amount").alias("amount"),
        F.col("rec.currency").alias("currency"),
        F.col("rec.status").alias("status"),
        _clock_seconds(clock).alias("_ingested_at"),
    )
    return out.filter(F.col("timestamp").isNotNull() & F.col("processed_at").isNotNull())


def flatten_totals(dec: DataFrame, clock: Column | None = None) -> DataFrame:
    """customer_totals rows from decoded ``customer-order-totals`` messages."""
    d = dec.filter((F.col("topic") == schemas.TOTALS_TOPIC) & F.col("error").isNull())
    out = d.select(
        "partition", "offset", F.col("timestamp").alias("_broker_ts"),
        F.col("rec.customer_id").alias("customer_id"),
        F.col("rec.total_amount").alias("total_amount"),
        F.col("rec.currency").alias("currency"),
        parse_time("rec.timestamp", millis=True).alias("timestamp"),
        _clock_seconds(clock).alias("_updated_at"),
    )
    return out.filter(F.col("timestamp").isNotNull())


def flatten_windows(dec: DataFrame, clock: Column | None = None) -> DataFrame:
    """order_windows rows from decoded ``orders-windowed-count`` messages;
    negative counts are rejected (the column is unsigned)."""
    d = dec.filter((F.col("topic") == schemas.WINDOWS_TOPIC) & F.col("error").isNull())
    out = d.select(
        "partition", "offset", F.col("timestamp").alias("_broker_ts"),
        F.col("rec.customer_id").alias("customerId"),
        F.col("rec.window").alias("window"),
        F.col("rec.count").try_cast("bigint").alias("count"),
        parse_time("rec.timestamp", millis=True).alias("timestamp"),
        _clock_seconds(clock).alias("_processed_at"),
    )
    return out.filter(F.col("timestamp").isNotNull() & (F.col("count") >= 0))


def route_by_topic(messages: DataFrame, routes: dict = schemas.TOPIC_TABLES) -> DataFrame:
    """Target table of each message by exact topic name; others are dead letters."""
    target = None
    for topic, table in routes.items():
        cond = F.col("topic") == F.lit(topic)
        target = F.when(cond, F.lit(table)) if target is None else target.when(cond, F.lit(table))
    target = target.otherwise(F.lit("dead_letter"))
    known = F.col("topic").isin(*routes.keys())
    return messages.select(
        "topic", "partition", "offset",
        target.alias("target"),
        F.when(~known | F.col("topic").isNull(), F.concat(F.lit("unknown topic "), F.coalesce(F.col("topic"), F.lit("<null>")))).alias("error"),
    )


def load_outcome(dec: DataFrame, routes: dict = schemas.TOPIC_TABLES, carry: tuple = ()) -> DataFrame:
    """Per message: the table it loads into, or ``dead_letter`` with a reason.

    ``dec`` must be decoded with each topic's own subject; ``carry`` names
    extra columns (such as ``key`` and ``value``) to pass through.
    """
    fields = dec.schema["rec"].dataType.fieldNames()

    def rec(name):
        return F.col(f"rec.{name}") if name in fields else F.lit(None).cast("string")

    ts_bad = rec("timestamp").isNull() | parse_time(rec("timestamp")).isNull()
    pa_bad = (F.col("topic") == schemas.TRANSFORMED_TOPIC) & (
        rec("processed_at").isNull() | parse_time(rec("processed_at")).isNull()
    )
    counted = F.coalesce(rec("count").try_cast("bigint"), F.lit(-1))
    neg = (F.col("topic") == schemas.WINDOWS_TOPIC) & rec("count").isNotNull() & (counted < 0)
    joined = dec.select(
        "topic", "partition", "offset", *carry, "error", ts_bad.alias("_ts_bad"), pa_bad.alias("_pa_bad"), neg.alias("_neg")
    )
    error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("_ts_bad"), F.lit("timestamp is not an ISO date-time"))
        .when(F.col("_pa_bad"), F.lit("processedAt is not an ISO date-time"))
        .when(F.col("_neg"), F.lit("window count is negative or no number"))
    )
    target = F.when(error.isNull(), _route_target(routes)).otherwise(F.lit("dead_letter"))
    return joined.select("topic", "partition", "offset", *carry, target.alias("target"), error.alias("error"))


def _route_target(routes: dict) -> Column:
    target = None
    for topic, table in routes.items():
        cond = F.col("topic") == F.lit(topic)
        target = F.when(cond, F.lit(table)) if target is None else target.when(cond, F.lit(table))
    return target.otherwise(F.lit("dead_letter"))


def error_headers(reason: Column) -> Column:
    """Kafka headers holding one ``error`` entry with the UTF-8 reason."""
    return F.array(F.struct(F.lit("error").alias("key"), F.encode(reason, "UTF-8").alias("value")))


def dead_letters(dec: DataFrame) -> DataFrame:
    """Failed messages as dead letters: key and value untouched, plus an error header."""
    return dec.filter(F.col("error").isNotNull()).select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "key", "value",
        error_headers(F.col("error")).alias("headers"),
    )


def drop_malformed(dec: DataFrame) -> DataFrame:
    """Messages that decode, unchanged; the skipped ones are counted by an
    observation named ``malformed_messages`` (a streaming query reports it in
    each progress update)."""
    return dec.observe("malformed_messages", F.count(F.when(F.col("error").isNotNull(), 1)).alias("skipped")).filter(
        F.col("error").isNull()
    ).select("topic", "partition", "offset", "key", "value")
