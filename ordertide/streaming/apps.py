"""The long-running applications: producer, stream app and sink.

Each is a function that starts its streaming queries from a source
DataFrame and a folder layout, and a command line entry point
(``python -m ordertide.cli <app> ...``) with topics, paths and group as
parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions import from_epoch_micros, iso_text, month_key, parse_time
from ordertide.operators import envelope, loading
from ordertide.operators.messages import EVENT_POSITION, TOPIC_POSITION
from ordertide.sources.avro import Catalogue, decode_records, encode_records
from ordertide.sources.topics import key_partition
from ordertide.streaming.maintain import merge_latest
from ordertide.streaming.runner import await_all, run, write_batch
from ordertide.streaming.stateful import customer_batches, stream_payments
from ordertide.streaming.tiers import add_part, read_parts

TOPIC_PARTITIONS = 3


def _topic_rows(df: DataFrame, key_col: str, partitions: int) -> DataFrame:
    """Rows of a topic folder: UTF-8 key, value and the key's partition."""
    key = F.col(key_col).cast("string")
    return df.withColumn("key", F.encode(key, "UTF-8")).withColumn("out_partition", key_partition(key, partitions))


def _write_topic_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    write_batch(df.withColumnRenamed("out_partition", "partition"), folder, batch_id, ["partition"])


# ---- stream app -------------------------------------------------------------------


def invalid_reason():
    """Why the stream app cannot handle a message, or NULL when it can."""
    return (
        F.when(F.col("payload").isNull(), F.lit("payload is missing"))
        .when(F.col("payload.customerId").isNull(), F.lit("payload.customerId is missing"))
        .when(F.col("payload.amount").isNull(), F.lit("payload.amount is missing"))
        .when(parse_time("timestamp").isNull(), F.lit("timestamp is not an ISO date-time"))
    )


def valid_input(events: DataFrame) -> DataFrame:
    """Messages the stream app handles: payload, customer and amount present,
    event time parseable."""
    return events.filter(invalid_reason().isNull())


def run_stream_app(
    events: DataFrame,
    root: str,
    catalogue: Catalogue,
    seconds: float = 60,
    clock=None,
    partitions: int = TOPIC_PARTITIONS,
    available_now: bool = True,
    group: str = "orders-stream-app",
) -> list:
    """Transform, total and window the input stream into three topic folders.

    Two queries with their own checkpoints: a stateless one for transformed
    events, which also sets messages it cannot handle aside in
    ``<root>/invalid`` with the reason, and a stateful one (running total and
    trailing window per customer).  A payment that lands late makes the
    customer's later records go out again, corrected.  Records with a value that
    their schema cannot hold, such as a sum beyond an int, are set aside in
    ``<root>/unpublished_<topic>``.  Output topics go to ``<root>/<topic>``; a summary of every
    emitted record goes to ``<root>/records_transformed`` and
    ``<root>/records_state``.
    """
    now = clock if clock is not None else F.current_timestamp().cast("timestamp_ntz")

    checked = events.withColumn("_reason", invalid_reason())
    t_schema = _subject_text(catalogue, schemas.TRANSFORMED_TOPIC)
    t_id = catalogue.schema_id(f"{schemas.TRANSFORMED_TOPIC}-value")

    def transformed_sink(checked_batch: DataFrame, batch_id: int) -> None:
        write_batch(
            checked_batch.filter(F.col("_reason").isNotNull()).select(
                "partition", "offset", "eventId", "eventType", "entityId", "timestamp", "payload",
                F.col("_reason").alias("reason"),
            ),
            f"{root}/invalid", batch_id,
        )
        batch = envelope.stamp_processed(checked_batch.filter(F.col("_reason").isNull()).drop("_reason"), now)
        framed = encode_records(batch, t_schema, t_id).persist()
        try:
            write_batch(
                framed.filter(F.col("value").isNull()).select(
                    "partition", "offset", "eventId", "eventType", "entityId", "timestamp", "payload",
                    F.concat(F.lit("missing field "), "error").alias("reason"),
                ),
                f"{root}/unpublished", batch_id,
            )
            rows = _topic_rows(framed.filter(F.col("value").isNotNull()), "eventId", partitions)
            _write_topic_batch(rows.select("key", "value", "out_partition", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset")),
                               f"{root}/{schemas.TRANSFORMED_TOPIC}", batch_id)
        finally:
            framed.unpersist()
        write_batch(
            batch.select(
                F.lit(schemas.TRANSFORMED_TOPIC).alias("topic"), "partition", "offset",
                F.col("eventId").alias("key"), F.col("payload.amount").cast("double").alias("value"),
            ),
            f"{root}/records_transformed", batch_id,
        )

    paid = stream_payments(valid_input(events))
    c_schema = _subject_text(catalogue, schemas.TOTALS_TOPIC)
    c_id = catalogue.schema_id(f"{schemas.TOTALS_TOPIC}-value")
    w_schema = _subject_text(catalogue, schemas.WINDOWS_TOPIC)
    w_id = catalogue.schema_id(f"{schemas.WINDOWS_TOPIC}-value")
    label = f"{int(seconds // 60)}min" if seconds % 60 == 0 else f"{seconds:g}s"

    def state_sink(batch: DataFrame, batch_id: int) -> None:
        total = F.col("total").cast("double")
        window_sum = F.col("window_sum").cast("double")
        totals = batch.select(
            "partition", "offset",
            F.col("customer_id").alias("customerId"),
            total.alias("totalAmount"),
            F.lit(envelope.CURRENCY).alias("currency"),
            iso_text(from_epoch_micros("event_us")).alias("timestamp"),
        )
        windows = batch.select(
            "partition", "offset",
            F.col("customer_id").alias("customerId"),
            F.lit(label).alias("window"),
            F.col("window_sum4").try_cast("int").alias("count"),
            iso_text(from_epoch_micros("e_us")).alias("timestamp"),
        )
        for df, sch, sid, topic in ((totals, c_schema, c_id, schemas.TOTALS_TOPIC), (windows, w_schema, w_id, schemas.WINDOWS_TOPIC)):
            encoded = encode_records(df, sch, sid).persist()
            try:
                write_batch(encoded.filter(F.col("value").isNull()).drop("value"), f"{root}/unpublished_{topic}", batch_id)
                framed = _topic_rows(encoded.filter(F.col("value").isNotNull()), "customerId", partitions)
                _write_topic_batch(
                    framed.select("key", "value", "out_partition", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset")),
                    f"{root}/{topic}", batch_id,
                )
            finally:
                encoded.unpersist()
        records = batch.select(
            F.lit(schemas.TOTALS_TOPIC).alias("topic"), "partition", "offset",
            F.col("customer_id").alias("key"), total.alias("value"),
        ).unionByName(
            batch.select(
                F.lit(schemas.WINDOWS_TOPIC).alias("topic"), "partition", "offset",
                F.col("customer_id").alias("key"), window_sum.alias("value"),
            )
        )
        write_batch(records, f"{root}/records_state", batch_id)

    q1 = run(checked, f"{root}/checkpoints/{group}/transformed", transformed_sink, available_now=available_now, wait=False, position=EVENT_POSITION)
    state = f"{root}/checkpoints/{group}/state"
    q2 = run(paid, state, customer_batches(state_sink, f"{state}/customers", seconds), available_now=available_now, wait=False)
    if available_now:
        await_all([q1, q2])
    return [q1, q2]


def _subject_text(catalogue: Catalogue, topic: str) -> str:
    text = catalogue.texts.get(f"{topic}-value")
    if text is None:
        raise ValueError(f"no schema subject for topic {topic}")
    return text


# ---- sink -------------------------------------------------------------------------


def run_sink(
    messages: DataFrame,
    root: str,
    catalogue: Catalogue,
    topics: list[str] | None = None,
    clock=None,
    available_now: bool = True,
    group: str = "orders-sink",
    position: Sequence[str] | None = TOPIC_POSITION,
):
    """Decode, route, flatten and load the output topics; dead-letter failures.

    Tables go to ``<root>/tables/<table>/batch_id=<n>/month=<yyyymm>``, dead
    letters to ``<root>/orders-dlq``, one outcome row per message to
    ``<root>/outcomes``.  Read progress is committed only after all of a
    batch's writes, and a replayed batch overwrites its own folders.  Of messages
    with equal ``position`` columns one is loaded; without ``position``, every message is.
    """
    topics = topics or list(schemas.TOPIC_TABLES)
    picked = messages.filter(F.col("topic").isin(*topics))
    now = clock if clock is not None else F.current_timestamp().cast("timestamp_ntz")

    def sink(batch: DataFrame, batch_id: int) -> None:
        dec = decode_records(batch, catalogue).persist()
        try:
            outcome = loading.load_outcome(dec, carry=("key", "value"))
            write_batch(outcome.drop("key", "value"), f"{root}/outcomes", batch_id)
            flats = {
                "orders_raw": loading.flatten_transformed(dec, now),
                "customer_totals": loading.flatten_totals(dec, now),
                "order_windows": loading.flatten_windows(dec, now),
            }
            for table, df in flats.items():
                df = df.withColumn("month", month_key(F.col("timestamp")))
                write_batch(df, f"{root}/tables/{table}", batch_id, ["month"])
            failed = outcome.filter(F.col("error").isNotNull())
            letters = failed.select(
                F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                F.col("offset").alias("src_offset"), "key", "value",
                loading.error_headers(F.col("error")).alias("headers"),
            ).withColumn("out_partition", F.lit(0))
            _write_topic_batch(letters, f"{root}/{schemas.DLQ_TOPIC}", batch_id)
        finally:
            dec.unpersist()

    return run(picked, f"{root}/checkpoints/{group}", sink, available_now=available_now, position=position)


# ---- producer ---------------------------------------------------------------------


def run_producer(
    changes: DataFrame,
    root: str,
    catalogue: Catalogue,
    partitions: int = TOPIC_PARTITIONS,
    available_now: bool = True,
    group: str = "orders-producer",
):
    """Publish the change log as OrderEvent messages keyed by order id.

    Every envelope is checked against the OrderEvent contract; rejected
    changes go to ``<root>/rejected`` with their reasons, published ones to
    ``<root>/orders-events``, and the current order-state partials to
    ``<root>/order_state``.  One row per change goes to ``<root>/published``.
    """
    subject = f"{schemas.INPUT_TOPIC}-value"
    sid = catalogue.schema_id(subject)
    text = _subject_text(catalogue, schemas.INPUT_TOPIC)

    def sink(batch: DataFrame, batch_id: int) -> None:
        events = envelope.build_events(batch).persist()
        try:
            checked = events.withColumn("missing", envelope.missing_fields())
            accepted = F.size("missing") == 0
            framed = encode_records(checked.filter(accepted), text, sid)
            rows = _topic_rows(framed, "entityId", partitions)
            _write_topic_batch(
                rows.select("key", "value", "out_partition", F.col("seq").alias("src_seq")),
                f"{root}/{schemas.INPUT_TOPIC}", batch_id,
            )
            write_batch(
                checked.filter(~accepted).select(
                    "seq", F.concat(F.lit("missing required fields: "), F.array_join("missing", ", ")).alias("reason")
                ),
                f"{root}/rejected", batch_id,
            )
            write_batch(
                checked.select(
                    "seq",
                    F.encode("entityId", "UTF-8").alias("key"),
                    F.col("eventId").alias("event_id"),
                    F.col("eventType").alias("event_type"),
                    F.col("payload.customerId").alias("customer_id"),
                    "timestamp",
                    F.col("payload.amount").alias("amount"),
                    F.col("payload.status").alias("status"),
                    accepted.alias("accepted"),
                ),
                f"{root}/published", batch_id,
            )
            published = checked.filter(accepted)
            last = F.max(F.struct("changed_at", "seq", F.col("payload.customerId").alias("customer_id"), F.col("payload.status").alias("status")))
            add_part(published.groupBy(F.col("entityId").alias("order_id")).agg(last.alias("m")), f"{root}/order_state", batch_id, merge_latest)
        finally:
            events.unpersist()

    return run(changes, f"{root}/checkpoints/{group}", sink, available_now=available_now, position=["seq"])


def read_published_state(spark: SparkSession, root: str) -> DataFrame:
    """Current order state from the producer's stored partials (last change wins)."""
    best = merge_latest(read_parts(spark, f"{root}/order_state"))
    return best.select("order_id", F.col("m.customer_id").alias("customer_id"), F.col("m.status").alias("status"))
