"""Consumer groups over the input topic.

A *group* is one streaming query with its own checkpoint: every group sees
the whole topic, resumes from its own committed position, and does not
affect other groups.  The committed position advances only after a
micro-batch's output is written (``foreachBatch`` then checkpoint commit).
Copies of a message, as landing can make them, are handled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.operators import envelope, reliability
from ordertide.operators.loading import drop_malformed, error_headers
from ordertide.operators.messages import EVENT_POSITION, TOPIC_POSITION
from ordertide.streaming.runner import run, write_batch
from ordertide.sources.avro import decode_records, encode_or_keep


def group_paths(root: str, group: str) -> tuple[str, str]:
    """Checkpoint and output folders of one consumer group."""
    return f"{root}/groups/{group}/checkpoint", f"{root}/groups/{group}/out"


def run_log_consumer(events: DataFrame, root: str, group: str, available_now: bool = True, wait: bool = True):
    """A logging consumer: classify every event and store the log lines."""
    checkpoint, out = group_paths(root, group)
    lines = envelope.classify_events(events).withColumn("group", F.lit(group))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("group", "partition", "offset", "event_type", "order_id", "amount", "outcome"), out, batch_id)

    return run(lines, checkpoint, sink, available_now=available_now, wait=wait, position=EVENT_POSITION)


def committed_positions(handled: DataFrame) -> DataFrame:
    """Next offset to read and messages handled per (group, partition)."""
    return handled.groupBy("group", "partition").agg(
        (F.max("offset") + 1).alias("position"),
        F.count(F.lit(1)).alias("handled"),
    )


def run_retry_consumer(
    events: DataFrame,
    root: str,
    order_event_schema: str,
    schema_id: int,
    handler: reliability.Handler = reliability.fail_cancelled,
    attempts: int = 3,
    backoff: float = 1.0,
    group: str = "orders-retry",
    available_now: bool = True,
):
    """Manual-commit consumer: handle, retry, dead-letter, then commit.

    Outcomes go to ``<root>/groups/<group>/out``; dead letters (original key
    and record, plus an ``error`` header) to ``<root>/orders-dlq``.
    """
    checkpoint, out = group_paths(root, group)
    dlq = f"{root}/{schemas.DLQ_TOPIC}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        flat = envelope.flat_events(batch)
        tried = reliability.process_with_retry(flat, handler, attempts, backoff).persist()
        try:
            outcome = F.when(F.col("error").isNull(), F.lit("processed")).otherwise(F.lit("dead_letter"))
            write_batch(
                tried.select("partition", "offset", F.col("eventId").alias("event_id"), "attempts", outcome.alias("outcome")),
                out, batch_id,
            )
            failed = tried.filter(F.col("error").isNotNull()).withColumnRenamed("error", "failure")
            rebuilt = failed.withColumn(
                "payload",
                F.when(~F.col("payload_missing"), F.struct("orderId", "customerId", "amount", "currency", "status")),
            )
            framed = encode_or_keep(rebuilt, order_event_schema, schema_id)
            letters = framed.select(
                F.col("partition").alias("src_partition"),
                F.col("offset").alias("src_offset"),
                F.encode("entityId", "UTF-8").alias("key"),
                "value",
                error_headers(F.col("failure")).alias("headers"),
            )
            write_batch(letters, dlq, batch_id)
        finally:
            tried.unpersist()

    return run(events, checkpoint, sink, available_now=available_now, position=EVENT_POSITION)


def batch_labels(df: DataFrame, batch_id: int, batch_size: int) -> DataFrame:
    """Label rows with load batches of at most ``batch_size`` rows.

    Rows are chunked inside each task, the way a batched database writer
    groups its inserts, so labelling needs no shuffle.  The label combines
    the micro-batch id, the task and the chunk within the task.
    """
    local = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        df.withColumn("_mono", F.monotonically_increasing_id())
        .withColumn(
            "batch",
            F.lit(batch_id).cast("bigint") * F.lit(1 << 40)
            + F.shiftright(F.col("_mono"), 33) * F.lit(1 << 24)
            + F.floor(local / F.lit(batch_size)).cast("bigint"),
        )
        .drop("_mono")
    )


def run_batch_loader(
    events: DataFrame,
    root: str,
    batch_size: int = 50,
    jdbc_url: str | None = None,
    table: str = "orders_raw_events",
    group: str = "orders-loader",
    available_now: bool = True,
):
    """Append events to a table in batches of at most ``batch_size`` rows.

    With ``jdbc_url`` rows go through Spark's JDBC writer with
    ``batchsize=batch_size`` (at-least-once on a retried micro-batch unless the
    database de-duplicates on (partition, offset)); otherwise into a Parquet
    table where each micro-batch owns a folder, so a retried batch replaces
    its own rows and every message lands exactly once.
    """
    checkpoint, out = group_paths(root, group)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("partition", "offset", F.col("eventId").alias("event_id"))
        labelled = batch_labels(rows, batch_id, batch_size)
        if jdbc_url:
            labelled.write.mode("append").option("batchsize", batch_size).jdbc(jdbc_url, table)
        else:
            write_batch(labelled, out, batch_id)

    return run(events, checkpoint, sink, available_now=available_now, position=EVENT_POSITION)


def run_malformed_filter(
    messages: DataFrame,
    root: str,
    catalogue,
    aliases: dict | None = None,
    group: str = "orders-malformed-filter",
    available_now: bool = True,
):
    """Pass on the messages that decode and skip the rest, counting them.

    Each micro-batch stores its good messages under ``<root>/kept`` and one
    row ``(messages, skipped)`` under ``<root>/skipped/batch_id=<n>``; the count
    is also an observed metric (``malformed_messages``) in the query's
    progress reports.
    """
    checkpoint, _ = group_paths(root, group)

    def sink(batch: DataFrame, batch_id: int) -> None:
        dec = decode_records(batch, catalogue, aliases).persist()
        try:
            counts = dec.agg(
                F.count(F.lit(1)).alias("messages"),
                F.count(F.when(F.col("error").isNotNull(), 1)).alias("skipped"),
            )
            write_batch(counts, f"{root}/skipped", batch_id)
            write_batch(drop_malformed(dec), f"{root}/kept", batch_id)
        finally:
            dec.unpersist()

    return run(messages, checkpoint, sink, available_now=available_now, position=TOPIC_POSITION)
