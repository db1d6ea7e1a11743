"""Jobs over captured topic messages ``topic_messages`` and the schema catalogue."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.operators import compaction, loading
from ordertide.operators.messages import TOPIC_POSITION, unique_messages
from ordertide.plans.event_jobs import DEFAULT_CLOCK
from ordertide.plans.storage_jobs import DEFAULT_AS_OF
from ordertide.session import work_dir
from ordertide.sources.avro import load_catalogue
from ordertide.sources.storage import apply_retention, read_current, write_monthly
from ordertide.sources.tables import read_table
from ordertide.sources.topics import stream_topic_messages, write_topic
from ordertide.streaming import consumers

ARRIVAL = ["_broker_ts", "partition", "offset"]


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_messages")


def _decoded(
    spark: SparkSession, base: str, aliases: dict | None = None, topics: list[str] | None = None, columns=loading.DECODE_COLUMNS
) -> DataFrame:
    msgs = _messages(spark, base)
    if topics:
        msgs = msgs.filter(F.col("topic").isin(*topics))
    return loading.decoded(msgs, load_catalogue(spark, base), aliases, columns)


def _clock(clock: str):
    return F.lit(clock).cast("timestamp_ntz")


def decode_topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message decoded with its topic's schema, or an error with the bytes kept."""
    return loading.decode_summary(_decoded(spark, base, loading.EVENT_SUBJECT_ALIASES))


def route_messages_by_topic(spark: SparkSession, base: str) -> DataFrame:
    """Target table of every message by topic name."""
    positions = _messages(spark, base).select(*TOPIC_POSITION)
    return loading.route_by_topic(unique_messages(positions, TOPIC_POSITION))


def _flat_transformed(spark, base, clock):
    return loading.flatten_transformed(_decoded(spark, base, topics=[schemas.TRANSFORMED_TOPIC]), _clock(clock))


def _flat_totals(spark, base, clock):
    return loading.flatten_totals(_decoded(spark, base, topics=[schemas.TOTALS_TOPIC]), _clock(clock))


def _flat_windows(spark, base, clock):
    return loading.flatten_windows(_decoded(spark, base, topics=[schemas.WINDOWS_TOPIC]), _clock(clock))


def flatten_transformed_events(spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Rows of the raw events table from the transformed-events topic."""
    return _flat_transformed(spark, base, clock).drop("_broker_ts")


def flatten_customer_totals(spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Rows of the customer totals table from the totals topic."""
    return _flat_totals(spark, base, clock).drop("_broker_ts")


def flatten_window_counts(spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Rows of the window table from the windowed-count topic."""
    return _flat_windows(spark, base, clock).drop("_broker_ts")


def compact_customer_totals(spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK, path: str | None = None) -> DataFrame:
    """One row per (customer, timestamp), newest load then latest arrival winning,
    written month-partitioned to a new folder and read back."""
    rows = _flat_totals(spark, base, clock)
    compacted = compaction.keep_latest(
        rows, ["customer_id", "timestamp"], ["_updated_at", *ARRIVAL], ["total_amount", "currency"]
    )
    path = path or work_dir(spark, "customer_totals_compacted")
    write_monthly(compacted, path, "timestamp", ["customer_id", "timestamp"])
    return spark.read.parquet(path).select("customer_id", "timestamp", "total_amount", "currency")


def latest_customer_totals(spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """The newest total per customer: latest timestamp, then latest arrival."""
    rows = _flat_totals(spark, base, clock)
    return compaction.keep_latest(
        rows, ["customer_id"], ["timestamp", *ARRIVAL], ["total_amount", "currency", "timestamp"]
    ).select("customer_id", "total_amount", "currency", "timestamp")


def sum_window_counts(spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """The window table merged on (window, timestamp) with counts added, as its
    summing store does; the customer comes from the first-arrived row."""
    rows = _flat_windows(spark, base, clock)
    return compaction.sum_by_key(rows, ["window", "timestamp"], ["count"], ["customerId"], ARRIVAL).select(
        "window", "timestamp", F.col("count").cast("bigint").alias("count"), "customerId"
    )


def dedupe_window_counts(spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """The window table with the customer in the key: the last-arrived row wins."""
    rows = _flat_windows(spark, base, clock)
    return compaction.keep_latest(rows, ["customerId", "window", "timestamp"], ARRIVAL, ["count"])


def expire_customer_totals(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 365, clock: str = DEFAULT_CLOCK
) -> DataFrame:
    """Customer-total rows still inside their retention at ``as_of``."""
    kept = apply_retention(_flat_totals(spark, base, clock), "timestamp", days, as_of)
    return kept.select("partition", "offset", "customer_id", "total_amount", "timestamp")


def expire_window_rows(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 30, clock: str = DEFAULT_CLOCK
) -> DataFrame:
    """Window rows still inside their retention at ``as_of``."""
    kept = apply_retention(_flat_windows(spark, base, clock), "timestamp", days, as_of)
    return kept.select("partition", "offset", "customerId", "window", "count", "timestamp")


def dead_letter_failures(spark: SparkSession, base: str, path: str | None = None, partitions: int = 1) -> DataFrame:
    """Every message that fails decoding, published to the dead-letter topic
    folder keyed by its original key; returns the dead letters."""
    dec = _decoded(spark, base, loading.EVENT_SUBJECT_ALIASES, columns=(*loading.DECODE_COLUMNS, "key"))
    dlq = loading.dead_letters(dec)
    path = path or work_dir(spark, schemas.DLQ_TOPIC)
    # Keep the original key bytes as they are; the folder partition follows the key.
    staged = dlq.withColumnRenamed("key", "orig_key")
    write_topic(staged, path, F.col("orig_key"), partitions, order=["src_topic", "src_partition", "src_offset"])
    back = spark.read.parquet(path)
    return back.select(
        "src_topic", "src_partition", "src_offset", F.col("orig_key").alias("key"), "value", "headers"
    )


def drop_malformed_messages(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Messages that decode, unchanged, read as a stream; every micro-batch
    records how many it skipped (``<root>/skipped``)."""
    root = root or work_dir(spark, "drop_malformed_messages")
    msgs = stream_topic_messages(spark, base, max_files)
    consumers.run_malformed_filter(msgs, root, load_catalogue(spark, base), loading.EVENT_SUBJECT_ALIASES)
    return spark.read.parquet(f"{root}/kept").select("topic", "partition", "offset", "key", "value")


def dead_letter_summary(spark: SparkSession, base: str) -> DataFrame:
    """Dead letters per failure reason: count, first and last seen, distinct orders."""
    first_error = F.try_element_at(F.filter("headers", lambda h: h["key"] == F.lit("error")), F.lit(1))
    reason = F.make_valid_utf8(first_error["value"].cast("string"))
    dlq = _messages(spark, base).filter(F.col("topic") == schemas.DLQ_TOPIC).select(
        *TOPIC_POSITION, reason.alias("reason"), "timestamp", F.make_valid_utf8(F.col("key").cast("string")).alias("order")
    )
    return unique_messages(dlq, TOPIC_POSITION).groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("order").alias("orders"),
    )


def reconcile_sink_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per (topic, partition) of the sink's topics: messages = loaded + dead letters."""
    dec = _decoded(spark, base, topics=list(schemas.TOPIC_TABLES))
    outcome = loading.load_outcome(dec)
    return outcome.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("error").isNull(), 1)).alias("loaded"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("dead_letters"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def sink_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per message of the sink's topics: the table it loads into or ``dead_letter``."""
    return loading.load_outcome(_decoded(spark, base, topics=list(schemas.TOPIC_TABLES)))


def maintain_analytics_storage(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, clock: str = DEFAULT_CLOCK, root: str | None = None
) -> DataFrame:
    """Storage upkeep of the three loaded tables.

    Each table is compacted by its key (raw events keep every row; customer
    totals keep the newest load per (customer, timestamp); window rows keep
    the last arrival per (customer, window, timestamp)), trimmed to its
    retention at ``as_of`` and published as a new month-partitioned version.
    Returns rows kept per table and month.
    """
    root = root or work_dir(spark, "analytics_storage")
    dec = _decoded(spark, base, topics=list(schemas.TOPIC_TABLES)).persist()
    try:
        c = _clock(clock)
        raw = loading.flatten_transformed(dec, c).drop("_broker_ts")
        totals = compaction.keep_latest(
            loading.flatten_totals(dec, c), ["customer_id", "timestamp"], ["_updated_at", *ARRIVAL],
            ["total_amount", "currency", "_updated_at"],
        )
        windows = compaction.keep_latest(
            loading.flatten_windows(dec, c), ["customerId", "window", "timestamp"], ARRIVAL, ["count", "_processed_at"]
        )
        layout = {
            "orders_raw": (raw, ["customer_id", "timestamp", "order_id"]),
            "customer_totals": (totals, ["customer_id", "timestamp"]),
            "order_windows": (windows, ["window", "timestamp"]),
        }
        summaries = []
        for table, (df, sort_by) in layout.items():
            kept = apply_retention(df, "timestamp", schemas.RETENTION_DAYS[table], as_of, month_col=None)
            _publish_monthly(spark, kept, f"{root}/{table}", sort_by)
            stored = read_current(spark, f"{root}/{table}")
            summaries.append(stored.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(table)))
    finally:
        dec.unpersist()
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out.select("table", "month", "rows")


def _publish_monthly(spark: SparkSession, df: DataFrame, root: str, sort_by: list[str]) -> None:
    """Write a month-partitioned version and record it in the table's version log."""
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{root}/versions/{version}"
    write_monthly(df, folder, "timestamp", sort_by)
    spark.createDataFrame([(version, folder)], "version string, path string").write.mode("append").parquet(f"{root}/_log")
