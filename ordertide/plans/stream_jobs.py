"""Streaming jobs over the shop's tables, run to completion and read back.

Each job streams its input table (every file of it, oldest first) with
``availableNow``, stores its output under ``root`` (a fresh folder under the
session's checkpoint folder by default) and returns the stored result.
Calling a job again with the same ``root`` resumes from its checkpoint and
handles only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions import from_epoch_micros
from ordertide.operators.amounts import LIMIT, held_back
from ordertide.operators.compaction import keep_latest
from ordertide.operators.envelope import CURRENCY
from ordertide.operators.messages import EVENT_POSITION, TOPIC_POSITION
from ordertide.operators.regions import totals_by_nation
from ordertide.operators.reliability import Handler, fail_cancelled
from ordertide.operators.windows import window_label
from ordertide.plans.event_jobs import DEFAULT_CLOCK
from ordertide.session import work_dir
from ordertide.sources.avro import load_catalogue
from ordertide.sources.tables import read_table, stream_table
from ordertide.sources.topics import read_topics, stream_topic_messages
from ordertide.streaming import apps, consumers, deadlines, maintain, stateful
from ordertide.streaming.runner import await_all, folder_sink, run
from ordertide.streaming.tiers import read_parts

DEFAULT_GROUPS = ("orders-log-a", "orders-log-b")


def _events_stream(spark: SparkSession, base: str, max_files: int | None) -> DataFrame:
    """The input topic as a stream, copies of messages included."""
    return stream_table(spark, base, "order_events", max_files)


def read_order_topic(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """The input topic read as a stream from the earliest message; every
    message exactly once across stops and restarts."""
    root = root or work_dir(spark, "read_order_topic")
    run(_events_stream(spark, base, max_files), f"{root}/checkpoint", folder_sink(f"{root}/out"), position=EVENT_POSITION)
    cols = [f.name for f in schemas.ORDER_EVENTS.fields]
    return spark.read.parquet(f"{root}/out").select(*cols)


def read_output_topics(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """The three stream-app output topics as one stream tagged by topic."""
    root = root or work_dir(spark, "read_output_topics")
    src = read_topics(stream_topic_messages(spark, base, max_files), list(schemas.TOPIC_TABLES))
    run(src, f"{root}/checkpoint", folder_sink(f"{root}/out"), position=TOPIC_POSITION)
    return spark.read.parquet(f"{root}/out").drop("batch_id")


def _customer_rows(spark: SparkSession, base: str, root: str, max_files: int | None, seconds: float, timed: bool) -> DataFrame:
    """Totals and windows of every payment on the stream; corrected rows replace earlier ones."""
    pay = stateful.stream_payments(stream_table(spark, base, "order_events", max_files))
    if timed:
        pay = pay.filter("us is not null")
    run(pay, f"{root}/checkpoint", stateful.customer_batches(folder_sink(f"{root}/out"), f"{root}/checkpoint/customers", seconds))
    values = ["customer_id", "event_us", "total", "e_us", "window_sum", "window_sum4", "n"]
    return keep_latest(spark.read.parquet(f"{root}/out"), list(EVENT_POSITION), ["batch_id"], values)


def running_totals_stream(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running paid totals on the live stream, state kept across restarts."""
    out = _customer_rows(spark, base, root or work_dir(spark, "running_totals_stream"), max_files, 60, timed=False)
    return out.select(
        "partition", "offset", "customer_id",
        F.col("total").cast("double").alias("total_amount"),
        F.lit(CURRENCY).alias("currency"),
        from_epoch_micros("event_us").alias("timestamp"),
    )


def trailing_sum_stream(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None, seconds: float = 60) -> DataFrame:
    """Trailing 60-second paid sum per payment on the live stream."""
    out = _customer_rows(spark, base, root or work_dir(spark, "trailing_sum_stream"), max_files, seconds, timed=True)
    return out.select(
        "partition", "offset", "customer_id",
        F.lit(window_label(seconds)).alias("window"),
        F.col("window_sum").cast("double").alias("amount"),
        F.col("window_sum4").try_cast("int").alias("count"),
        from_epoch_micros("e_us").alias("timestamp"),
    )


def trailing_count_stream(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None, seconds: float = 300) -> DataFrame:
    """Trailing five-minute payment count per payment on the live stream."""
    out = _customer_rows(spark, base, root or work_dir(spark, "trailing_count_stream"), max_files, seconds, timed=True)
    return out.select(
        "partition", "offset", "customer_id",
        F.lit(window_label(seconds)).alias("window"),
        F.col("n").alias("count"),
        from_epoch_micros("e_us").alias("timestamp"),
    )


def customer_totals_stream(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Paid totals per customer kept current; each batch stores sums of the customers in it."""
    root = root or work_dir(spark, "customer_totals_stream")
    run(_events_stream(spark, base, max_files), f"{root}/checkpoint", maintain.customer_totals_batch(f"{root}/partials"), position=EVENT_POSITION)
    return maintain.read_customer_totals(spark, f"{root}/partials")


def maintain_status_daily(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily status rollup kept current from stored per-batch partials."""
    root = root or work_dir(spark, "maintain_status_daily")
    run(_events_stream(spark, base, max_files), f"{root}/checkpoint", maintain.status_daily_batch(f"{root}/partials"), position=EVENT_POSITION)
    return maintain.read_status_daily(spark, f"{root}/partials")


def maintain_customer_daily(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily customer rollup kept current from stored per-batch partials."""
    root = root or work_dir(spark, "maintain_customer_daily")
    run(_events_stream(spark, base, max_files), f"{root}/checkpoint", maintain.customer_daily_batch(f"{root}/partials"), position=EVENT_POSITION)
    return maintain.read_customer_daily(spark, f"{root}/partials")


def maintain_order_state(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Current row per order kept up to date from the stream, last write winning."""
    root = root or work_dir(spark, "maintain_order_state")
    run(_events_stream(spark, base, max_files), f"{root}/checkpoint", maintain.order_state_batch(f"{root}/partials"), position=EVENT_POSITION)
    return maintain.read_order_state(spark, f"{root}/partials")


def maintain_order_history(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every state an order has had, with the period it was valid, kept from the stream."""
    root = root or work_dir(spark, "maintain_order_history")
    run(_events_stream(spark, base, max_files), f"{root}/checkpoint", maintain.order_history_batch(f"{root}/changes"), position=EVENT_POSITION)
    return maintain.read_order_history(spark, f"{root}/changes", read_table(spark, base, "order_store"))


def paid_totals_by_nation(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Payments on the stream by nation and market segment of their customers.

    Totals are stored by customer, so a customer that moves takes its payments along.
    """
    root = root or work_dir(spark, "paid_totals_by_nation")
    run(_events_stream(spark, base, max_files), f"{root}/checkpoint", maintain.customer_totals_batch(f"{root}/partials"), position=EVENT_POSITION)
    totals = maintain.merge_totals(read_parts(spark, f"{root}/partials"))
    return totals_by_nation(totals, read_table(spark, base, "customer"), read_table(spark, base, "nation"))


def payments_held_back(spark: SparkSession, base: str, limit: float = LIMIT, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Partners' payments whose amount a stream cannot hold exactly, with the reason."""
    root = root or work_dir(spark, "payments_held_back")
    found = held_back(stream_table(spark, base, "partner_events", max_files), limit)
    run(found, f"{root}/checkpoint", folder_sink(f"{root}/out"), position=["offset"])
    return spark.read.parquet(f"{root}/out").drop("batch_id")


def unpaid_order_alerts(
    spark: SparkSession, base: str, wait_seconds: float = 1800, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Orders neither paid nor cancelled within ``wait_seconds`` of their creation, each raised once."""
    root = root or work_dir(spark, "unpaid_order_alerts")
    steps = deadlines.order_steps(_events_stream(spark, base, max_files))
    run(steps, f"{root}/checkpoint", deadlines.alerts_batch(root, f"{root}/checkpoint/orders", wait_seconds))
    return deadlines.read_alerts(spark, root)


def _run_groups(spark, base, root, groups, max_files):
    await_all([consumers.run_log_consumer(_events_stream(spark, base, max_files), root, g, wait=False) for g in groups])
    frames = [spark.read.parquet(consumers.group_paths(root, g)[1]).drop("batch_id") for g in groups]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def log_consumer_groups(
    spark: SparkSession, base: str, groups=DEFAULT_GROUPS, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Two logging consumer groups, each reading the whole topic independently."""
    root = root or work_dir(spark, "log_consumer_groups")
    return _run_groups(spark, base, root, groups, max_files)


def committed_positions(
    spark: SparkSession, base: str, groups=DEFAULT_GROUPS, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Committed position (next offset) and messages handled per group and partition."""
    root = root or work_dir(spark, "committed_positions")
    return consumers.committed_positions(_run_groups(spark, base, root, groups, max_files))


def retry_dead_letter_consumer(
    spark: SparkSession,
    base: str,
    handler: Handler = fail_cancelled,
    attempts: int = 3,
    backoff: float = 1.0,
    root: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Manual-commit consumer with retries and a dead-letter output."""
    root = root or work_dir(spark, "retry_dead_letter_consumer")
    cat = load_catalogue(spark, base)
    subject = f"{schemas.INPUT_TOPIC}-value"
    consumers.run_retry_consumer(
        _events_stream(spark, base, max_files), root, cat.texts[subject], cat.schema_id(subject), handler, attempts, backoff
    )
    return spark.read.parquet(consumers.group_paths(root, "orders-retry")[1]).drop("batch_id")


def batch_load_events(
    spark: SparkSession, base: str, batch_size: int = 50, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Input events appended to a table in load batches of at most ``batch_size`` rows."""
    root = root or work_dir(spark, "batch_load_events")
    consumers.run_batch_loader(_events_stream(spark, base, max_files), root, batch_size)
    return spark.read.parquet(consumers.group_paths(root, "orders-loader")[1]).select("partition", "offset", "event_id", "batch")


def stream_order_outputs(
    spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The stream app: transformed events, running totals and trailing 60-second
    sums written to their topic folders; returns one row per emitted record."""
    root = root or work_dir(spark, "stream_order_outputs")
    cat = load_catalogue(spark, base)
    apps.run_stream_app(_events_stream(spark, base, max_files), root, cat, clock=F.lit(clock).cast("timestamp_ntz"))
    cols = ["topic", "partition", "offset", "key", "value"]
    transformed = spark.read.parquet(f"{root}/records_transformed").select(*cols)
    state = keep_latest(spark.read.parquet(f"{root}/records_state"), ["topic", "partition", "offset"], ["batch_id"], ["key", "value"])
    return transformed.unionByName(state.select(*cols))


def load_analytics_tables(
    spark: SparkSession, base: str, clock: str = DEFAULT_CLOCK, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The sink: every output-topic message loaded into its table or dead-lettered."""
    root = root or work_dir(spark, "load_analytics_tables")
    cat = load_catalogue(spark, base)
    msgs = stream_topic_messages(spark, base, max_files)
    apps.run_sink(msgs, root, cat, clock=F.lit(clock).cast("timestamp_ntz"))
    return spark.read.parquet(f"{root}/outcomes").drop("batch_id")


def publish_order_events(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """The producer: every change enveloped, validated and published keyed by order."""
    root = root or work_dir(spark, "publish_order_events")
    cat = load_catalogue(spark, base)
    changes = stream_table(spark, base, "order_changes", max_files)
    apps.run_producer(changes, root, cat)
    return spark.read.parquet(f"{root}/published").drop("batch_id")
