"""From the shop's change log to the analytics tables, through the topics.

Producer, stream app and sink run one after the other, each reading the topic
folders that the one before has written. All keep their read positions under
one root, so a later run takes in what is new and otherwise changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions import from_epoch_micros, money
from ordertide.operators.rollups import customer_daily_partials, finish_customer_daily, finish_status_daily, status_daily_partials
from ordertide.sources.avro import Catalogue, decode_records
from ordertide.sources.loaded import read_if_there, read_loaded, stored_rows
from ordertide.sources.storage import publish_version, read_current
from ordertide.sources.tables import limit_trigger
from ordertide.streaming import apps

VIEWS = ("orders_by_status_daily", "top_customers_daily")
_SENT = "key binary, value binary, partition int, batch_id long"


def stream_published(spark: SparkSession, root: str, catalogue: Catalogue, max_files: int | None = None) -> DataFrame:
    """The producer's messages as a stream, in the form of the landed input topic.

    The number of a change is its offset and stands in for the broker's time,
    so events keep the order of the change log whatever file they come from.
    """
    reader = limit_trigger(spark.readStream.schema(f"{_SENT}, src_seq long"), max_files)
    sent = reader.parquet(f"{root}/{schemas.INPUT_TOPIC}").withColumn("topic", F.lit(schemas.INPUT_TOPIC))
    rec = lambda name: F.col(f"rec.{name}")
    payload = F.struct(
        rec("order_id").alias("orderId"), rec("customer_id").alias("customerId"), rec("amount").alias("amount"),
        rec("currency").alias("currency"), rec("status").alias("status"),
    )
    return decode_records(sent, catalogue).select(
        rec("event_id").alias("eventId"),
        rec("event_type").alias("eventType"),
        rec("entity_id").alias("entityId"),
        rec("timestamp").alias("timestamp"),
        rec("source").alias("source"),
        rec("version").alias("version"),
        F.when(F.col("rec").isNotNull(), payload).alias("payload"),
        F.lit(0).alias("partition"),
        F.col("src_seq").alias("offset"),
        from_epoch_micros("src_seq").alias("broker_ts"),
    )


def stream_outputs(spark: SparkSession, root: str, topics=tuple(schemas.TOPIC_TABLES), max_files: int | None = None) -> DataFrame:
    """The stream app's output topics as one stream of raw messages.

    A message has the position of the event it came from. One that was sent
    again, corrected, has the same position and a later time: the number of
    the batch that wrote it stands in for the broker's time.
    """

    def messages(topic: str) -> DataFrame:
        reader = limit_trigger(spark.readStream.schema(f"{_SENT}, src_partition int, src_offset long"), max_files)
        return reader.parquet(f"{root}/{topic}").select(
            F.lit(topic).alias("topic"),
            F.col("src_partition").alias("partition"),
            F.col("src_offset").alias("offset"),
            from_epoch_micros("batch_id").alias("timestamp"),
            "key",
            "value",
            F.lit(None).cast(schemas.HEADERS).alias("headers"),
        )

    return reduce(DataFrame.unionByName, map(messages, topics))


def refresh_views(spark: SparkSession, root: str) -> bool:
    """Bring the two daily views up to date with ``orders_raw``; False if nothing was loaded since."""
    seen = f"{root}/views/refreshed"
    last = stored_rows(spark, f"{root}/tables", "orders_raw").agg(F.max("batch_id").alias("batch"), F.count("*").alias("rows"))
    if last.exceptAll(read_if_there(spark, "batch long, rows long", seen)).isEmpty():
        return False
    facts = read_loaded(spark, f"{root}/tables", "orders_raw").select(
        F.to_date("timestamp").alias("day"),
        F.col("timestamp").alias("event_time"),
        "status",
        "currency",
        "customer_id",
        money("amount").alias("amount"),
    )
    publish_version(spark, finish_status_daily(status_daily_partials(facts)), f"{root}/views/orders_by_status_daily")
    publish_version(spark, finish_customer_daily(customer_daily_partials(facts)), f"{root}/views/top_customers_daily")
    last.coalesce(1).write.mode("append").parquet(seen)
    return True


def read_view(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest version of a daily view."""
    return read_current(spark, f"{root}/views/{name}")


def rebuild_analytics(changes: DataFrame, root: str, catalogue: Catalogue, clock=None, max_files: int | None = None) -> None:
    """Take the stream ``changes`` through producer, stream app and sink, then refresh the daily views.

    Under ``root``: the topic folders, ``rejected`` (changes that break the
    event contract, with the reason), ``tables`` and ``views``.
    """
    spark = changes.sparkSession
    apps.run_producer(changes, root, catalogue)
    apps.run_stream_app(stream_published(spark, root, catalogue, max_files), root, catalogue, clock=clock)
    # a corrected message has the position of the one before it, and must not pass for a copy
    apps.run_sink(stream_outputs(spark, root, max_files=max_files), root, catalogue, clock=clock, position=None)
    refresh_views(spark, root)
