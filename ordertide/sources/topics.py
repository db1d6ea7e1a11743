"""Topic folders: Kafka topics landed as Parquet, one directory per partition.

Without a broker, a topic is a folder of Parquet files with Kafka's columns
(``key``, ``value``, ``headers``, ...) under ``partition=<n>/``.  On a
cluster with the Kafka connector the same DataFrames go to
``format("kafka")``; the folder form keeps every job runnable and testable
offline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ordertide import schemas
from ordertide.session import table_glob
from ordertide.sources.tables import limit_trigger


def key_partition(key: Column, partitions: int) -> Column:
    """Partition of a message key: equal keys always share a partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def write_topic(
    df: DataFrame,
    path: str,
    key: Column,
    partitions: int = 3,
    order: list[str] | None = None,
    mode: str = "append",
) -> None:
    """Publish rows under ``key`` to the topic folder at ``path``.

    A binary ``key`` stays as it is, any other becomes UTF-8 bytes; each message goes to ``partition=<p>`` with
    ``p`` derived from the key.  Rows are range-partitioned by (partition,
    *order) so each task writes a contiguous slice of one partition, and
    messages keep ``order`` within a partition (hence within a key).
    """
    order = order or []
    if df.select(key).schema[0].dataType != BinaryType():
        key = key.cast("string").cast("binary")
    out = df.withColumn("key", key).withColumn("partition", key_partition(F.col("key"), partitions))
    out = out.repartitionByRange("partition", *order).sortWithinPartitions("partition", *order)
    out.write.mode(mode).partitionBy("partition").parquet(path)


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic folder written by :func:`write_topic`."""
    return spark.read.parquet(path)


def read_topics(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of the named topics (exact names) as one stream or table, each
    tagged with its topic; key, value and headers pass through unchanged."""
    return messages.filter(F.col("topic").isin(*topics)).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "headers"
    )


def stream_topic_messages(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw topic messages as a stream with the declared Kafka columns."""
    reader = limit_trigger(spark.readStream.schema(schemas.TOPIC_MESSAGES), max_files_per_trigger)
    return reader.parquet(table_glob(base, "topic_messages"))
