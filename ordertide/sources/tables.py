"""Reading the shop's tables.

Every table lives as ``<name>.parquet`` inside a folder.  Readers declare the
schema where one is fixed, so nothing is inferred and a bad file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide import schemas
from ordertide.session import table_glob

DECLARED = {
    "order_events": schemas.ORDER_EVENTS,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "order_changes": schemas.ORDER_CHANGES,
    "order_store": schemas.ORDER_STORE,
    "partner_events": schemas.PARTNER_EVENTS,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_glob(base, name))


# Upper bound of one micro-batch's input unless a file count is given: a
# backlog is read in bounded batches, so per-batch work (and any one
# customer's share of it) never grows with the backlog.
DEFAULT_TRIGGER_BYTES = 256 * 1024 * 1024


def limit_trigger(reader, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None):
    """Bound each micro-batch by files or, by default, by bytes."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger or DEFAULT_TRIGGER_BYTES))


def stream_table(
    spark: SparkSession,
    base: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name``: every file of the table, oldest first.

    The table's files are matched by name, so a folder may hold several tables
    and new files of the same table are picked up as they land.
    """
    reader = limit_trigger(spark.readStream.schema(DECLARED[name]), max_files_per_trigger, max_bytes_per_trigger)
    return reader.parquet(table_glob(base, name))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a database table through JDBC as it is."""
    return spark.read.jdbc(url, table, properties=properties or {})
