"""Jobs over the shop's order table ``order_store`` and the input topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import state
from ordertide.session import work_dir
from ordertide.sources.storage import publish_version, read_current
from ordertide.sources.tables import read_jdbc, read_table


def read_order_store(spark: SparkSession, base: str, jdbc_url: str | None = None, table: str = "orders") -> DataFrame:
    """The shop's order table as stored, texts untouched.

    With ``jdbc_url`` the table is read from the shop's database; otherwise
    from its Parquet export in ``base``.
    """
    if jdbc_url:
        return read_jdbc(spark, jdbc_url, table).select("order_id", "customer_id", "status")
    return read_table(spark, base, "order_store").select("order_id", "customer_id", "status")


def orders_with_status(spark: SparkSession, base: str, status: str = "created", customer: str | None = None) -> DataFrame:
    """Stored orders in ``status`` (exact text), optionally of one customer."""
    return state.orders_with_status(read_table(spark, base, "order_store"), status, customer)


def upsert_order_store(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the events into the order table and publish it as a new version.

    Returns the published version read back.
    """
    merged = state.merge_order_store(read_table(spark, base, "order_store"), read_table(spark, base, "order_events"))
    root = target or work_dir(spark, "order_store")
    publish_version(spark, merged, root)
    return read_current(spark, root)


def open_order_counts(spark: SparkSession, base: str) -> DataFrame:
    """Open orders per customer after merging the events into the order table."""
    merged = state.merge_order_store(read_table(spark, base, "order_store"), read_table(spark, base, "order_events"))
    return state.open_order_counts(merged)


def lifecycle_violations(spark: SparkSession, base: str) -> DataFrame:
    """Payments and cancellations of orders that were not open at that moment."""
    return state.lifecycle_violations(read_table(spark, base, "order_store"), read_table(spark, base, "order_events"))
