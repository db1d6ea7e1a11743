"""Payments by the nation and market segment of their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals_by_nation(totals: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Customers, payments and paid total by (known, nation, segment).

    ``totals`` has one row for each customer: (customer_id, total_units,
    payments). A customer is known when its id is ``customer-`` and a key of
    ``customers``. Payments of unknown ones stay, without nation and segment;
    a customer whose nation is not listed keeps its segment.
    """
    nations = nations.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"))
    known = customers.join(nations, "c_nationkey", "left").select(
        F.concat(F.lit("customer-"), F.col("c_custkey").cast("string")).alias("customer_id"),
        F.lit(True).alias("known"),
        "nation",
        F.col("c_mktsegment").alias("segment"),
    )
    found = totals.join(known, "customer_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    return found.groupBy("known", "nation", "segment").agg(
        F.count("*").alias("customers"),
        F.sum("payments").alias("payments"),
        F.sum("total_units").cast("double").alias("total_amount"),
    )
