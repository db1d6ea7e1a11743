"""Jobs over the analytics tables: rebuilding them, their upkeep, and the replay of dead letters.

Each job keeps its files under ``root`` (a fresh work folder by default) and
can be run again there: what was done already is not done twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import exact_sum
from ordertide.plans.event_jobs import DEFAULT_CLOCK
from ordertide.plans.storage_jobs import DEFAULT_AS_OF
from ordertide.plans.stream_jobs import load_analytics_tables
from ordertide.session import work_dir
from ordertide.sources.avro import load_catalogue
from ordertide.sources.loaded import TABLES, maintain, read_loaded, upkeep_report
from ordertide.sources.tables import read_table, stream_table
from ordertide.streaming.analytics import read_view, rebuild_analytics
from ordertide.streaming.replays import replay_letters


def _clock(clock: str):
    return F.lit(clock).cast("timestamp_ntz")


def rebuild_analytics_from_changes(
    spark: SparkSession, base: str, root: str | None = None, clock: str = DEFAULT_CLOCK, max_files: int | None = None
) -> DataFrame:
    """All analytics tables from the shop's change log: per table and customer, stored rows and their sum."""
    root = root or work_dir(spark, "rebuild_analytics")
    changes = stream_table(spark, base, "order_changes", max_files)
    rebuild_analytics(changes, root, load_catalogue(spark, base), _clock(clock), max_files)

    def summary(name: str, rows: DataFrame, customer: str, measure: str) -> DataFrame:
        sums = rows.groupBy(F.col(customer).alias("customer_id")).agg(
            F.count("*").alias("stored_rows"), F.coalesce(exact_sum(measure), F.lit(0.0)).alias("amount")
        )
        return sums.select(F.lit(name).alias("table_name"), "customer_id", "stored_rows", "amount")

    tables = f"{root}/tables"
    return (
        summary("orders_raw", read_loaded(spark, tables, "orders_raw"), "customer_id", "amount")
        .union(summary("customer_totals", read_loaded(spark, tables, "customer_totals"), "customer_id", "total_amount"))
        .union(summary("order_windows", read_loaded(spark, tables, "order_windows"), "customerId", "count"))
        .union(summary("top_customers_daily", read_view(spark, root, "top_customers_daily"), "customer_id", "total_spent"))
    )


def maintain_loaded_tables(
    spark: SparkSession, base: str, root: str | None = None, as_of=DEFAULT_AS_OF, clock: str = DEFAULT_CLOCK, max_files: int | None = None
) -> DataFrame:
    """Load the output topics, then expire and merge the stored tables month by month; returns what each month keeps."""
    root = root or work_dir(spark, "maintain_loaded_tables")
    load_analytics_tables(spark, base, clock, root, max_files)
    for name in TABLES:
        maintain(spark, f"{root}/tables", f"{root}/upkeep", name, as_of)
    return upkeep_report(spark, f"{root}/upkeep")


def dead_letter_replay(spark: SparkSession, base: str, root: str | None = None, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Decode the dead letters with the mended schema catalogue and load those that now pass."""
    letters = read_table(spark, base, "dead_letters").dropDuplicates(["offset"])
    fixed = read_table(spark, base, "fixed_schemas").select("schema_id", "subject", "schema_text").distinct().limit(1001).collect()
    if len(fixed) > 1000:
        raise ValueError("a schema catalogue of over 1,000 schemas is not one")
    return replay_letters(letters, fixed, root or work_dir(spark, "dead_letter_replay"), _clock(clock))
