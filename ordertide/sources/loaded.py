"""The analytics tables that the sink loads: reading them, and their upkeep by month.

The sink stores each micro-batch under ``<tables>/<table>/batch_id=<n>/month=<m>``.
Upkeep drops expired rows and merges the others by the table's key. It writes
a month anew only if its rows change, into a folder of its own, and then
records the month in a log; readers take a month from the folder that its
last record names. Stored files are never changed, so a reader that has
begun keeps what it reads, and a run that fails leaves no trace in the log.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions import exact_sum, month_key
from ordertide.operators.compaction import keep_latest, sum_by_key
from ordertide.sources.storage import retention_cutoff, write_monthly

POSITION = ["partition", "offset"]
ARRIVAL = ["_broker_ts", *POSITION]
_PLACED = "partition int, offset long, _broker_ts timestamp_ntz, "


class Loaded(NamedTuple):
    """Columns of a table as stored, its order within a month, and the column that is summed up."""

    columns: str
    sort_by: list[str]
    measure: str


TABLES = {
    "orders_raw": Loaded(
        _PLACED + "event_id string, event_type string, entity_id string, timestamp timestamp_ntz, processed_at timestamp_ntz, "
        "source string, version string, order_id string, customer_id string, amount double, currency string, status string, "
        "_ingested_at timestamp_ntz",
        ["customer_id", "timestamp", "order_id"],
        "amount",
    ),
    "customer_totals": Loaded(
        _PLACED + "customer_id string, total_amount double, currency string, timestamp timestamp_ntz, _updated_at timestamp_ntz",
        ["customer_id", "timestamp"],
        "total_amount",
    ),
    "order_windows": Loaded(
        _PLACED + "customerId string, window string, count long, timestamp timestamp_ntz, _processed_at timestamp_ntz",
        ["window", "timestamp"],
        "count",
    ),
}
LOG = (
    "run long, month int, folder string, loaded long, expired long, kept long, amount double, "
    "oldest timestamp_ntz, first_batch long, last_batch long"
)


def read_if_there(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The Parquet files under ``path``, or no rows when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_rows(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Every row that was ever loaded, with its ``month`` and ``batch_id``."""
    return read_if_there(spark, f"{TABLES[name].columns}, month int, batch_id long", f"{tables}/{name}")


def last_sent(rows: DataFrame) -> DataFrame:
    """One row per message position: a message sent again, corrected, replaces the one before."""
    version = ["_broker_ts", "batch_id"]
    return keep_latest(rows, POSITION, version, [c for c in rows.columns if c not in POSITION])


def read_loaded(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table as loaded, before any upkeep."""
    return last_sent(stored_rows(spark, tables, name))


def _compacted(rows: DataFrame, name: str) -> DataFrame:
    """Rows merged by the table's key: raw events all stay, of totals the last to arrive, counts are summed."""
    if name == "customer_totals":
        key = ["customer_id", "timestamp"]
        return keep_latest(rows, key, ARRIVAL, [c for c in rows.columns if c not in key])
    if name == "order_windows":
        key = ["window", "timestamp"]
        return sum_by_key(rows, key, ["count"], [c for c in rows.columns if c not in (*key, "count")], ARRIVAL)
    return rows


def _log_path(upkeep: str, name: str) -> str:
    return f"{upkeep}/{name}/log"


def _records(spark: SparkSession, upkeep: str, name: str) -> DataFrame:
    """The last record of each month."""
    columns = [x.split()[0] for x in LOG.split(", ")]
    return keep_latest(read_if_there(spark, LOG, _log_path(upkeep, name)), ["month"], ["run"], columns[2:] + ["run"]).select(columns)


def _since(first: int | None, last: int | None) -> Column:
    """Rows of batches outside those already seen; batches below 0 count downwards."""
    return F.lit(True) if last is None else ~F.col("batch_id").between(first, last)


def maintain(spark: SparkSession, tables: str, upkeep: str, name: str, as_of, days: int | None = None) -> list[int]:
    """Expire and merge the rows of one table; returns the months written anew.

    Only months that have new rows, rows replaced by new ones, or rows that
    have expired since are read. ``days`` is the retention, by default the table's own.
    """
    table, cutoff = TABLES[name], retention_cutoff(as_of, schemas.RETENTION_DAYS[name] if days is None else days)
    records = _records(spark, upkeep, name).collect()
    run = 1 + max((x.run for x in records), default=0)
    first, last = min((x.first_batch for x in records), default=None), max((x.last_batch for x in records), default=None)
    stored = stored_rows(spark, tables, name)
    new = stored.filter(_since(first, last))
    span = new.agg(F.min("batch_id"), F.max("batch_id")).first()
    due = {x.month for x in records if x.oldest is not None and x.oldest <= cutoff}
    if span[1] is not None:
        due |= {x.month for x in new.select("month").distinct().collect()}
        replaced = stored.filter(~_since(first, last)).join(new.select(*POSITION).distinct(), POSITION, "left_semi")
        due |= {x.month for x in replaced.select("month").distinct().collect()}
        first, last = min(span[0], span[0] if first is None else first), max(span[1], span[1] if last is None else last)
    if not due:
        return []

    files = stored.filter(F.col("month").isin(*due))
    rows = last_sent(files)
    expired = F.col("timestamp") <= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    kept = _compacted(rows.filter(~expired).drop("month", "batch_id"), name).withColumn("month", month_key("timestamp"))
    before = rows.groupBy("month").agg(F.count("*").alias("loaded"), F.count(F.when(expired, 1)).alias("expired"))
    after = kept.groupBy("month").agg(F.count("*").alias("kept"), exact_sum(table.measure).alias("amount"), F.min("timestamp").alias("oldest"))
    counts = files.groupBy("month").agg(F.count("*").alias("files_rows")).join(before, "month", "left").join(after, "month", "left").collect()

    folder = f"{upkeep}/{name}/run={run}"
    changed = [x.month for x in counts if x.kept != x.files_rows]
    filled = [x.month for x in counts if x.month in changed and x.kept]
    if filled:
        write_monthly(kept.filter(F.col("month").isin(*filled)), folder, "timestamp", table.sort_by, mode="overwrite")
    log = [
        (run, x.month, folder if x.month in changed else None, x.loaded or 0, x.expired or 0, x.kept or 0, x.amount or 0.0, x.oldest, first, last)
        for x in counts
    ]
    spark.createDataFrame(log, LOG).coalesce(1).write.mode("append").parquet(_log_path(upkeep, name))
    return sorted(changed)


def read_maintained(spark: SparkSession, tables: str, upkeep: str, name: str) -> DataFrame:
    """The table after its last upkeep, with the rows loaded since."""
    columns = f"{TABLES[name].columns}, month int"
    records = _records(spark, upkeep, name).collect()
    rewritten = {x.month: x for x in records if x.folder is not None}
    stored = stored_rows(spark, tables, name)
    if rewritten:
        first, last = min(x.first_batch for x in records), max(x.last_batch for x in records)
        stored = stored.filter(~F.col("month").isin(*rewritten) | _since(first, last))
    rows = stored.drop("batch_id")
    for folder in {x.folder for x in rewritten.values() if x.kept}:
        months = [month for month, x in rewritten.items() if x.folder == folder]
        rows = rows.unionByName(spark.read.schema(columns).parquet(folder).filter(F.col("month").isin(*months)))
    return rows


def upkeep_report(spark: SparkSession, upkeep: str) -> DataFrame:
    """Per table and month, from the log: rows loaded, expired and kept, and the sum of what is kept."""
    reports = [
        _records(spark, upkeep, name).select(F.lit(name).alias("table_name"), "month", "loaded", "expired", "kept", "amount") for name in TABLES
    ]
    return reports[0].union(reports[1]).union(reports[2])
