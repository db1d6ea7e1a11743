"""Loading dead letters into the tables they were meant for, after a schema fix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import month_key
from ordertide.operators.loading import flatten_totals, flatten_transformed, flatten_windows
from ordertide.operators.replay import REPLAYED, decode_letters, letter_outcomes
from ordertide.session import work_dir
from ordertide.sources.loaded import stored_rows
from ordertide.sources.storage import publish_version
from ordertide.streaming.runner import write_batch

FLATTEN = {"orders_raw": flatten_transformed, "customer_totals": flatten_totals, "order_windows": flatten_windows}


def replay_letters(letters: DataFrame, catalogue_rows, root: str, clock=None) -> DataFrame:
    """Load the letters that now decode, set the others aside again, and return the outcome of each.

    Letters go to ``<root>/tables``, the tables that the sink loads. The
    tables themselves tell which letters they already hold, so a replay that
    failed half-way or is run again loads none twice. Batches of letters are
    numbered below 0, where the sink never writes. Letters that stay dead are
    the current version of ``<root>/orders-dlq-left``, with key, value and headers as they were.
    """
    spark, tables = letters.sparkSession, f"{root}/tables"
    path = work_dir(spark, "letters")
    decode_letters(letters, catalogue_rows).write.parquet(path)
    decoded = spark.read.parquet(path)
    outcomes = letter_outcomes(decoded)
    for name, flatten in FLATTEN.items():
        stored = stored_rows(spark, tables, name)
        batch = min(0, stored.agg(F.min("batch_id")).first()[0] or 0) - 1
        held = stored.filter(F.col("partition") == REPLAYED).select("offset")
        loads = outcomes.filter(F.col("target") == name).select("offset").join(held, "offset", "left_anti")
        rows = flatten(decoded.join(loads, "offset", "left_semi"), clock).withColumn("month", month_key("timestamp"))
        if not rows.isEmpty():
            write_batch(rows, f"{tables}/{name}", batch, ["month"])
    left = decoded.join(outcomes.filter("error is not null").select("offset", F.col("error").alias("reason")), "offset")
    publish_version(spark, left.select("offset", "timestamp", "key", "value", "headers", "reason"), f"{root}/orders-dlq-left")
    return outcomes
