"""Running streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordertide.streaming.seen import each_once


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output under ``root``."""
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt.

    A batch replayed after a failure has the same id and the same input, so
    overwriting its folder leaves the table as if it had run once.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(batch_path(root, batch_id))


def folder_sink(root: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that stores each batch under ``root``."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id, partition_by)

    return sink


def run(
    df: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    name: str | None = None,
    wait: bool = True,
    position: Sequence[str] | None = None,
) -> StreamingQuery:
    """Start ``df`` with ``batch_fn`` as its ``foreachBatch`` sink.

    With ``available_now`` the query processes everything present and stops
    (the batch-style run used by checked jobs and backfills); otherwise it
    keeps running on a processing-time trigger and the caller manages it.
    ``wait=False`` returns at once so several queries can run side by side;
    pass them to :func:`await_all`.  ``position`` names the columns that identify
    a message: each message then reaches ``batch_fn`` once, though copies land.
    What has been seen is kept in the checkpoint's folder.
    """
    if position:
        batch_fn = each_once(batch_fn, f"{checkpoint}/seen", position)
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).foreachBatch(batch_fn)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now and wait:
        await_all([q])
    return q


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` and surface any failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All stored micro-batches under ``root`` (``batch_id`` is a column)."""
    return spark.read.parquet(root)
