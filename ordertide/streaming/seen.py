"""Dropping copies of messages that an earlier micro-batch has handled.

What has been seen is kept as bitmaps: one bit for each message number, one
row for 32,768 numbers of a partition. A row whose numbers have all been seen
holds no bitmap, so for numbers without gaps a few bytes stand for thousands
of messages. Copies are found however late they land.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.streaming.tiers import add_part, read_first

BLOCK = 32768
"""Numbers in one of Spark's bitmaps."""


def _number(name: str) -> Column:
    """Message number; a missing one has a bit of its own, as numbers are never below 0."""
    return F.coalesce(F.col(name).cast("long"), F.lit(-1))


def _full_as_null(bits: Column) -> Column:
    return F.when(F.bitmap_count(bits) < BLOCK, bits)


def positions(messages: DataFrame, position: Sequence[str]) -> DataFrame:
    """Bitmaps of the messages' positions: the last column of ``position`` is the number, those before name its partition."""
    *partition, number = position
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(_number(number)))
    return messages.groupBy(*partition, F.bitmap_bucket_number(_number(number)).alias("block")).agg(_full_as_null(bits).alias("bits"))


def merge_positions(parts: DataFrame) -> DataFrame:
    """One row for each block that ``parts`` tell of."""
    keys = [name for name in parts.columns if name != "bits"]
    return parts.groupBy(*keys).agg(F.when(F.count("*") == F.count("bits"), _full_as_null(F.bitmap_or_agg("bits"))).alias("bits"))


def without_seen(messages: DataFrame, seen: DataFrame, position: Sequence[str]) -> DataFrame:
    """Messages whose position is not in the bitmaps ``seen``; these need not be merged."""
    *partition, number = position
    at = F.bitmap_bit_position(_number(number))
    byte = F.conv(F.hex(F.substring(F.col("seen.bits"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    known = F.col("seen.block") == F.bitmap_bucket_number(_number(number))
    for name in partition:
        known &= F.col(f"seen.{name}").eqNullSafe(F.col(f"new.{name}"))
    return messages.alias("new").join(seen.alias("seen"), known & (F.col("seen.bits").isNull() | (F.getbit(byte, (at % 8).cast("int")) == 1)), "left_anti")


def each_once(handle: Callable[[DataFrame, int], None], root: str, position: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that passes each message to ``handle`` once, whatever copies land.

    A batch that runs again after a failure is compared with the batches
    before it only, and so passes on the same messages.
    """

    def once(batch: DataFrame, batch_id: int) -> None:
        seen = read_first(batch.sparkSession, root, batch_id)
        new = batch.dropDuplicates(list(position))
        new = (new if seen is None else without_seen(new, seen, position)).persist()
        try:
            handle(new, batch_id)
            add_part(positions(new, position), root, batch_id, merge_positions)
        finally:
            new.unpersist()

    return once
