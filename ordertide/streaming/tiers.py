"""Partial results of micro-batches, merged on disk as they add up.

Every batch stores its part. When eight parts of a tier are complete they are
merged into one of the next tier, so n batches are read from a number of
folders that grows with the logarithm of n. Which folders these are follows
from n alone, and a batch that runs again writes the same folders again, so it
counts once. Merged parts are kept as well; every tier adds at most the size
of the first.

Batches are numbered from 0 without gaps, as Spark numbers them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources.loaded import read_if_there

FAN_IN = 8
Merge = Callable[[DataFrame], DataFrame]


def folders(root: str, batches: int) -> Iterator[str]:
    """Folders that together hold the first ``batches`` batches, each in the highest tier there is."""
    first, tier = 0, batches.bit_length() // 3
    while first < batches:
        while first + FAN_IN**tier > batches:
            tier -= 1
        yield f"{root}/tier={tier}/first={first}"
        first += FAN_IN**tier


def read_first(spark: SparkSession, root: str, batches: int) -> DataFrame | None:
    """Parts of the first ``batches`` batches, still to be merged; None for no batches."""
    return spark.read.parquet(*folders(root, batches)) if batches else None


def add_part(part: DataFrame, root: str, batch_id: int, merge: Merge) -> None:
    """Store the part of a batch and merge the tiers that it completes.

    ``merge`` takes parts and returns one of the same columns.
    """
    spark, done = part.sparkSession, batch_id + 1
    part.write.mode("overwrite").parquet(f"{root}/tier=0/first={batch_id}")
    tier = 1
    while done % FAN_IN**tier == 0:
        first = done - FAN_IN**tier
        below = [f"{root}/tier={tier - 1}/first={x}" for x in range(first, done, FAN_IN ** (tier - 1))]
        merge(spark.read.parquet(*below)).write.mode("overwrite").parquet(f"{root}/tier={tier}/first={first}")
        tier += 1
    # readers count a batch once this is there
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{root}/done/batch={batch_id}")


def read_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parts of all batches so far, still to be merged."""
    names = read_if_there(spark, "id long", f"{root}/done").inputFiles()
    last = max((int(re.search(r"/batch=(\d+)/", name)[1]) for name in names), default=None)
    if last is None:
        raise ValueError(f"no batch has been stored under {root}")
    return read_first(spark, root, last + 1)
