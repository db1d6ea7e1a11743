"""Dealing documents out to shards in random order, by a two-pass external shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ordertide.llm.frames import free_name, map_groups
from ordertide.session import work_dir

BUCKET_BYTES = 16 << 20
"""Text that one bucket holds on average; a task keeps one bucket in memory."""


def fisher_yates(count: int, seed: int) -> list[int]:
    """A random order of ``count`` rows: each place swaps with one at or before it."""
    order = list(range(count))
    picks = np.random.default_rng(seed).integers(0, np.arange(1, count + 1)) if count else []
    for place in range(count - 1, 0, -1):
        pick = picks[place]
        order[place], order[pick] = order[pick], order[place]
    return order


def shuffle_into_shards(documents: DataFrame, shards: int = 8, seed: int = 17, path: str | None = None) -> DataFrame:
    """Write ``documents`` into ``shards`` folders in random order and return what was written.

    The first pass scatters rows over buckets by a seeded hash; the second
    shuffles each bucket in memory and writes it. Places in the resulting
    order are dealt out in turn, so shards differ by one row at most. Adds
    ``size`` (UTF-8 bytes of the text plus one), ``shard`` and ``slot`` (place
    in the shard, from 0 without gaps), replacing columns of those names; all other columns stay.

    Every row is placed, also those repeated, with null text or null ids. One
    seed gives one order however often tasks are repeated. ``path`` defaults
    to a new folder of the shared checkpoint folder.
    """
    spark = documents.sparkSession
    docs = documents.drop("size", "shard", "slot")
    bucket, before = free_name(docs, "bucket"), free_name(docs, "before")
    docs = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    total = docs.agg(F.sum("size")).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    docs = docs.withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)))

    counts = docs.groupBy(bucket).agg(F.count("*").alias("rows"))
    ahead = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias(before))

    columns = [name for name in docs.columns if name != bucket]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(columns).schema)

    def shuffled(group: pa.Table) -> pa.Table:
        # arrival order differs between runs; start from one that does not
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        order = fisher_yates(len(group), seed + group.column(bucket)[0].as_py())
        place = group.column(before)[0].as_py() + np.arange(len(group))
        out = group.take(pa.array(order)).select(columns)
        return out.append_column("shard", pa.array(place % shards, pa.int32())).append_column("slot", pa.array(place // shards))

    dealt = map_groups(docs.join(offsets, bucket), bucket, shuffled, f"{schema}, shard int, slot long")
    path = path or work_dir(spark, "shards")
    dealt.write.partitionBy("shard").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path)
