"""Shared steps of the corpus operators: work tables, text columns, sorted groups, components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.session import work_dir


def stash(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only, and Spark plans with true sizes.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def map_texts(df: DataFrame, rows: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``rows`` turns up to 1,000 rows of ``df`` at a time into the columns of ``schema``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                yield pa.RecordBatch.from_pydict(rows(batch.slice(start, 1000)), schema=arrow_schema)

    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(run, spark_schema)


def map_groups(df: DataFrame, key: str, rows: Callable[[pa.Table], dict | pa.Table], schema: str) -> DataFrame:
    """Call ``rows`` once for all rows of each value of the whole-number column ``key``.

    Rows are dealt out and sorted by key in the JVM and streamed through
    Python, so many small groups cost one call of the worker per batch and
    only the group at hand is held.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def record(held: list[pa.RecordBatch]) -> pa.Table:
        made = rows(pa.Table.from_batches(held))
        return made if isinstance(made, pa.Table) else pa.Table.from_pydict(made, schema=arrow_schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            done, start = [], 0
            if held and held[-1].column(key)[0].as_py() != keys[0]:
                done, held = [record(held)], []
            for cut in np.flatnonzero(keys[1:] != keys[:-1]) + 1:
                done.append(record([*held, batch.slice(start, cut - start)]))
                held, start = [], cut
            held.append(batch.slice(start))
            if done:
                yield from pa.concat_tables(done).combine_chunks().to_batches()
        if held:
            yield from record(held).to_batches()

    # A window must find each key's rows together and in order. A repartition()
    # need not last: Spark drops it when a join below has dealt out by the same
    # key, and may then turn that join into a broadcast.
    together = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn(free_name(df, "row_in_group"), together).mapInArrow(run, spark_schema)


def deal_pairs_of_blocks(df: DataFrame, key: str, size: str, limit: int, spread: str) -> DataFrame:
    """Split groups of over ``limit`` rows so that any two rows still meet in one group.

    A large group is cut into blocks by the hash of ``spread``; each pair of
    blocks becomes a group of its own. Smaller groups stay as they are.
    """
    blocks = F.ceil(2 * F.col(size) / limit).cast("int")
    block = F.pmod(F.xxhash64(spread), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.xxhash64(F.col(key), F.least(block, other), F.greatest(block, other)),
    )
    return df.withColumn(key, F.explode(F.when(F.col(size) <= limit, F.array(key)).otherwise(pairs)))


def linked(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` members the first member of its component.

    ``similar(i, rest)`` says which of ``rest`` are linked to ``i``. Members
    found leave the search at once, so a tight group takes few comparisons.
    """
    root, rest = np.arange(count), np.arange(count)
    while rest.size:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and rest.size:
            hit = similar(queue.pop(), rest)
            found = rest[hit]
            root[found] = first
            queue.extend(found)
            rest = rest[~hit]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of the graph with the edges (src, dst); component: its smallest node.

    Each round takes the smallest label next to a node and then that label's
    own label, so long chains shrink fast. Labels are written between rounds.
    """
    ends = [(a, b) for a in ("src", "dst") for b in ("src", "dst")]
    both = F.explode(F.array(*(F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in ends)))
    both = stash(edges.select(both.alias("x")).select("x.*").distinct(), "edges")
    labels = stash(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("component").alias("low"),
            F.min(F.when(F.col("src") == F.col("dst"), F.col("component"))).alias("old"),
        )
        jump = labels.select(F.col("node").alias("low"), "component")
        step = stash(near.join(jump, "low").select(F.col("src").alias("node"), "component", "old"), "labels")
        labels = step.select("node", "component")
        if step.filter("component <> old").isEmpty():
            return labels
