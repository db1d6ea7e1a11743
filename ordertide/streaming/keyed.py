"""State of Python processors by key, kept as Parquet between micro-batches.

A micro-batch is joined with the stored state of its own keys, and each task
works through its keys in one pass: state comes and goes with the rows, so a
key with few rows costs no calls to a state store. What changed is stored as
the batch's part; parts are merged as they add up. A batch that runs again
starts from the same parts and replaces its own.
"""

from __future__ import annotations

import json
from collections import namedtuple
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.streaming.tiers import add_part, read_first

STORED = {"slot": "long", "until": "long", "version": "long", "state": "string"}
OUTPUT_ROWS = 10_000


class KeyState:
    """State of one key while its rows are handled: a value for each slot; a single value is that of slot 0."""

    def __init__(self, values: dict[int, object]):
        self._values, self.changed = values, set()

    def getValueState(self, name: str, *schema: str) -> KeyState:
        return self

    getMapState = getValueState

    def get(self):
        return self._values.get(0)

    def update(self, value) -> None:
        self.updateValue((0,), value)

    def keys(self) -> Iterator[tuple[int]]:
        return ((slot,) for slot in self._values)

    def getValue(self, slot: tuple[int]):
        return self._values.get(slot[0])

    def updateValue(self, slot: tuple[int], value) -> None:
        self._values[slot[0]] = value
        self.changed.add(slot[0])

    def stored(self) -> Iterator[tuple]:
        """Changed slots, each with the start of the next one."""
        slots = sorted(self._values)
        for slot, until in zip(slots, [*slots[1:], None]):
            if slot in self.changed:
                yield slot, until, json.dumps(self._values[slot], default=str, separators=(",", ":"))


def _merge(parts: DataFrame) -> DataFrame:
    """The newest state of each slot."""
    key = parts.columns[0]
    newest = parts.groupBy(key, "slot").agg(F.max(F.struct("version", "until", "state")).alias("newest"))
    return newest.select(key, "slot", "newest.until", "newest.version", "newest.state")


def _handle_keys(processor, load: Callable, names: list[str], schema: StructType) -> Callable:
    """Function for ``mapInArrow`` over rows in order of their key: first the key, then the columns of :data:`STORED`, then ``names``."""
    arrow_schema, Input = to_arrow_schema(schema), namedtuple("Input", names)
    blank = (None,) * (len(schema) - 4)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for key, group in groupby(rows, itemgetter(0)):
            versions, texts, arrived = {}, {}, []
            for _, slot, _, version, text, *values in group:
                if slot is None:
                    arrived.append(Input._make(values))
                elif version > versions.get(slot, -1):
                    versions[slot], texts[slot] = version, text
            state = KeyState({slot: load(json.loads(text)) for slot, text in texts.items()})
            processor.init(state)
            for row in processor.handleInputRows((key,), iter(arrived), None):
                yield (None,) * 4 + tuple(row)
            for slot, until, text in state.stored():
                yield key, slot, until, text, *blank

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*rows), arrow_schema)], schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in results(batches):
            held.append(row)
            if len(held) == OUTPUT_ROWS:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return run


def each_key(
    processor, key: str, output: str, root: str, handle: Callable[[DataFrame, int], None], load: Callable = lambda value: value, since: str | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that runs ``processor`` over the rows of each ``key`` and passes what it puts out to ``handle``.

    ``processor`` has the methods ``init`` and ``handleInputRows`` of Spark's
    stateful processors, and keeps one value or one map from numbers. Keys are
    text and never null. State is stored under ``root`` as JSON; ``load`` turns
    a parsed value into what the processor stored. With ``since``, a slot holds
    what that column places between its own number and the next one, and the
    slots that end before a batch's first row are not read.
    """

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        names = [name for name in batch.columns if name != key]
        stored = read_first(batch.sparkSession, root, batch_id)
        rows = batch.select(key, *[F.lit(None).cast(kind).alias(name) for name, kind in STORED.items()], *names)
        if stored is not None:
            first = F.min(since) if since else F.lit(None).cast("long")
            firsts = batch.groupBy(key).agg(first.alias("first"))
            stored = stored.join(firsts, key).filter("until is null or until > first").drop("first")
            rows = rows.unionByName(stored, allowMissingColumns=True)
        rows = rows.repartition(key).sortWithinPartitions(key)
        schema = StructType.fromDDL(f"state_key string, slot long, until long, state string, {output}")
        done = rows.mapInArrow(_handle_keys(processor, load, names, schema), schema).persist()
        try:
            handle(done.filter("slot is null").drop("state_key", "slot", "until", "state"), batch_id)
            changed = done.filter("slot is not null").select(F.col("state_key").alias(key), "slot", "until", F.lit(batch_id).cast("long").alias("version"), "state")
            add_part(changed, root, batch_id, _merge)
        finally:
            done.unpersist()

    return batch_fn
