"""Compaction of keyed tables, the way their storage engines merge rows.

* :func:`keep_latest` -- one row per key, the greatest version wins
  (a replacing store);
* :func:`sum_by_key` -- one row per key with measures added, keys whose
  measures all sum to zero vanish (a summing store).

Both are single ``groupBy`` aggregations over a struct ``max``/``min``, so they
combine partially on the map side and a hot key never lands whole in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: list[str], version: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version`` tuple."""
    extra = [v for v in values if v not in version]
    best = F.max(F.struct(*version, *extra)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def sum_by_key(df: DataFrame, keys: list[str], measures: list[str], first_of: list[str], arrival: list[str]) -> DataFrame:
    """One row per ``keys`` with ``measures`` summed and ``first_of`` columns taken
    from the earliest row by ``arrival``; keys whose measures sum to 0 are removed."""
    first = F.min(F.struct(*arrival, *[c for c in first_of if c not in arrival])).alias("_first")
    agg = df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures], first)
    nonzero = None
    for m in measures:
        c = F.col(m) != 0
        nonzero = c if nonzero is None else (nonzero | c)
    return agg.filter(nonzero).select(*keys, *measures, *[F.col(f"_first.{c}").alias(c) for c in first_of])
