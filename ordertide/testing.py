"""Helpers to compare a job's result with a reference SQL query run by DuckDB.

Both sides are normalised to plain Python values (floats rounded to a
relative precision, structs to tuples) and compared as sorted multisets.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import math
import os
from importlib import resources

from pyspark.sql import DataFrame, Row

TABLES = ("order_events", "topic_messages", "schema_subjects", "order_store", "order_changes", "partner_events", "customer", "nation")


def reference_sql(name: str) -> str:
    """Text of the reference SQL shipped beside the jobs, ``plans/<name>.sql``."""
    return resources.files("ordertide.plans").joinpath(f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return resources.files("ordertide.plans").joinpath(f"{name}.sql").is_file()


def duckdb_rows(sql: str, base: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``base`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        elif glob.glob(os.path.join(base, f"{t}-*.parquet")):
            pattern = os.path.join(base, f"{t}-*.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{pattern}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 10) -> list[tuple]:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def compare(df: DataFrame, sql: str, base: str, digits: int = 10) -> list[str]:
    """Differences between a DataFrame and a DuckDB query; empty when equal."""
    cols, ref = duckdb_rows(sql, base)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
        return problems
    got = normalise(df.collect(), digits)
    want = normalise(ref, digits)
    if len(got) != len(want):
        problems.append(f"row count differs: spark {len(got)} vs sql {len(want)}")
    gs, ws = _multiset(got), _multiset(want)
    only_g = [r for r in gs if gs[r] != ws.get(r, 0)]
    only_w = [r for r in ws if ws[r] != gs.get(r, 0)]
    if only_g or only_w:
        problems.append(f"{len(only_g)} spark-only rows e.g. {only_g[:3]}; {len(only_w)} sql-only rows e.g. {only_w[:3]}")
    return problems


def _multiset(rows):
    out: dict = {}
    for r in rows:
        out[r] = out.get(r, 0) + 1
    return out
