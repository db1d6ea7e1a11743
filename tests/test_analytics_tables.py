"""The analytics tables: rebuilt from the change log, kept up month by month, and filled from dead letters."""

import datetime as dt
import glob
import json
import os
import struct
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ordertide import schemas, testing
from ordertide.plans import analytics_jobs
from ordertide.sources.loaded import TABLES, maintain, read_loaded, read_maintained, upkeep_report
from ordertide.streaming.analytics import read_view
from ordertide.streaming.runner import write_batch


def _files(root: str) -> set[str]:
    return set(glob.glob(f"{root}/**/*.parquet", recursive=True))


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


# ---- rebuilding ----------------------------------------------------------------------


def test_rebuild_equals_sql_however_changes_land(spark, sf001, tmp_path, scratch):
    """Changes land in two files, the later ones first; a rerun adds them, and one more changes nothing."""
    table = pq.read_table(os.path.join(sf001, "order_changes.parquet")).slice(0, 1500).sort_by("seq")
    pq.write_table(pq.read_table(os.path.join(sf001, "schema_subjects.parquet")), tmp_path / "schema_subjects.parquet")
    for name, part in (("order_changes-1", table.slice(700)), ("order_changes-0", table.slice(0, 700))):
        pq.write_table(part, tmp_path / f"{name}.parquet")
        got = analytics_jobs.rebuild_analytics_from_changes(spark, str(tmp_path), root=scratch)
        problems = testing.compare(got, testing.reference_sql("rebuild_analytics_from_changes"), str(tmp_path))
        assert not problems, problems
    before, rows = _files(scratch), _rows(got)
    assert _rows(analytics_jobs.rebuild_analytics_from_changes(spark, str(tmp_path), root=scratch)) == rows
    assert _files(scratch) == before
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert {x.reason for x in rejected.collect()} == {"missing required fields: payload.customerId"}
    events = read_loaded(spark, f"{scratch}/tables", "orders_raw")
    assert read_view(spark, scratch, "orders_by_status_daily").agg({"orders_count": "sum"}).first()[0] == events.count()


# ---- upkeep --------------------------------------------------------------------------

START = dt.datetime(2025, 1, 1)


def _load(spark, tables: str, name: str, batch: int, rows: list[dict]) -> None:
    """Store made-up rows the way the sink does."""
    schema = spark.createDataFrame([], f"{TABLES[name].columns}, month int").schema
    full = [tuple((x | {"month": x["timestamp"].year * 100 + x["timestamp"].month}).get(c) for c in schema.names) for x in rows]
    write_batch(spark.createDataFrame(full, schema), f"{tables}/{name}", batch, ["month"])


def _total(offset: int, customer: str, day: float, amount: float, sent: int = 0) -> dict:
    at = START + dt.timedelta(days=day)
    return {"partition": 0, "offset": offset, "_broker_ts": START + dt.timedelta(seconds=sent), "customer_id": customer, "timestamp": at, "total_amount": amount}


def test_upkeep_reads_and_writes_changed_months_only(spark, scratch):
    tables, upkeep = f"{scratch}/tables", f"{scratch}/upkeep"
    tidy = lambda as_of: maintain(spark, tables, upkeep, "customer_totals", as_of, days=100)
    shown = lambda: sorted((x.customer_id, x.total_amount) for x in read_maintained(spark, tables, upkeep, "customer_totals").collect())
    report = lambda: {x.month: tuple(x)[2:] for x in upkeep_report(spark, upkeep).collect()}

    _load(spark, tables, "customer_totals", 0, [_total(1, "a", 1, 1.0), _total(2, "a", 1, 2.0), _total(3, "b", 40, 3.0)])
    assert tidy("2025-03-01") == [202501]  # two totals of one moment; February stays as it is
    assert shown() == [("a", 2.0), ("b", 3.0)]
    assert report() == {202501: (2, 0, 1, 2.0), 202502: (1, 0, 1, 3.0)}
    before = _files(scratch)
    assert tidy("2025-03-01") == [] and _files(scratch) == before

    # offset 3 is sent again with a time in March: February loses its row
    _load(spark, tables, "customer_totals", 1, [_total(3, "b", 61, 4.0, sent=9), _total(4, "c", 62, 5.0)])
    assert tidy("2025-03-05") == [202502]
    assert shown() == [("a", 2.0), ("b", 4.0), ("c", 5.0)]

    # a letter loaded later is there at once; January expires whole
    _load(spark, tables, "customer_totals", -1, [_total(7, "d", 62, 6.0) | {"partition": -1}])
    assert shown() == [("a", 2.0), ("b", 4.0), ("c", 5.0), ("d", 6.0)]
    assert tidy("2025-04-20") == [202501]
    assert shown() == [("b", 4.0), ("c", 5.0), ("d", 6.0)]
    assert report()[202501] == (2, 2, 0, 0.0)


def test_upkeep_of_loaded_topics(spark, sf001, scratch):
    """Counts and sums of every month against plain loops over the stored rows."""
    got = {tuple(x)[:2]: tuple(x)[2:] for x in analytics_jobs.maintain_loaded_tables(spark, sf001, root=scratch).collect()}
    as_of, want = dt.datetime(2025, 7, 1), {}
    for name, table in TABLES.items():
        months, live = defaultdict(lambda: [0, 0]), {}
        for x in sorted(read_loaded(spark, f"{scratch}/tables", name).collect(), key=lambda x: (x._broker_ts, x.partition, x.offset)):
            expired = x.timestamp + dt.timedelta(days=schemas.RETENTION_DAYS[name]) <= as_of
            months[x.month][0] += 1
            months[x.month][1] += expired
            key = {"orders_raw": (x.partition, x.offset), "customer_totals": (x.month, x["customer_id"] if "customer_id" in x else None, x.timestamp)}
            key = key.get(name) or (x["window"], x.timestamp)
            if not expired:
                add = live.get(key, (0, 0))[1] if name == "order_windows" else 0
                live[key] = (x.month, x[table.measure] + add)
        for month, (loaded, expired) in months.items():
            kept = [amount for m, amount in live.values() if m == month and (amount or name != "order_windows")]
            want[name, month] = (loaded, expired, len(kept), pytest.approx(sum(kept)))
    assert got == want
    before = _files(scratch)
    again = analytics_jobs.maintain_loaded_tables(spark, sf001, root=scratch)
    assert {tuple(x)[:2]: tuple(x)[2:] for x in again.collect()} == want and _files(scratch) == before


# ---- dead letters --------------------------------------------------------------------


def _decode(schema, data: bytes, at: int):
    """(value, next position) of one Avro value, read plainly from its schema."""
    kind = schema["type"] if isinstance(schema, dict) and schema["type"] != "record" else schema
    if isinstance(kind, dict):
        record = {}
        for field in kind["fields"]:
            inner = field["type"] if isinstance(field["type"], dict) else {"type": field["type"]}
            value, at = _decode(inner, data, at)
            record.update(value if isinstance(value, dict) else {field["name"]: value})
        return record, at
    if kind == "double":
        return struct.unpack_from("<d", data, at)[0], at + 8
    number = shift = 0
    while True:
        number |= (data[at] & 127) << shift
        shift, at = shift + 7, at + 1
        if data[at - 1] < 128:
            break
    number = (number >> 1) ^ -(number & 1)
    if kind in ("int", "long"):
        return number, at
    if number < 0 or at + number > len(data):
        raise ValueError("text is cut off")
    return data[at : at + number].decode(), at + number


def _is_time(text: str) -> bool:
    try:
        return len(text) >= 10 and text[4] == "-" and bool(dt.datetime.fromisoformat(text))
    except ValueError:
        return False


def _expected(value: bytes | None, catalogue: dict) -> tuple:
    """(target, customer_id, amount) of a letter."""
    dead = ("dead_letter", None, None)
    if value is None or len(value) < 5 or value[0] != 0 or int.from_bytes(value[1:5], "big") not in catalogue:
        return dead
    subject, schema = catalogue[int.from_bytes(value[1:5], "big")]
    try:
        record, end = _decode(schema, value[5:], 0)
    except (ValueError, IndexError, struct.error):
        return dead
    table = schemas.TOPIC_TABLES.get(subject.removesuffix("-value"))
    if end != len(value) - 5 or table is None or not all(_is_time(record[x]) for x in ("timestamp", "processedAt") if x in record):
        return dead
    amount = record.get("amount", record.get("totalAmount"))
    if table == "order_windows":
        amount = float(int(record["count"]))
    return dead if table == "order_windows" and amount < 0 else (table, record["customerId"], amount)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_each_letter_loads_once(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    got = analytics_jobs.dead_letter_replay(spark, base, root=scratch).collect()
    catalogue = {x["schema_id"]: (x["subject"], json.loads(x["schema_text"])) for x in pq.read_table(f"{base}/fixed_schemas.parquet").to_pylist()}
    letters = {x["offset"]: x["value"] for x in pq.read_table(f"{base}/dead_letters.parquet").to_pylist()}
    assert len(got) == len(letters)
    assert {x.offset: (x.target, x.customer_id, x.amount) for x in got} == {k: _expected(v, catalogue) for k, v in letters.items()}
    assert all((x.error is None) == (x.target != "dead_letter") == (x.ts is not None) for x in got)

    held = lambda: {name: sorted(x.offset for x in read_loaded(spark, f"{scratch}/tables", name).collect()) for name in TABLES}
    assert held() == {name: sorted(x.offset for x in got if x.target == name) for name in TABLES}
    before, loaded = held(), _files(f"{scratch}/tables")
    analytics_jobs.dead_letter_replay(spark, base, root=scratch)
    assert held() == before and _files(f"{scratch}/tables") == loaded
