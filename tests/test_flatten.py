"""Decode and flatten of the output topics against plain Python over the raw
messages: the row codec, ``datetime.fromisoformat`` and the loader's rules."""

import datetime as dt
import re

import pyarrow.parquet as pq

from ordertide.plans import topic_jobs
from ordertide.plans.event_jobs import DEFAULT_CLOCK
from ordertide.sources import avro

ISO = re.compile(r"\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?")


def _parse_ms(text):
    if text is None or not ISO.fullmatch(text):
        return None
    wall = re.sub(r"(Z|[+-]\d{2}:\d{2})$", "", text)
    try:
        t = dt.datetime.fromisoformat(wall)
    except ValueError:
        return None
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def _expected(base, topic, fields_of):
    subjects = {r["subject"]: r for r in pq.read_table(f"{base}/schema_subjects.parquet").to_pylist()}
    sub = subjects[f"{topic}-value"]
    leaves = avro.leaves(sub["schema_text"])
    seen, out = set(), []
    for m in pq.read_table(f"{base}/topic_messages.parquet").to_pylist():
        if m["topic"] != topic or (m["partition"], m["offset"]) in seen:
            continue
        seen.add((m["partition"], m["offset"]))
        v = m["value"]
        if v is None or len(v) < 5 or v[0] != 0 or int.from_bytes(v[1:5], "big") != sub["schema_id"]:
            continue
        try:
            rec = dict(zip([leaf.path for leaf in leaves], avro.decode_body(v[5:], leaves)))
        except (ValueError, UnicodeDecodeError):
            continue
        row = fields_of(m, rec)
        if row is not None:
            out.append(row)
    return sorted(out, key=repr)


def test_flatten_customer_totals(spark, sf001):
    clock = dt.datetime.fromisoformat(DEFAULT_CLOCK)

    def fields(m, rec):
        ts = _parse_ms(rec["timestamp"])
        if ts is None:
            return None
        return (m["partition"], m["offset"], rec["customerId"], rec["totalAmount"], rec["currency"], ts, clock)

    want = _expected(sf001, "customer-order-totals", fields)
    got = sorted((tuple(r) for r in topic_jobs.flatten_customer_totals(spark, sf001).collect()), key=repr)
    assert got == want and want


def test_flatten_window_counts(spark, sf001):
    clock = dt.datetime.fromisoformat(DEFAULT_CLOCK)

    def fields(m, rec):
        ts = _parse_ms(rec["timestamp"])
        if ts is None or rec["count"] < 0:
            return None
        return (m["partition"], m["offset"], rec["customerId"], rec["window"], rec["count"], ts, clock)

    want = _expected(sf001, "orders-windowed-count", fields)
    got = sorted((tuple(r) for r in topic_jobs.flatten_window_counts(spark, sf001).collect()), key=repr)
    assert got == want and want


def test_flatten_transformed_events(spark, sf001):
    clock = dt.datetime.fromisoformat(DEFAULT_CLOCK)

    def fields(m, rec):
        ts, pa = _parse_ms(rec["timestamp"]), _parse_ms(rec["processedAt"])
        if ts is None or pa is None:
            return None
        return (m["partition"], m["offset"], rec["eventId"], rec["eventType"], rec["entityId"], ts, pa,
                rec["source"], rec["version"], rec["payload.orderId"], rec["payload.customerId"],
                rec["payload.amount"], rec["payload.currency"], rec["payload.status"], clock)

    want = _expected(sf001, "orders-transformed", fields)
    got = sorted((tuple(r) for r in topic_jobs.flatten_transformed_events(spark, sf001).collect()), key=repr)
    assert got == want and want


def test_decode_topic_messages(spark, sf001):
    subjects = {r["subject"]: r for r in pq.read_table(f"{sf001}/schema_subjects.parquet").to_pylist()}
    alias = {"orders-events": "orders-events-value", "orders-dlq": "orders-events-value"}
    want, seen = [], set()
    for m in pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist():
        pos = (m["topic"], m["partition"], m["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        sub = subjects.get(alias.get(m["topic"], f"{m['topic']}-value"))
        v, rec = m["value"], None
        if sub and v is not None and len(v) >= 5 and v[0] == 0 and int.from_bytes(v[1:5], "big") == sub["schema_id"]:
            leaves = avro.leaves(sub["schema_text"])
            try:
                rec = {leaf.path.split(".")[-1]: x for leaf, x in zip(leaves, avro.decode_body(v[5:], leaves))}
            except (ValueError, UnicodeDecodeError):
                rec = None
        if rec is None:
            want.append((*pos, v, None, None, None, None, None, None, None, False))
        else:
            amount = rec.get("amount", rec.get("totalAmount"))
            want.append((*pos, v, rec.get("eventId"), rec.get("eventType"), rec.get("orderId"), rec.get("customerId"),
                         amount, rec.get("count"), rec.get("timestamp"), True))
    got = [(*r[:11], r["error"] is None) for r in topic_jobs.decode_topic_messages(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_dead_letters_are_exactly_the_failed_messages(spark, sf001):
    from pyspark.sql import functions as F

    dec = topic_jobs.decode_topic_messages(spark, sf001).filter(F.col("error").isNotNull())
    raw = spark.read.parquet(f"{sf001}/topic_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    want = dec.select("topic", "partition", "offset").join(raw, ["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", "key", "value"
    )
    got = topic_jobs.dead_letter_failures(spark, sf001).select("src_topic", "src_partition", "src_offset", "key", "value")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sink_loads_what_the_flatteners_produce(spark, sf001):
    loaded = {}
    for r in topic_jobs.reconcile_sink_counts(spark, sf001).collect():
        loaded[r["topic"]] = loaded.get(r["topic"], 0) + r["loaded"]
    assert loaded["orders-transformed"] == topic_jobs.flatten_transformed_events(spark, sf001).count()
    assert loaded["customer-order-totals"] == topic_jobs.flatten_customer_totals(spark, sf001).count()
    assert loaded["orders-windowed-count"] == topic_jobs.flatten_window_counts(spark, sf001).count()
