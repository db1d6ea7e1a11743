import json

import pyarrow as pa

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.operators import loading
from ordertide.plans import topic_jobs
from ordertide.sources import avro
from ordertide.sources.tables import read_table

CUSTOMER_TOTAL = json.dumps({"type": "record", "name": "CustomerTotal", "fields": [
    {"name": "customerId", "type": "string"}, {"name": "totalAmount", "type": "double"},
    {"name": "currency", "type": "string"}, {"name": "timestamp", "type": "string"}]})
WINDOWED_COUNT = json.dumps({"type": "record", "name": "WindowedCount", "fields": [
    {"name": "customerId", "type": "string"}, {"name": "window", "type": "string"},
    {"name": "count", "type": "int"}, {"name": "timestamp", "type": "string"}]})

# Frames worked out by hand from the Avro binary rules: zigzag lengths, little-endian double.
TOTAL_HEX = "00" "00000003" "046331" "0000000000cc7240" "06525542" "26323032342d30312d33315432333a35393a3330"
WINDOW_HEX = "00" "00000004" "046331" "08316d696e" "d804" "26323032342d30312d33315432333a35393a3330"


def _catalogue():
    rows = [
        {"subject": "customer-order-totals-value", "schema_id": 3, "version": 1, "schema_text": CUSTOMER_TOTAL},
        {"subject": "orders-windowed-count-value", "schema_id": 4, "version": 1, "schema_text": WINDOWED_COUNT},
    ]
    return avro.catalogue_from_rows(rows)


def test_encode_matches_wire_vectors(spark):
    t = spark.createDataFrame([("c1", 300.75, "RUB", "2024-01-31T23:59:30")], "customerId string, totalAmount double, currency string, timestamp string")
    w = spark.createDataFrame([("c1", "1min", 300, "2024-01-31T23:59:30")], "customerId string, window string, count int, timestamp string")
    assert avro.encode_records(t, CUSTOMER_TOTAL, 3).first()["value"].hex() == TOTAL_HEX
    assert avro.encode_records(w, WINDOWED_COUNT, 4).first()["value"].hex() == WINDOW_HEX


def test_encode_reports_first_null_field(spark):
    ev = spark.createDataFrame(
        [("e1", "OrderPaid", "o1", "2024-01-01T00:00:00", "s", "1.0", None),
         ("e2", "OrderPaid", "o1", "2024-01-01T00:00:00", "s", "1.0", ("o1", None, 1.0, "RUB", "paid")),
         (None, "OrderPaid", "o1", None, "s", "1.0", ("o1", "c", 1.0, "RUB", "paid"))],
        "eventId string, eventType string, entityId string, timestamp string, source string, version string, "
        "payload struct<orderId:string,customerId:string,amount:double,currency:string,status:string>",
    )
    rows = avro.encode_records(ev, schemas.ORDER_EVENT_AVRO, 1).collect()
    assert [(r["value"], r["error"]) for r in rows] == [(None, "payload"), (None, "payload.customerId"), (None, "eventId")]


def test_decode_vectors_and_corrupt_frames(spark):
    good_t = bytes.fromhex(TOTAL_HEX)
    good_w = bytes.fromhex(WINDOW_HEX)
    msgs = [
        ("customer-order-totals", good_t),
        ("orders-windowed-count", good_w),
        ("customer-order-totals", None),
        ("customer-order-totals", b"\x00\x00"),
        ("customer-order-totals", b"\x01" + good_t[1:]),
        ("customer-order-totals", good_w),  # a valid frame of another topic's schema
        ("customer-order-totals", good_t[:-3]),  # cut-off body
        ("customer-order-totals", good_t + b"\x00"),  # bytes left over
        ("customer-order-totals", b"\x00\x00\x00\x00\x63" + good_t[5:]),  # unknown schema id 99
        ("orders-audit", good_t),  # topic without a subject
    ]
    df = spark.createDataFrame([(t, i, i, v) for i, (t, v) in enumerate(msgs)], "topic string, partition int, offset long, value binary")
    out = avro.decode_records(df, _catalogue()).orderBy("offset").collect()
    assert out[0]["error"] is None and out[0]["rec"]["customer_id"] == "c1" and out[0]["rec"]["total_amount"] == 300.75
    assert out[1]["error"] is None and out[1]["rec"]["count"] == 300 and out[1]["rec"]["window"] == "1min"
    for r in out[2:]:
        assert r["error"], r
        assert r["rec"] is None
        assert r["value"] == msgs[r["offset"]][1]


def test_round_trip_of_every_decodable_message(spark, sf001):
    """Re-encoding each decoded record gives back the exact bytes received."""
    cat = avro.load_catalogue(spark, sf001)
    dec = loading.decoded(read_table(spark, sf001, "topic_messages"), cat, loading.EVENT_SUBJECT_ALIASES)
    ok = dec.filter(F.col("error").isNull()).cache()
    assert ok.count() > 0
    for subject, (sid, leaves) in cat.subjects.items():
        topics = [t for t in ["orders-transformed", "customer-order-totals", "orders-windowed-count", "orders-events", "orders-dlq"]
                  if loading.EVENT_SUBJECT_ALIASES.get(t, f"{t}-value") == subject]
        part = ok.filter(F.col("topic").isin(*topics))
        cols = [F.col(f"rec.{avro.column_name(leaf.path)}").alias(f"c{i}") for i, leaf in enumerate(leaves)]
        flat = part.select("value", *cols)
        nested = flat
        for i, leaf in enumerate(leaves):
            nested = nested.withColumnRenamed(f"c{i}", leaf.path.replace(".", "_"))
        # rebuild nested records for encode_records
        tops = {}
        for leaf in leaves:
            head, _, rest = leaf.path.partition(".")
            tops.setdefault(head, []).append((rest, leaf.path.replace(".", "_")))
        exprs = []
        for head, subs in tops.items():
            if subs[0][0]:
                exprs.append(F.struct(*[F.col(c).alias(r) for r, c in subs]).alias(head))
            else:
                exprs.append(F.col(subs[0][1]).alias(head))
        rebuilt = nested.select(F.col("value").alias("orig"), *exprs)
        text = cat.texts[subject]
        again = avro.encode_records(rebuilt, text, sid, value_col="again")
        bad = again.filter(~F.col("again").eqNullSafe(F.col("orig"))).count()
        assert bad == 0, subject


def test_decode_table_has_one_row_per_message(spark, sf001):
    df = topic_jobs.decode_topic_messages(spark, sf001)
    n_unique = read_table(spark, sf001, "topic_messages").dropDuplicates(["topic", "partition", "offset"]).count()
    assert df.count() == n_unique
    bad = df.filter(F.col("error").isNotNull())
    assert bad.filter(F.col("event_id").isNotNull() | F.col("customer_id").isNotNull()).count() == 0
    assert df.filter(F.col("topic") == "orders-audit").filter(F.col("error").isNull()).count() == 0


def test_conservation_of_sink_messages(spark, sf001):
    rec = topic_jobs.reconcile_sink_counts(spark, sf001).collect()
    assert rec and all(r["messages"] == r["loaded"] + r["dead_letters"] for r in rec)
    dlq = topic_jobs.dead_letter_failures(spark, sf001)
    kept = topic_jobs.drop_malformed_messages(spark, sf001)
    total = read_table(spark, sf001, "topic_messages").dropDuplicates(["topic", "partition", "offset"]).count()
    assert dlq.count() + kept.count() == total
    headers = dlq.select(F.col("headers")[0]["key"].alias("k"), F.size("headers").alias("n")).distinct().collect()
    assert [(r["k"], r["n"]) for r in headers] == [("error", 1)]


# Bodies below are random or deliberately corrupted bytes, made up for the test.


record = st.tuples(
    st.text(max_size=12), st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=5), st.text(max_size=30)
)
damage = st.sampled_from(["none", "cut", "extra", "flip", "random"])


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(record, damage, st.integers(0, 255), st.binary(max_size=40)), min_size=1, max_size=25))
def test_vectorised_decoder_matches_row_codec(items):
    fields = avro.leaves(CUSTOMER_TOTAL)
    bodies = []
    for (rec, dmg, byte, junk) in items:
        b = avro.encode_body(list(rec), fields)
        if dmg == "cut" and b:
            b = b[: len(b) // 2]
        elif dmg == "extra":
            b = b + bytes([byte])
        elif dmg == "flip" and b:
            b = bytes([byte]) + b[1:]
        elif dmg == "random":
            b = junk
        bodies.append(b)
    cols, reasons = avro.decode_bodies(pa.array(bodies, type=pa.binary()), fields)
    for i, b in enumerate(bodies):
        try:
            want = avro.decode_body(b, fields)
        except (ValueError, UnicodeDecodeError):
            want = None
        if want is None:
            assert reasons[i] is not None, (i, b)
            assert all(cols[avro.column_name(f.path)][i].as_py() is None for f in fields)
        else:
            assert reasons[i] is None, (i, b, reasons[i])
            got = [cols[avro.column_name(f.path)][i].as_py() for f in fields]
            assert got == want


def test_encoded_events_decode_back_and_agree_with_the_contract_check(spark, sf001):
    from ordertide.plans import event_jobs

    enc = event_jobs.encode_order_events(spark, sf001)
    src = read_table(spark, sf001, "order_events").dropDuplicates(["partition", "offset"])
    flags = event_jobs.check_event_contract(spark, sf001)
    rows = enc.join(src, ["partition", "offset"]).join(flags, ["partition", "offset"]).collect()
    fields = avro.leaves(schemas.ORDER_EVENT_AVRO)
    assert len(rows) == src.count()
    for r in rows:
        if r["value"] is None:
            assert not r["valid"] and r["error"] == r["missing"][0]
            continue
        assert r["valid"] and r["error"] is None
        assert r["value"][:5] == b"\x00\x00\x00\x00\x01"
        got = avro.decode_body(r["value"][5:], fields)
        p = r["payload"]
        want = [r["eventId"], r["eventType"], r["entityId"], r["timestamp"], r["source"], r["version"],
                p["orderId"], p["customerId"], p["amount"], p["currency"], p["status"]]
        assert got == want
