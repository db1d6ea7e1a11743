"""Broken keys, lengths, times and amounts keep their content and harm no other row."""

import json

import pyarrow as pa
from pyspark.sql import functions as F
from ordertide.functions.money import round_half_away
from ordertide.functions.times import parse_time
from ordertide.sources.avro import catalogue_from_rows, decode_bodies, encode_or_keep, encode_records, leaves
from ordertide.sources.topics import write_topic

TEXT = '{"type": "record", "name": "R", "fields": [{"name": "s", "type": "string"}, {"name": "x", "type": "double"}]}'


def varint(value: int) -> bytes:
    out, value = b"", value << 1
    while value > 127:
        out, value = out + bytes([value & 127 | 128]), value >> 7
    return out + bytes([value])


def test_a_huge_length_spoils_only_its_own_record():
    good = varint(2) + b"ab" + bytes(8)
    columns, reasons = decode_bodies(pa.array([good, varint(2**63 - 1) + b"ab", b"\xff" * 12, good]), leaves(TEXT))
    assert [reason is None for reason in reasons] == [True, False, False, True]
    assert columns["s"].to_pylist() == ["ab", None, None, "ab"]


def test_an_unsupported_schema_leaves_other_subjects_alone():
    union = '{"type": "record", "name": "U", "fields": [{"name": "u", "type": ["null", "string"]}]}'
    rows = [{"subject": s, "version": 1, "schema_id": i, "schema_text": t} for i, (s, t) in enumerate((("a", TEXT), ("b", union)))]
    assert list(catalogue_from_rows(rows).subjects) == ["a"]


def test_nan_is_a_value_and_a_missing_field_keeps_the_record(spark):
    df = spark.createDataFrame([("a", float("nan")), ("b", None), ("c", 1.5)], "s string, x double")
    rows = {row.s: row for row in encode_records(df, TEXT, 7).collect()}
    assert rows["a"].value is not None and rows["a"].error is None
    assert rows["b"].value is None and rows["b"].error == "x"
    kept = {row.s: row for row in encode_or_keep(df, TEXT, 7).collect()}
    assert json.loads(bytes(kept["b"].value)) == {"s": "b"}
    assert kept["c"].value == rows["c"].value


def test_binary_keys_are_written_unchanged(spark, scratch):
    df = spark.createDataFrame([(bytearray(b"\xff\xfe"), 1)], "k binary, n int")
    write_topic(df, f"{scratch}/topic", F.col("k"), 1)
    assert bytes(spark.read.parquet(f"{scratch}/topic").first().key) == b"\xff\xfe"


def test_a_time_ends_where_its_text_ends(spark):
    df = spark.createDataFrame([("2025-01-01T10:00:00",), ("2025-01-01T10:00:00\n",)], "t string")
    assert [row[0] is not None for row in df.select(parse_time("t")).collect()] == [True, False]


def test_amounts_are_rounded_once(spark):
    df = spark.createDataFrame([(1.0049999999,), (1.005,), (-2.675,), (float("nan"),)], "x double")
    assert [row[0] for row in df.select(round_half_away("x")).collect()] == [1.0, 1.01, -2.68, None]
