import datetime as dt

from pyspark.sql import functions as F

from ordertide.functions import iso_text, parse_time, round_half_away, stable_uuid
from ordertide.functions.times import cut_to_millis, epoch_micros, from_epoch_micros, month_key


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_parse_time_accepted_shapes(spark):
    cases = {
        "2024-01-01T10:00:00.123999": dt.datetime(2024, 1, 1, 10, 0, 0, 123999),
        "2024-01-01T10:00:00Z": dt.datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01T10:00:00+03:00": dt.datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01T10:00:00-05:30": dt.datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01 10:05": dt.datetime(2024, 1, 1, 10, 5),
        "2024-01-01T10": dt.datetime(2024, 1, 1, 10),
        "2024-01-01": dt.datetime(2024, 1, 1),
        "2024-01-01T10:00:00.5": dt.datetime(2024, 1, 1, 10, 0, 0, 500000),
    }
    for text, want in cases.items():
        assert _one(spark, parse_time(F.col("x")), text) == want, text


def test_parse_time_rejects(spark):
    for text in ["", " 2024-01-01T10:00:00", "2024-01-01T10:00:00 ", "2024", "n/a", "31.01.2025 10:00",
                 "2025-02-30T10:00:00", "2025-13-01T00:00:00", "2024-01-01T25:00:00", "2024-01-01T10:00:00.1234567", None]:
        assert _one(spark, parse_time(F.col("x")), text) is None, text


def test_parse_time_millis_cuts(spark):
    got = _one(spark, parse_time(F.col("x"), millis=True), "2024-01-01T10:00:00.123999+03:00")
    assert got == dt.datetime(2024, 1, 1, 10, 0, 0, 123000)


def test_iso_text(spark):
    schema = "t timestamp_ntz"
    assert _one(spark, iso_text(F.col("t")), dt.datetime(2024, 1, 31, 23, 59, 30), schema) == "2024-01-31T23:59:30"
    assert _one(spark, iso_text(F.col("t")), dt.datetime(2024, 1, 31, 23, 59, 30, 1200), schema) == "2024-01-31T23:59:30.001200"


def test_epoch_round_trip_and_cuts(spark):
    t = dt.datetime(2025, 3, 1, 12, 34, 56, 789123)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    row = df.select(
        from_epoch_micros(epoch_micros("t")).alias("back"),
        cut_to_millis("t").alias("ms"),
        month_key("t").alias("m"),
    ).first()
    assert row["back"] == t
    assert row["ms"] == dt.datetime(2025, 3, 1, 12, 34, 56, 789000)
    assert row["m"] == 202503


def test_round_half_away(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (100.005,), (1.004,), (None,)], "a double")
    got = [r["r"] for r in df.select(round_half_away("a", 2).alias("r")).collect()]
    assert got == [2.68, -2.68, 100.01, 1.0, None]


def test_stable_uuid_is_deterministic_and_distinct(spark):
    df = spark.range(1000).withColumnRenamed("id", "seq")
    a = [r["u"] for r in df.select(stable_uuid("order-change", "seq").alias("u")).collect()]
    b = [r["u"] for r in df.select(stable_uuid("order-change", "seq").alias("u")).collect()]
    assert a == b
    assert len(set(a)) == 1000
    import re

    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-3[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", u) for u in a)
