"""Dead letters decoded again once the schema catalogue knows their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions import parse_time
from ordertide.operators.loading import load_outcome
from ordertide.sources.avro import Catalogue, body_decoder, framing_error, leaves

REPLAYED = -1
"""Partition of replayed letters in their tables; their offset is that of the letter."""


def schemas_by_id(rows) -> Catalogue:
    """Every schema of the catalogue under its id, older versions included."""
    known = {}
    for row in rows:
        try:
            known[str(row["schema_id"])] = (int(row["schema_id"]), leaves(row["schema_text"]))
        except ValueError:
            continue  # a schema that cannot be read leaves its own messages undecoded
    return Catalogue(known, {str(row["schema_id"]): row["schema_text"] for row in rows})


def decode_letters(letters: DataFrame, rows) -> DataFrame:
    """Letters with ``topic``, decoded record ``rec`` and ``error``, by the schema id that each one names.

    ``rows`` are the rows of the schema catalogue. The topic follows from the
    schema's subject, as the letter no longer says where it came from.
    """
    catalogue = schemas_by_id(rows)
    topics = {int(row["schema_id"]): row["subject"].removesuffix("-value") for row in rows}
    named = F.coalesce(F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("long"), F.lit(-1))
    topic = F.lit(None).cast("string")
    for schema_id, name in topics.items():
        topic = F.when(F.col("schema") == schema_id, F.lit(name)).otherwise(topic)
    framed = letters.withColumn("schema", named).withColumn("topic", topic)
    frame_error = F.coalesce(
        framing_error(F.col("value"), F.col("schema")),
        F.when(F.col("topic").isNull(), F.concat(F.lit("unknown schema id "), F.col("schema").cast("string"))),
        F.when(~F.col("topic").isin(*schemas.TOPIC_TABLES), F.concat(F.lit("no table for topic "), F.col("topic"))),
    )
    framed = framed.withColumn("frame_error", frame_error)
    body = F.when(F.col("frame_error").isNull(), F.expr("substring(value, 6)"))
    decoded = framed.withColumn("decoded", body_decoder(catalogue)(body, F.col("schema")))
    error = F.coalesce("frame_error", "decoded.decode_error")
    fields = [F.col(f"decoded.{field.name}").alias(field.name) for field in catalogue.output_fields()]
    return decoded.withColumn("error", error).withColumn("rec", F.when(F.col("error").isNull(), F.struct(*fields))).select(
        *letters.columns, F.lit(REPLAYED).alias("partition"), "topic", "error", "rec"
    )


def letter_outcomes(decoded: DataFrame) -> DataFrame:
    """Per letter the table it loads into, with its customer, amount and time, or why it stays a dead letter."""
    outcome = load_outcome(decoded, carry=("rec",))
    loads = F.col("error").isNull()
    count = F.col("rec.count").try_cast("long").cast("double")
    amount = (
        F.when(F.col("topic") == schemas.TRANSFORMED_TOPIC, F.col("rec.amount"))
        .when(F.col("topic") == schemas.TOTALS_TOPIC, F.col("rec.total_amount"))
        .otherwise(count)
    )
    return outcome.select(
        "offset",
        "target",
        F.when(loads, F.col("rec.customer_id")).alias("customer_id"),
        F.when(loads, amount).alias("amount"),
        F.when(loads, parse_time("rec.timestamp", millis=True)).alias("ts"),
        "error",
    )
