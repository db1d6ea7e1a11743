"""Declared schemas.  Nothing is inferred: streams and decoders use these."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PAYLOAD = StructType(
    [
        StructField("orderId", StringType()),
        StructField("customerId", StringType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("status", StringType()),
    ]
)

# The input topic as landed: the OrderEvent record plus its Kafka position.
ORDER_EVENTS = StructType(
    [
        StructField("eventId", StringType()),
        StructField("eventType", StringType()),
        StructField("entityId", StringType()),
        StructField("timestamp", StringType()),
        StructField("source", StringType()),
        StructField("version", StringType()),
        StructField("payload", PAYLOAD),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("broker_ts", TimestampNTZType()),
    ]
)

# Events of partner shops: the same envelope in a topic of one partition.
PARTNER_EVENTS = StructType([field for field in ORDER_EVENTS.fields if field.name != "partition"])

HEADERS = ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())]))

# Raw messages of any topic, with Kafka's columns.
TOPIC_MESSAGES = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("headers", HEADERS),
    ]
)

ORDER_CHANGES = StructType(
    [
        StructField("seq", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("event_type", StringType()),
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("amount", DoubleType()),
    ]
)

ORDER_STORE = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("status", StringType()),
    ]
)

# Field order of the OrderEvent record; nested fields as payload.<name>.
ORDER_EVENT_FIELDS = [
    "eventId",
    "eventType",
    "entityId",
    "timestamp",
    "source",
    "version",
    "payload.orderId",
    "payload.customerId",
    "payload.amount",
    "payload.currency",
    "payload.status",
]

# Topic names of the pipeline.
INPUT_TOPIC = "orders-events"
TRANSFORMED_TOPIC = "orders-transformed"
TOTALS_TOPIC = "customer-order-totals"
WINDOWS_TOPIC = "orders-windowed-count"
DLQ_TOPIC = "orders-dlq"

# Which table each stream-app output topic loads into.
TOPIC_TABLES = {
    TRANSFORMED_TOPIC: "orders_raw",
    TOTALS_TOPIC: "customer_totals",
    WINDOWS_TOPIC: "order_windows",
}

# Retention of each loaded table, in days.
RETENTION_DAYS = {"orders_raw": 90, "customer_totals": 365, "order_windows": 30}

# The OrderEvent record as an Avro schema (field order is the wire order).
ORDER_EVENT_AVRO = """{
  "type": "record", "name": "OrderEvent",
  "fields": [
    {"name": "eventId", "type": "string"},
    {"name": "eventType", "type": "string"},
    {"name": "entityId", "type": "string"},
    {"name": "timestamp", "type": "string"},
    {"name": "source", "type": "string"},
    {"name": "version", "type": "string"},
    {"name": "payload", "type": {"type": "record", "name": "Payload", "fields": [
      {"name": "orderId", "type": "string"},
      {"name": "customerId", "type": "string"},
      {"name": "amount", "type": "double"},
      {"name": "currency", "type": "string"},
      {"name": "status", "type": "string"}]}}
  ]
}"""
