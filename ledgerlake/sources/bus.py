"""Parsing of live bookings that arrive as JSON messages on a message bus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.json_fields import (
    SAFE_PAYLOAD_BYTES,
    json_type,
    get_typed_field,
    with_json_object,
)
from ledgerlake.functions.text import null_as_false
from ledgerlake.functions.times import parse_timestamp

# Number of low bits of a message ID that hold the offset; the high bits hold the partition.
_OFFSET_BITS = 48

_FIELDS_COLUMN = "_fields"


def parse_bookings(messages_df: DataFrame) -> DataFrame:
    """Parse each `payload` into typed columns and add `is_malformed`, keeping every message.

    A field that is missing, unparseable or of the wrong JSON type is null; others are unaffected.
    `is_oversized` flags unparsed payloads that may be valid JSON but are too large for Spark.
    """
    exceeds_size_limit = null_as_false(F.octet_length("payload") > SAFE_PAYLOAD_BYTES)
    return (
        with_json_object(messages_df, "payload", _FIELDS_COLUMN)
        .withColumns(
            {
                "is_malformed": F.isnull(_FIELDS_COLUMN),
                "is_oversized": F.isnull(_FIELDS_COLUMN) & exceeds_size_limit,
                "transaction_id": get_typed_field(
                    _FIELDS_COLUMN, "transaction_id", "bigint"
                ),
                "account_id": get_typed_field(_FIELDS_COLUMN, "account_id", "bigint"),
                "event_time": parse_timestamp(
                    get_typed_field(_FIELDS_COLUMN, "event_time", "string")
                ),
                "amount": get_typed_field(_FIELDS_COLUMN, "amount", "double"),
                "merchant": get_typed_field(_FIELDS_COLUMN, "merchant", "string"),
                "channel": get_typed_field(_FIELDS_COLUMN, "channel", "string"),
                "currency": get_typed_field(_FIELDS_COLUMN, "currency", "string"),
                "device_kind": get_typed_field(_FIELDS_COLUMN, "device.kind", "string"),
            }
        )
        .drop(_FIELDS_COLUMN)
    )


def profile_payload_fields(messages_df: DataFrame) -> DataFrame:
    """Return the message count and first/last seen times per top-level field and JSON type.

    Use this to detect schema drift: new fields that may need a column, and type mismatches.
    """
    entries = F.explode(F.col(_FIELDS_COLUMN).cast("map<string, variant>")).alias(
        "field_name", "value"
    )
    return (
        with_json_object(messages_df, "payload", _FIELDS_COLUMN)
        .select("received_at", entries)
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source records to `message_id`, `message_key`, `payload` and `received_at`."""
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return kafka_df.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("received_at"),
    )
