"""Serializing events to keyed JSON messages and deserializing messages into typed events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import all_not_null, evaluate_once
from clickloom.functions.json_text import (
    as_integer,
    as_text,
    to_json_object,
    parse_fields,
)
from clickloom.functions.times import parse_timestamp, utc_date
from clickloom.sources.tables import INTERACTION_COLUMNS, INTERACTIONS

EVENT_FIELDS = ("event_id", *INTERACTION_COLUMNS, "device", "country", "session_id")

# Fields required by the per-user activity features, which do not use the item.
ACTIVITY_FIELDS = ("user_id", "event_type", "event_time")

POSITION_COLUMNS = ("msg_partition", "msg_offset")
POSITION_SCHEMA = "msg_partition int, msg_offset bigint"
REJECTED_SCHEMA = f"{POSITION_SCHEMA}, reason string, msg_value binary"
VALID_SCHEMA = f"{POSITION_SCHEMA}, {INTERACTIONS.schema}, event_date date"

TOPIC_PARTITIONS = 3

_ID_FIELDS = ("user_id", "item_id")


def encode(
    events: DataFrame, topic: str, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Encode each event as a message, keyed by user so a user's events share a topic partition.

    ``arrival_no`` becomes the offset, which preserves ordering without a sort. Events with a null
    user are distributed across all partitions.
    """
    key = F.col("user_id").cast("string").cast("binary")
    fields = [
        F.col(name).alias("timestamp" if name == "event_time" else name)
        for name in EVENT_FIELDS
    ]
    partition_hash = F.coalesce(F.crc32(key), F.xxhash64("arrival_no"))
    return events.select(
        key.alias("msg_key"),
        to_json_object(*fields).cast("binary").alias("msg_value"),
        F.lit(topic).alias("topic"),
        F.pmod(partition_hash, F.lit(num_partitions))
        .cast("int")
        .alias("msg_partition"),
        F.col("arrival_no").alias("msg_offset"),
        F.current_timestamp().alias("msg_time"),
    )


def decode(messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Add the requested event fields and ``is_object`` to a batch or streaming DataFrame.

    Malformed messages are kept and never raise. If the payload is not a JSON object in valid
    UTF-8, all fields are null. A missing or invalid field is null without affecting the others.
    """
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    json_fields = [*fields, "timestamp"] if "event_time" in fields else fields
    parsed = messages.select("*", evaluate_once(_body=parse_fields(text, json_fields)))
    body = F.col("_body")
    values = {name: _field_value(body, name) for name in fields}
    return parsed.select(
        *messages.columns, evaluate_once(is_object=body.isNotNull(), **values)
    )


def _field_value(body: Column, name: str) -> Column:
    if name == "event_time":
        # Producers use either name for this field.
        return parse_timestamp(F.coalesce(body["event_time"], body["timestamp"]))
    return as_integer(body[name]) if name in _ID_FIELDS else as_text(body[name])


def rejection_reason(required_fields: Sequence[str]) -> Column:
    """Return a decoded message's first validation error, or null if it has all required fields."""
    reason = (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(~F.is_valid_utf8(F.col("msg_value").cast("string")), "not_utf8")
        .when(~F.col("is_object"), "not_json_object")
    )
    for name in required_fields:
        reason = reason.when(F.col(name).isNull(), f"bad_{name}")
    return F.when(~all_not_null(required_fields), reason)


def parse_raw_interactions(messages: DataFrame) -> DataFrame:
    """Parse one interaction per message, with nulls for fields that cannot be parsed."""
    return decode(messages, INTERACTION_COLUMNS).select(*INTERACTION_COLUMNS)


def parse_valid_interactions(messages: DataFrame) -> DataFrame:
    """Parse messages and keep complete interactions, with their partition, offset and UTC date."""
    return (
        decode(messages, INTERACTION_COLUMNS)
        .where(all_not_null(INTERACTION_COLUMNS))
        .select(
            *POSITION_COLUMNS,
            *INTERACTION_COLUMNS,
            utc_date("event_time").alias("event_date"),
        )
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return messages dropped by ``parse_valid_interactions``, with the reason and raw payload."""
    return (
        decode(messages, INTERACTION_COLUMNS)
        .where(~all_not_null(INTERACTION_COLUMNS))
        .select(
            *POSITION_COLUMNS,
            rejection_reason(INTERACTION_COLUMNS).alias("reason"),
            "msg_value",
        )
    )


def decode_activity(messages: DataFrame) -> DataFrame:
    """Decode activity fields. Only invalid messages get a ``reason`` and keep their raw payload."""
    return decode(messages, ACTIVITY_FIELDS).select(
        *POSITION_COLUMNS,
        "msg_time",
        *ACTIVITY_FIELDS,
        rejection_reason(ACTIVITY_FIELDS).alias("reason"),
        F.when(~all_not_null(ACTIVITY_FIELDS), F.col("msg_value")).alias("msg_value"),
    )


def filter_valid_activity(decoded: DataFrame) -> DataFrame:
    """Keep the rows from ``decode_activity`` with a non-null user, event type and event time."""
    return decoded.where(all_not_null(ACTIVITY_FIELDS)).drop("reason", "msg_value")


def get_skipped_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid rows from ``decode_activity``, with the reason and raw payload."""
    return decoded.where("reason IS NOT NULL").select(
        *POSITION_COLUMNS, "reason", "msg_value"
    )
