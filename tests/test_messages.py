"""Message encoding and decoding. The malformed payloads here are synthetic test data."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from clickloom.functions.times import parse_timestamp
from clickloom.operators import messages as codec
from clickloom.operators.topic_health import build_delivery_report
from clickloom.queries.topic import publish_events_job
from clickloom.sources.tables import APP_EVENTS
from clickloom.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from tests.building import (
    NOON,
    app_events,
    timestamp_at,
    make_payload,
    make_messages,
    table,
)
from tests.comparing import assert_rows_equal, collect_records, collect_tuples

INVALID_PAYLOADS = [
    b"",
    b"  ",
    b"null",
    b'"text"',
    b'[{"user_id": 1}]',
    b'{"user_id": 1',
    b'{"user_id": 1, "item_id": 2,}',
    b'{"user_id": 1} {"user_id": 2}',
    b'{"user_id": 1}, {"user_id": 2}',
    b'{"user_id": 1}]}',
    b'{"user_id": 1},null]}',
    b'{"user_id": 1},{}]} junk',
    b'],"items":[{"user_id": 1}',
    b'{"user_id": 1},{}],"other":[{}',
    b'{"user_id": 1, 2: 3}',
    b'{"user_id": 1, "extra": 1.}',
    b"{'user_id': 1}",
    b'{"user_id": 01}',
    b'{"user_id": 1, "extra": NaN}',
    b'{"user_id": 1, "device": "line\nbreak"}',
]

TIMESTAMP_CASES = {
    "2025-03-01T12:00:00+00:00": NOON,
    "2025-03-01T12:00:00Z": NOON,
    "2025-03-01T12:00:00": NOON,
    "2025-03-01 12:00:00": NOON,
    "2025-03-01T12:00": NOON,
    "2025-03-01T17:30:00+05:30": NOON,
    "2025-03-01T07:00:00-0500": NOON,
    "20250301T130000+01": NOON,
    "2025-03-01T12:00:00,5Z": timestamp_at(0.5),
    "2025-03-01T12:00:00.000001": timestamp_at(1e-6),
    "2025-03-01T12:00:00.123456789Z": timestamp_at(0.123456),
    "0001-01-01T00:00:00Z": datetime(1, 1, 1, tzinfo=UTC),
    "2025-03-01": None,
    "2025": None,
    "12:00:00": None,
    "2025-02-29T12:00:00Z": None,
    "2025-03-01T25:00:00Z": None,
    "2025-03-01T12:00:00+25:00": None,
    "2025-03-01T12:00:00Z\n": None,
    "now": None,
    "": None,
}


def decode_payloads(spark, payloads, *fields) -> list[tuple]:
    decoded = (
        codec.decode(make_messages(spark, payloads))
        .orderBy("msg_offset")
        .select(*fields)
    )
    return [tuple(record.values()) for record in collect_records(decoded)]


def test_invalid_payloads_decode_to_all_nulls(spark):
    payloads = [None, b'{"user_id": 1, "extra": "\xff"}', *INVALID_PAYLOADS]
    assert decode_payloads(spark, payloads, *codec.EVENT_FIELDS) == [(None,) * 8] * len(
        payloads
    )


def test_non_int64_ids_decode_to_null_without_affecting_other_fields(spark):
    valid_ids = [0, -5, 2**31, 2**63 - 1, -(2**63)]
    invalid_ids = ["7", 7.0, 1e3, 1e300, True, None, [7], {"id": 7}, 2**63, 10**60]
    actual = decode_payloads(
        spark,
        [make_payload(user=value) for value in valid_ids + invalid_ids],
        "user_id",
        "item_id",
    )
    assert actual == [(value, 1) for value in valid_ids] + [(None, 1)] * len(
        invalid_ids
    )


def test_text_fields_preserve_strings_and_return_other_types_as_json(spark):
    payload = make_payload(
        kind=" Viëw ", device={"os": "x"}, country=42, session_id=True, event_id=""
    )
    fields = ("event_type", "device", "country", "session_id", "event_id")
    assert decode_payloads(spark, [payload], *fields) == [
        (" Viëw ", '{"os":"x"}', "42", "true", "")
    ]


def test_unparseable_ids_do_not_affect_other_fields(spark):
    payloads = [
        b'{"user_id": %s, "item_id": 2}' % invalid_id
        for invalid_id in (b'{"a":1,"a":2}', b"9" * 1200)
    ]
    assert (
        decode_payloads(spark, payloads, "is_object", "user_id", "item_id")
        == [(True, None, 2)] * 2
    )


def test_text_fields_preserve_number_formatting(spark):
    literals = ["12345678901234567890.123", "1e400", "-0", '[1.50,{"a":"2 \\" 3"}]']
    payloads = [
        b'{"note": "%s", "device": %s}' % (b"\\n" * 50_000, s.encode())
        for s in literals
    ]
    assert decode_payloads(spark, payloads, "device") == [(text,) for text in literals]


def test_decodes_only_top_level_fields_with_exact_names(spark):
    payload = b'{"USER_ID": 1, "context": {"user_id": 2}, "damaged": "no", "items": [], "item_id": 3}'
    assert decode_payloads(spark, [payload], "user_id", "item_id") == [(None, 3)]


def test_falls_back_to_timestamp_only_when_event_time_is_missing(spark):
    fallback_time = timestamp_at(60).isoformat()
    payloads = [
        make_payload(timestamp=fallback_time),
        make_payload(event_time=None, timestamp=fallback_time),
        make_payload(event_time="soon", timestamp=fallback_time),
    ]
    assert decode_payloads(spark, payloads, "event_time") == [
        (NOON,),
        (timestamp_at(60),),
        (None,),
    ]


@pytest.mark.usefixtures("foreign_time_zone")
def test_parses_iso_8601_timestamps_in_utc(spark):
    df = table(spark, [(text,) for text in TIMESTAMP_CASES], "text string")
    assert (
        dict(collect_tuples(df.withColumn("time", parse_timestamp(F.col("text")))))
        == TIMESTAMP_CASES
    )


def test_messages_are_valid_or_rejected_with_first_validation_error(spark):
    expected_reasons = {
        None: "no_value",
        b"{\xc3": "not_utf8",
        b"[]": "not_json_object",
        b"{}": "bad_user_id",
        make_payload(item="1", kind=None): "bad_item_id",
        make_payload(kind=None, event_time=None): "bad_event_type",
        make_payload(event_time="soon"): "bad_event_time",
    }
    messages = make_messages(spark, [*expected_reasons, make_payload(kind="")])
    rejected = codec.get_rejected_messages(messages).select("msg_value", "reason")
    assert dict(collect_tuples(rejected)) == expected_reasons
    assert_rows_equal(
        codec.parse_valid_interactions(messages), [(0, 7, 1, 1, "", NOON, NOON.date())]
    )


@pytest.mark.usefixtures("foreign_time_zone")
def test_published_messages_round_trip_all_fields(spark, awkward_dir):
    events = {
        row.pop("arrival_no"): row
        for row in collect_records(APP_EVENTS.read(spark, awkward_dir))
    }
    published = collect_records(publish_events_job(spark, awkward_dir))
    assert sorted(row["arrival_no"] for row in published) == sorted(events)
    for row in published:
        event = events[row["arrival_no"]]
        fields = json.loads(row["msg_value"])
        time = fields.pop("timestamp")
        assert time is None or time.endswith("+00:00")
        assert fields | {"event_time": time and datetime.fromisoformat(time)} == event
        assert row["msg_key"] == (
            None if event["user_id"] is None else str(event["user_id"])
        )
    key_partitions = {
        (row["msg_key"], row["msg_partition"]) for row in published if row["msg_key"]
    }
    assert len(key_partitions) == len(dict(key_partitions))
    assert {partition for _, partition in key_partitions} == {0, 1, 2}


def test_delivery_report_detects_missing_modified_and_duplicate_events(spark):
    sent = app_events(
        spark, [(1, "view", 0), (2, "view", 0), (3, "view", 0), (4, None, None)]
    )
    received = app_events(
        spark, [(1, "view", 0), (1, "view", 0), (2, "click", 0), (4, None, None)]
    )
    report = build_delivery_report(sent, codec.encode(received, "user-events"))
    assert_rows_equal(report, [(NOON.date(), 3, 1, 2, 2), (None, 1, 1, 0, 0)])


def test_kafka_records_for_each_key_are_ordered_in_one_spark_partition(spark):
    events = app_events(spark, [(n % 5 or None, "view", n) for n in range(200)])
    shuffled = codec.encode(events, "user-events").orderBy(F.hash("msg_offset"))
    records = collect_records(
        to_kafka_records(shuffled).withColumn("sender", F.spark_partition_id())
    )
    assert len(records) == 200
    for key in (b"1", b"2", b"3", b"4"):
        key_records = [record for record in records if record["key"] == key]
        times = [json.loads(record["value"])["timestamp"] for record in key_records]
        assert times == sorted(times)
        assert len({record["sender"] for record in key_records}) == 1


def test_kafka_source_starts_at_earliest_offset_and_maps_to_topic_schema(spark):
    options = KafkaTopic(
        "broker.example:9092", "clicks", group_id="landing"
    ).read_options()
    assert options["startingOffsets"] == "earliest"
    assert (options["subscribe"], options["kafka.group.id"]) == ("clicks", "landing")
    assert "kafka.group.id" not in KafkaTopic("broker.example:9092").read_options()

    messages = make_messages(spark, [make_payload()])
    kafka_records = messages.toDF(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )
    assert collect_records(from_kafka_records(kafka_records)) == collect_records(
        messages
    )
