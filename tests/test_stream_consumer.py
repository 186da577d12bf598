"""Tests for per-user streaming state across restarts and crashes. Malformed input is synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.sources.tables import APP_EVENTS, SAVED_USER_STATE
from clickloom.sources.topics import FolderTopic
from clickloom.streaming import consumer
from clickloom.streaming.runner import AVAILABLE_NOW
from tests.building import (
    FileStreamSource,
    make_app_event,
    timestamp_at,
    make_payload,
    make_state_entry,
    delete_last_commit,
    make_message,
    table,
)
from tests.comparing import assert_rows_equal


def test_consumer_restores_saved_state_once_and_records_dropped_input(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    output = f"{tmp_path}/out"
    checkpoint = f"{tmp_path}/checkpoint"
    stale_entry = json.dumps(
        make_state_entry([("view", 0)], clock=100, counters=(7, 0, 0, 0, 0))
    )
    saved_state_df = table(
        spark, [("1", stale_entry), ("guest", stale_entry)], SAVED_USER_STATE.schema
    )

    def send_and_consume(*payloads: bytes) -> None:
        source.send(*payloads)
        consumer.consume(
            source.stream(), output, checkpoint, AVAILABLE_NOW, saved=saved_state_df
        ).wait()

    send_and_consume(make_payload(seconds=60), b"{", make_payload(seconds=70))
    delete_last_commit(checkpoint)
    send_and_consume(make_payload(seconds=301))

    sinks = consumer.ConsumerOutput(spark, output)
    assert_rows_equal(
        sinks.readings.read().select("msg_offset", "is_late", "watermark", "views_5m"),
        [
            (0, True, timestamp_at(70), 7),
            (2, False, timestamp_at(70), 2),
            (3, False, timestamp_at(271), 2),
        ],
    )
    assert_rows_equal(
        sinks.late.read(),
        [(0, 0, 1, "view", timestamp_at(60), timestamp_at(70), 10**7)],
    )
    assert_rows_equal(sinks.skipped.read(), [(0, 1, "not_json_object", b"{")])
    assert_rows_equal(sinks.unreadable_state.read(), [("guest", stale_entry)])


def test_rate_limited_triggers_preserve_arrival_order_across_failures(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path)
    output = f"{tmp_path}/out"
    checkpoint = f"{tmp_path}/checkpoint"
    payloads = [
        make_payload(seconds=0),
        make_payload(seconds=100),
        b"{",
        make_payload(seconds=50),
        make_payload(seconds=350),
    ]
    for offsets in ((4, 1), (3, 0, 2)):
        source.add(*(make_message(offset, payloads[offset]) for offset in offsets))
    errors = source.break_until_retry(monkeypatch)
    upserted_batch_ids = []
    original_upsert = consumer.StateTables.upsert

    def fail_after_second_upsert(tables, updated_state, batch_id) -> None:
        original_upsert(tables, updated_state, batch_id)
        upserted_batch_ids.append(batch_id)
        if upserted_batch_ids == [0, 1]:
            raise OSError("the disk is full")

    monkeypatch.setattr(consumer.StateTables, "upsert", fail_after_second_upsert)
    topic = FolderTopic(str(source.folder))
    consumer.consume_with_retries(
        spark, topic, output, checkpoint, AVAILABLE_NOW, messages_per_trigger=2
    )

    sinks = consumer.ConsumerOutput(spark, output)
    assert len(errors) == 2 and upserted_batch_ids == [0, 1, 1, 2]
    counts_df = sinks.readings.read().select("msg_offset", "is_late", "views_5m")
    assert_rows_equal(
        counts_df, [(0, False, 1), (1, False, 2), (3, True, 2), (4, False, 2)]
    )
    assert_rows_equal(
        sinks.progress.read(),
        [
            (1, 2, 0, 0, 2, 0, 1, 1, 2),
            (2, 2, 1, 1, 0, 0, 3, 0, 0),
            (3, 1, 0, 0, 1, 0, 4, 1, 2),
        ],
    )


def test_crash_between_state_table_writes_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path)
    output = f"{tmp_path}/lookup"

    def run_job() -> None:
        consumer.maintain_user_features(
            source.stream(), output, f"{tmp_path}/job", AVAILABLE_NOW
        ).wait()

    def fail_after_events_upsert(tables, updated_state, batch_id) -> None:
        tables.events.upsert(updated_state.events, batch_id)
        raise OSError("the disk is full")

    def read_view_counts():
        return (
            consumer.StateTables(spark, output)
            .read()
            .users.select("user_id", "views_5m")
        )

    source.send(make_payload(1), make_payload(2))
    run_job()
    source.send(make_payload(1, seconds=10))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(consumer.StateTables, "upsert", fail_after_events_upsert)
        run_job()
    assert_rows_equal(read_view_counts(), [(1, 1), (2, 1)])
    run_job()
    assert_rows_equal(read_view_counts(), [(1, 2), (2, 1)])


def test_watermarks_persist_across_restarts_and_never_decrease(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, APP_EVENTS)
    output = f"{tmp_path}/late"
    for rows in ([(0, 1, 100)], [(1, 1, 10), (2, 2, 10)], [(3, 1, 69), (4, 1, 70)]):
        source.add(
            *(
                make_app_event(arrival_no, user, "view", seconds)
                for arrival_no, user, seconds in rows
            )
        )
        consumer.write_late_events(
            source.stream(), output, f"{tmp_path}/job", AVAILABLE_NOW
        ).wait()
    late_df = consumer.late_events_folder(spark, output).read()
    assert_rows_equal(
        late_df.select("arrival_no", "late_by_us"), [(1, 60 * 10**6), (3, 10**6)]
    )


def test_idle_users_are_archived_and_resume_with_empty_state(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, APP_EVENTS)
    archive = f"{tmp_path}/archive"
    checkpoint = f"{tmp_path}/checkpoint"

    def send_and_archive(*rows: tuple) -> None:
        source.add(
            *(
                make_app_event(arrival_no, user, "view", seconds)
                for arrival_no, user, seconds in rows
            )
        )
        consumer.archive_idle_users(
            source.stream(),
            archive,
            checkpoint,
            AVAILABLE_NOW,
            idle_limit=timedelta(minutes=1),
        ).wait()

    send_and_archive((0, 1, 9.999), (1, 2, 10), (2, 3, 100.0009))
    send_and_archive((3, 1, 50))

    archived_df = consumer.archive_folder(spark, archive).read()
    assert_rows_equal(archived_df, [(1, timestamp_at(9.999), 1, 1, 0, 0, 0, 0)])
    active_state = consumer.get_consumer_state(spark, checkpoint).read()
    assert_rows_equal(
        active_state.users.select("user_id", "views_5m"), [(1, 1), (2, 1), (3, 1)]
    )
    assert_rows_equal(
        active_state.events.where("user_id = 1").select("event_time"),
        [(timestamp_at(50),)],
    )

    send_and_archive((4, 4, 101))
    delete_last_commit(checkpoint)
    send_and_archive((5, 4, 102))
    assert_rows_equal(
        consumer.archive_folder(spark, archive).read().select("user_id"), [(1,), (2,)]
    )
    active_state = consumer.get_consumer_state(spark, checkpoint).read()
    assert_rows_equal(active_state.events.select("user_id"), [(1,), (3,), (4,), (4,)])
    written_df = spark.read.parquet(f"{checkpoint}/user_state/users")
    assert_rows_equal(written_df.where("user_id = 3").select("batch"), [(0,)])
