"""Tests for streaming sliding windows: finalization, late events, restarts and the lookup table."""

from datetime import UTC, datetime, timedelta

import pytest

from clickloom.operators.windows import FEATURES_SCHEMA, aggregate_user_windows
from clickloom.queries.topic_sql import MESSAGES_WITH_EVENTS
from clickloom.queries.windows import live_trigger_features
from clickloom.settings import WindowConfig
from clickloom.sources.tables import APP_EVENTS, read_interactions
from clickloom.streaming import features, runner
from clickloom.streaming.runner import AVAILABLE_NOW
from tests.building import (
    FileStreamSource,
    make_app_event,
    timestamp_at,
    make_payload,
    table,
)
from tests.comparing import assert_rows_equal, collect_records, run_sql, collect_tuples


@pytest.mark.parametrize("on_cluster", [False, True])
def test_open_windows_survive_restart_and_closed_windows_are_immutable(
    spark, tmp_path, monkeypatch, on_cluster
):
    monkeypatch.setattr(runner, "is_single_machine", lambda _: not on_cluster)
    source = FileStreamSource(spark, tmp_path)
    paths = [
        f"{tmp_path}/{name}" for name in ("features", "interactions", "checkpoint")
    ]

    def send_and_read_view_counts(*payloads: bytes):
        source.send(*payloads)
        features.write_features_and_interactions(
            source.stream(), *paths, AVAILABLE_NOW
        ).wait()
        return (
            spark.read.parquet(paths[0])
            .where("user_id = 1")
            .select("window_end", "views_5m")
        )

    closed_windows = [(timestamp_at(60), 1), (timestamp_at(120), 1)]
    assert_rows_equal(
        send_and_read_view_counts(
            make_payload(1), make_payload(2, seconds=150), b"made-up garbage"
        ),
        closed_windows,
    )
    windows_with_late_event = [
        (timestamp_at(180), 2),
        (timestamp_at(240), 2),
        (timestamp_at(300), 2),
    ]
    assert_rows_equal(
        send_and_read_view_counts(make_payload(1), make_payload(2, seconds=900)),
        closed_windows + windows_with_late_event,
    )
    assert spark.read.parquet(paths[1]).count() == 5
    assert any(tmp_path.glob("checkpoint/features/state/**/*.changelog")) == on_cluster


def test_date_partitioned_tables_handle_windows_before_epoch_and_across_midnight(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path)
    paths = [
        f"{tmp_path}/{name}" for name in ("features", "interactions", "checkpoint")
    ]
    event_times = ["1970-01-01T00:00:00+01:00", "2025-03-01T00:00:00Z"]
    source.send(
        *(make_payload(event_time=event_time) for event_time in event_times),
        make_payload(2),
        None,
    )
    window_config = WindowConfig(
        length=timedelta(minutes=22), slide=timedelta(minutes=11)
    )
    for _ in range(2):
        features.write_features_and_interactions(
            source.stream(), *paths, AVAILABLE_NOW, window_config, by_day=True
        ).wait()

    interactions_df = read_interactions(spark, paths[1])
    windows_df = spark.read.parquet(paths[0])
    assert (
        interactions_df.count() == 4
        and len(list(tmp_path.glob("interactions/event_date=*"))) == 3
    )
    expected_df = aggregate_user_windows(
        interactions_df.where("user_id = 1"), window_config
    )
    assert_rows_equal(windows_df.drop("event_date"), collect_tuples(expected_df))
    window_starts = collect_tuples(windows_df.select("window_start", "event_date"))
    assert all(start.date() == event_date for start, event_date in window_starts)
    assert window_starts[0][0] < datetime(1970, 1, 1, tzinfo=UTC)


def test_deduplicates_across_triggers_and_keeps_events_with_null_id(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, APP_EVENTS)
    output = f"{tmp_path}/features"
    duplicate_events = [
        make_app_event(0, 1, "view", 0, event_id="a"),
        make_app_event(1, 1, "click", 0),
    ]
    for rows in (
        duplicate_events,
        [*duplicate_events, make_app_event(2, 2, "view", 900)],
    ):
        source.add(*rows)
        counts_df = features.aggregate_deduplicated_user_windows(source.stream())
        runner.append_to_folder(
            counts_df, output, f"{tmp_path}/checkpoint", AVAILABLE_NOW
        ).wait()
    assert_rows_equal(
        spark.read.parquet(output).select("views_5m", "clicks_5m"), [(1, 2)] * 5
    )


def test_upsert_ignores_older_and_replayed_windows(spark, tmp_path):
    lookup_table = features.latest_window_table(spark, str(tmp_path))
    batches = [
        [(1, 60, 1), (1, 0, 2), (2, 0, 3), (3, 0, 4)],
        [(1, 0, 5), (2, 60, 6), (3, 0, 7)],
    ]
    for batch_id, batch in enumerate(batches):
        rows = [
            (user, timestamp_at(start), timestamp_at(start + 300), views)
            for user, start, views in batch
        ]
        features.upsert_latest_windows(
            lookup_table, table(spark, rows, FEATURES_SCHEMA), batch_id
        )
    assert_rows_equal(
        lookup_table.read().select("user_id", "views_5m"), [(1, 1), (2, 6), (3, 4)]
    )


def test_trigger_report_accounts_for_every_message(spark, data_dir):
    report_df = live_trigger_features(spark, data_dir, "100 milliseconds", ticks=6)
    report_rows = collect_records(report_df.orderBy("trigger_no"))
    totals_sql = f"SELECT count(*), max(event_time) FROM ({MESSAGES_WITH_EVENTS})"
    [(message_count, max_event_time)] = collect_tuples(run_sql(totals_sql, data_dir))
    initial_watermark, *watermarks = [row["watermark"] for row in report_rows]

    assert [row["trigger_no"] for row in report_rows] == list(range(len(report_rows)))
    assert sum(row["input_rows"] for row in report_rows) == message_count
    assert initial_watermark is None and watermarks == sorted(watermarks)
    assert (
        timedelta(seconds=30)
        <= max_event_time - watermarks[-1]
        < timedelta(seconds=30.001)
    )
    assert (
        report_rows[0]["late_rows_dropped"]
        == 0
        < sum(row["late_rows_dropped"] for row in report_rows)
    )
