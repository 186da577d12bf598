"""Idempotent merges of new or late data into stored tables."""

from pyspark.sql import functions as F

from clickloom.operators.windows import aggregate_user_windows
from clickloom.plans.merges import DailyHistory, IncrementalRatings, IncrementalFeatures
from clickloom.sources.keyed import KeyedTable
from tests.building import timestamp_at, make_payload, interactions, make_messages
from tests.comparing import assert_rows_equal, count_scanned_rows, collect_tuples

SECONDS_PER_DAY = 86_400


def test_replay_deduplicates_messages_and_preserves_other_partitions(spark, tmp_path):
    history = DailyHistory(spark, f"{tmp_path}/history")
    history.create(
        interactions(
            spark, [(1, 1, "view", -2 * SECONDS_PER_DAY)] * 2 + [(1, 1, "view", 0)]
        )
    )
    oldest_partition = tmp_path / "history" / "event_date=2025-02-27"
    files_before = set(oldest_partition.iterdir())
    messages = make_messages(
        spark,
        [
            make_payload(2),
            make_payload(2),
            make_payload(3, seconds=-SECONDS_PER_DAY),
            make_payload(None),
        ],
    )

    for batch in (messages.where("msg_offset = 0"), messages.union(messages), messages):
        history.replay(batch)

    assert_rows_equal(
        history.daily_counts().select("event_date", "history_rows", "replayed_rows"),
        [
            (timestamp_at(-2 * SECONDS_PER_DAY).date(), 2, 0),
            (timestamp_at(-SECONDS_PER_DAY).date(), 0, 1),
            (timestamp_at(0).date(), 1, 2),
        ],
    )
    assert set(oldest_partition.iterdir()) == files_before


def test_replay_handles_boundary_dates(spark, tmp_path):
    times = [
        "0001-01-01T00:00:00+05:00",
        "0001-01-01T00:00:00Z",
        "9999-12-31T23:00:00-05:00",
    ]
    history = DailyHistory(spark, f"{tmp_path}/history")
    for _ in range(2):
        history.replay(
            make_messages(spark, [make_payload(event_time=time) for time in times])
        )
    assert_rows_equal(history.daily_counts().select("replayed_rows"), [(1,)] * 3)


def test_ratings_merge_is_idempotent(spark, tmp_path):
    ratings = IncrementalRatings(spark, str(tmp_path))
    ratings.merge(interactions(spark, [(1, 1, "view", 9), (2, 1, "purchase", 0)]), 0)
    for _ in range(2):
        ratings.merge(interactions(spark, [(1, 1, "click", 5), (3, 1, "search", 5)]), 1)
        assert_rows_equal(
            ratings.read().drop("item_id"),
            [
                (1, 3.0, timestamp_at(9), 1, "updated"),
                (2, 5.0, timestamp_at(0), 1, "kept"),
                (3, 2.0, timestamp_at(5), 0, "inserted"),
            ],
        )


def test_merging_late_events_matches_full_window_recomputation(spark, tmp_path):
    on_time_events = interactions(spark, [(1, 1, "view", 0), (2, 1, "view", 0)])
    late_events = interactions(spark, [(1, 1, "click", -120)])
    table = IncrementalFeatures(spark, str(tmp_path))
    table.merge(on_time_events.withColumn("is_late", F.lit(False)), 0)
    for _ in range(2):
        table.merge(late_events.withColumn("is_late", F.lit(True)), 1)
    assert_rows_equal(
        table.read().drop("late_events"),
        collect_tuples(aggregate_user_windows(on_time_events.union(late_events))),
    )
    assert_rows_equal(table.read().agg(F.sum("late_events")), [(5,)])


def test_late_event_merge_scans_only_same_day_windows(spark, tmp_path, monkeypatch):
    scanned_row_counts = []
    original_lookup = KeyedTable.lookup

    def lookup_spy(*args):
        scanned_row_counts.append(count_scanned_rows(original_lookup(*args)))
        return original_lookup(*args)

    events = spark.range(60_000).selectExpr(
        "id AS user_id",
        "'view' AS event_type",
        f"timestamp_seconds(id % 30 * {SECONDS_PER_DAY} + 3600) AS event_time",
        "false AS is_late",
    )
    table = IncrementalFeatures(spark, str(tmp_path))
    table.merge(events.coalesce(1), 0)
    monkeypatch.setattr(KeyedTable, "lookup", lookup_spy)
    table.merge(events.where("user_id = 7").withColumn("is_late", F.lit(True)), 1)
    assert 0 < scanned_row_counts[0] < 300_000 / 5
    assert_rows_equal(
        table.read().where("late_events > 0").select("user_id", "views_5m"),
        [(7, 2)] * 5,
    )
