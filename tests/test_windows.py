"""Tests for sliding-window aggregations over stored events."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickloom.functions.events import type_counts
from clickloom.operators import windows
from clickloom.settings import COUNTER_COLUMNS, WindowConfig
from clickloom.sources.tables import INTERACTIONS
from tests.building import timestamp_at, interactions
from tests.comparing import assert_rows_equal, collect_tuples


def test_event_on_minute_boundary_falls_in_five_start_inclusive_windows(spark):
    actual_df = windows.aggregate_user_windows(
        interactions(spark, [(1, None, "click", 0), (1, 1, "view", None)])
    )
    assert_rows_equal(
        actual_df,
        [
            (1, timestamp_at(s), timestamp_at(s + 300), 0, 1, 0, 0, 0)
            for s in range(-240, 1, 60)
        ],
    )


def test_unknown_event_types_with_null_user_produce_zero_counts(spark):
    actual_df = windows.aggregate_user_windows(
        interactions(spark, [(None, 1, "View", 30), (None, 1, None, 31)])
    )
    assert_rows_equal(
        actual_df.drop(*windows.BOUNDS_COLUMNS), [(None, 0, 0, 0, 0, 0)] * 5
    )


@pytest.mark.parametrize("length, slide", [(300, 60), (90, 45), (3600, 3600)])
def test_per_slide_aggregation_matches_spark_builtin_window(
    spark, awkward_dir, length, slide
):
    events_df = INTERACTIONS.read(spark, awkward_dir)
    window = F.window("event_time", f"{length} seconds", f"{slide} seconds")
    reference_df = events_df.groupBy("user_id", window).agg(*type_counts())
    config = WindowConfig(timedelta(seconds=length), timedelta(seconds=slide))
    expected = collect_tuples(
        reference_df.select("user_id", "window.*", *COUNTER_COLUMNS)
    )
    assert_rows_equal(windows.aggregate_user_windows(events_df, config), expected)


def test_repeated_events_from_one_user_do_not_inflate_trending_score(spark):
    events = [(1, 10, "purchase", 0)] * 9 + [
        (user, 20, "click", 0) for user in (1, 2, 3)
    ]
    ranked_df = windows.rank_trending_items(
        interactions(spark, [*events, (4, 5, "purchase", 0)])
    )
    latest_window_df = ranked_df.where(F.col("window_start") == timestamp_at(0)).drop(
        *windows.BOUNDS_COLUMNS
    )
    assert_rows_equal(
        latest_window_df, [(1, 20, 6.0, 3), (2, 5, 5.0, 1), (3, 10, 5.0, 1)]
    )
