"""Tests for per-user watermarks and trailing counts."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from clickloom.operators.trailing import UserTimelines, count_late_events_by_threshold
from clickloom.settings import COUNTER_COLUMNS, COUNTERS, WindowConfig
from tests.building import app_events
from tests.comparing import assert_rows_equal, collect_tuples

ARRIVAL_COLUMN = "arrival_no"


def make_timelines(
    events_df, window_config=WindowConfig(), state=None
) -> UserTimelines:
    return UserTimelines(events_df, [F.col(ARRIVAL_COLUMN)], window_config, state)


def make_view_timelines(spark, *seconds):
    return make_timelines(
        app_events(spark, [(1, "view", second) for second in seconds])
    )


def readings(timelines: UserTimelines):
    return timelines.trailing_counts().select(
        ARRIVAL_COLUMN, "is_late", *COUNTER_COLUMNS
    )


def brute_force_trailing_counts(events, length: int, lateness: int) -> list[tuple]:
    max_event_times = [
        max(t for u, _, t in events[: n + 1] if u == e[0]) for n, e in enumerate(events)
    ]
    late_flags = [
        max_event_time - event[2] > lateness
        for max_event_time, event in zip(max_event_times, events)
    ]

    def count_in_window(n: int, target_type: str) -> int:
        return sum(
            (user, event_type) == (events[n][0], target_type)
            and not is_late
            and max_event_times[n] - event_time <= length
            for (user, event_type, event_time), is_late in zip(
                events[: n + 1], late_flags
            )
        )

    return [
        (n, late_flags[n], *(count_in_window(n, event_type) for event_type in COUNTERS))
        for n in range(len(events))
    ]


def generate_random_events(count: int) -> list[tuple]:
    rng = Random(3)
    users = [1, 1, 1, 2, 3, 2**40]
    event_types = [*COUNTERS, "other"]
    return [
        (rng.choice(users), rng.choice(event_types), 10 * (n // 2 - rng.randrange(9)))
        for n in range(count)
    ]


def test_event_exactly_at_watermark_is_not_late(spark):
    watermarked_df = make_view_timelines(spark, 100, 70, 69.999999).watermarks()
    assert_rows_equal(
        watermarked_df.select(ARRIVAL_COLUMN, "is_late"),
        [(0, False), (1, False), (2, True)],
    )


def test_trailing_window_includes_events_up_to_five_minutes_old(spark):
    counts_df = make_view_timelines(spark, 0, 300, 300.000001).trailing_counts()
    assert_rows_equal(
        counts_df.select(ARRIVAL_COLUMN, "views_5m"), [(0, 1), (1, 2), (2, 2)]
    )


def test_unknown_event_type_advances_watermark_for_same_user_only(spark):
    events_df = app_events(
        spark, [(1, "view", 0), (1, "VIEW", 900), (1, "view", 1), (2, "view", 1)]
    )
    result_df = readings(make_timelines(events_df)).select(
        ARRIVAL_COLUMN, "is_late", "views_5m"
    )
    assert_rows_equal(
        result_df, [(0, False, 1), (1, False, 0), (2, True, 0), (3, False, 1)]
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("length, lateness", [(300, 30), (60, 0), (60, 70)])
def test_segmented_trailing_counts_match_brute_force(spark, length, lateness):
    events = generate_random_events(400)
    window_config = WindowConfig(
        timedelta(seconds=length), lateness=timedelta(seconds=lateness)
    )
    result_df = readings(make_timelines(app_events(spark, events), window_config))
    assert_rows_equal(result_df, brute_force_trailing_counts(events, length, lateness))


@pytest.mark.usefixtures("tight_limits")
def test_resuming_from_state_matches_uninterrupted_run(spark):
    events = generate_random_events(400)
    events_df = app_events(spark, events)
    intermediate_state = make_timelines(
        events_df.where("arrival_no < 190")
    ).next_state()
    resumed_timelines = make_timelines(
        events_df.where("arrival_no >= 190"), state=intermediate_state
    )

    assert_rows_equal(
        readings(resumed_timelines), brute_force_trailing_counts(events, 300, 30)[190:]
    )
    final_state = resumed_timelines.next_state()
    expected_state = make_timelines(events_df).next_state()
    assert_rows_equal(final_state.users, collect_tuples(expected_state.users))
    assert sorted(collect_tuples(final_state.events)) == sorted(
        collect_tuples(expected_state.events)
    )


def test_lag_equal_to_lateness_threshold_is_not_late(spark):
    report_df = count_late_events_by_threshold(
        make_view_timelines(spark, 100, 100, 90, 40).watermarks(), [0, 10, 60]
    )
    assert_rows_equal(
        report_df, [(0, 4, 2, 1, 0.5), (10, 4, 1, 1, 0.25), (60, 4, 0, 0, 0.0)]
    )
