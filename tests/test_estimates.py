"""Check that approximate queries stay within their error bounds of the exact results."""

import math

import pytest

from clickloom.operators.topic_health import estimate_delay_quantiles
from clickloom.queries.ratings import dataset_stats_approx
from clickloom.queries.topic import arrival_delay_quantiles_approx
from clickloom.queries.topic_sql import IS_COMPLETE, EVENT_DATE, MESSAGES_WITH_EVENTS
from clickloom.queries.windows import stream_active_users_approx
from clickloom.queries.windows_sql import explode_windows_sql
from tests.building import make_payload, make_messages
from tests.comparing import run_sql, collect_tuples

DELAYS_SQL = f"""
SELECT msg_partition, date_trunc('hour', msg_time),
    list_sort(list(epoch_us(msg_time) - epoch_us(event_time)))
FROM ({MESSAGES_WITH_EVENTS})
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

DAILY_COUNTS_SQL = f"""
WITH events AS (SELECT *, {EVENT_DATE} AS day FROM interactions WHERE {IS_COMPLETE})
SELECT day, count(*), count(DISTINCT user_id), count(DISTINCT item_id),
    count(DISTINCT (user_id, item_id)),
    (SELECT count(DISTINCT user_id) FROM events earlier WHERE earlier.day <= events.day),
    (SELECT count(DISTINCT item_id) FROM events earlier WHERE earlier.day <= events.day)
FROM events
GROUP BY day
"""

AUDIENCES_SQL = f"""
WITH events AS (FROM app_events WHERE {IS_COMPLETE})
SELECT window_start, window_end, count(*), count(DISTINCT user_id), count(DISTINCT item_id)
FROM ({explode_windows_sql("events")})
WHERE window_end <= (SELECT max(event_time) FROM events) - INTERVAL 30 SECOND
GROUP BY ALL
"""


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual, expected, exact_columns: int, share: float) -> None:
    assert [row[:exact_columns] for row in actual] == [
        row[:exact_columns] for row in expected
    ]
    for estimates, counts in zip(actual, expected):
        assert estimates[exact_columns:] == pytest.approx(
            counts[exact_columns:], rel=share, abs=2
        )


def assert_quantiles_close(stats: tuple, delays: list[int]) -> None:
    count, *quantiles, max_delay = stats
    assert (count, max_delay) == (len(delays), delays[-1])
    for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
        min_rank = max(1, math.floor((probability - 0.001) * count))
        assert (
            estimate in delays[min_rank - 1 : math.ceil((probability + 0.001) * count)]
        )


def test_daily_distinct_counts(spark, folder):
    actual = collect_tuples(dataset_stats_approx(spark, folder))
    assert_estimates_close(
        actual,
        collect_tuples(run_sql(DAILY_COUNTS_SQL, folder)),
        exact_columns=2,
        share=0.06,
    )


def test_active_users_per_window(spark, folder):
    actual = collect_tuples(stream_active_users_approx(spark, folder))
    assert_estimates_close(
        actual,
        collect_tuples(run_sql(AUDIENCES_SQL, folder)),
        exact_columns=3,
        share=0.1,
    )


def test_delay_quantiles(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(arrival_delay_quantiles_approx(spark, folder))
    }
    delays_by_group = {
        row[:2]: row[2] for row in collect_tuples(run_sql(DELAYS_SQL, folder))
    }
    assert actual.keys() == delays_by_group.keys()
    for group, delays in delays_by_group.items():
        assert_quantiles_close(actual[group], delays)


def test_delay_quantiles_for_group_much_larger_than_sketch(spark):
    count = 200_000
    payload_hex = make_payload(event_time="1970-01-01T00:00:00Z").hex()
    messages = spark.range(count).selectExpr(
        "0 AS msg_partition",
        "timestamp_micros(id) AS msg_time",
        f"X'{payload_hex}' AS msg_value",
    )
    [row] = collect_tuples(estimate_delay_quantiles(messages))
    assert_quantiles_close(row[2:], list(range(count)))


def test_very_large_delay_keeps_microsecond_precision(spark):
    messages = make_messages(
        spark, [make_payload(event_time="0001-01-01T00:00:00.000001Z")]
    )
    [row] = collect_tuples(estimate_delay_quantiles(messages))
    assert {delay % 10**6 for delay in row[3:]} == {999_999}
