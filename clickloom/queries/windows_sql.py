"""DuckDB reference SQL for the expected results of the ``windows`` queries."""

from clickloom.queries.ratings_sql import weighted_events_sql
from clickloom.queries.topic_sql import EVENT_DATE, MESSAGES_WITH_EVENTS
from clickloom.queries.user_state_sql import (
    WATERMARKED_EVENTS,
    counters_sql,
    for_each_counter,
)


def explode_windows_sql(events: str) -> str:
    """Build SQL to explode each event with a non-null event time into its five sliding windows."""
    return f"""
    SELECT *,
        date_trunc('minute', event_time) - to_minutes(back) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end
    FROM (SELECT *, unnest(range(5)) AS back FROM {events} WHERE event_time IS NOT NULL)
    """


def _closed_windows_sql(events: str, event_filter: str = "true") -> str:
    return f"""
    WITH events AS ({events})
    SELECT user_id, window_start, window_end, {counters_sql()}
    FROM ({explode_windows_sql("events")})
    WHERE window_end <= (SELECT max(event_time) FROM events) - INTERVAL 30 SECOND AND ({event_filter})
    GROUP BY ALL
    """


def _closed_windows_by_trigger_sql(trigger_expr: str, lag: int) -> str:
    """Build SQL to count events per closed window, dropping late data.

    An event is excluded from any window already closed by the watermark from ``lag`` triggers ago.
    """
    events = f"""
    WITH numbered AS (SELECT *, {trigger_expr} AS trigger_no FROM ({MESSAGES_WITH_EVENTS})),
    watermarks AS (
        SELECT trigger_no, max(max(event_time)) OVER (
            ORDER BY trigger_no ROWS BETWEEN UNBOUNDED PRECEDING AND {lag} PRECEDING
        ) - INTERVAL 30 SECOND AS watermark
        FROM numbered
        GROUP BY trigger_no
    )
    FROM numbered JOIN watermarks USING (trigger_no)
    """
    return _closed_windows_sql(events, "watermark IS NULL OR window_end > watermark")


USER_WINDOWS = f"""
SELECT user_id, window_start, window_end, {counters_sql()}
FROM ({explode_windows_sql("interactions")})
GROUP BY ALL
"""

SEGMENT_WINDOWS = f"""
SELECT country, device, window_start, window_end, {counters_sql()},
    count(DISTINCT user_id) AS active_users
FROM ({explode_windows_sql("app_events")})
GROUP BY ALL
"""

TRENDING_ITEMS = f"""
WITH contributions AS (
    SELECT window_start, window_end, item_id, user_id, least(sum(event_weight), 5) AS weight
    FROM ({explode_windows_sql(f"({weighted_events_sql('app_events')})")})
    GROUP BY ALL
)
SELECT window_start, window_end,
    (row_number() OVER (PARTITION BY window_start ORDER BY sum(weight) DESC, item_id))::int AS rank,
    item_id, sum(weight) AS score, count(*) AS user_count
FROM contributions
GROUP BY window_start, window_end, item_id
QUALIFY rank <= 5
"""

SESSION_FUNNELS = """
WITH sessions AS (
    SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) AS session_end,
        count(*) AS event_count, count(DISTINCT item_id) AS unique_items,
        coalesce(bool_or(step = 4), false) AS has_purchase,
        coalesce(string_agg(step, '' ORDER BY event_time, step), '') AS steps
    FROM (
        SELECT *, list_position(['view', 'click', 'add_to_cart', 'purchase'], event_type) AS step
        FROM app_events
        WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (steps),
    len([way FOR way IN ['%1%', '%1%2%', '%1%2%3%', '%1%2%3%4%'] IF steps LIKE way])::int
        AS funnel_depth
FROM sessions
"""

REPAIRED_WINDOWS = f"""
SELECT user_id, window_start, window_end, {counters_sql()}, count(*) FILTER (is_late) AS late_events
FROM ({explode_windows_sql(f"({WATERMARKED_EVENTS})")})
GROUP BY ALL
"""

CLOSED_TOPIC_WINDOWS = _closed_windows_sql(MESSAGES_WITH_EVENTS)

DAILY_TABLE_SIZES = f"""
WITH stored AS (
    SELECT event_time, user_id, NULL AS total FROM ({MESSAGES_WITH_EVENTS})
    UNION ALL
    SELECT window_start, NULL, {for_each_counter("{name}", " + ")} FROM ({CLOSED_TOPIC_WINDOWS})
)
SELECT {EVENT_DATE} AS event_date, count(*) - count(total) AS interaction_rows,
    count(DISTINCT user_id) AS unique_users, count(total) AS feature_rows,
    coalesce(sum(total), 0)::bigint AS counter_total
FROM stored
GROUP BY ALL
"""

WINDOWS_ACROSS_RESTART = _closed_windows_by_trigger_sql(
    "2 * epoch_us(msg_time) > "
    "(SELECT epoch_us(min(msg_time)) + epoch_us(max(msg_time)) FROM topic_messages)",
    lag=1,
)

WINDOWS_OF_HOURLY_TRIGGERS = _closed_windows_by_trigger_sql(
    "floor(epoch(msg_time) / 3600)", lag=2
)

DEDUPLICATED_WINDOWS = _closed_windows_sql("""
    SELECT DISTINCT event_id, user_id, event_type, event_time,
        CASE WHEN event_id IS NULL THEN arrival_no END AS stand_in_id
    FROM app_events
    WHERE user_id IS NOT NULL
    """)

LATEST_CLOSED_WINDOWS = f"""
FROM ({_closed_windows_sql("FROM app_events WHERE user_id IS NOT NULL")})
QUALIFY window_start = max(window_start) OVER (PARTITION BY user_id)
"""
