"""DuckDB reference SQL for the expected results of the ``user_state`` queries."""

from clickloom.queries.topic_sql import (
    HAS_ACTIVITY,
    MESSAGES_WITH_EVENTS,
    parse_timestamp_sql,
    json_integer_sql,
    json_object_sql,
)
from clickloom.settings import COUNTERS


def for_each_counter(template: str, separator: str = ", ") -> str:
    return separator.join(
        template.format(type=event_type, name=name)
        for event_type, name in COUNTERS.items()
    )


def counters_sql(column: str = "event_type") -> str:
    return for_each_counter(f"count(*) FILTER ({column} = '{{type}}') AS {{name}}")


def _watermarked_events_sql(events: str, initial_max_time: str = "NULL") -> str:
    return f"""
    SELECT *,
        greatest({initial_max_time}, max(event_time) OVER (PARTITION BY user_id ORDER BY arrival_no))
            AS max_event_time,
        max_event_time - INTERVAL 30 SECOND AS watermark,
        event_time < watermark AS is_late
    FROM {events}
    WHERE {HAS_ACTIVITY}
    """


def _final_state_sql(watermarked_events: str) -> str:
    return f"""
    SELECT user_id, max(event_time) AS max_event_time,
        max(event_time) - INTERVAL 30 SECOND AS watermark, count(*) AS stored_events,
        list(event_type ORDER BY event_time, arrival_no) AS stored_types, {counters_sql()}
    FROM (
        FROM ({watermarked_events}) WHERE NOT is_late
        QUALIFY event_time >= max(event_time) OVER (PARTITION BY user_id) - INTERVAL 5 MINUTE
    )
    GROUP BY user_id
    """


_NUMBERED_MESSAGES = f"""(
    SELECT msg_partition, msg_offset, user_id, event_type, event_time,
        row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS arrival_no
    FROM ({MESSAGES_WITH_EVENTS})
)"""

_ENTRIES = f"""
WITH bodies AS MATERIALIZED (
    SELECT user_key, {json_object_sql("state_json")} AS body FROM saved_user_state
),
typed AS (
    SELECT user_key, body, try_cast(user_key AS bigint) AS user_id,
        {parse_timestamp_sql("(body ->> 'max_event_time')")} AS max_event_time,
        {parse_timestamp_sql("(body ->> 'watermark')")} AS watermark,
        [event ->> 'event_type' FOR event IN json_extract(body, '$.events[*]')] AS types,
        [{parse_timestamp_sql("(event ->> 'event_time')")} FOR event IN json_extract(body, '$.events[*]')]
            AS times,
        {for_each_counter(json_integer_sql("body", "{name}") + " AS {name}")}
    FROM bodies
)
SELECT *, coalesce(
    user_id::varchar = user_key
    AND json_type(body, '$.events') = 'ARRAY' AND list_count(times) = len(times)
    AND (max_event_time IS NOT NULL OR (body ->> 'max_event_time') IS NULL)
    AND (watermark IS NOT NULL OR (body ->> 'watermark') IS NULL)
    AND {for_each_counter("{name} IS NOT NULL", " AND ")}, false) AS is_readable
FROM typed
"""

LOADED_STATE = f"""
SELECT user_id, max_event_time, watermark, len(times) AS stored_events,
    list_min(times) AS oldest_event_time, {for_each_counter("{name}")}
FROM ({_ENTRIES})
WHERE is_readable
"""

STATE_PROBLEMS = f"""
WITH entries AS ({_ENTRIES}), readable AS (FROM entries WHERE is_readable)
SELECT user_key, 'unreadable' AS problem FROM entries WHERE NOT is_readable
UNION ALL
SELECT user_key, 'wrong_max' FROM readable WHERE max_event_time IS DISTINCT FROM list_max(times)
UNION ALL
SELECT user_key, 'wrong_watermark' FROM readable
WHERE watermark IS DISTINCT FROM max_event_time - INTERVAL 30 SECOND
UNION ALL
SELECT user_key, 'stale_event' FROM readable
WHERE list_min(times) < max_event_time - INTERVAL 5 MINUTE
UNION ALL
SELECT user_key, 'wrong_counter' FROM readable
WHERE {for_each_counter("{name} <> len([kind FOR kind IN types IF kind = '{type}'])", " OR ")}
"""

WATERMARKED_EVENTS = _watermarked_events_sql("app_events")

WATERMARKS = f"""
SELECT arrival_no, user_id, event_time, max_event_time, watermark, is_late FROM ({WATERMARKED_EVENTS})
"""

LATE_EVENTS = f"""
SELECT arrival_no, event_id, user_id, event_type, event_time, watermark,
    epoch_us(watermark) - epoch_us(event_time) AS late_by_us
FROM ({WATERMARKED_EVENTS})
WHERE is_late
"""

_RETAINED_EVENT_CONDITION = """
    stored.user_id = event.user_id AND stored.arrival_no <= event.arrival_no
    AND stored.event_time >= event.max_event_time - INTERVAL 5 MINUTE
"""

TRAILING_COUNTS = f"""
WITH accepted AS (FROM ({WATERMARKED_EVENTS}) WHERE NOT is_late)
SELECT event.arrival_no, event.user_id, event.event_time, event.max_event_time,
    {counters_sql("stored.event_type")}
FROM accepted event JOIN accepted stored ON {_RETAINED_EVENT_CONDITION}
GROUP BY ALL
"""

FINAL_STATE = _final_state_sql(WATERMARKED_EVENTS)

CURRENT_TOPIC_COUNTS = f"""
SELECT * EXCLUDE (stored_types) FROM ({_final_state_sql(_watermarked_events_sql(_NUMBERED_MESSAGES))})
"""

IDLE_USERS = f"""
SELECT * EXCLUDE (watermark, stored_types)
FROM ({FINAL_STATE})
QUALIFY date_trunc('millisecond', max_event_time) + INTERVAL 30 MINUTE
    < date_trunc('millisecond', max(max_event_time) OVER ()) - INTERVAL 30 SECOND
"""

LATE_EVENTS_BY_THRESHOLD = " UNION ALL ".join(f"""
    SELECT {seconds} AS allowance_seconds, count(*) AS total_events,
        count(*) FILTER (too_late) AS late_events,
        count(DISTINCT user_id) FILTER (too_late) AS users_affected,
        late_events / greatest(total_events, 1) AS late_share
    FROM (
        SELECT user_id, event_time < max_event_time - INTERVAL {seconds} SECOND AS too_late
        FROM ({WATERMARKED_EVENTS})
    )
    """ for seconds in (0, 10, 30, 60, 300, 3600))


def _resumed(entry_filter: str) -> str:
    """Build CTEs for saved state, messages watermarked from it, and saved plus accepted events."""
    messages_with_state = f"""(
        FROM {_NUMBERED_MESSAGES}
        LEFT JOIN (SELECT user_id, max_event_time AS saved_clock FROM saved) USING (user_id)
    )"""
    return f"""
    WITH saved AS (FROM ({_ENTRIES}) WHERE {entry_filter}),
    clocked AS ({_watermarked_events_sql(messages_with_state, "saved_clock")}),
    ever_stored AS (
        SELECT user_id, arrival_no, event_type, event_time FROM clocked WHERE NOT is_late
        UNION ALL
        SELECT user_id, 0, unnest(types), unnest(times) FROM saved
    )
    """


_RECOUNTED_OR_SAVED = for_each_counter(
    """CASE WHEN max(stored.arrival_no) > 0 THEN count(*) FILTER (stored.event_type = '{type}')
        ELSE any_value(saved.{name}) END AS {name}"""
)


def _snapshots_sql(entry_filter: str) -> str:
    return f"""
    {_resumed(entry_filter)}
    SELECT event.msg_partition, event.msg_offset, event.user_id, event.event_type, event.is_late,
        event.watermark, {_RECOUNTED_OR_SAVED}
    FROM clocked event
    LEFT JOIN ever_stored stored ON {_RETAINED_EVENT_CONDITION}
    LEFT JOIN saved ON saved.user_id = event.user_id
    GROUP BY ALL
    """


SNAPSHOTS_FROM_SAVED_STATE = _snapshots_sql("is_readable")
SNAPSHOTS_FROM_EMPTY_STATE = _snapshots_sql("false")

ADVANCED_STATE = f"""
{_resumed("is_readable")},
active AS (
    SELECT user_id, max(max_event_time) AS clock, bool_and(is_late) AS all_late
    FROM clocked
    GROUP BY user_id
)
SELECT active.user_id, clock AS max_event_time, clock - INTERVAL 30 SECOND AS watermark,
    count(stored.event_time) AS stored_events, min(stored.event_time) AS oldest_event_time,
    {_RECOUNTED_OR_SAVED}
FROM active
LEFT JOIN ever_stored stored ON stored.user_id = active.user_id
    AND stored.event_time >= if(all_late, '-infinity', clock - INTERVAL 5 MINUTE)
LEFT JOIN saved ON saved.user_id = active.user_id
GROUP BY active.user_id, clock
UNION ALL
FROM ({LOADED_STATE}) ANTI JOIN active USING (user_id)
"""

CATCH_UP_PROGRESS = f"""
WITH messages AS MATERIALIZED (
    SELECT *, ((arrival_no - 1) // ((count(*) OVER () + 7) // 8) + 1)::int AS trigger_no
    FROM {_NUMBERED_MESSAGES}
),
events AS MATERIALIZED ({_watermarked_events_sql("messages")}),
updates AS (
    SELECT trigger_no, user_id, max(arrival_no) AS arrival_no, max(max_event_time) AS max_event_time
    FROM events WHERE NOT is_late GROUP BY ALL
),
states AS (
    SELECT event.trigger_no, count(DISTINCT event.user_id) AS users, count(*) AS held
    FROM updates event JOIN events stored ON NOT stored.is_late AND {_RETAINED_EVENT_CONDITION}
    GROUP BY ALL
)
SELECT trigger_no, count(*) AS messages, count(*) - count(is_late) AS skipped_messages,
    count(*) FILTER (is_late) AS late_events, count(*) FILTER (NOT is_late) AS accepted_events,
    arg_max(msg_partition, arrival_no) AS last_msg_partition,
    arg_max(msg_offset, arrival_no) AS last_msg_offset,
    coalesce(any_value(users), 0) AS updated_users, coalesce(any_value(held), 0) AS stored_events
FROM messages
LEFT JOIN (SELECT arrival_no, is_late FROM events) USING (arrival_no)
LEFT JOIN states USING (trigger_no)
GROUP BY trigger_no
"""
