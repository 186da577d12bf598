"""DuckDB reference SQL for the expected results of the ``topic`` queries."""

_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"


def parse_timestamp_sql(text: str) -> str:
    """Build SQL to parse an ISO-8601 string as a timestamp (null if invalid)."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '{_TIME_PATTERN}')
            THEN try_cast({text} || 'Z' AS timestamptz)
        WHEN regexp_full_match({text}, '{_TIME_PATTERN}(Z|[+-]\d\d:\d\d)')
            THEN try_cast({text} AS timestamptz)
    END"""


def json_integer_sql(document: str, field: str) -> str:
    """Build SQL to extract a JSON field as a bigint (null unless it is a 64-bit integer)."""
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(({document} ->> '{field}') AS bigint) END"""


def json_object_sql(text: str) -> str:
    """Build SQL that returns the text if it is a JSON object, and null otherwise."""
    return f"CASE WHEN json_type(try_cast({text} AS json)) = 'OBJECT' THEN {text} END"


IS_COMPLETE = (
    "user_id IS NOT NULL AND item_id IS NOT NULL "
    "AND event_type IS NOT NULL AND event_time IS NOT NULL"
)
HAS_ACTIVITY = (
    "user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL"
)
EVENT_DATE = "(event_time AT TIME ZONE 'UTC')::date"

MESSAGES_WITH_EVENTS = f"""
WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM topic_messages),
bodies AS MATERIALIZED (SELECT *, {json_object_sql("text")} AS body FROM texts)
SELECT *,
    body ->> 'event_id' AS event_id,
    {json_integer_sql("body", "user_id")} AS user_id,
    {json_integer_sql("body", "item_id")} AS item_id,
    body ->> 'event_type' AS event_type,
    {parse_timestamp_sql("coalesce(body ->> 'event_time', body ->> 'timestamp')")} AS event_time,
    body ->> 'device' AS device,
    body ->> 'country' AS country,
    body ->> 'session_id' AS session_id
FROM bodies
"""

DECODED_EVENTS = f"""
SELECT msg_partition, msg_offset, event_id, user_id, item_id, event_type, event_time,
    device, country, session_id
FROM ({MESSAGES_WITH_EVENTS})
"""

RAW_INTERACTIONS = (
    f"SELECT user_id, item_id, event_type, event_time FROM ({MESSAGES_WITH_EVENTS})"
)

VALID_INTERACTIONS = f"""
SELECT msg_partition, msg_offset, user_id, item_id, event_type, event_time,
    {EVENT_DATE} AS event_date
FROM ({MESSAGES_WITH_EVENTS})
WHERE {IS_COMPLETE}
"""

REJECTED_MESSAGES = f"""
SELECT msg_partition, msg_offset,
    CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN text IS NULL THEN 'not_utf8'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN user_id IS NULL THEN 'bad_user_id'
        WHEN item_id IS NULL THEN 'bad_item_id'
        WHEN event_type IS NULL THEN 'bad_event_type'
        ELSE 'bad_event_time'
    END AS reason,
    msg_value
FROM ({MESSAGES_WITH_EVENTS})
WHERE NOT ({IS_COMPLETE})
"""

EXPECTED_DELIVERY_REPORT = f"""
SELECT {EVENT_DATE} AS event_date, count(*) AS sent_events, count(*) AS delivered_events,
    0::bigint AS missing_events, 0::bigint AS unexpected_messages
FROM app_events
GROUP BY 1
"""

DEDUPLICATED_EVENTS = """
SELECT * FROM app_events
QUALIFY event_id IS NULL OR arrival_no = min(arrival_no) OVER (PARTITION BY event_id)
"""

PARTITION_PROGRESS = f"""
SELECT topic, msg_partition, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
    count(*) FILTER (NOT ({HAS_ACTIVITY})) AS skipped_messages,
    max(msg_time) AS last_msg_time,
    max(event_time) FILTER ({HAS_ACTIVITY}) AS max_event_time
FROM ({MESSAGES_WITH_EVENTS})
GROUP BY topic, msg_partition
"""

MISKEYED_USERS = f"""
SELECT user_id, count(*) AS messages, count(DISTINCT msg_partition) AS partition_count,
    count(*) FILTER (msg_key IS NULL) AS missing_keys,
    count(*) FILTER (msg_key <> encode(user_id::varchar)) AS wrong_keys
FROM ({MESSAGES_WITH_EVENTS})
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING partition_count > 1 OR missing_keys > 0 OR wrong_keys > 0
"""

BACKFILLED_DAYS = f"""
SELECT {EVENT_DATE} AS event_date,
    count(*) FILTER (NOT replayed) AS history_rows, count(*) FILTER (replayed) AS replayed_rows,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT item_id) AS unique_items
FROM (
    SELECT *, false AS replayed FROM interactions
    UNION ALL
    SELECT *, true FROM ({RAW_INTERACTIONS})
)
WHERE {IS_COMPLETE}
GROUP BY 1
"""
