"""Serialization format for per-user state: one JSON entry per ``user_key``."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import all_not_null, evaluate_once
from clickloom.functions.json_text import to_json_object, parse_object
from clickloom.functions.times import parse_timestamp, shift_timestamp
from clickloom.operators.trailing import UserState
from clickloom.settings import COUNTER_COLUMNS, COUNTERS, WindowConfig
from clickloom.sources.workspace import materialize

_TIMESTAMP_FIELDS = ("max_event_time", "watermark")
_ENTRY_FIELDS = (
    "events:array<struct<event_type:string,event_time:string>>,"
    "max_event_time:string,watermark:string,"
    f"{','.join(f'{name}:bigint' for name in COUNTER_COLUMNS)}"
)


def parse_entries(raw_entries: DataFrame) -> DataFrame:
    """Parse each entry's saved values into typed columns and add an ``is_readable`` flag.

    An entry is readable if its key is a canonical decimal integer, it has an event list with valid
    timestamps, all counters are integers, and ``max_event_time`` and ``watermark`` are each either
    a valid timestamp or missing.
    """
    entry = F.col("_entry")

    def parse_event(event: Column) -> Column:
        event_time = parse_timestamp(event["event_time"])
        return F.struct(
            event["event_type"].alias("event_type"), event_time.alias("event_time")
        )

    typed_columns = evaluate_once(
        user_id=F.col("user_key").try_cast("bigint"),
        events=F.transform(entry["events"], parse_event),
        **{name: parse_timestamp(entry[name]) for name in _TIMESTAMP_FIELDS},
        **{name: entry[name] for name in COUNTER_COLUMNS},
    )
    is_readable = (
        (F.col("user_id").cast("string") == F.col("user_key"))
        & F.forall("events", lambda event: event["event_time"].isNotNull())
        & all_not_null(COUNTER_COLUMNS)
    )
    for name in _TIMESTAMP_FIELDS:
        is_readable &= entry[name].isNull() | F.col(name).isNotNull()
    return (
        raw_entries.select(
            "*", evaluate_once(_entry=parse_object(F.col("state_json"), _ENTRY_FIELDS))
        )
        .select("*", typed_columns)
        .withColumn("is_readable", F.coalesce(is_readable, F.lit(False)))
        .drop("_entry")
    )


def load(raw_entries: DataFrame) -> tuple[UserState, DataFrame]:
    """Parse saved entries once and return the restored state and the unreadable entries."""
    unreadable_json = F.when(~F.col("is_readable"), F.col("state_json"))
    entries = materialize(
        parse_entries(raw_entries).withColumn("state_json", unreadable_json), "entries"
    )
    return entries_to_state(entries), entries.where("NOT is_readable").select(
        "user_key", "state_json"
    )


def entries_to_state(entries: DataFrame) -> UserState:
    """Build state from readable entries. Saved values are not recomputed, even if inconsistent."""
    readable_entries = entries.where("is_readable")
    users = readable_entries.select(
        "user_id",
        *_TIMESTAMP_FIELDS,
        F.size("events").cast("bigint").alias("stored_events"),
        F.array_min("events.event_time").alias("oldest_event_time"),
        *COUNTER_COLUMNS,
    )
    events = readable_entries.select("user_id", F.posexplode("events")).select(
        "user_id", "col.*", F.array(F.lit(-(2**63)) + F.col("pos")).alias("arrival")
    )
    return UserState(users, events)


def state_to_entries(state: UserState) -> DataFrame:
    """Serialize state to entries.

    The format requires all of a user's stored events in a single JSON string, oldest first.
    """
    sorted_events = F.sort_array(
        F.collect_list(F.struct("event_time", "arrival", "event_type"))
    )
    event_array = F.transform(
        sorted_events, lambda e: F.struct(e["event_type"], e["event_time"])
    )
    events_by_user = state.events.groupBy("user_id").agg(event_array.alias("events"))
    events = F.coalesce("events", F.array()).alias("events")
    return state.users.join(events_by_user, "user_id", "left").select(
        F.col("user_id").cast("string").alias("user_key"),
        to_json_object(
            events, *_TIMESTAMP_FIELDS, *COUNTER_COLUMNS, indented=True
        ).alias("state_json"),
    )


def audit_entries(
    entries: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Check entries against the invariants of event processing and return one row per violation."""
    max_event_time = F.col("max_event_time")
    event_times = F.col("events.event_time")

    def has_counter_mismatch(event_type: str, counter: str) -> Column:
        matching_events = F.filter("events.event_type", lambda x: x == event_type)
        return F.size(matching_events) != F.col(counter)

    checks = {
        "wrong_max": ~max_event_time.eqNullSafe(F.array_max(event_times)),
        "wrong_watermark": ~F.col("watermark").eqNullSafe(
            shift_timestamp(max_event_time, -config.lateness)
        ),
        "stale_event": F.array_min(event_times)
        < shift_timestamp(max_event_time, -config.length),
        "wrong_counter": reduce(
            or_, (has_counter_mismatch(*counter) for counter in COUNTERS.items())
        ),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    problems = F.when(F.col("is_readable"), violations).otherwise(F.lit(["unreadable"]))
    return entries.select("user_key", F.explode(problems).alias("problem"))
