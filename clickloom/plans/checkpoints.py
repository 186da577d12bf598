"""Batch jobs that import saved per-user state into tables and update it from topic messages."""

from pyspark.sql import DataFrame

from clickloom.operators import saved_state
from clickloom.operators.messages import (
    decode_activity,
    get_skipped_messages,
    filter_valid_activity,
)
from clickloom.operators.trailing import UserState, UserTimelines
from clickloom.session import run_concurrently
from clickloom.settings import WindowConfig
from clickloom.sources.tables import SAVED_USER_STATE, write_table
from clickloom.sources.topics import arrival_order
from clickloom.sources.workspace import materialize, work_scope


@work_scope()
def import_state(saved: DataFrame, output: str) -> UserState:
    """Write saved entries as typed ``users`` and ``events`` tables; quarantine unreadable ones."""
    state, unreadable = saved_state.load(saved)
    users, events, _ = run_concurrently(
        saved.sparkSession,
        lambda: write_table(state.users, f"{output}/users"),
        lambda: write_table(state.events, f"{output}/events"),
        lambda: write_table(unreadable, f"{output}/unreadable_state"),
    )
    return UserState(users, events)


@work_scope()
def advance_state(
    messages: DataFrame,
    saved: DataFrame,
    output: str,
    rules: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Apply messages to the saved state, write the updated entries and return the written table.

    Entries for users without messages are copied unchanged. Unreadable entries and skipped
    messages are quarantined in the output directory.
    """
    spark = messages.sparkSession
    (state, unreadable), decoded = run_concurrently(
        spark,
        lambda: saved_state.load(saved),
        lambda: materialize(decode_activity(messages), "decoded"),
    )

    def upsert_entries() -> DataFrame:
        events = filter_valid_activity(decoded)
        active_users = materialize(events.select("user_id").distinct(), "active-users")
        timelines = UserTimelines(
            events, arrival_order(), rules, state.for_users(active_users)
        )
        updated_state = timelines.next_state()
        updated_keys = active_users.selectExpr("string(user_id) AS user_key")
        excluded_keys = updated_keys.union(unreadable.select("user_key"))
        unchanged_entries = saved.join(excluded_keys, "user_key", "left_anti")
        entries = unchanged_entries.unionByName(
            saved_state.state_to_entries(updated_state)
        )
        return write_table(entries, SAVED_USER_STATE.path(output))

    entries, *_ = run_concurrently(
        spark,
        upsert_entries,
        lambda: write_table(unreadable, f"{output}/unreadable_state"),
        lambda: write_table(get_skipped_messages(decoded), f"{output}/skipped"),
    )
    return entries
