"""Streaming jobs that maintain a watermark and a trailing window per user.

Spark's keyed state would send all of a user's events in a micro-batch to one task. These jobs store
their state in tables instead and process each micro-batch as a batch job that splits skewed users
across tasks. Each batch reads the state from before its batch ID and writes all output under that
ID, so the state stays consistent with the source offsets and retries are idempotent.

Batches must be processed in arrival order; row order within a batch does not matter.
"""

import math
from collections.abc import Iterator
from datetime import timedelta
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.functions.columns import (
    all_not_null,
    distinct_keys,
    combine_reports,
    union_by_name,
)
from clickloom.operators import saved_state
from clickloom.operators.messages import (
    ACTIVITY_FIELDS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    REJECTED_SCHEMA,
    decode_activity,
    get_skipped_messages,
    filter_valid_activity,
)
from clickloom.operators.skew import Segments, running_sum
from clickloom.operators.trailing import (
    STORED_EVENTS_SCHEMA,
    USERS_SCHEMA,
    UserState,
    UserTimelines,
    late_events,
)
from clickloom.operators.windows import COUNTERS_SCHEMA
from clickloom.session import run_concurrently
from clickloom.settings import WindowConfig
from clickloom.sources.batches import BatchTable
from clickloom.sources.keyed import KeyedTable, upsert_rows
from clickloom.sources.tables import SAVED_USER_STATE, write_table
from clickloom.sources.topics import Topic, arrival_order
from clickloom.sources.workspace import materialize, create_work_folder, work_scope
from clickloom.streaming import runner
from clickloom.streaming.runner import DEFAULT_TRIGGER, INITIAL_BATCH_ID, Job

IDLE_TIMEOUT = timedelta(minutes=30)

_LATE_EVENTS_SCHEMA = (
    "user_id bigint, event_type string, event_time timestamp, watermark timestamp, "
    "late_by_us bigint"
)
_SNAPSHOTS_SCHEMA = (
    f"{POSITION_SCHEMA}, user_id bigint, event_type string, is_late boolean, "
    f"watermark timestamp, {COUNTERS_SCHEMA}"
)
_MAX_EVENT_TIMES_SCHEMA = "user_id bigint, max_event_time timestamp"
_ARCHIVE_SCHEMA = f"{_MAX_EVENT_TIMES_SCHEMA}, stored_events bigint, {COUNTERS_SCHEMA}"
_PROGRESS_SCHEMA = (
    "trigger_no int, messages bigint, skipped_messages bigint, late_events bigint, "
    "accepted_events bigint, last_msg_partition int, last_msg_offset bigint, updated_users bigint, "
    "stored_events bigint"
)


class StateTables:
    """Persisted per-user state. ``users`` also serves as the lookup table of current counters."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.users = KeyedTable(spark, f"{path}/users", USERS_SCHEMA, ["user_id"])
        self.events = KeyedTable(
            spark, f"{path}/events", STORED_EVENTS_SCHEMA, ["user_id"]
        )

    def read(self) -> UserState:
        """Return the state as of the last batch committed to both tables."""
        batch_count = min(self.users.batch_count(), self.events.batch_count())
        return UserState(
            self.users.read_after(batch_count), self.events.read_after(batch_count)
        )

    def resume(self, events: DataFrame, batch_id: int) -> UserState | None:
        """Load the previous state for the users in a batch, or return None if no state exists."""
        if self.users.last_number(batch_id) is None:
            return None
        active_users = materialize(events.select("user_id").distinct(), "active-users")
        users, stored_events = run_concurrently(
            self._spark,
            lambda: materialize(
                self.users.lookup(active_users, batch_id), "resumed-users"
            ),
            lambda: materialize(
                self.events.lookup(active_users, batch_id), "resumed-events"
            ),
        )
        return UserState(users, stored_events)

    def upsert(
        self, updates: UserState, batch_id: int, retired: DataFrame | None = None
    ) -> None:
        run_concurrently(
            self._spark,
            lambda: self.users.upsert(updates.users, batch_id, retired),
            lambda: self.events.upsert(updates.events, batch_id, retired),
        )

    def has_run(self) -> bool:
        return any(
            t.last_number() not in (None, INITIAL_BATCH_ID)
            for t in (self.users, self.events)
        )


class ConsumerOutput:
    """The consumer's append-only output tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = BatchTable(spark, f"{path}/readings", _SNAPSHOTS_SCHEMA)
        self.late = BatchTable(
            spark, f"{path}/late", f"{POSITION_SCHEMA}, {_LATE_EVENTS_SCHEMA}"
        )
        self.skipped = BatchTable(spark, f"{path}/skipped", REJECTED_SCHEMA)
        self.progress = BatchTable(spark, f"{path}/progress", _PROGRESS_SCHEMA)
        self.unreadable_state = BatchTable(
            spark, f"{path}/unreadable_state", SAVED_USER_STATE.schema
        )


def get_consumer_state(spark: SparkSession, checkpoint: str) -> StateTables:
    """Return the state tables in a ``consume`` or ``archive_idle_users`` checkpoint."""
    return StateTables(spark, f"{checkpoint}/user_state")


def consume(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    config: WindowConfig = WindowConfig(),
    saved: DataFrame | None = None,
    messages_per_trigger: int | None = None,
) -> Job:
    """Write the user's watermark and trailing counts after each message in a topic.

    Late events and skipped messages are written alongside these snapshots; see ``ConsumerOutput``.
    The ``saved`` state is loaded on the first start only; users not in it start with empty state.

    Each source micro-batch is split into sub-batches of at most ``messages_per_trigger`` messages,
    in arrival order regardless of file layout. A sub-batch commits by writing its progress row,
    which also records where to resume on restart. Change the limit only when there is no backlog.
    """
    if messages_per_trigger is not None and messages_per_trigger < 1:
        raise SettingsError("a trigger must have room for at least one message")
    spark = messages.sparkSession
    state = get_consumer_state(spark, checkpoint)
    sinks = ConsumerOutput(spark, output)
    if saved is not None and not state.has_run():
        with work_scope():
            initial_state, unreadable_entries = saved_state.load(saved)
            run_concurrently(
                spark,
                lambda: state.upsert(initial_state, INITIAL_BATCH_ID),
                lambda: sinks.unreadable_state.append(
                    unreadable_entries, INITIAL_BATCH_ID
                ),
            )

    def process_sub_batch(decoded: DataFrame, batch_id: int) -> DataFrame:
        events = filter_valid_activity(decoded)
        timelines = UserTimelines(
            events, arrival_order(), config, state.resume(events, batch_id)
        )
        timelines.store()

        def save_state() -> DataFrame:
            updates = timelines.next_state()
            return run_concurrently(
                spark,
                lambda: _build_progress_row(
                    batch_id, decoded, timelines.watermarks(), updates.users
                ),
                lambda: state.upsert(updates, batch_id),
            )[0]

        return run_concurrently(
            spark,
            save_state,
            lambda: sinks.readings.append(timelines.trailing_counts(), batch_id),
            lambda: sinks.late.append(late_events(timelines.watermarks()), batch_id),
            lambda: sinks.skipped.append(get_skipped_messages(decoded), batch_id),
        )[0]

    def process_batch(batch_df: DataFrame, source_batch_id: int) -> None:
        committed_ids = sinks.progress.numbers()
        last_commit = (
            sinks.progress.own_note(committed_ids[-1]) if committed_ids else {}
        )
        num_completed = (
            last_commit["portions"]
            if last_commit.get("delivery") == source_batch_id
            else 0
        )
        sub_batches = enumerate(
            _iter_message_batches(
                materialize(batch_df, "decoded"), messages_per_trigger
            ),
            1,
        )
        next_batch_id = max(committed_ids, default=-1) + 1
        for batch_id, (sub_batch_count, sub_batch) in enumerate(
            islice(sub_batches, num_completed, None), next_batch_id
        ):
            with work_scope():
                progress = process_sub_batch(sub_batch, batch_id)
                sinks.progress.append(
                    progress,
                    batch_id,
                    delivery=source_batch_id,
                    portions=sub_batch_count,
                )

    return runner.start_foreach_batch(
        decode_activity(messages), process_batch, checkpoint, trigger
    )


def consume_with_retries(spark: SparkSession, topic: Topic, *args, **kwargs) -> None:
    """Run ``consume`` on a topic, restarting from the checkpoint when the source fails."""
    runner.run_with_retries(lambda: consume(topic.stream(spark), *args, **kwargs))


def _iter_message_batches(
    messages: DataFrame, batch_size: int | None
) -> Iterator[DataFrame]:
    """Split materialized messages by arrival order into batches of at most ``batch_size`` rows."""
    total = messages.count()
    if total > (batch_size or total):
        keyed = messages.withColumns(
            {"_topic": F.lit(0), "_time": F.unix_micros("msg_time")}
        )
        segments = Segments.plan(keyed, "_topic", ["_time", *POSITION_COLUMNS])
        numbered = segments.scan(keyed, _place=running_sum(F.lit(1)))
        batched = numbered.selectExpr(
            *messages.columns, f"(_place - 1) div {batch_size} AS portion"
        )
        path = f"{create_work_folder(messages.sparkSession, 'backlog')}/messages"
        batched = write_table(batched, path, "portion")
        for batch_index in range(math.ceil(total / batch_size)):
            yield batched.where(F.col("portion") == batch_index).drop("portion")
    elif total:
        yield messages


def _build_progress_row(
    batch_id: int, decoded: DataFrame, watermarked: DataFrame, users: DataFrame
) -> DataFrame:
    last_position = F.max(F.struct("msg_time", *POSITION_COLUMNS))
    updated_users = users.join(
        distinct_keys(watermarked.where("NOT is_late"), "user_id"),
        "user_id",
        "left_semi",
    )
    metrics = combine_reports(
        decoded.agg(
            F.lit(batch_id + 1).alias("trigger_no"),
            F.count("*").alias("messages"),
            F.count("reason").alias("skipped_messages"),
            *(last_position[name].alias(f"last_{name}") for name in POSITION_COLUMNS),
        ),
        watermarked.selectExpr(
            "count_if(is_late) late_events", "count_if(NOT is_late) accepted_events"
        ),
        updated_users.selectExpr(
            "count(*) updated_users", "ifnull(sum(stored_events), 0) stored_events"
        ),
    ).first()
    metric_columns = (
        F.lit(value).alias(name) for name, value in metrics.asDict().items()
    )
    return decoded.sparkSession.range(1, numPartitions=1).select(*metric_columns)


def maintain_user_features(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    config: WindowConfig = WindowConfig(),
) -> Job:
    """Maintain each user's current trailing counts in ``StateTables(spark, output).users``."""
    state = StateTables(messages.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df, "decoded")
        timelines = UserTimelines(
            events, arrival_order(), config, state.resume(events, batch_id)
        )
        state.upsert(timelines.next_state(), batch_id)

    return runner.start_foreach_batch(
        filter_valid_activity(decode_activity(messages)),
        process_batch,
        checkpoint,
        trigger,
    )


def late_events_folder(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(
        spark, path, f"arrival_no bigint, event_id string, {_LATE_EVENTS_SCHEMA}"
    )


def write_late_events(
    events: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    config: WindowConfig = WindowConfig(),
) -> Job:
    """Append application events that arrive behind their user's watermark.

    The only state stored is each user's maximum event time.
    """
    spark = events.sparkSession
    sink = late_events_folder(spark, output)
    max_times_table = KeyedTable(
        spark, f"{checkpoint}/clocks", _MAX_EVENT_TIMES_SCHEMA, ["user_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = materialize(batch_df, "events")
        state = None
        max_times = _get_max_event_times(
            batch_events.withColumnRenamed("event_time", "max_event_time")
        )
        if max_times_table.last_number(batch_id) is not None:
            batch_max_times = materialize(max_times, "newest-times")
            prev_max_times = materialize(
                max_times_table.lookup(batch_max_times, batch_id), "resumed-clocks"
            )
            state, max_times = UserState.of_clocks(
                prev_max_times
            ), _get_max_event_times(batch_max_times.union(prev_max_times))
        timelines = UserTimelines(batch_events, [F.col("arrival_no")], config, state)
        run_concurrently(
            spark,
            lambda: sink.append(late_events(timelines.watermarks()), batch_id),
            lambda: max_times_table.upsert(max_times, batch_id),
        )

    return runner.start_foreach_batch(
        _filter_valid_events(events, "event_id"), process_batch, checkpoint, trigger
    )


def _get_max_event_times(event_times: DataFrame) -> DataFrame:
    return event_times.groupBy("user_id").agg(
        F.max("max_event_time").alias("max_event_time")
    )


def archive_folder(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, _ARCHIVE_SCHEMA)


def archive_idle_users(
    events: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    config: WindowConfig = WindowConfig(),
    idle_limit: timedelta = IDLE_TIMEOUT,
) -> Job:
    """Consume application events and move idle users from the active state to an archive.

    A user is idle once their maximum event time is more than ``idle_limit`` behind the global
    watermark. Like Spark's own timeouts, this check uses millisecond precision. An archived user
    who returns starts with empty state. A batch updates only users who have events or become idle.
    """
    spark = events.sparkSession
    state = get_consumer_state(spark, checkpoint)
    sink = archive_folder(spark, archive_path)
    timeout_ms = (idle_limit + config.lateness) // timedelta(milliseconds=1)
    max_time_table = KeyedTable(
        spark, f"{checkpoint}/clock", "millis bigint", ["millis"]
    )

    def is_idle_at(time_ms: int | None) -> Column:
        return F.col("max_event_time") < F.timestamp_millis(
            F.lit(time_ms).cast("bigint") - timeout_ms
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = materialize(batch_df, "events")
        event_times = union_by_name(max_time_table.read(batch_id), batch_events)
        max_time = F.greatest(
            F.max("millis"), F.unix_millis(F.max("event_time"))
        ).alias("millis")
        prev_max_ms, max_ms = event_times.agg(F.max("millis"), max_time).first()
        idle_candidates = state.users.read_unmerged(batch_id).where(
            is_idle_at(max_ms) & ~is_idle_at(prev_max_ms)
        )
        prev_state = state.resume(
            batch_events.select("user_id").union(idle_candidates.select("user_id")),
            batch_id,
        )

        updates = UserTimelines(
            batch_events, [F.col("arrival_no")], config, prev_state
        ).next_state()
        users = (
            upsert_rows(prev_state.users, updates.users, ["user_id"])
            if prev_state
            else updates.users
        )
        idle_users = users.where(is_idle_at(max_ms))
        active_users = updates.users.where(~is_idle_at(max_ms))
        retained_events = updates.events.join(
            distinct_keys(active_users, "user_id"), "user_id", "left_semi"
        )
        run_concurrently(
            spark,
            lambda: sink.append(idle_users, batch_id),
            lambda: state.upsert(
                UserState(active_users, retained_events), batch_id, retired=idle_users
            ),
            lambda: max_time_table.replace(event_times.agg(max_time), batch_id),
        )

    return runner.start_foreach_batch(
        _filter_valid_events(events), process_batch, checkpoint, trigger
    )


def _filter_valid_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    projected = events.select("arrival_no", *ACTIVITY_FIELDS, *extra_columns)
    return projected.where(all_not_null(ACTIVITY_FIELDS))
