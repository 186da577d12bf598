"""Queries for per-user watermarks, trailing five-minute counts and the underlying state."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import saved_state, trailing
from clickloom.plans import checkpoints
from clickloom.settings import COUNTER_COLUMNS
from clickloom.sources.saved_entries import read_saved_state
from clickloom.sources.tables import APP_EVENTS, SAVED_USER_STATE, TOPIC_MESSAGES
from clickloom.sources.topics import FolderTopic
from clickloom.sources.workspace import create_work_folder
from clickloom.streaming import consumer
from clickloom.streaming.replay import Replay
from clickloom.streaming.runner import AVAILABLE_NOW

_EVENT_TIME_COLUMNS = ("arrival_no", "user_id", "event_time", "max_event_time")


def _load_timelines(spark: SparkSession, data_dir: str) -> trailing.UserTimelines:
    return trailing.UserTimelines(
        APP_EVENTS.read(spark, data_dir), [F.col("arrival_no")]
    )


def _load_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_saved_state(spark, SAVED_USER_STATE.path(data_dir))


def user_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with a late flag and its user's max event time and watermark on arrival."""
    watermarked = _load_timelines(spark, data_dir).watermarks()
    return watermarked.select(*_EVENT_TIME_COLUMNS, "watermark", "is_late")


def trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's trailing counts after each accepted event."""
    counts = _load_timelines(spark, data_dir).trailing_counts()
    return counts.where("NOT is_late").select(*_EVENT_TIME_COLUMNS, *COUNTER_COLUMNS)


def user_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each user's final state using only the event log."""
    return trailing.summarize_state(
        _load_timelines(spark, data_dir).next_state().events
    )


def lateness_allowance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped events and affected users for each candidate lateness threshold."""
    return trailing.count_late_events_by_threshold(
        _load_timelines(spark, data_dir).watermarks()
    )


def load_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved state into typed tables, and return one row per parseable entry."""
    return checkpoints.import_state(
        _load_saved_state(spark, data_dir), create_work_folder(spark, "state")
    ).users


def audit_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed or inconsistent saved state entries, one row per problem."""
    return saved_state.audit_entries(
        saved_state.parse_entries(_load_saved_state(spark, data_dir))
    )


def user_state_checkpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved state from the topic, checkpoint it, and return the reloaded state."""
    updated_entries = checkpoints.advance_state(
        TOPIC_MESSAGES.read(spark, data_dir),
        _load_saved_state(spark, data_dir),
        create_work_folder(spark, "state"),
    )
    return saved_state.entries_to_state(
        saved_state.parse_entries(updated_entries)
    ).users


def user_state_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic starting from saved state; return the user's counts after each message."""
    work_dir = create_work_folder(spark, "consumer")
    consumer.consume(
        TOPIC_MESSAGES.stream(spark, data_dir),
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
        AVAILABLE_NOW,
        saved=_load_saved_state(spark, data_dir),
    ).wait()
    return consumer.ConsumerOutput(spark, f"{work_dir}/output").readings.read()


def user_state_consumer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the consumer with empty state, stop it halfway through the topic, and resume it."""
    work_dir = create_work_folder(spark, "restarted-consumer")
    output = f"{work_dir}/output"
    checkpoint = f"{work_dir}/checkpoint"
    Replay.topic_in_halves(TOPIC_MESSAGES.read(spark, data_dir)).run_with_restarts(
        lambda topic: consumer.consume(topic, output, checkpoint, AVAILABLE_NOW)
    )
    return consumer.ConsumerOutput(spark, output).readings.read()


def consumer_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic's backlog in eight rate-limited triggers, and return the progress log."""
    work_dir = create_work_folder(spark, "catch-up")
    topic = FolderTopic(TOPIC_MESSAGES.path(data_dir))
    output = f"{work_dir}/output"
    checkpoint = f"{work_dir}/checkpoint"
    batch_size = max(1, math.ceil(topic.read(spark).count() / 8))
    consumer.consume_with_retries(
        spark, topic, output, checkpoint, AVAILABLE_NOW, messages_per_trigger=batch_size
    )
    return consumer.ConsumerOutput(spark, output).progress.read()


def stream_user_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in two triggers, upserting each user's counts into a lookup table."""
    work_dir = create_work_folder(spark, "user-features")
    output = f"{work_dir}/lookup"
    checkpoint = f"{work_dir}/checkpoint"
    Replay.topic_in_halves(TOPIC_MESSAGES.read(spark, data_dir)).run_with_restarts(
        lambda topic: consumer.maintain_user_features(
            topic, output, checkpoint, AVAILABLE_NOW
        )
    )
    return consumer.StateTables(spark, output).users.read().drop("oldest_event_time")


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events that are older than their user's watermark, along with their lateness."""
    work_dir = create_work_folder(spark, "late-events")
    output = f"{work_dir}/late"
    events = APP_EVENTS.stream(spark, data_dir)
    consumer.write_late_events(
        events, output, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).wait()
    return consumer.late_events_folder(spark, output).read()


def stream_user_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application events, and archive the state of users idle for 30 minutes."""
    work_dir = create_work_folder(spark, "expiry")
    archive = f"{work_dir}/archive"
    events = APP_EVENTS.stream(spark, data_dir)
    consumer.archive_idle_users(
        events, archive, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).wait()
    return consumer.archive_folder(spark, archive).read()
