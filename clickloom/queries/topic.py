"""Queries for topic publishing, decoding, ingestion and health checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import messages, topic_health
from clickloom.plans.merges import DailyHistory
from clickloom.sources.tables import (
    APP_EVENTS,
    INTERACTIONS,
    TOPIC_MESSAGES,
    read_or_empty,
    write_table,
)
from clickloom.sources.topics import FolderTopic
from clickloom.sources.workspace import create_work_folder
from clickloom.streaming import ingest
from clickloom.streaming.replay import in_second_half
from clickloom.streaming.runner import AVAILABLE_NOW


def _publish_and_read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    work_dir = create_work_folder(spark, "publish")
    topic = FolderTopic(f"{work_dir}/topic")
    events = APP_EVENTS.stream(spark, data_dir)
    ingest.publish_events(events, topic, f"{work_dir}/checkpoint", AVAILABLE_NOW).wait()
    return topic.read(spark)


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every application event to a folder topic, and return the messages as text."""
    return _publish_and_read_messages(spark, data_dir).selectExpr(
        "msg_offset AS arrival_no",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
        "msg_partition",
    )


def publish_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the application events, read the topic back, and count intact deliveries per day."""
    events = APP_EVENTS.read(spark, data_dir)
    return topic_health.build_delivery_report(
        events, _publish_and_read_messages(spark, data_dir)
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed event, with nulls for fields that cannot be parsed."""
    decoded = messages.decode(TOPIC_MESSAGES.read(spark, data_dir))
    return decoded.select(*messages.POSITION_COLUMNS, *messages.EVENT_FIELDS)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed or incomplete messages with their rejection reason and raw bytes."""
    rejected = messages.get_rejected_messages(TOPIC_MESSAGES.read(spark, data_dir))
    return write_table(
        rejected, f"{create_work_folder(spark, 'quarantine')}/quarantine"
    )


def streaming_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one raw interaction per message, exactly once, and return the output table."""
    work_dir = create_work_folder(spark, "landing")
    output = f"{work_dir}/interactions"
    topic = TOPIC_MESSAGES.stream(spark, data_dir)
    ingest.ingest_interactions(
        topic, output, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).wait()
    return read_or_empty(spark, output, INTERACTIONS.schema)


def live_broker_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, retrying on source errors. The stored log simulates the broker."""
    work_dir = create_work_folder(spark, "live-landing")
    output = f"{work_dir}/interactions"
    topic = FolderTopic(TOPIC_MESSAGES.path(data_dir))
    ingest.ingest_with_retries(
        spark, topic, output, f"{work_dir}/checkpoint", AVAILABLE_NOW
    )
    return read_or_empty(spark, output, INTERACTIONS.schema)


def stream_validated_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid interactions into a date-partitioned table and quarantine the rest."""
    work_dir = create_work_folder(spark, "validated")
    output = f"{work_dir}/interactions"
    topic = TOPIC_MESSAGES.stream(spark, data_dir)
    ingest.ingest_validated_interactions(
        topic, output, f"{work_dir}/quarantine", f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).wait()
    return read_or_empty(spark, output, messages.VALID_SCHEMA)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the application event stream by event id, keeping the first arrival."""
    work_dir = create_work_folder(spark, "dedup")
    output = f"{work_dir}/events"
    events = APP_EVENTS.stream(spark, data_dir)
    ingest.write_deduplicated_events(
        events, output, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).wait()
    return ingest.unique_events_folder(spark, output).read()


def topic_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and report the consumed offsets and max event time per partition."""
    work_dir = create_work_folder(spark, "progress")
    output = f"{work_dir}/progress"
    topic = TOPIC_MESSAGES.stream(spark, data_dir)
    ingest.track_progress(topic, output, f"{work_dir}/checkpoint", AVAILABLE_NOW).wait()
    return ingest.progress_table(spark, output).read()


def user_partition_affinity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose messages are miskeyed or span partitions, so ordering is not guaranteed."""
    return topic_health.find_miskeyed_users(TOPIC_MESSAGES.read(spark, data_dir))


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per partition and hour to help tune the watermark delay."""
    return topic_health.estimate_delay_quantiles(TOPIC_MESSAGES.read(spark, data_dir))


def backfill_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history from the topic's first half, then the full topic; return daily counts."""
    topic = TOPIC_MESSAGES.read(spark, data_dir)
    history = DailyHistory(
        spark, f"{create_work_folder(spark, 'backfill')}/interactions"
    )
    history.create(INTERACTIONS.read(spark, data_dir))
    history.replay(topic.where(~in_second_half(topic, F.unix_micros("msg_time"))))
    history.replay(topic)
    return history.daily_counts()
