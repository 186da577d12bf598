"""Streaming jobs that publish events to a topic and ingest its messages into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.columns import union_by_name
from clickloom.functions.times import utc_date
from clickloom.operators import messages as codec
from clickloom.operators.topic_health import (
    PROGRESS_KEYS,
    PROGRESS_SCHEMA,
    compute_partition_progress,
)
from clickloom.sources.batches import BatchTable
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import APP_EVENTS
from clickloom.sources.topics import Topic
from clickloom.sources.workspace import materialize
from clickloom.streaming import runner
from clickloom.streaming.runner import DEFAULT_TRIGGER, Job


def publish_events(
    events: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    num_partitions: int = codec.TOPIC_PARTITIONS,
) -> Job:
    """Publish application events to a topic as JSON messages keyed by user."""
    writer = topic.writer(codec.encode(events, topic.name, num_partitions))
    return runner.start(events.sparkSession, writer, checkpoint, trigger)


def append_by_day(
    df: DataFrame, time_column: str, output: str, checkpoint: str, trigger: str
) -> Job:
    """Append rows partitioned by ``event_date``, the UTC date of ``time_column``.

    Rows with a null timestamp get their own partition.
    """
    with_date = df.withColumn("event_date", utc_date(time_column))
    return runner.append_to_folder(
        with_date, output, checkpoint, trigger, partition_by=["event_date"]
    )


def ingest_interactions(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    by_day: bool = False,
) -> Job:
    """Append one raw interaction per message to the training input table."""
    interactions = codec.parse_raw_interactions(messages)
    if by_day:
        return append_by_day(interactions, "event_time", output, checkpoint, trigger)
    return runner.append_to_folder(interactions, output, checkpoint, trigger)


def ingest_with_retries(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> None:
    """Ingest a topic from its earliest offset, resubscribing after broker failures.

    Offsets are stored in the checkpoint, so outages and partition reassignments neither lose nor
    duplicate messages.
    """
    runner.run_with_retries(
        lambda: ingest_interactions(topic.stream(spark), output, checkpoint, trigger)
    )


def ingest_validated_interactions(
    messages: DataFrame,
    output: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> Job:
    """Append valid interactions to a date-partitioned table and quarantine all other messages."""
    valid = codec.parse_valid_interactions(messages)
    rejected = codec.get_rejected_messages(messages)
    return Job.together(
        lambda: runner.append_to_folder(
            valid, output, f"{checkpoint}/valid", trigger, partition_by=["event_date"]
        ),
        lambda: runner.append_to_folder(
            rejected, quarantine_path, f"{checkpoint}/rejected", trigger
        ),
    )


def unique_events_folder(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, APP_EVENTS.schema)


def write_deduplicated_events(
    events: DataFrame, output: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> Job:
    """Deduplicate by ``event_id`` with no time limit, keeping first arrivals and all null-ID rows.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and send all rows of a
    hot key to one task. An aggregation combines them before the shuffle and tracks each ID's first
    ``arrival_no`` rather than whole rows. It emits duplicate IDs in the same batch as the events.
    """
    sink = unique_events_folder(events.sparkSession, output)
    duplicate_ids = (
        events.where("event_id IS NOT NULL")
        .groupBy(F.col("event_id").alias("repeated_id"))
        .agg(F.min("arrival_no").alias("first_no"), F.count("*").alias("deliveries"))
        .where("deliveries > 1")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized = materialize(batch_df, "deliveries")
        batch_events = materialized.where("repeated_id IS NULL").select(*events.columns)
        batch_duplicate_ids = materialized.where("repeated_id IS NOT NULL").select(
            "repeated_id", "first_no"
        )
        sink.append(
            deduplicate_batch(
                batch_events, materialize(batch_duplicate_ids, "repeats")
            ),
            batch_id,
        )

    combined = union_by_name(events, duplicate_ids)
    return runner.start_foreach_batch(
        combined, process_batch, checkpoint, trigger, output_mode="update"
    )


def deduplicate_batch(events: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Deduplicate a batch, dropping events that arrived after their ``repeated_id``'s ``first_no``.

    Events without an ID skip the shuffle, and duplicates are combined map-side before it.
    """
    first_arrival = F.min_by(F.struct(*events.columns), "arrival_no").alias("first")
    first_per_id = (
        events.where("event_id IS NOT NULL").groupBy("event_id").agg(first_arrival)
    )
    is_duplicate = F.expr("event_id = repeated_id AND first.arrival_no > first_no")
    new_events = first_per_id.join(duplicate_ids, is_duplicate, "left_anti").select(
        "first.*"
    )
    return new_events.union(events.where("event_id IS NULL"))


def progress_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, PROGRESS_SCHEMA, PROGRESS_KEYS)


def track_progress(
    messages: DataFrame, output: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> Job:
    """Maintain one row of consumer progress per topic partition."""
    table = progress_table(messages.sparkSession, output)
    progress = compute_partition_progress(messages)
    return runner.write_aggregation_results(
        progress, table.replace, "complete", checkpoint, trigger
    )
