"""Commands that publish events to the topic and ingest them into tables."""

import json
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clickloom.cli import options as opt
from clickloom.cli.command import command
from clickloom.operators.messages import TOPIC_PARTITIONS
from clickloom.plans.merges import DailyHistory
from clickloom.streaming import ingest
from clickloom.streaming.features import (
    TriggerFigures,
    maintain_latest_windows,
    write_features_and_interactions,
)


def _print_trigger_metrics(progress: StreamingQueryProgress) -> None:
    if progress.stateOperators:
        print(json.dumps(TriggerFigures.of(progress)._asdict()), flush=True)


@command(
    opt.EVENTS,
    *opt.TOPIC,
    opt.numeric_option("--partitions", "partitions of the topic", TOPIC_PARTITIONS),
    *opt.STREAM,
)
def publish(spark: SparkSession, given: Namespace) -> None:
    """Send application events to the topic as JSON messages keyed by user."""
    events = opt.read_event_stream(spark, given)
    topic = opt.topic_from_args(given)
    ingest.publish_events(
        events, topic, given.checkpoint, given.trigger, given.partitions
    ).wait()


@command(
    *opt.TOPIC,
    opt.path("--features", "Parquet folder for the closed windows"),
    opt.INTERACTIONS,
    opt.option(
        "--by-day", "lay both tables out in one folder per UTC day", action="store_true"
    ),
    *opt.STREAM,
    *opt.WINDOW,
)
def features(spark: SparkSession, given: Namespace) -> None:
    """Stream the topic into window features and raw interactions, reporting each trigger."""
    write_features_and_interactions(
        opt.topic_from_args(given).stream(spark),
        given.features,
        given.interactions,
        given.checkpoint,
        given.trigger,
        opt.window_rules_from_args(given),
        given.by_day,
    ).wait(on_trigger=_print_trigger_metrics)


@command(*opt.TOPIC, opt.GROUP_ID, opt.INTERACTIONS, *opt.STREAM)
def land(spark: SparkSession, given: Namespace) -> None:
    """Land every message as a raw interaction, resuming by itself after broker errors."""
    topic = opt.topic_from_args(given, given.group_id)
    ingest.ingest_with_retries(
        spark, topic, given.interactions, given.checkpoint, given.trigger
    )


@command(
    *opt.TOPIC,
    opt.INTERACTIONS,
    opt.path("--quarantine", "folder for bad messages"),
    *opt.STREAM,
)
def land_validated(spark: SparkSession, given: Namespace) -> None:
    """Land complete interactions by day, and set all other messages aside."""
    messages = opt.topic_from_args(given).stream(spark)
    ingest.ingest_validated_interactions(
        messages, given.interactions, given.quarantine, given.checkpoint, given.trigger
    ).wait()


@command(*opt.TOPIC, opt.path("--history", "Parquet table of interactions by day"))
def backfill(spark: SparkSession, given: Namespace) -> None:
    """Replay the topic into the daily history; messages that are stored already add nothing."""
    DailyHistory(spark, given.history).replay(opt.topic_from_args(given).read(spark))


@command(opt.EVENTS, opt.OUTPUT, *opt.STREAM)
def deduplicate(spark: SparkSession, given: Namespace) -> None:
    """Append the first arrival of each application event, however late its copies come."""
    events = opt.read_event_stream(spark, given)
    ingest.write_deduplicated_events(
        events, given.output, given.checkpoint, given.trigger
    ).wait()


@command(opt.EVENTS, opt.OUTPUT, *opt.STREAM, *opt.WINDOW)
def latest_windows(spark: SparkSession, given: Namespace) -> None:
    """Keep a lookup table of each user's most recent closed window."""
    events = opt.read_event_stream(spark, given)
    config = opt.window_rules_from_args(given)
    maintain_latest_windows(
        events, given.output, given.checkpoint, given.trigger, config
    ).wait()


@command(*opt.TOPIC, opt.OUTPUT, *opt.STREAM)
def track_progress(spark: SparkSession, given: Namespace) -> None:
    """Keep a table of how far each topic partition has been read."""
    messages = opt.topic_from_args(given).stream(spark)
    ingest.track_progress(
        messages, given.output, given.checkpoint, given.trigger
    ).wait()
