"""Commands that maintain per-user watermark and trailing window state."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from clickloom.cli import options as opt
from clickloom.cli.command import command
from clickloom.operators.saved_state import state_to_entries
from clickloom.plans import checkpoints
from clickloom.sources.saved_entries import read_saved_state
from clickloom.sources.tables import write_parquet
from clickloom.streaming import consumer


@command(
    *opt.TOPIC, opt.GROUP_ID, opt.SAVED_STATE, opt.OUTPUT, *opt.STREAM, *opt.WINDOW
)
def consume(spark: SparkSession, given: Namespace) -> None:
    """Record the user's trailing counts after every message, resuming after source errors."""
    consumer.consume_with_retries(
        spark,
        opt.topic_from_args(given, given.group_id, cuts_backlog=True),
        given.output,
        given.checkpoint,
        given.trigger,
        opt.window_rules_from_args(given),
        read_saved_state(spark, given.saved_state) if given.saved_state else None,
        given.messages_per_trigger,
    )


@command(
    opt.path("--checkpoint", "checkpoint folder of the consume command"), opt.OUTPUT
)
def export_state(spark: SparkSession, given: Namespace) -> None:
    """Write the consumer's current state as JSON entries, for use as --saved-state."""
    state = consumer.get_consumer_state(spark, given.checkpoint).read()
    write_parquet(state_to_entries(state), given.output)


@command(
    *opt.TOPIC,
    opt.path("--saved-state", "the entries to advance"),
    opt.OUTPUT,
    *opt.WINDOW,
)
def advance_state(spark: SparkSession, given: Namespace) -> None:
    """Apply the topic's messages to saved entries in one batch, and write the next entries."""
    messages = opt.topic_from_args(given).read(spark)
    state = read_saved_state(spark, given.saved_state)
    checkpoints.advance_state(
        messages, state, given.output, opt.window_rules_from_args(given)
    )


@command(*opt.TOPIC, opt.OUTPUT, *opt.STREAM, *opt.WINDOW)
def current_counts(spark: SparkSession, given: Namespace) -> None:
    """Keep a lookup table of each user's current trailing counts."""
    messages = opt.topic_from_args(given).stream(spark)
    config = opt.window_rules_from_args(given)
    consumer.maintain_user_features(
        messages, given.output, given.checkpoint, given.trigger, config
    ).wait()


@command(opt.EVENTS, opt.OUTPUT, *opt.STREAM, *opt.WINDOW)
def late_events(spark: SparkSession, given: Namespace) -> None:
    """Append the application events that miss their user's watermark."""
    events = opt.read_event_stream(spark, given)
    config = opt.window_rules_from_args(given)
    consumer.write_late_events(
        events, given.output, given.checkpoint, given.trigger, config
    ).wait()


@command(
    opt.EVENTS,
    opt.OUTPUT,
    opt.numeric_option(
        "--idle-seconds",
        "silence before retiring",
        consumer.IDLE_TIMEOUT.total_seconds(),
    ),
    *opt.STREAM,
    *opt.WINDOW,
)
def retire_idle(spark: SparkSession, given: Namespace) -> None:
    """Follow application events, and move idle users' counts from the state to an archive."""
    events = opt.read_event_stream(spark, given)
    idle_timeout = timedelta(seconds=given.idle_seconds)
    consumer.archive_idle_users(
        events,
        given.output,
        given.checkpoint,
        given.trigger,
        opt.window_rules_from_args(given),
        idle_timeout,
    ).wait()
