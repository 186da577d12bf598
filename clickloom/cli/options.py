"""Shared CLI options and helpers that build sources and configs from parsed arguments."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickloom.errors import SettingsError
from clickloom.plans.training import TrainingConfig
from clickloom.settings import DEFAULT_TOP_K, AlsSettings, WindowConfig
from clickloom.sources.tables import APP_EVENTS, stream_parquet
from clickloom.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from clickloom.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER

Option = Callable[[ArgumentParser], object]


def option(flag: str, help_text: str, **kwargs) -> Option:
    if kwargs.get("default") is not None:
        help_text += " (default: %(default)s)"
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def path(flag: str, help_text: str, required: bool = True) -> Option:
    return option(flag, help_text, metavar="PATH", required=required)


def numeric_option(flag: str, help_text: str, default: float) -> Option:
    return option(flag, help_text, metavar="N", type=type(default), default=default)


def numbers(flag: str, help_text: str, default: Sequence[float]) -> Option:
    return option(
        flag, help_text, metavar="N", nargs="+", type=type(default[0]), default=default
    )


EVENTS = path("--events", "Parquet folder of application events")
INTERACTIONS = path("--interactions", "Parquet folder of interactions")
MODEL = path("--model", "folder with user_factors.parquet and item_factors.parquet")
OUTPUT = path("--output", "folder for the results")
RUNS_OUTPUT = path("--output", "folder in which every training gets a new run=N folder")
SAVED_STATE = path(
    "--saved-state", "Parquet entries, or one .json document", required=False
)

TOPIC = (
    path("--topic-folder", "Parquet folder that stands for the topic", required=False),
    option(
        "--brokers", "Kafka servers", default=os.environ.get("KAFKA_BOOTSTRAP_SERVERS")
    ),
    option(
        "--topic",
        "name of the topic",
        default=os.environ.get("KAFKA_TOPIC", DEFAULT_TOPIC),
    ),
    option(
        "--messages-per-trigger", "most messages in one trigger", metavar="N", type=int
    ),
    option(
        "--files-per-trigger",
        "most files of a folder in one trigger",
        metavar="N",
        type=int,
    ),
)
GROUP_ID = option(
    "--group-id", "Kafka consumer group", default=os.environ.get("KAFKA_GROUP_ID")
)

STREAM = (
    path("--checkpoint", "folder from which a restarted job resumes"),
    option(
        "--trigger",
        f"an interval, or {AVAILABLE_NOW} to run once",
        default=DEFAULT_TRIGGER,
    ),
)

WINDOW = (
    numeric_option(
        "--window-seconds",
        "span that counters cover",
        WindowConfig.length.total_seconds(),
    ),
    numeric_option(
        "--slide-seconds",
        "time between window starts",
        WindowConfig.slide.total_seconds(),
    ),
    numeric_option(
        "--lateness-seconds",
        "wait for stragglers",
        WindowConfig.lateness.total_seconds(),
    ),
)

RANK = numeric_option("--rank", "factors per vector", AlsSettings.rank)
MAX_ITER = numeric_option("--max-iter", "iterations of the fit", AlsSettings.max_iter)
SEED = numeric_option("--seed", "seed of the random start", AlsSettings.seed)
TOP_K = numeric_option("--list-length", "items recommended to a user", DEFAULT_TOP_K)
TRAINING_OPTIONS = (
    RANK,
    numeric_option(
        "--reg-param", "strength of the regularisation", AlsSettings.reg_param
    ),
    MAX_ITER,
    SEED,
    TOP_K,
)


def read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet(spark, args.events, APP_EVENTS.schema)


def topic_from_args(
    args: Namespace, group_id: str | None = None, cuts_backlog: bool = False
) -> Topic:
    """Build a file-backed or Kafka topic from the parsed arguments.

    Spark rate-limits file sources by file count, so a message limit on a file-backed topic
    requires a job that splits the backlog into batches itself (``cuts_backlog``).
    """
    if args.topic_folder:
        if args.messages_per_trigger and not cuts_backlog:
            raise SettingsError(
                "this command bounds a folder's triggers by --files-per-trigger"
            )
        return FolderTopic(args.topic_folder, args.topic, args.files_per_trigger)
    if not args.brokers:
        raise SettingsError("say where the topic is, with --topic-folder or --brokers")
    return KafkaTopic(args.brokers, args.topic, group_id, args.messages_per_trigger)


def window_rules_from_args(args: Namespace) -> WindowConfig:
    durations = (args.window_seconds, args.slide_seconds, args.lateness_seconds)
    return WindowConfig(*(timedelta(seconds=duration) for duration in durations))


def training_config_from_args(args: Namespace) -> TrainingConfig:
    als_settings = AlsSettings(args.rank, args.reg_param, args.max_iter, args.seed)
    return TrainingConfig(als_settings, list_length=args.list_length)
