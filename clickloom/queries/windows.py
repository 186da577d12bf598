"""Batch and streaming activity aggregations over five-minute sliding windows and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.columns import union_by_name
from clickloom.operators import sessions, windows
from clickloom.operators.messages import ACTIVITY_FIELDS
from clickloom.operators.trailing import UserTimelines
from clickloom.plans.merges import IncrementalFeatures
from clickloom.session import session_settings
from clickloom.settings import COUNTER_COLUMNS
from clickloom.sources.tables import (
    APP_EVENTS,
    INTERACTIONS,
    TOPIC_MESSAGES,
    read_or_empty,
    write_table,
)
from clickloom.sources.workspace import materialize, create_work_folder
from clickloom.streaming import features
from clickloom.streaming.replay import Replay
from clickloom.streaming.runner import (
    AVAILABLE_NOW,
    CONTINUAL_TRIGGER,
    DEFAULT_TRIGGER,
    Job,
    append_to_folder,
)

_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": False}


def sliding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store every user's window counts over the whole history."""
    counts = windows.aggregate_user_windows(INTERACTIONS.read(spark, data_dir))
    return write_table(counts, f"{create_work_folder(spark, 'features')}/features")


def segment_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window counts and active users per country and device."""
    return windows.aggregate_segment_windows(APP_EVENTS.read(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by weighted activity in each window."""
    return windows.rank_trending_items(APP_EVENTS.read(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's depth in the view, click, add-to-cart and purchase funnel."""
    return sessions.compute_session_funnels(APP_EVENTS.read(spark, data_dir))


def merge_late_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store window counts for on-time events, then merge in the late events."""
    events = APP_EVENTS.read(spark, data_dir)
    watermarked = UserTimelines(events, [F.col("arrival_no")]).watermarks()
    watermarked = materialize(
        watermarked.select(*ACTIVITY_FIELDS, "is_late"), "marked-events"
    )
    table = IncrementalFeatures(
        spark, f"{create_work_folder(spark, 'repair')}/features"
    )
    table.merge(watermarked.where("NOT is_late"), 0)
    table.merge(watermarked.where("is_late"), 1)
    return table.read()


def _start_main_job(topic: DataFrame, work: str, by_day: bool = False) -> Job:
    paths = (f"{work}/{name}" for name in ("features", "interactions", "checkpoint"))
    return features.write_features_and_interactions(
        topic, *paths, AVAILABLE_NOW, by_day=by_day
    )


def _read_features(spark: SparkSession, work: str) -> DataFrame:
    return read_or_empty(spark, f"{work}/features", windows.FEATURES_SCHEMA)


def streaming_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into window features and raw interactions; return the closed windows."""
    work_dir = create_work_folder(spark, "streaming-features")
    _start_main_job(TOPIC_MESSAGES.stream(spark, data_dir), work_dir).wait()
    return _read_features(spark, work_dir)


def streaming_features_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job on the topic's first half, stop it, and resume it on the second."""
    work_dir = create_work_folder(spark, "restarted-features")
    replay = Replay.topic_in_halves(TOPIC_MESSAGES.read(spark, data_dir))
    replay.run_with_restarts(lambda topic: _start_main_job(topic, work_dir))
    return _read_features(spark, work_dir)


def streaming_daily_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into date-partitioned features and interactions; return daily totals."""
    work_dir = create_work_folder(spark, "daily-tables")
    _start_main_job(
        TOPIC_MESSAGES.stream(spark, data_dir), work_dir, by_day=True
    ).wait()

    def aggregate_by_day(table_name: str, schema: str, **agg_exprs: str) -> DataFrame:
        df = read_or_empty(
            spark, f"{work_dir}/{table_name}", f"{schema}, event_date date"
        )
        return df.groupBy("event_date").agg(
            *(F.expr(v).alias(k) for k, v in agg_exprs.items())
        )

    daily_stats = union_by_name(
        aggregate_by_day(
            "interactions",
            INTERACTIONS.schema,
            interaction_rows="count(*)",
            unique_users="count(DISTINCT user_id)",
        ),
        aggregate_by_day(
            "features",
            windows.FEATURES_SCHEMA,
            feature_rows="count(*)",
            counter_total=f"sum({' + '.join(COUNTER_COLUMNS)})",
        ),
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in daily_stats.columns[1:])
    return daily_stats.groupBy("event_date").agg(*totals)


def _start_features_job(replay: Replay, work: str, trigger: str) -> Job:
    topic = replay.stream()
    with session_settings(topic.sparkSession, _DISABLE_NO_DATA_BATCHES):
        return features.write_features(
            topic, f"{work}/features", f"{work}/checkpoint", trigger
        )


def stream_sliding_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in hourly micro-batches, so late events for closed windows are dropped."""
    work_dir = create_work_folder(spark, "hourly-features")
    with (
        Replay.topic_by_clock(
            TOPIC_MESSAGES.read(spark, data_dir), timedelta(hours=1)
        ) as replay,
        _start_features_job(replay, work_dir, CONTINUAL_TRIGGER) as job,
    ):
        for _ in replay.deliveries(then_empty=True):
            job.catch_up()
    return _read_features(spark, work_dir)


def live_trigger_features(
    spark: SparkSession, data_dir: str, trigger: str = DEFAULT_TRIGGER, ticks: int = 3
) -> DataFrame:
    """Run the features job on a processing-time trigger; report watermarks and rows per trigger.

    One batch of messages arrives before each trigger, so three triggers at a 30-second interval
    take up to a minute. A last run then writes the windows closed by the final watermark.
    """
    work_dir = create_work_folder(spark, "clocked-features")
    progress = []
    with Replay.topic_in_parts(TOPIC_MESSAGES.read(spark, data_dir), ticks) as replay:
        batches = replay.deliveries()
        next(batches, None)
        with _start_features_job(replay, work_dir, trigger) as job:
            job.catch_up()
            for _ in batches:
                job.catch_up()
        progress += job.new_triggers()
        for _ in replay.deliveries(then_empty=True):
            _start_features_job(replay, work_dir, AVAILABLE_NOW).wait(
                on_trigger=progress.append
            )
    return features.build_trigger_report(spark, progress)


def stream_dedup_sliding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream window counts, deduplicating redelivered events."""
    work_dir = create_work_folder(spark, "dedup-features")
    counts = features.aggregate_deduplicated_user_windows(
        APP_EVENTS.stream(spark, data_dir)
    )
    append_to_folder(
        counts, f"{work_dir}/features", f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).wait()
    return _read_features(spark, work_dir)


def stream_latest_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream application events, upserting each user's latest closed window into a lookup table."""
    work_dir = create_work_folder(spark, "latest-windows")
    output = f"{work_dir}/lookup"
    events = APP_EVENTS.stream(spark, data_dir)
    features.maintain_latest_windows(
        events, output, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).wait()
    return features.latest_window_table(spark, output).read()


def stream_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream approximate distinct user and item counts for each window."""
    work_dir = create_work_folder(spark, "audience")
    counts = features.aggregate_audience_windows(APP_EVENTS.stream(spark, data_dir))
    append_to_folder(
        counts, f"{work_dir}/audience", f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).wait()
    return read_or_empty(spark, f"{work_dir}/audience", features.AUDIENCE_SCHEMA)
