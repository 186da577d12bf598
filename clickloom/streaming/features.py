"""Sliding-window features on a stream.

The stream has one global watermark: the maximum event time so far minus the allowed lateness.
A window is emitted once, when the watermark reaches its end. A late event still counts toward any
of its windows that remain open, which Spark determines from the previous trigger's watermark.
"""

from collections.abc import Iterable
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clickloom.functions.events import type_counts, type_flags
from clickloom.functions.times import (
    to_interval_string,
    parse_timestamp,
    shift_timestamp,
)
from clickloom.operators.interactions import SKETCH_BITS, drop_incomplete_events
from clickloom.operators.messages import ACTIVITY_FIELDS, decode
from clickloom.operators.windows import BOUNDS_SCHEMA, FEATURES_SCHEMA
from clickloom.settings import WindowConfig
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.workspace import materialize
from clickloom.streaming import runner
from clickloom.streaming.ingest import append_by_day, ingest_interactions
from clickloom.streaming.runner import DEFAULT_TRIGGER, Job

AUDIENCE_SCHEMA = (
    f"{BOUNDS_SCHEMA}, event_count bigint, approx_users bigint, approx_items bigint"
)

_TRIGGERS_SCHEMA = (
    "trigger_no bigint, watermark string, input_rows bigint, late_rows_dropped bigint, "
    "open_windows bigint"
)

# Spark's watermark starts at the Unix epoch, so events before 1970 would be treated as late. Shift
# timestamps forward during processing by five full 400-year Gregorian calendar cycles.
_TIME_SHIFT_YEARS = 2000
_TIME_SHIFT = timedelta(days=5 * 146_097)


def _with_shifted_watermark(events: DataFrame, config: WindowConfig) -> DataFrame:
    timestamped = events.where("event_time IS NOT NULL")
    shifted = timestamped.withColumn(
        "event_time", shift_timestamp("event_time", _TIME_SHIFT)
    )
    return shifted.withWatermark("event_time", to_interval_string(config.lateness))


def _shifted_window(time_column: str, length: timedelta, slide: timedelta) -> Column:
    return F.window(
        time_column,
        to_interval_string(length),
        to_interval_string(slide),
        to_interval_string(_TIME_SHIFT % slide),
    )


def _pane(config: WindowConfig) -> Column:
    return _shifted_window("event_time", config.slide, config.slide).alias("pane")


def _sliding_window(time_column: str, config: WindowConfig) -> Column:
    return _shifted_window(time_column, config.length, config.slide)


def _with_window_bounds(windows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with its unshifted start and end timestamps."""
    window_index = windows.columns.index("window")
    bounds = (
        shift_timestamp(f"window.{bound}", -_TIME_SHIFT).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return windows.select(
        *windows.columns[:window_index], *bounds, *windows.columns[window_index + 1 :]
    )


def _get_unshifted_watermark(progress: StreamingQueryProgress) -> str | None:
    """Return a trigger's unshifted watermark as an ISO-8601 string, or None if not yet set."""
    year, _, rest = progress.eventTime.get("watermark", "0").partition("-")
    return (
        f"{int(year) - _TIME_SHIFT_YEARS:04}-{rest}"
        if int(year) > _TIME_SHIFT_YEARS
        else None
    )


def aggregate_user_windows(
    events: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compute event counts per user and window, including duplicates."""
    grouped = _with_shifted_watermark(events, config).groupBy(
        "user_id", _sliding_window("event_time", config)
    )
    return _with_window_bounds(grouped.agg(*type_counts()))


def aggregate_deduplicated_user_windows(
    events: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compute deduplicated event counts per user and window, excluding null user IDs.

    Duplicates share an event ID, user, type and time. Rows without an ID are never deduplicated.
    """
    deduplicated = (
        _with_shifted_watermark(events.where("user_id IS NOT NULL"), config)
        .groupBy(
            _pane(config),
            "event_id",
            "user_id",
            "event_type",
            F.unix_micros("event_time"),
        )
        .agg(
            F.when(F.col("event_id").isNull(), F.count("*"))
            .otherwise(1)
            .alias("events")
        )
    )
    counters = (
        F.sum(F.when(flag, F.col("events")).otherwise(0)).alias(name)
        for name, flag in type_flags().items()
    )
    return _with_window_bounds(
        deduplicated.groupBy("user_id", _sliding_window("pane", config)).agg(*counters)
    )


def aggregate_audience_windows(
    events: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Count events and approximate distinct users and items per window, using fixed-size state.

    Each event updates only its own pane's HLL sketches, which are then merged into the windows.
    """
    panes = (
        _with_shifted_watermark(drop_incomplete_events(events), config)
        .groupBy(_pane(config))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
            F.hll_sketch_agg("item_id", SKETCH_BITS).alias("items"),
        )
    )
    return _with_window_bounds(
        panes.groupBy(_sliding_window("pane", config)).agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("approx_items"),
        )
    )


def write_features(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    config: WindowConfig = WindowConfig(),
    by_day: bool = False,
) -> Job:
    """Decode a topic and append each user's closed windows to a Parquet folder."""
    windows = aggregate_user_windows(decode(messages, ACTIVITY_FIELDS), config)
    if by_day:
        return append_by_day(windows, "window_start", output, checkpoint, trigger)
    return runner.append_to_folder(windows, output, checkpoint, trigger)


def write_features_and_interactions(
    messages: DataFrame,
    features_path: str,
    interactions_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    config: WindowConfig = WindowConfig(),
    by_day: bool = False,
) -> Job:
    """Start the main streaming job, which writes window features and raw interactions.

    Each output has its own checkpoint. With ``by_day``, both tables are partitioned by
    ``event_date`` so that readers can prune partitions.
    """
    features_checkpoint = f"{checkpoint}/features"
    interactions_checkpoint = f"{checkpoint}/interactions"
    return Job.together(
        lambda: write_features(
            messages, features_path, features_checkpoint, trigger, config, by_day
        ),
        lambda: ingest_interactions(
            messages, interactions_path, interactions_checkpoint, trigger, by_day
        ),
    )


def latest_window_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, FEATURES_SCHEMA, ["user_id"])


def upsert_latest_windows(table: KeyedTable, windows: DataFrame, number: int) -> None:
    """Upsert each user's latest window, unless the stored one is at least as recent."""
    per_user = windows.groupBy("user_id").agg(
        F.max_by(F.struct("*"), "window_start").alias("row")
    )
    latest = materialize(per_user.select("row.*"), "latest-windows")
    existing = table.lookup(latest).select(
        "user_id", F.col("window_start").alias("stored_start")
    )
    joined = latest.join(existing, "user_id", "left")
    table.upsert(
        joined.where("stored_start IS NULL OR stored_start < window_start"), number
    )


def maintain_latest_windows(
    events: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    config: WindowConfig = WindowConfig(),
) -> Job:
    """Maintain a lookup table of the most recent closed window for each non-null user ID."""
    table = latest_window_table(events.sparkSession, output)
    closed_windows = aggregate_user_windows(events.where("user_id IS NOT NULL"), config)
    return runner.start_foreach_batch(
        closed_windows, partial(upsert_latest_windows, table), checkpoint, trigger
    )


class TriggerFigures(NamedTuple):
    """Metrics for one trigger. Spark counts dropped rows per user and window, not per event."""

    trigger_no: int
    watermark: str | None
    input_rows: int
    late_rows_dropped: int
    open_windows: int

    @classmethod
    def of(cls, progress: StreamingQueryProgress) -> "TriggerFigures":
        return cls(
            progress.batchId,
            _get_unshifted_watermark(progress),
            progress.numInputRows,
            sum(state.numRowsDroppedByWatermark for state in progress.stateOperators),
            sum(state.numRowsTotal for state in progress.stateOperators),
        )


def build_trigger_report(
    spark: SparkSession, progress_updates: Iterable[StreamingQueryProgress]
) -> DataFrame:
    """Return a DataFrame with one ``TriggerFigures`` row per trigger."""
    report = spark.createDataFrame(
        list(map(TriggerFigures.of, progress_updates)), _TRIGGERS_SCHEMA
    )
    return report.withColumn("watermark", parse_timestamp(F.col("watermark")))
