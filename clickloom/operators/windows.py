"""Activity counts over UTC-aligned sliding windows.

Windows are start-inclusive and end-exclusive. Rows with a null ``event_time`` are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import type_counts
from clickloom.functions.times import period_index, period_start, shift_timestamp
from clickloom.operators.ratings import PAIR_KEYS, add_event_weights
from clickloom.settings import (
    COUNTER_COLUMNS,
    DEFAULT_TOP_K,
    RatingConfig,
    WindowConfig,
)

BOUNDS_COLUMNS = ("window_start", "window_end")
BOUNDS_SCHEMA = "window_start timestamp, window_end timestamp"
COUNTERS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNTER_COLUMNS)
FEATURES_SCHEMA = f"user_id bigint, {BOUNDS_SCHEMA}, {COUNTERS_SCHEMA}"


def aggregate_sliding_windows(
    events: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    config: WindowConfig,
) -> DataFrame:
    """Compute aliased counts or sums per key and sliding window.

    Events are pre-aggregated into panes, so even a hot key has at most one row per slide interval.
    Panes are exploded into their windows only after the last shuffle.
    """
    panes = (
        events.where("event_time IS NOT NULL")
        .groupBy(*keys, period_index("event_time", config.slide).alias("_pane"))
        .agg(*agg_exprs)
    )
    agg_names = panes.columns[len(keys) + 1 :]
    first_panes = [
        F.col("_pane") - offset for offset in range(config.length // config.slide)
    ]
    start = period_start(F.col("_first_pane"), config.slide)
    return (
        panes.repartition(*keys)
        .withColumn("_first_pane", F.explode(F.array(*first_panes)))
        .groupBy(*keys, "_first_pane")
        .agg(*(F.sum(name).alias(name) for name in agg_names))
        .select(
            *keys,
            start.alias("window_start"),
            shift_timestamp(start, config.length).alias("window_end"),
            *agg_names,
        )
    )


def aggregate_user_windows(
    events: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Return counters per user and window with an event of any type. Null users form one group."""
    return aggregate_sliding_windows(events, ["user_id"], type_counts(), config)


def aggregate_segment_windows(
    events: DataFrame,
    segment_cols: Sequence[str] = ("country", "device"),
    config: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Return counters and the exact active user count per traffic segment and window."""
    return (
        aggregate_sliding_windows(
            events, [*segment_cols, "user_id"], type_counts(), config
        )
        .groupBy(*segment_cols, *BOUNDS_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in COUNTER_COLUMNS),
            F.count("user_id").alias("active_users"),
        )
    )


def rank_trending_items(
    events: DataFrame,
    count: int = DEFAULT_TOP_K,
    window_config: WindowConfig = WindowConfig(),
    rating_config: RatingConfig = RatingConfig(),
) -> DataFrame:
    """Return each window's top items by weighted activity; a user adds at most the rating cap."""
    weight = F.sum("event_weight").alias("weight")
    rank_window = Window.partitionBy("window_start").orderBy(F.desc("score"), "item_id")
    return (
        aggregate_sliding_windows(
            add_event_weights(events, rating_config), PAIR_KEYS, [weight], window_config
        )
        .groupBy(*BOUNDS_COLUMNS, "item_id")
        .agg(
            F.sum(F.least("weight", F.lit(float(rating_config.cap)))).alias("score"),
            F.count("*").alias("user_count"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= count)
        .select(*BOUNDS_COLUMNS, "rank", "item_id", "score", "user_count")
    )
