"""Cleaning and profiling the stored interaction history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.columns import all_not_null
from clickloom.functions.events import has_weight
from clickloom.functions.times import utc_date
from clickloom.settings import RatingConfig
from clickloom.sources.tables import INTERACTION_COLUMNS

# HyperLogLog sketches use 2**14 buckets, giving a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14


def drop_incomplete_events(events: DataFrame) -> DataFrame:
    """Select the interaction columns and drop rows with a null user, item, type or time."""
    return events.select(*INTERACTION_COLUMNS).where(all_not_null(INTERACTION_COLUMNS))


def with_surrogate_id(events: DataFrame) -> DataFrame:
    """Prepend an ``event_id`` column that is unique, but not consecutive or stable across runs."""
    return events.select(F.monotonically_increasing_id().alias("event_id"), "*")


def daily_growth(events: DataFrame) -> DataFrame:
    """Estimate distinct users, items and pairs per UTC day, plus cumulative users and items.

    Only sketches are shuffled. Cumulative counts merge the sketches over one row per day.
    """
    daily_sketches = (
        drop_incomplete_events(events)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("total_interactions"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
            F.hll_sketch_agg("item_id", SKETCH_BITS).alias("items"),
            F.hll_sketch_agg(F.xxhash64("user_id", "item_id"), SKETCH_BITS).alias(
                "pairs"
            ),
        )
    )
    window = Window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sketches = {
        "approx_users": F.col("users"),
        "approx_items": F.col("items"),
        "approx_pairs": F.col("pairs"),
        "approx_users_to_date": F.hll_union_agg("users").over(window),
        "approx_items_to_date": F.hll_union_agg("items").over(window),
    }
    estimates = (
        F.hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    )
    return daily_sketches.select("event_date", "total_interactions", *estimates)


def quality_by_type(
    events: DataFrame, config: RatingConfig = RatingConfig()
) -> DataFrame:
    """Count nulls and total, complete, duplicate and rated rows for each event type."""
    is_complete = all_not_null(INTERACTION_COLUMNS)
    row_count = F.col("count")
    metrics = {
        "total_rows": row_count,
        "null_users": F.when(F.col("user_id").isNull(), row_count),
        "null_items": F.when(F.col("item_id").isNull(), row_count),
        "null_times": F.when(F.col("event_time").isNull(), row_count),
        "complete_rows": F.when(is_complete, row_count),
        "repeated_rows": F.when(is_complete, row_count - 1),
        "rated_rows": F.when(is_complete & has_weight(config), row_count),
    }
    return (
        events.groupBy(*INTERACTION_COLUMNS)
        .count()
        .groupBy("event_type")
        .agg(*(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()))
    )
