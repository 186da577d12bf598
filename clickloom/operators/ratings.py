"""Aggregating events into capped user-item ratings and deriving user and item statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import event_weight, has_weight, is_positive
from clickloom.operators.interactions import drop_incomplete_events
from clickloom.settings import RatingConfig

PAIR_KEYS = ["user_id", "item_id"]
RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, last_event_time timestamp, is_positive int"


def add_event_weights(
    events: DataFrame, config: RatingConfig = RatingConfig()
) -> DataFrame:
    """Keep complete events of a weighted type and add ``event_weight`` and ``is_positive``."""
    return (
        drop_incomplete_events(events)
        .where(has_weight(config))
        .select(
            "*",
            event_weight(config).alias("event_weight"),
            is_positive(config).cast("int").alias("is_positive"),
        )
    )


def aggregate_pair_stats(
    events: DataFrame, config: RatingConfig = RatingConfig()
) -> DataFrame:
    """Compute each pair's count of complete events and its rating (zero if none is weighted).

    The result holds everything training needs, so the much larger events table is read only once.
    """
    is_weighted = has_weight(config)
    return (
        drop_incomplete_events(events)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.least(F.sum(event_weight(config)), F.lit(float(config.cap))).alias(
                "rating"
            ),
            F.max(F.when(is_weighted, F.col("event_time"))).alias("last_event_time"),
            F.max((is_weighted & is_positive(config)).cast("int")).alias("is_positive"),
            F.count("*").alias("events"),
        )
    )


def filter_rated_pairs(pair_stats: DataFrame) -> DataFrame:
    return pair_stats.where("rating > 0").drop("events")


def compute_event_totals(pair_stats: DataFrame) -> DataFrame:
    """Return one row with exact counts of complete interactions and distinct users and items."""
    return pair_stats.agg(
        F.zeroifnull(F.sum("events")).alias("total_interactions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("item_id").alias("unique_items"),
    )


def compute_ratings(
    events: DataFrame, config: RatingConfig = RatingConfig()
) -> DataFrame:
    """Compute one rating per user-item pair from a batch or stream. Events are not deduplicated."""
    return aggregate_pair_stats(events.where(has_weight(config)), config).drop("events")


def compute_user_support(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("user_id").agg(
        F.count("*").alias("user_pair_count"),
        F.sum("is_positive").alias("positive_pair_count"),
    )


def compute_item_support(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_id").agg(
        F.count("*").alias("item_pair_count"),
        F.sum("is_positive").alias("positive_pair_count"),
        F.avg("rating").alias("mean_rating"),
    )


def get_known_pairs(
    events: DataFrame, config: RatingConfig = RatingConfig()
) -> DataFrame:
    """Return the distinct pairs with a weighted event, to be excluded from recommendations."""
    return add_event_weights(events, config).select(*PAIR_KEYS).distinct()


def get_relevant_pairs(
    events: DataFrame, config: RatingConfig = RatingConfig()
) -> DataFrame:
    """Return the distinct pairs with a positive event, the ground truth for ranking metrics."""
    return (
        drop_incomplete_events(events)
        .where(is_positive(config))
        .select(*PAIR_KEYS)
        .distinct()
    )


def collect_item_sets(pairs: DataFrame) -> DataFrame:
    """Collect distinct pairs into a sorted item array per user. Metrics use the pairs directly."""
    return pairs.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("relevant_items"),
        F.count("*").alias("relevant_count"),
    )


def find_cold_start_ids(
    history: DataFrame, new_events: DataFrame, config: RatingConfig = RatingConfig()
) -> DataFrame:
    """Return the users and items with weighted events in ``new_events`` but not in ``history``."""
    unpivoted_ids = F.expr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, entity_id)"
    )
    active_entities = (
        add_event_weights(new_events, config)
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("events"), F.min("event_time").alias("first_time"))
        .select(unpivoted_ids, "events", "first_time")
        .groupBy("side", "entity_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("pair_count"),
            F.min("first_time").alias("first_event_time"),
        )
    )
    known_entities = add_event_weights(history, config).select(unpivoted_ids).distinct()
    return active_entities.join(known_entities, ["side", "entity_id"], "left_anti")


def merge_ratings(
    existing: DataFrame, batch: DataFrame, config: RatingConfig = RatingConfig()
) -> DataFrame:
    """Return the rows to upsert for a batch of ratings, marked ``inserted`` or ``updated``."""
    old_values = existing.select(
        *PAIR_KEYS, F.struct("rating", "last_event_time", "is_positive").alias("old")
    )
    total_rating = F.col("rating") + F.zeroifnull("old.rating")
    return batch.join(old_values, PAIR_KEYS, "left").select(
        *PAIR_KEYS,
        F.least(total_rating, F.lit(float(config.cap))).alias("rating"),
        F.greatest("last_event_time", "old.last_event_time").alias("last_event_time"),
        F.greatest("is_positive", "old.is_positive").alias("is_positive"),
        F.when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
        .alias("merge_action"),
    )
