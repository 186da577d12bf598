"""Streaming jobs that keep ratings and recommendation lists up to date."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.columns import distinct_keys
from clickloom.operators.catalogue import Catalogue
from clickloom.operators.lists import to_serving_format
from clickloom.operators.messages import parse_raw_interactions
from clickloom.operators.model import FactorModel
from clickloom.operators.ratings import (
    PAIR_KEYS,
    RATINGS_SCHEMA,
    compute_ratings,
    add_event_weights,
)
from clickloom.session import run_concurrently
from clickloom.settings import DEFAULT_TOP_K, RatingConfig
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.models import get_serving_table
from clickloom.sources.workspace import materialize
from clickloom.streaming import runner
from clickloom.streaming.runner import DEFAULT_TRIGGER, INITIAL_BATCH_ID, Job


def ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, RATINGS_SCHEMA, PAIR_KEYS)


def maintain_ratings(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    config: RatingConfig = RatingConfig(),
) -> Job:
    """Upsert the ratings changed by each micro-batch. Late events are never dropped."""
    table = ratings_table(messages.sparkSession, output)
    ratings = compute_ratings(parse_raw_interactions(messages), config)
    return runner.write_aggregation_results(
        ratings, table.upsert, "update", checkpoint, trigger
    )


def refresh_recommendations(
    events: DataFrame,
    model: FactorModel,
    initial_seen_pairs: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    count: int = DEFAULT_TOP_K,
    config: RatingConfig = RatingConfig(),
) -> Job:
    """Replace the recommendations of each micro-batch's users with their top unseen items.

    A user-item pair is seen if it appeared in the stream or was in ``initial_seen_pairs`` on the
    first start. Both sets are stored by user in the checkpoint. The recommendation lists may also
    be republished between micro-batches.
    """
    spark = events.sparkSession
    table = get_serving_table(spark, output)
    seen_table = KeyedTable(
        spark, f"{checkpoint}/seen_pairs", "user_id bigint, item_id bigint", PAIR_KEYS
    )
    _, catalogue = run_concurrently(
        spark,
        lambda: seen_table.upsert(initial_seen_pairs, INITIAL_BATCH_ID),
        lambda: Catalogue(model.items, model.rank),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pairs = materialize(batch_df.distinct(), "new-pairs")
        prev_pairs = seen_table.read_unmerged(before=batch_id, near=pairs)
        seen_pairs = prev_pairs.join(
            distinct_keys(pairs, "user_id"), "user_id", "left_semi"
        ).union(pairs)
        recommendations = to_serving_format(
            catalogue.best_for(model.for_users(pairs).users, count, seen_pairs)
        )
        run_concurrently(
            spark,
            lambda: table.upsert(recommendations, batch_id),
            lambda: seen_table.upsert(pairs, batch_id),
        )

    return runner.start_foreach_batch(
        add_event_weights(events, config).select(*PAIR_KEYS),
        process_batch,
        checkpoint,
        trigger,
    )
