"""Training data queries: stored interactions, their ratings and the holdout split."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.columns import combine_reports
from clickloom.operators import interactions, ratings, split
from clickloom.plans import training
from clickloom.plans.merges import IncrementalRatings
from clickloom.sources.tables import (
    APP_EVENTS,
    INTERACTIONS,
    TOPIC_MESSAGES,
    read_interactions,
)
from clickloom.sources.workspace import materialize, create_work_folder
from clickloom.streaming import serving
from clickloom.streaming.replay import Replay
from clickloom.streaming.runner import AVAILABLE_NOW


def load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete interactions and add a surrogate id. Raises if table validation fails."""
    events = read_interactions(spark, INTERACTIONS.path(data_dir))
    return interactions.with_surrogate_id(interactions.drop_incomplete_events(events))


def interaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and rows excluded from training, per event type."""
    return interactions.quality_by_type(INTERACTIONS.read(spark, data_dir))


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with interaction, user and item counts, and the size of each split."""
    pair_stats = training.materialize_pair_stats(INTERACTIONS.read(spark, data_dir))
    split_sizes = split.compute_split_sizes(ratings.filter_rated_pairs(pair_stats))
    return combine_reports(ratings.compute_event_totals(pair_stats), split_sizes)


def dataset_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily dataset growth as approximate distinct counts of users, items and pairs."""
    return interactions.daily_growth(INTERACTIONS.read(spark, data_dir))


def weighted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions that count as feedback, with their weight and positive flag."""
    return ratings.add_event_weights(INTERACTIONS.read(spark, data_dir))


def pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one capped rating per user-item pair."""
    return ratings.compute_ratings(INTERACTIONS.read(spark, data_dir))


def user_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rated and positive items per user."""
    return ratings.compute_user_support(pair_ratings(spark, data_dir))


def item_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rater count, positive rater count and mean rating per item."""
    return ratings.compute_item_support(pair_ratings(spark, data_dir))


def merge_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical ratings, merge in new events and return each pair with its merge action."""
    table = IncrementalRatings(
        spark, f"{create_work_folder(spark, 'merged-ratings')}/ratings"
    )
    table.merge(INTERACTIONS.read(spark, data_dir), 0)
    table.merge(APP_EVENTS.read(spark, data_dir), 1)
    return table.read()


def stream_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, in two triggers, into a ratings table that is ready for training."""
    work_dir = create_work_folder(spark, "streamed-ratings")
    output = f"{work_dir}/ratings"
    checkpoint = f"{work_dir}/checkpoint"
    Replay.topic_in_halves(TOPIC_MESSAGES.read(spark, data_dir)).run_with_restarts(
        lambda topic: serving.maintain_ratings(topic, output, checkpoint, AVAILABLE_NOW)
    )
    return serving.ratings_table(spark, output).read()


def cold_start_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and items in new traffic that a model trained on the history could not score."""
    return ratings.find_cold_start_ids(
        INTERACTIONS.read(spark, data_dir), APP_EVENTS.read(spark, data_dir)
    )


def positive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's positive pairs with enough support to be held out, most recent first."""
    return split.rank_eligible_pairs(
        training.materialize_ratings(INTERACTIONS.read(spark, data_dir))
    )


def holdout_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top two holdout candidates with their per-item rank and assigned split."""
    return split.explain_holdout(
        training.materialize_ratings(INTERACTIONS.read(spark, data_dir))
    )


def split_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write the train, validation and test sets; return pairs labelled by split."""
    path = f"{create_work_folder(spark, 'split')}/pairs"
    return training.write_split(INTERACTIONS.read(spark, data_dir), path)


def fitting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined train and validation ratings used to fit the final model."""
    pairs = training.split_events(INTERACTIONS.read(spark, data_dir)).fitting
    return pairs.select(*ratings.PAIR_KEYS, "rating")


def split_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of integrity metrics per split. Raises if validation fails."""
    data_split = training.split_events(INTERACTIONS.read(spark, data_dir))
    report = materialize(split.build_integrity_report(data_split), "integrity")
    split.validate_split_integrity(report)
    return report
