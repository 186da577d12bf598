"""Scoring and recommendation queries for the deployed model and upstream candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.columns import all_not_null
from clickloom.operators import lists, related
from clickloom.operators.metrics import flag_relevant_items
from clickloom.operators.ratings import PAIR_KEYS, get_known_pairs
from clickloom.operators.shortlists import recommend_approx
from clickloom.plans import training
from clickloom.sources.models import (
    load_model,
    publish_recommendations,
    publish_related_items,
    get_serving_table,
)
from clickloom.sources.tables import APP_EVENTS, CANDIDATE_LISTS, INTERACTIONS
from clickloom.sources.workspace import create_work_folder
from clickloom.streaming.replay import Replay
from clickloom.streaming.runner import CONTINUAL_TRIGGER
from clickloom.streaming.serving import refresh_recommendations

# Number of candidates per user passed to downstream filtering stages.
CANDIDATE_DEPTH = 500


def _load_known_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_known_pairs(INTERACTIONS.read(spark, data_dir))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the pairs in the new events with the deployed model, dropping any it cannot score."""
    pairs = (
        APP_EVENTS.read(spark, data_dir)
        .select(*PAIR_KEYS)
        .where(all_not_null(PAIR_KEYS))
        .distinct()
    )
    return load_model(spark, data_dir).predict(pairs)


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 500 items from the deployed model, including seen items."""
    return load_model(spark, data_dir).recommend(CANDIDATE_DEPTH)


def top_five_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's top five unseen items from the deployed model."""
    top_items = load_model(spark, data_dir).recommend(
        known=_load_known_pairs(spark, data_dir)
    )
    return lists.explode_lists(
        publish_recommendations(
            top_items, f"{create_work_folder(spark, 'lists')}/recommendations"
        )
    )


def top_five_unseen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top five unseen items by searching only the best item clusters."""
    return lists.explode_lists(
        recommend_approx(
            load_model(spark, data_dir), _load_known_pairs(spark, data_dir)
        )
    )


def top_five_for_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's top five unseen items per test user, flagging held-out items."""
    split = training.split_events(INTERACTIONS.read(spark, data_dir))
    top_items = training.recommend_for_test_users(load_model(spark, data_dir), split)
    return flag_relevant_items(lists.explode_lists(top_items), split.test)


def stream_top_five_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new events in two triggers, refreshing recommendations for active users."""
    work_dir = create_work_folder(spark, "refreshed-lists")
    output = f"{work_dir}/recommendations"
    checkpoint = f"{work_dir}/checkpoint"
    model = load_model(spark, data_dir)
    known_pairs = _load_known_pairs(spark, data_dir)
    with (
        Replay.in_halves(
            APP_EVENTS.read(spark, data_dir), F.col("arrival_no")
        ) as replay,
        refresh_recommendations(
            replay.stream(), model, known_pairs, output, checkpoint, CONTINUAL_TRIGGER
        ) as job,
    ):
        for _ in replay.deliveries():
            job.catch_up()
    return lists.explode_lists(
        lists.from_serving_format(get_serving_table(spark, output).read())
    )


def related_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each item's top five related items by user co-occurrence."""
    top_items = related.find_related_by_cooccurrence(INTERACTIONS.read(spark, data_dir))
    published = publish_related_items(
        top_items, f"{create_work_folder(spark, 'related')}/related_items"
    )
    return published.select("item_id", F.inline("related"))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's five nearest neighbours in the deployed model, for cold-start users."""
    model = load_model(spark, data_dir)
    return related.find_related_by_cosine(model.items, model.rank)


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the upstream lists into one row per candidate, leaving values unchanged."""
    return lists.explode_candidates(CANDIDATE_LISTS.read(spark, data_dir))


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid upstream candidates, excluding items the user has already seen."""
    return lists.get_unseen_candidates(
        CANDIDATE_LISTS.read(spark, data_dir), _load_known_pairs(spark, data_dir)
    )


def candidate_top_five_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's top five unseen upstream candidates as one ranked list."""
    top_items = lists.collect_top_k(unseen_candidates(spark, data_dir))
    published = publish_recommendations(
        top_items, f"{create_work_folder(spark, 'candidate-lists')}/recommendations"
    )
    return published.withColumn("scores", F.col("scores").cast("array<float>"))
