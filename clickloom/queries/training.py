"""Queries for training, refreshing and evaluating the ALS model."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.errors import MissingInputError
from clickloom.functions.columns import union_by_name
from clickloom.functions.vectors import norm
from clickloom.operators import als
from clickloom.operators.lists import explode_lists
from clickloom.plans import refresh, training
from clickloom.settings import AlsSettings
from clickloom.sources.models import save_model
from clickloom.sources.tables import (
    APP_EVENTS,
    INTERACTIONS,
    TOPIC_MESSAGES,
    read_interactions,
)
from clickloom.sources.workspace import create_work_folder
from clickloom.streaming.replay import Replay
from clickloom.streaming.runner import CONTINUAL_TRIGGER

WARM_START_SETTINGS = AlsSettings(max_iter=5)

# Training has converged when an iteration reduces the loss by less than this fraction.
CONVERGENCE_TOLERANCE = 0.001


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_interactions(spark, INTERACTIONS.path(data_dir))


def train_and_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recommender on the history and return its statistics, settings and metrics."""
    return training.train_and_evaluate(
        _load_history(spark, data_dir), create_work_folder(spark, "training")
    )


def train_and_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recommender and return each test user's top five items, flagging holdout hits."""
    return training.train_and_recommend(
        _load_history(spark, data_dir), create_work_folder(spark, "training")
    )


def topic_to_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: ingest the topic, then train and evaluate on that data."""
    work_dir = create_work_folder(spark, "chain")
    topic = TOPIC_MESSAGES.stream(spark, data_dir)
    return refresh.land_and_train(
        topic,
        f"{work_dir}/interactions",
        f"{work_dir}/checkpoint",
        f"{work_dir}/training",
    )


def retrain_while_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain after each half of the topic while streaming; return one report row per run."""
    work_dir = create_work_folder(spark, "retraining")
    with Replay.topic_in_halves(TOPIC_MESSAGES.read(spark, data_dir)) as replay:
        runs = refresh.retrain_on_schedule(
            replay.stream(),
            f"{work_dir}/interactions",
            f"{work_dir}/checkpoint",
            f"{work_dir}/training",
            schedule=replay.deliveries(),
            trigger=CONTINUAL_TRIGGER,
            catch_up=True,
        )
        reports = list(runs)
    if not reports:
        raise MissingInputError("the topic never held enough interactions to train on")
    return union_by_name(*reports)


def als_fit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on all ratings, save the model, and return its user and item vectors."""
    ratings = training.materialize_ratings(_load_history(spark, data_dir))
    model = save_model(als.fit(ratings), create_work_folder(spark, "model"))
    return als.describe_vectors(model, ratings)


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation and test rating with its out-of-sample prediction."""
    return training.predict_held_out(
        _load_history(spark, data_dir), create_work_folder(spark, "predictions")
    )


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune rank and regularization by validation error, then refit and save the best model."""
    return training.search_settings(
        _load_history(spark, data_dir), create_work_folder(spark, "search")
    )


def als_top_five_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the history and new events, and publish each user's top five unseen items."""
    events = union_by_name(
        _load_history(spark, data_dir), APP_EVENTS.read(spark, data_dir)
    )
    return explode_lists(
        refresh.retrain_and_publish(events, create_work_folder(spark, "retrained"))
    )


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in users who have ratings but no vector in the deployed model, without retraining."""
    return refresh.add_new_users(
        _load_history(spark, data_dir), data_dir, create_work_folder(spark, "fold-in")
    )


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the deployed model for five iterations on current ratings; save as a new model."""
    ratings = training.materialize_ratings(_load_history(spark, data_dir))
    model = refresh.warm_start(
        ratings, data_dir, create_work_folder(spark, "model"), WARM_START_SETTINGS
    ).model
    return als.describe_vectors(model, ratings).withColumn(
        "norm", norm("features", model.rank)
    )


def als_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ALS from the deployed item vectors until convergence; return one row per iteration."""
    ratings = training.materialize_ratings(_load_history(spark, data_dir))
    result = refresh.warm_start(
        ratings,
        data_dir,
        create_work_folder(spark, "model"),
        tolerance=CONVERGENCE_TOLERANCE,
    )
    return spark.createDataFrame(
        result.history, "round_no int, loss double, train_rmse double"
    )
