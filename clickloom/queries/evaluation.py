"""Evaluation queries for the deployed model, the popularity baseline and the upstream lists."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import metrics, ratings
from clickloom.operators.lists import take_first_candidates
from clickloom.plans.evaluation import (
    compare_models,
    evaluate_model,
    evaluate_popularity,
)
from clickloom.plans.training import split_events
from clickloom.settings import DEFAULT_TOP_K
from clickloom.sources.models import load_model
from clickloom.sources.tables import (
    APP_EVENTS,
    CANDIDATE_LISTS,
    INTERACTIONS,
    write_table,
)
from clickloom.sources.workspace import create_work_folder

CUTOFFS = (1, 3, 5, 10, 20)


def _load_relevant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.get_relevant_pairs(APP_EVENTS.read(spark, data_dir))


def _load_shown_entries(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_TOP_K
) -> DataFrame:
    return take_first_candidates(CANDIDATE_LISTS.read(spark, data_dir), count)


def relevant_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's items with a positive event in the new traffic into an array."""
    return ratings.collect_item_sets(_load_relevant_pairs(spark, data_dir))


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hits among each user's first five upstream items and add the cumulative hit count."""
    return metrics.compute_cumulative_hits(
        _load_shown_entries(spark, data_dir), _load_relevant_pairs(spark, data_dir)
    )


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, average precision and NDCG at k=5 per user's upstream list."""
    return metrics.compute_user_metrics(
        _load_shown_entries(spark, data_dir), _load_relevant_pairs(spark, data_dir)
    )


def ranking_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the upstream lists' mean ranking metrics at k=5 as a one-row report."""
    report = metrics.compute_mean_metrics(
        _load_shown_entries(spark, data_dir), _load_relevant_pairs(spark, data_dir)
    )
    return write_table(report, f"{create_work_folder(spark, 'ranking')}/report")


def ranking_metrics_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upstream lists' mean ranking metrics at several cutoffs, to help choose k."""
    shown_entries = _load_shown_entries(spark, data_dir, max(CUTOFFS))
    return metrics.compute_metrics_by_cutoff(
        shown_entries, _load_relevant_pairs(spark, data_dir), CUTOFFS
    )


def ranking_metrics_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upstream lists' mean ranking metrics, bucketed by user history size."""
    known_pairs = ratings.get_known_pairs(INTERACTIONS.read(spark, data_dir))
    return metrics.compute_metrics_by_history(
        _load_shown_entries(spark, data_dir),
        _load_relevant_pairs(spark, data_dir),
        known_pairs,
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users for whom each item is shown, relevant, or both."""
    return metrics.compute_item_exposure(
        _load_shown_entries(spark, data_dir), _load_relevant_pairs(spark, data_dir)
    )


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's RMSE on the new traffic and count the pairs it cannot score."""
    pairs = ratings.compute_ratings(APP_EVENTS.read(spark, data_dir))
    return metrics.compute_error_metrics(
        load_model(spark, data_dir).predict(pairs, keep_unscored=True)
    )


def saved_model_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the deployed model's RMSE and ranking metrics on the holdout."""
    split = split_events(INTERACTIONS.read(spark, data_dir))
    report = evaluate_model(load_model(spark, data_dir), split)
    return write_table(report, f"{create_work_folder(spark, 'evaluation')}/report")


def popularity_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mean-rating and popularity baselines on the holdout."""
    return evaluate_popularity(split_events(INTERACTIONS.read(spark, data_dir)))


def compare_models_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and compare the new model with the deployed model and baseline on the test set."""
    events = INTERACTIONS.read(spark, data_dir)
    output = create_work_folder(spark, "comparison")
    return compare_models(events, load_model(spark, data_dir), output)
