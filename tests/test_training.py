"""Tests for the training jobs, verified against the factor vectors they save."""

import math
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest

from clickloom.errors import InvalidSplitError, MissingInputError
from clickloom.operators.lists import from_serving_format, explode_lists
from clickloom.plans import refresh, training
from clickloom.queries import evaluation_sql, ratings_sql
from clickloom.queries import training as queries
from clickloom.queries.evaluation import compare_models_on_holdout
from clickloom.queries.topic_sql import VALID_INTERACTIONS
from clickloom.settings import AlsSettings
from clickloom.sources.models import load_model, get_serving_table
from clickloom.sources.tables import APP_EVENTS, INTERACTIONS
from tests import brute_force
from tests.building import make_app_event, interactions, table
from tests.comparing import assert_rows_equal, collect_records, run_sql, collect_tuples

FAST_CONFIG = training.TrainingConfig(AlsSettings(rank=4, max_iter=3))


def read_splits(input_dir: str) -> list[brute_force.Ratings]:
    pairs = collect_tuples(run_sql(ratings_sql.SPLIT_PAIRS, input_dir))
    return [
        [p[:3] for p in pairs if p[-1] == split]
        for split in ("train", "validation", "test")
    ]


def load_saved_vectors(
    spark, model_dir: str, rank: int = 32
) -> list[brute_force.Vectors]:
    model = load_model(spark, model_dir, rank)
    return [
        brute_force.collect_vectors(factors) for factors in (model.users, model.items)
    ]


def assert_fitted_on(
    ratings, user_factors, item_factors, rank: int = 32, reg_param: float = 0.2
) -> None:
    """Assert that the factors ALS solved last (user or item) are optimal for exactly these ratings."""
    optimal_user_factors = brute_force.solve_factors(
        ratings, item_factors, rank, reg_param
    )
    optimal_item_factors = brute_force.solve_factors(
        brute_force.transpose_ratings(ratings), user_factors, rank, reg_param
    )
    assert any(
        all(np.allclose(actual[key], optimal[key], atol=1e-4) for key in actual)
        for actual, optimal in (
            (user_factors, optimal_user_factors),
            (item_factors, optimal_item_factors),
        )
    )


def test_evaluation_report_matches_both_saved_models(spark, data_dir, tmp_path):
    events_df = INTERACTIONS.read(spark, data_dir)
    [report] = collect_records(training.train_and_evaluate(events_df, str(tmp_path)))

    train, validation, test = read_splits(data_dir)
    validation_factors = load_saved_vectors(spark, f"{tmp_path}/validation_model")
    user_factors, item_factors = load_saved_vectors(spark, f"{tmp_path}/model")
    assert_fitted_on(train, *validation_factors)
    assert_fitted_on(train + validation, user_factors, item_factors)

    held_out_items = {user: item for user, item, _ in test}
    recommendations = brute_force.top_k_recommendations(
        {u: user_factors[u] for u in held_out_items}, item_factors, train + validation
    )
    serving_df = get_serving_table(spark, f"{tmp_path}/recommendations").read()
    assert_rows_equal(explode_lists(from_serving_format(serving_df)), recommendations)

    hit_ranks = np.array(
        [
            item_rank
            for user, item_rank, item, _ in recommendations
            if held_out_items[user] == item
        ]
    )
    [counts] = collect_records(run_sql(ratings_sql.DATASET_SIZES, data_dir))
    expected = counts | {
        "model_rank": 32,
        "reg_param": 0.2,
        "max_iter": 20,
        "validation_rmse": brute_force.rmse(validation, *validation_factors),
        "test_rmse": brute_force.rmse(test, user_factors, item_factors),
        "precision_at_5": len(hit_ranks) / 5 / len(test),
        "recall_at_5": len(hit_ranks) / len(test),
        "map_at_5": (1 / hit_ranks).sum() / len(test),
        "ndcg_at_5": (math.log2(3) / np.log2(2 + hit_ranks)).sum() / len(test),
    }
    assert list(report) == list(expected)
    assert report == pytest.approx(expected)
    for split, held_out_ratings, train_ratings in (
        ("validation", validation, train),
        ("test", test, train + validation),
    ):
        reference_rmse = brute_force.rmse(
            held_out_ratings, *brute_force.fit_reference_als(train_ratings)
        )
        assert len(held_out_ratings) >= 100 and report[
            f"{split}_rmse"
        ] == pytest.approx(reference_rmse, rel=0.1)


def test_holdout_predictions_and_recommendations_match_report(spark, small_dir):
    [report] = collect_records(queries.train_and_evaluate_job(spark, small_dir))
    predictions = collect_tuples(queries.als_holdout_predictions(spark, small_dir))
    for split in ("validation", "test"):
        errors = [
            rating - predicted
            for *_, row_split, rating, predicted in predictions
            if row_split == split
        ]
        assert len(errors) == report[f"{split}_pairs"]
        assert math.sqrt(np.mean(np.square(errors))) == pytest.approx(
            report[f"{split}_rmse"]
        )
    hits = [
        row[-1]
        for row in collect_tuples(queries.train_and_recommend_job(spark, small_dir))
    ]
    assert len(hits) == 5 * report["test_users"]
    assert np.mean(hits) == pytest.approx(report["precision_at_5"])


def test_grid_search_validation_rmse_matches_reference_als(spark, data_dir):
    train, validation, _ = read_splits(data_dir)
    rows = collect_records(queries.als_parameter_search(spark, data_dir))
    assert len(rows) == 6
    for row in rows:
        reference_factors = brute_force.fit_reference_als(
            train, row["model_rank"], row["reg_param"]
        )
        expected = brute_force.rmse(validation, *reference_factors)
        assert row["validation_rmse"] == pytest.approx(expected, rel=0.15)


def test_recommendations_exclude_items_user_saw_only_in_recent_events(spark, tmp_path):
    history = [(1, 1, "view", 0), *((2, item, "view", 0) for item in (1, 2, 3))]
    recent_events = [
        make_app_event(0, 1, "view", 9, item_id=2),
        make_app_event(1, 3, "view", 9, item_id=4),
    ]
    interactions(spark, history).write.parquet(INTERACTIONS.path(str(tmp_path)))
    table(spark, recent_events, APP_EVENTS.schema).write.parquet(
        APP_EVENTS.path(str(tmp_path))
    )
    recommendations_df = queries.als_top_five_all_users(spark, str(tmp_path)).select(
        "user_id", "item_id"
    )
    assert_rows_equal(
        recommendations_df, [(1, 3), (1, 4), (2, 4), (3, 1), (3, 2), (3, 3)]
    )


def test_recommendations_flag_held_out_item(spark, awkward_dir, tmp_path):
    events_df = INTERACTIONS.read(spark, awkward_dir)
    actual_df = training.train_and_recommend(events_df, str(tmp_path), FAST_CONFIG)
    train, validation, test = read_splits(awkward_dir)
    user_factors, item_factors = load_saved_vectors(spark, f"{tmp_path}/model", rank=4)
    assert_fitted_on(train + validation, user_factors, item_factors, rank=4)
    held_out_items = {user: item for user, item, _ in test}
    recommendations = brute_force.top_k_recommendations(
        {u: user_factors[u] for u in held_out_items}, item_factors, train + validation
    )
    assert_rows_equal(
        actual_df, [(*row, held_out_items[row[0]] == row[2]) for row in recommendations]
    )


def test_holdout_predictions_have_no_data_leakage(spark, small_dir, tmp_path):
    actual_df = training.predict_held_out(
        INTERACTIONS.read(spark, small_dir), str(tmp_path), FAST_CONFIG
    )
    train, validation, test = read_splits(small_dir)
    expected = []
    for split, held_out_ratings, model_dir, train_ratings in (
        ("validation", validation, "validation_model", train),
        ("test", test, "model", train + validation),
    ):
        user_factors, item_factors = load_saved_vectors(
            spark, f"{tmp_path}/{model_dir}", rank=4
        )
        assert_fitted_on(train_ratings, user_factors, item_factors, rank=4)
        expected += [
            (u, i, split, rating, user_factors[u] @ item_factors[i])
            for u, i, rating in held_out_ratings
        ]
    assert_rows_equal(actual_df, expected)


def test_grid_search_refits_and_saves_params_with_lowest_validation_rmse(
    spark, small_dir, tmp_path
):
    events_df = INTERACTIONS.read(spark, small_dir)
    rows = collect_records(
        training.search_settings(
            events_df, str(tmp_path), (2, 4), (0.1, 0.8), FAST_CONFIG
        )
    )
    train, validation, _ = read_splits(small_dir)

    split_sizes = [(row["train_pairs"], row["validation_pairs"]) for row in rows]
    assert split_sizes == [(len(train), len(validation))] * 4
    train_rmse = {
        (row["model_rank"], row["reg_param"]): row["train_rmse"] for row in rows
    }
    assert (
        train_rmse[2, 0.1] < train_rmse[2, 0.8]
        and train_rmse[4, 0.1] < train_rmse[4, 0.8]
    )
    [best] = [row for row in rows if row["is_best"]]
    assert best["validation_rmse"] == min(row["validation_rmse"] for row in rows)
    saved_factors = load_saved_vectors(spark, f"{tmp_path}/model", best["model_rank"])
    assert_fitted_on(
        train + validation, *saved_factors, best["model_rank"], best["reg_param"]
    )


def test_grid_search_selects_smallest_params_without_validation_pairs(spark, empty_dir):
    grid = [(rank, reg_param) for rank in (8, 32) for reg_param in (0.05, 0.2, 0.4)]
    expected = [
        (*params, 0, 0, math.inf, math.inf, params == grid[0]) for params in grid
    ]
    assert_rows_equal(queries.als_parameter_search(spark, empty_dir), expected)


def test_retraining_overwrites_all_served_recommendations(spark, tmp_path):
    refresh.retrain_and_publish(
        interactions(spark, [(9, 9, "view", 0)]), str(tmp_path), FAST_CONFIG
    )
    events = [
        (user, item, "click", 0) for user in range(4) for item in range(2 * user + 2)
    ]
    recommendations_df = refresh.retrain_and_publish(
        interactions(spark, events), str(tmp_path), FAST_CONFIG
    )
    saved_factors = load_saved_vectors(spark, f"{tmp_path}/run=2/model", rank=4)
    assert_rows_equal(
        recommendations_df.select("user_id"), [(user,) for user in range(4)]
    )
    assert_rows_equal(
        explode_lists(recommendations_df),
        brute_force.top_k_recommendations(*saved_factors, known=events),
    )


def test_model_comparison_matches_individual_evaluations(spark, small_dir):
    report = collect_records(compare_models_on_holdout(spark, small_dir))
    metrics_by_model = {row.pop("model"): row for row in report}
    for model_name, sql in (
        ("deployed", evaluation_sql.DEPLOYED_MODEL_ON_HOLDOUT),
        ("popularity", evaluation_sql.POPULARITY_ON_HOLDOUT),
    ):
        [expected] = collect_records(run_sql(sql, small_dir))
        assert metrics_by_model[model_name] == pytest.approx(
            {column: expected[column] for column in metrics_by_model[model_name]}
        )
    assert metrics_by_model["retrained"]["evaluated_users"] == len(
        read_splits(small_dir)[2]
    )
    assert 0 < metrics_by_model["retrained"]["test_rmse"] < 5


def test_training_raises_on_missing_input_or_no_positive_test_pair(
    spark, empty_dir, tmp_path
):
    for query in (
        queries.train_and_evaluate_job,
        queries.train_and_recommend_job,
        queries.topic_to_evaluation_job,
    ):
        with pytest.raises(MissingInputError):
            query(spark, empty_dir)
    views = [(user, item, "view", 0) for user in range(3) for item in range(3)]
    with pytest.raises(InvalidSplitError, match="no positive test pair"):
        training.train_and_evaluate(interactions(spark, views), str(tmp_path))


def test_each_scheduled_run_trains_on_all_previously_ingested_events(spark, small_dir):
    first_run, last_run = collect_records(
        queries.retrain_while_streaming(spark, small_dir).orderBy("run_no")
    )
    ingested_count = run_sql(VALID_INTERACTIONS, small_dir).num_rows
    assert (first_run["run_no"], last_run["run_no"]) == (1, 2)
    assert (
        0
        < first_run["total_interactions"]
        < last_run["total_interactions"]
        == ingested_count
    )
    pair_count = (
        last_run["train_pairs"] + last_run["validation_pairs"] + last_run["test_pairs"]
    )
    assert pair_count == run_sql(ratings_sql.TOPIC_RATINGS, small_dir).num_rows
    [single_run] = collect_records(queries.topic_to_evaluation_job(spark, small_dir))
    assert single_run | {"run_no": 2} == pytest.approx(last_run)


def test_periodic_schedule_runs_at_fixed_rate_without_catchup(monkeypatch):
    clock = [0.0]
    monkeypatch.setattr(refresh, "monotonic", lambda: clock[-1])
    monkeypatch.setattr(
        refresh, "sleep", lambda seconds: clock.append(clock[-1] + seconds)
    )
    ticks = []
    for run_seconds, _ in zip(
        [3, 35, 1, 1], islice(refresh.periodic_schedule(timedelta(seconds=10)), 4)
    ):
        ticks.append(clock[-1])
        clock.append(clock[-1] + run_seconds)
    assert ticks == [10, 20, 55, 65]
