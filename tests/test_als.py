"""Tests for ALS model fitting and refresh against a single-machine NumPy reference."""

import math
from itertools import islice, pairwise
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest

from clickloom.functions.regressions import read_block
from clickloom.operators import als, least_squares
from clickloom.operators.least_squares import RatingBlocks, RatingsPartitioning
from clickloom.plans.refresh import add_new_users, warm_start
from clickloom.plans.training import fit_validation_and_final_models
from clickloom.queries import training
from clickloom.queries.ratings_sql import PAIR_RATINGS
from clickloom.session import session_settings
from clickloom.settings import AlsSettings
from clickloom.sizing import BLOCK_RATINGS, BLOCK_VECTORS, SEGMENT_ROWS
from clickloom.sources.models import load_model, save_model
from clickloom.sources.tables import INTERACTIONS, USER_FACTORS
from tests import brute_force
from tests.brute_force import collect_vectors
from tests.building import table
from tests.comparing import assert_rows_equal, collect_records, run_sql, collect_tuples

FAST_SETTINGS = AlsSettings(rank=4, max_iter=2)


def read_ratings(input_dir: str) -> brute_force.Ratings:
    return [row[:3] for row in collect_tuples(run_sql(PAIR_RATINGS, input_dir))]


def make_ratings(spark, ratings):
    return table(spark, ratings, "user_id bigint, item_id bigint, rating double")


def iterate_als_from_saved_model(spark, input_dir: str):
    return brute_force.iterate_als(
        read_ratings(input_dir), collect_vectors(load_model(spark, input_dir).items)
    )


def split_vectors_by_side(factor_rows: list[dict]) -> list[brute_force.Vectors]:
    return [
        {
            row["entity_id"]: np.array(row["features"])
            for row in factor_rows
            if row["side"] == side
        }
        for side in ("user", "item")
    ]


def assert_vectors_close(
    actual: brute_force.Vectors, expected: brute_force.Vectors, within=1e-9
):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), 0, within
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_fit_loss_is_comparable_to_reference_for_int_and_long_ids(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    ratings = read_ratings(input_dir)
    factor_rows = collect_records(training.als_fit_model(spark, input_dir))
    reference = brute_force.fit_reference_als(ratings)
    fitted = split_vectors_by_side(factor_rows)
    assert [side.keys() for side in fitted] == [side.keys() for side in reference]
    assert sum(row["pair_count"] for row in factor_rows) == 2 * len(ratings)
    assert brute_force.loss(ratings, *fitted) <= 1.03 * brute_force.loss(
        ratings, *reference
    )


@pytest.mark.parametrize("first_user", [0, 2**40])
def test_fit_is_deterministic_for_given_seed(spark, first_user):
    rows = [
        (first_user + u, i, float(1 + u * i % 5)) for u in range(6) for i in range(u, 9)
    ]
    grid = [FAST_SETTINGS, FAST_SETTINGS, AlsSettings(rank=4, max_iter=2, seed=1)]
    models = als.fit_grid(make_ratings(spark, rows), grid)
    baseline, same_seed, different_seed = (
        collect_vectors(model.users) for model in models
    )
    assert_vectors_close(same_seed, baseline, within=1e-5)
    assert not np.allclose(different_seed[first_user], baseline[first_user], atol=1e-2)


def test_sizing_settings_do_not_affect_predictions(spark, small_dir):
    ratings_df = make_ratings(spark, read_ratings(small_dir))
    partitionings, predictions = [], []
    for limits in ({}, {BLOCK_RATINGS.name: 100, SEGMENT_ROWS.name: 10}):
        with session_settings(spark, limits):
            partitionings.append(RatingsPartitioning.of(ratings_df))
            predictions.append(
                [
                    row[-1]
                    for row in collect_tuples(als.fit(ratings_df).predict(ratings_df))
                ]
            )
    assert (
        partitionings[0].blocks < partitionings[1].blocks
        and partitionings[0].hot_sides < partitionings[1].hot_sides
    )
    assert predictions[1] == pytest.approx(predictions[0], abs=1e-5)


def test_saved_model_preserves_predictions_and_drops_unknown_ids(spark, tmp_path):
    ratings = [(1, 1, 5.0), (1, 2, 1.0), (2, 1, 3.0)]
    model = als.fit(make_ratings(spark, ratings), FAST_SETTINGS)
    save_model(model, str(tmp_path))
    pairs_df = make_ratings(spark, [*ratings, (3, 1, 1.0), (1, 3, 1.0)])
    predictions = collect_tuples(model.predict(pairs_df))
    assert len(predictions) == len(ratings)
    assert_rows_equal(
        load_model(spark, str(tmp_path), FAST_SETTINGS.rank).predict(pairs_df),
        predictions,
    )


def test_warm_start_matches_five_reference_iterations(spark, small_dir):
    factor_rows = collect_records(training.als_warm_start(spark, small_dir))
    *_, expected = islice(iterate_als_from_saved_model(spark, small_dir), 5)
    for actual_vectors, expected_vectors in zip(
        split_vectors_by_side(factor_rows), expected
    ):
        assert_vectors_close(actual_vectors, expected_vectors)
    norms = [np.linalg.norm(row["features"]) for row in factor_rows]
    assert [row["norm"] for row in factor_rows] == pytest.approx(norms)


@pytest.mark.usefixtures("tight_limits")
def test_hot_user_and_item_are_segmented_and_solved_exactly(spark):
    ratings = [(-1, n, float(1 + n % 5)) for n in range(300)]
    ratings += [(n, -1, float(1 + n % 4)) for n in range(300)]
    ratings += [(n, 7 * n % 300, 2.0) for n in range(300)]
    ratings_df = make_ratings(spark, ratings)
    partitioning = RatingsPartitioning.of(ratings_df)
    for side in ("user_id", "item_id"):
        blocks = collect_records(RatingBlocks.of(ratings_df, side, partitioning).rows)
        segments = [
            row
            for block in blocks
            for row in collect_records(read_block(block["content"]))
        ]
        assert max(len(row["others"]) for row in segments if row["id"] == -1) < 100

    initial_vectors = {
        item: np.random.default_rng(item + 1).normal(size=4) for item in range(-1, 250)
    }
    items_df = table(
        spark, initial_vectors.items(), "item_id bigint, features array<double>"
    )
    refined = als.refine(ratings_df, items_df, FAST_SETTINGS, tolerance=0)

    steps = list(
        islice(brute_force.iterate_als(ratings, initial_vectors, FAST_SETTINGS.rank), 2)
    )
    assert_vectors_close(collect_vectors(refined.model.users), steps[-1][0])
    assert_vectors_close(collect_vectors(refined.model.items), steps[-1][1])
    losses = [brute_force.loss(ratings, *step) for step in steps]
    assert [metrics.loss for metrics in refined.history] == pytest.approx(losses)


def test_convergence_trace_stops_when_loss_improvement_is_below_tolerance(
    spark, small_dir
):
    ratings = read_ratings(small_dir)
    expected = [
        (iteration, brute_force.loss(ratings, *step), brute_force.rmse(ratings, *step))
        for iteration, step in enumerate(
            islice(iterate_als_from_saved_model(spark, small_dir), 20), 1
        )
    ]
    converged_iterations = (
        curr[0] for prev, curr in pairwise(expected) if curr[1] > 0.999 * prev[1]
    )
    assert_rows_equal(
        training.als_convergence_trace(spark, small_dir),
        expected[: next(converged_iterations, 20)],
    )


def test_warm_start_saves_new_model(spark, awkward_dir, tmp_path):
    ratings_df = make_ratings(spark, read_ratings(awkward_dir))
    warm_start(ratings_df, awkward_dir, str(tmp_path), AlsSettings(max_iter=1))
    saved_model = load_model(spark, str(tmp_path))
    users, items = next(iterate_als_from_saved_model(spark, awkward_dir))
    assert_vectors_close(collect_vectors(saved_model.users), users, within=1e-6)
    assert_vectors_close(collect_vectors(saved_model.items), items, within=1e-6)


def test_fold_in_adds_new_users_and_preserves_existing_users(
    spark, awkward_dir, tmp_path
):
    deployed_model = load_model(spark, awkward_dir)
    users = collect_vectors(deployed_model.users)
    items = collect_vectors(deployed_model.items)
    eligible_ratings = [
        (u, i, r)
        for u, i, r in read_ratings(awkward_dir)
        if u not in users and i in items
    ]
    expected = brute_force.solve_factors(
        eligible_ratings, items, rank=32, reg_param=0.2
    )

    new_users_df = add_new_users(
        INTERACTIONS.read(spark, awkward_dir), awkward_dir, str(tmp_path)
    )

    assert_vectors_close(
        collect_vectors(new_users_df.select("user_id", "features")), expected
    )
    ratings_by_user = {
        user: [pair for pair in eligible_ratings if pair[0] == user]
        for user in expected
    }
    expected_metrics = [
        (u, len(pairs), brute_force.rmse(pairs, expected, items))
        for u, pairs in ratings_by_user.items()
    ]
    assert_rows_equal(new_users_df.drop("features"), expected_metrics)
    assert_rows_equal(
        training.als_fold_in_users(spark, awkward_dir), collect_tuples(new_users_df)
    )
    written_df = USER_FACTORS.read(spark, str(tmp_path))
    assert written_df.count() == len(users | expected)
    assert_vectors_close(collect_vectors(written_df), users | expected, within=1e-6)


@pytest.mark.parametrize(
    "query",
    [
        training.als_fit_model,
        training.als_top_five_all_users,
        training.als_holdout_predictions,
        training.als_fold_in_users,
        training.als_warm_start,
        training.als_convergence_trace,
    ],
)
def test_empty_ratings_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_user_vector_is_shuffled_once_for_all_popular_items(spark):
    users = range(3_000)
    ratings = [
        (u, i, float(1 + u * i % 5)) for u in users for i in (*range(6), 10 + u % 500)
    ]
    rng = np.random.default_rng(0)
    initial_vectors = {
        item: rng.normal(size=32) for item in {item for _, item, _ in ratings}
    }
    items_df = table(
        spark, initial_vectors.items(), "item_id bigint, features array<double>"
    )
    ratings_df = make_ratings(spark, ratings)
    with session_settings(spark, {BLOCK_RATINGS.name: 3_000, SEGMENT_ROWS.name: 20}):
        partitioning = RatingsPartitioning.of(ratings_df)
        blocks = collect_records(
            RatingBlocks.of(ratings_df, "item_id", partitioning).rows
        )
        model = als.refine(ratings_df, items_df, AlsSettings(max_iter=2)).model
    assert len(blocks) == 8
    assert sum(len(block["needs"]) for block in blocks) <= 2 * len(users)
    *_, expected = islice(brute_force.iterate_als(ratings, initial_vectors), 2)
    for factors_df, expected_vectors in zip((model.users, model.items), expected):
        assert_vectors_close(collect_vectors(factors_df), expected_vectors)


def assert_refinement_matches_reference(spark, ratings) -> None:
    rng = np.random.default_rng(0)
    initial_vectors = {
        item: rng.normal(size=FAST_SETTINGS.rank)
        for item in {item for _, item, _ in ratings}
    }
    items_df = table(
        spark, initial_vectors.items(), "item_id bigint, features array<double>"
    )
    refined = als.refine(
        make_ratings(spark, ratings), items_df, FAST_SETTINGS, tolerance=0
    )
    *_, expected = islice(
        brute_force.iterate_als(ratings, initial_vectors, FAST_SETTINGS.rank),
        FAST_SETTINGS.max_iter,
    )
    for factors_df, expected_vectors in zip(
        (refined.model.users, refined.model.items), expected
    ):
        assert_vectors_close(collect_vectors(factors_df), expected_vectors)
    expected_metrics = brute_force.loss(ratings, *expected), brute_force.rmse(
        ratings, *expected
    )
    assert refined.history[-1][1:] == pytest.approx(expected_metrics)


def test_popular_item_blocks_require_only_hot_user_vectors(spark):
    ratings = [(u, i, float(1 + u * i % 5)) for u in range(60) for i in (u % 2, 2)]
    ratings += [(-1, i, float(1 + i % 5)) for i in range(80)]
    ratings_df = make_ratings(spark, ratings)
    with session_settings(spark, {BLOCK_RATINGS.name: 70, SEGMENT_ROWS.name: 20}):
        blocks_df = RatingBlocks.of(
            ratings_df,
            "item_id",
            RatingsPartitioning.of(ratings_df, FAST_SETTINGS.rank),
        ).rows
        assert {
            user for block in collect_records(blocks_df) for user in block["needs"]
        } == {-1}
        assert_refinement_matches_reference(spark, ratings)


def test_concurrent_fits_split_available_cores(spark):
    ratings_df = spark.range(400_000).selectExpr(
        "id div 20 AS user_id", "id % 500 AS item_id"
    )
    cores_per_fit = math.ceil(spark.sparkContext.defaultParallelism / 2)
    partitioning = RatingsPartitioning.of(ratings_df, fits=2)
    assert (
        partitioning.user_blocks <= cores_per_fit
        and partitioning.blocks <= cores_per_fit
    )
    assert partitioning.rare_ratings == 0


def test_vectors_and_deserialized_ratings_per_task_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "_SLICE_RATINGS", 100)
    ratings = [
        (u, i, float(1 + u * i % 5))
        for u in range(1_500)
        for i in (u % 3, 10 + u % 700)
    ]
    ratings_df = make_ratings(spark, ratings)
    with session_settings(spark, {BLOCK_VECTORS.name: 400}):
        partitioning = RatingsPartitioning.of(
            ratings_df, fits=spark.sparkContext.defaultParallelism
        )
        for side in ("user_id", "item_id"):
            vector_ids_by_block = {}
            for row in collect_records(
                RatingBlocks.of(ratings_df, side, partitioning).rows
            ):
                vector_ids_by_block.setdefault(row["block"], set()).update(row["needs"])
                assert (
                    sum(map(len, read_block(row["content"])["others"].to_pylist()))
                    <= 200
                )
            assert max(map(len, vector_ids_by_block.values())) <= 400
        assert_refinement_matches_reference(spark, ratings)


def test_validation_and_final_fits_each_use_half_the_cores(spark, tmp_path):
    ratings_df = make_ratings(spark, [(1, 1, 5.0), (1, 2, 1.0), (2, 1, 3.0)])
    with patch.object(
        RatingsPartitioning, "of", wraps=RatingsPartitioning.of
    ) as partitioning_spy:
        fit_validation_and_final_models(
            SimpleNamespace(train=ratings_df, fitting=ratings_df),
            str(tmp_path),
            FAST_SETTINGS,
        )
    assert [call.args[1:] for call in partitioning_spy.call_args_list] == [
        (FAST_SETTINGS.rank, 2)
    ] * 2
