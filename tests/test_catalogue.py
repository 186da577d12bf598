"""Exact and approximate top-k search for each user's unseen items."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.functions import matrices
from clickloom.operators.catalogue import Catalogue
from clickloom.operators.lists import explode_lists
from clickloom.operators.model import FactorModel
from clickloom.operators.shortlists import recommend_approx
from clickloom.queries.ratings_sql import PAIR_RATINGS
from clickloom.queries.recommendations import top_five_unseen_approx
from clickloom.session import session_settings
from clickloom.sizing import SHARD_ITEMS
from clickloom.sources.models import load_model
from tests.brute_force import top_k_recommendations, collect_vectors
from tests.building import table
from tests.comparing import assert_rows_equal, run_sql, collect_tuples

RANK = 6


def make_model(spark, users: dict, items: dict) -> FactorModel:
    return FactorModel(
        table(spark, users.items(), "user_id bigint, features array<double>"),
        table(spark, items.items(), "item_id bigint, features array<double>"),
        RANK,
    )


def make_known_pairs(spark, known):
    return table(spark, known, "user_id bigint, item_id bigint")


def assert_approximate_top_k(
    actual: list[tuple], users: dict, items: dict, known
) -> None:
    exact = top_k_recommendations(users, items, known)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in exact)
    assert not {(user, item) for user, _, item, _ in actual} & {
        pair[:2] for pair in known
    }
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [users[u] @ items[i] for u, _, i, _ in actual]
    )
    kth_scores = {user: score for user, _, _, score in exact}
    assert (
        np.mean([score >= kth_scores[user] - 1e-9 for user, _, _, score in actual])
        >= 0.9
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 40), st.integers(1, 70), st.integers(1, 30), st.integers(0, 2**32)
)
def test_top_k_items_matches_brute_force_including_ties(
    user_count, item_count, k, seed
):
    rng = np.random.default_rng(seed)
    users = rng.normal(size=(user_count, 32))
    distinct_vectors = rng.normal(size=(20, 32)) * rng.lognormal(sigma=2, size=(20, 1))
    items = distinct_vectors[rng.integers(20, size=item_count)]
    known = rng.integers(80, size=(user_count, 10)).tolist()
    block = pa.table(
        {"user_id": range(user_count), "features": list(users), "known": known}
    )

    with patch.object(matrices, "_TILE_ITEMS", rng.choice([8, 100])):
        recommendations = matrices.top_k_items(block, np.arange(item_count), items, k)

    known_pairs = [
        (user, item) for user, known_items in enumerate(known) for item in known_items
    ]
    expected = top_k_recommendations(
        dict(enumerate(users)), dict(enumerate(items)), known_pairs, k
    )
    assert sum(recommendations["item_ids"].to_pylist(), []) == [
        item for _, _, item, _ in expected
    ]


@pytest.mark.parametrize("shard_items, count", [(1000, 5), (16, 5), (16, 40)])
def test_search_is_exact_regardless_of_shard_size(spark, shard_items, count):
    rng = np.random.default_rng(0)
    items = {item: rng.normal(size=RANK) * rng.lognormal() for item in range(-50, 100)}
    users = {2**40 + user: rng.normal(size=RANK) for user in range(30)} | {
        0: np.zeros(RANK)
    }
    seen_all_user, seen_most_user = list(users)[:2]
    known = [(seen_all_user, item) for item in items] + [
        (seen_most_user, item) for item in range(-48, 999)
    ]
    known += [
        (user, int(item)) for user in users for item in rng.integers(100, size=30)
    ]
    model = make_model(spark, users, items)

    catalogue = Catalogue(model.items, RANK, shard_items)
    recommendations = catalogue.best_for(
        model.users, count, make_known_pairs(spark, known)
    )

    assert_rows_equal(
        explode_lists(recommendations),
        top_k_recommendations(users, items, known, count),
    )
    assert recommendations.count() == len(users)


def test_empty_catalogue_returns_empty_list_per_user(spark):
    assert_rows_equal(
        make_model(spark, {1: np.ones(RANK)}, {}).recommend(), [(1, [], [])]
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approximate_search_reaches_90_percent_recall(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    model = load_model(spark, input_dir)
    known = collect_tuples(run_sql(PAIR_RATINGS, input_dir))
    actual = collect_tuples(top_five_unseen_approx(spark, input_dir))
    assert_approximate_top_k(
        actual, collect_vectors(model.users), collect_vectors(model.items), known
    )


def test_approximate_search_handles_many_users_and_users_with_few_unseen_items(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, RANK))
    users = {
        user: centroids[user % 8] + rng.normal(size=RANK) / 5 for user in range(6_000)
    }
    items = {item: rng.normal(size=RANK) for item in range(300)}
    known = [(user, item) for user in range(3) for item in range(3 * user, 300)]
    recommendations = recommend_approx(
        make_model(spark, users, items), make_known_pairs(spark, known)
    )
    assert_approximate_top_k(
        collect_tuples(explode_lists(recommendations)), users, items, known
    )


@pytest.mark.parametrize("shard_items, share", [(100_000, 0.2), (1_500, 0.3)])
def test_approximate_search_scores_small_fraction_of_pairs(
    spark, data_dir, shard_items, share
):
    model = load_model(spark, data_dir)
    dot_product_count = spark.sparkContext.accumulator(0)
    with session_settings(spark, {SHARD_ITEMS.name: shard_items}):
        actual = collect_tuples(
            explode_lists(
                recommend_approx(
                    model, make_known_pairs(spark, []), products=dot_product_count
                )
            )
        )
    users = collect_vectors(model.users)
    items = collect_vectors(model.items)
    assert_approximate_top_k(actual, users, items, known=[])
    assert 0 < dot_product_count.value < share * len(users) * len(items)


def test_approximate_search_returns_no_rows_for_empty_model(spark, empty_dir):
    assert top_five_unseen_approx(spark, empty_dir).isEmpty()
