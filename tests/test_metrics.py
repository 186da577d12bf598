"""Check ranking metrics and rating error against hand-computed values."""

import math

from clickloom.operators import metrics
from tests.building import table
from tests.comparing import assert_rows_equal


def make_rankings(spark, items_by_user: dict[int, list]):
    rows = [
        (user, *entry)
        for user, items in items_by_user.items()
        for entry in enumerate(items, 1)
    ]
    return table(spark, rows, "user_id bigint, rank int, item_id bigint")


def make_pairs(spark, items_by_user: dict[int, list]):
    rows = [(user, item) for user, items in items_by_user.items() for item in items]
    return table(spark, rows, "user_id bigint, item_id bigint")


def test_one_relevant_item_at_rank_two(spark):
    inputs = make_rankings(spark, {1: [8, 9]}), make_pairs(spark, {1: [9]})
    assert_rows_equal(
        metrics.compute_user_metrics(*inputs),
        [(1, 1, 1, 0.2, 1.0, 0.5, math.log2(3) / 2)],
    )
    standard_ndcg = metrics.compute_user_metrics(*inputs, discount_offset=1).select(
        "ndcg_at_5"
    )
    assert_rows_equal(standard_ndcg, [(1 / math.log2(3),)])


def test_perfect_ranking_with_more_than_k_relevant_items(spark):
    actual = metrics.compute_user_metrics(
        make_rankings(spark, {1: range(6)}), make_pairs(spark, {1: range(20)})
    )
    assert_rows_equal(actual, [(1, 20, 5, 1.0, 0.25, 1.0, 1.0)])


def test_duplicate_and_null_items_keep_their_rank_and_count_as_misses(spark):
    actual = metrics.compute_cumulative_hits(
        make_rankings(spark, {1: [7, 7, None, 8]}), make_pairs(spark, {1: [7, 8]})
    )
    assert_rows_equal(
        actual.select("rank", "is_hit", "hits_so_far"),
        [(1, True, 1), (2, False, 1), (3, False, 1), (4, True, 2)],
    )


def test_excludes_users_without_recommendations_or_ground_truth(spark):
    rankings = make_rankings(spark, {1: [7], 2: [7], 3: [7]})
    actual = metrics.compute_mean_metrics(
        rankings, make_pairs(spark, {1: [7], 2: [8], 4: [7]})
    )
    assert_rows_equal(actual, [(2, 0.1, 0.5, 0.5, 0.5)])
    assert_rows_equal(
        metrics.compute_mean_metrics(rankings, make_pairs(spark, {4: [7]})),
        [(0, 0.0, 0.0, 0.0, 0.0)],
    )


def test_history_sizes_are_bucketed_by_powers_of_two(spark):
    history_sizes = {1: 0, 2: 1, 3: 3, 4: 4, 5: 7, 6: 8}
    items_by_user = {user: [7] for user in history_sizes}
    known = make_pairs(
        spark, {user: range(size) for user, size in history_sizes.items()}
    )
    actual = metrics.compute_metrics_by_history(
        make_rankings(spark, items_by_user), make_pairs(spark, items_by_user), known
    )
    buckets = actual.select("min_known_items", "evaluated_users")
    assert_rows_equal(buckets, [(0, 1), (1, 1), (2, 1), (4, 2), (8, 1)])


def test_rmse_skips_null_predictions_and_is_infinite_when_all_are_null(spark):
    predictions = table(
        spark, [(1, 4), (5, 1), (2, None)], "rating double, prediction double"
    )
    assert_rows_equal(
        metrics.compute_error_metrics(predictions), [(2, 1, math.sqrt(12.5))]
    )
    assert_rows_equal(
        metrics.compute_error_metrics(predictions.where("rating = 2")),
        [(0, 1, math.inf)],
    )
