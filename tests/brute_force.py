"""Brute-force reference implementations of ALS training and scoring, to verify the Spark jobs."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from tests.comparing import collect_tuples

Vectors = dict[int, np.ndarray]
Ratings = list[tuple[int, int, float]]


def collect_vectors(factors_df: DataFrame) -> Vectors:
    return {
        entity_id: np.array(features)
        for entity_id, features in collect_tuples(factors_df)
    }


def transpose_ratings(ratings: Ratings) -> Ratings:
    return [(item, user, rating) for user, item, rating in ratings]


def solve_factors(
    ratings: Ratings, fixed_factors: Vectors, rank: int, reg_param: float
) -> Vectors:
    """Solve the regularized least-squares problem for each ID in the first column of ``ratings``.

    Vectors missing from ``fixed_factors`` are treated as zeros.
    """
    rows_by_id = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        rows_by_id[entity_id].append(
            [*fixed_factors.get(fixed_id, np.zeros(rank)), rating]
        )
    factors = {}
    for entity_id, rows in rows_by_id.items():
        inputs = np.array(rows)[:, :-1]
        targets = np.array(rows)[:, -1]
        penalty = reg_param * len(rows) * np.eye(rank)
        factors[entity_id] = np.linalg.solve(
            inputs.T @ inputs + penalty, inputs.T @ targets
        )
    return factors


def iterate_als(
    ratings: Ratings, item_factors: Vectors, rank: int = 32, reg_param: float = 0.2
):
    """Yield the user and item factors after each ALS iteration, indefinitely."""
    while True:
        user_factors = solve_factors(ratings, item_factors, rank, reg_param)
        item_factors = solve_factors(
            transpose_ratings(ratings), user_factors, rank, reg_param
        )
        yield user_factors, item_factors


def fit_reference_als(
    ratings: Ratings, rank: int = 32, reg_param: float = 0.2, iterations: int = 20
):
    rng = np.random.default_rng(1)
    initial_factors = {
        item: rng.normal(size=rank) / math.sqrt(rank) for _, item, _ in ratings
    }
    steps = iterate_als(ratings, initial_factors, rank, reg_param)
    return [next(steps) for _ in range(iterations)][-1]


def rmse(ratings: Ratings, user_factors: Vectors, item_factors: Vectors) -> float:
    return math.sqrt(
        np.mean(
            [
                (rating - user_factors[u] @ item_factors[i]) ** 2
                for u, i, rating in ratings
            ]
        )
    )


def loss(
    ratings: Ratings,
    user_factors: Vectors,
    item_factors: Vectors,
    reg_param: float = 0.2,
) -> float:
    l2_penalty = sum(
        user_factors[u] @ user_factors[u] + item_factors[i] @ item_factors[i]
        for u, i, _ in ratings
    )
    return (
        len(ratings) * rmse(ratings, user_factors, item_factors) ** 2
        + reg_param * l2_penalty
    )


def top_k_recommendations(
    user_factors: Vectors, item_factors: Vectors, known=(), count: int = 5
) -> list[tuple]:
    """Score all user-item pairs and return each user's top (user, rank, item, score) rows.

    Pairs in ``known`` are excluded.
    """
    seen = {pair[:2] for pair in known}
    item_ids = list(item_factors)
    item_matrix = np.array(list(item_factors.values()))
    rows = []
    for user, vector in user_factors.items():
        scores = (item_matrix * vector).sum(axis=1).tolist()
        ranked = sorted(
            (-s, item) for s, item in zip(scores, item_ids) if (user, item) not in seen
        )
        rows += [
            (user, rank, item, -s) for rank, (s, item) in enumerate(ranked[:count], 1)
        ]
    return rows
