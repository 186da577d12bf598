"""ALS matrix factorization for explicit ratings. Materialize ratings first: they are read often."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickloom.functions.columns import union_by_name
from clickloom.functions.regressions import LeastSquaresSolver
from clickloom.operators.least_squares import (
    AlsHalfStep,
    RatingBlocks,
    RatingsPartitioning,
)
from clickloom.operators.model import FactorModel
from clickloom.session import run_concurrently
from clickloom.settings import AlsSettings
from clickloom.sources.workspace import materialize

# Iterations between checkpoints of the vectors, which bounds recomputation after executor loss.
_CHECKPOINT_INTERVAL = 5


class IterationMetrics(NamedTuple):
    """Training loss and RMSE at the end of one iteration."""

    iteration: int
    loss: float
    train_rmse: float


@dataclass(frozen=True)
class RefinementResult:
    """A refined model, with per-iteration metrics if a convergence tolerance was set."""

    model: FactorModel
    history: list[IterationMetrics]


def fit(
    ratings: DataFrame, settings: AlsSettings = AlsSettings(), sharers: int = 1
) -> FactorModel:
    """Fit randomly initialized vectors for all users and items in ``ratings``; see ``fit_grid``."""
    return fit_grid(ratings, [settings], sharers)[0]


def fit_grid(
    ratings: DataFrame, grid: Sequence[AlsSettings], sharers: int = 1
) -> list[FactorModel]:
    """Fit one model per grid entry concurrently, partitioning the ratings only once.

    Initialization depends only on the seed and the ids, and every step is exact, so the model is
    the same up to rounding regardless of how the ratings are partitioned.

    Each additional block increases shuffle volume, so concurrent fits split the available cores.
    ``sharers`` is the number of concurrent calls, including this one.
    """
    spark = ratings.sparkSession
    max_rank = max((settings.rank for settings in grid), default=1)
    concurrent_fits = max(
        1, sharers * sum(settings.rank for settings in grid) / max_rank
    )
    partitioning = RatingsPartitioning.of(ratings, max_rank, concurrent_fits)
    if not partitioning.ratings:
        return [FactorModel.empty(spark, settings.rank) for settings in grid]
    fit_model = partial(_fit_in_blocks, *_build_user_item_blocks(ratings, partitioning))
    return run_concurrently(spark, *(partial(fit_model, settings) for settings in grid))


def refine(
    ratings: DataFrame,
    items: DataFrame,
    settings: AlsSettings = AlsSettings(),
    tolerance: float | None = None,
) -> RefinementResult:
    """Warm-start ALS deterministically from the given item vectors, solving for users first.

    New items are initialized to zero. If ``tolerance`` is set, stop early after the first iteration
    whose relative loss improvement is below it.
    """
    partitioning = RatingsPartitioning.of(ratings, settings.rank)
    if not partitioning.ratings:
        return RefinementResult(
            FactorModel.empty(ratings.sparkSession, settings.rank), []
        )
    solver = LeastSquaresSolver(settings.rank, settings.reg_param)
    return _run_als_iterations(
        *_build_user_item_blocks(ratings, partitioning),
        items,
        solver,
        settings.max_iter,
        tolerance,
    )


def fold_in(ratings: DataFrame, model: FactorModel, reg_param: float) -> DataFrame:
    """Compute vectors for users in ``ratings`` but not in the model, holding item vectors fixed."""
    new_user_ratings = ratings.join(model.users, "user_id", "left_anti")
    usable_ratings = materialize(
        new_user_ratings.join(model.items, "item_id", "left_semi"), "new-ratings"
    )
    blocks = RatingBlocks.of(
        usable_ratings, "user_id", RatingsPartitioning.of(usable_ratings)
    )
    user_step = AlsHalfStep(blocks, LeastSquaresSolver(model.rank, reg_param))
    user_vectors = user_step.solve(user_step.parcels_of(model.items)).selectExpr(
        "id AS user_id",
        "pair_count",
        "features",
        "sqrt(squared_error / pair_count) AS fit_rmse",
    )
    return materialize(user_vectors, "new-users")


def describe_vectors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return the user and item vectors in one DataFrame, with the rating count for each."""

    def describe_side(side: str, vectors: DataFrame) -> DataFrame:
        key = f"{side}_id"
        return vectors.join(ratings.groupBy(key).count(), key).selectExpr(
            f"'{side}' AS side",
            f"{key} AS entity_id",
            "count AS pair_count",
            "features",
        )

    return union_by_name(
        describe_side("user", model.users), describe_side("item", model.items)
    )


def _build_user_item_blocks(
    ratings: DataFrame, partitioning: RatingsPartitioning
) -> list[RatingBlocks]:
    return run_concurrently(
        ratings.sparkSession,
        lambda: RatingBlocks.of(ratings, "user_id", partitioning),
        lambda: RatingBlocks.of(ratings, "item_id", partitioning),
    )


def _fit_in_blocks(
    users: RatingBlocks, items: RatingBlocks, settings: AlsSettings
) -> FactorModel:
    # Initialize item vectors to roughly unit norm. Hashing keeps task retries deterministic.
    scale = (3 / settings.rank) ** 0.5 / 2**63
    initial_features = F.transform(
        F.sequence(F.lit(1), F.lit(settings.rank)),
        lambda factor: F.xxhash64("item_id", factor, F.lit(settings.seed)) * scale,
    )
    initial_items = (
        users.needed().withColumn("features", initial_features).drop("onward")
    )
    solver = LeastSquaresSolver(
        settings.rank, settings.reg_param, number_type="float32"
    )
    model = _run_als_iterations(
        users, items, initial_items, solver, settings.max_iter
    ).model
    # Models are saved in single precision; cast now so predictions match before and after saving.
    float_features = F.col("features").cast("array<float>")
    sides = (
        side.withColumn("features", float_features)
        for side in (model.users, model.items)
    )
    return FactorModel(*sides, settings.rank)


def _run_als_iterations(
    user_blocks: RatingBlocks,
    item_blocks: RatingBlocks,
    initial_items: DataFrame,
    solver: LeastSquaresSolver,
    max_iter: int,
    tolerance: float | None = None,
) -> RefinementResult:
    user_step = AlsHalfStep(user_blocks, solver)
    item_step = AlsHalfStep(item_blocks, solver)
    track_metrics = tolerance is not None
    history: list[IterationMetrics] = []
    packed_items = user_step.parcels_of(initial_items)
    for iteration in range(1, max_iter + 1):
        packed_users = user_step.solve_and_pack(packed_items)
        remaining = max_iter - iteration
        # Count from the end so the final user vectors are only one half step past a checkpoint.
        if remaining and remaining % _CHECKPOINT_INTERVAL != 1 and not track_metrics:
            packed_items = item_step.solve_and_pack(packed_users)
            continue
        if track_metrics:
            items, metrics = _materialize_with_metrics(
                item_step.solve(packed_users), iteration
            )
            history.append(metrics)
        else:
            items = materialize(item_step.solve(packed_users), "item-vectors")
        if not remaining or _has_converged(history, tolerance):
            break
        packed_items = user_step.pack(items)
    users = user_step.solve(packed_items).selectExpr("id AS user_id", "features")
    items = items.selectExpr("id AS item_id", "features")
    return RefinementResult(
        FactorModel(materialize(users, "user-vectors"), items, solver.rank), history
    )


def _materialize_with_metrics(
    solutions: DataFrame, iteration: int
) -> tuple[DataFrame, IterationMetrics]:
    observation = Observation()
    rmse = F.sqrt(F.sum("squared_error") / F.sum("pair_count"))
    observed = solutions.observe(
        observation, F.sum("loss").alias("loss"), rmse.alias("train_rmse")
    )
    return materialize(observed, "item-vectors"), IterationMetrics(
        iteration, **observation.get
    )


def _has_converged(history: list[IterationMetrics], tolerance: float | None) -> bool:
    return len(history) > 1 and history[-1].loss > (1 - tolerance) * history[-2].loss
