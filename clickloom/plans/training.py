"""The training job and its variants, which share the same holdout split."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickloom.errors import MissingInputError
from clickloom.functions.columns import combine_reports, union_by_name
from clickloom.operators import als, metrics
from clickloom.operators.lists import explode_lists
from clickloom.operators.model import FactorModel
from clickloom.operators.ratings import (
    PAIR_KEYS,
    compute_event_totals,
    compute_ratings,
    filter_rated_pairs,
    aggregate_pair_stats,
)
from clickloom.operators.split import (
    SPLIT_NAMES,
    Split,
    split_pairs,
    build_integrity_report,
    validate_split_integrity,
)
from clickloom.session import run_concurrently
from clickloom.settings import DEFAULT_TOP_K, AlsSettings, RatingConfig, SplitConfig
from clickloom.sources import files
from clickloom.sources.models import publish_recommendations, save_model
from clickloom.sources.tables import write_table
from clickloom.sources.workspace import materialize, work_scope

RANK_GRID = (8, 32)
REG_PARAM_GRID = (0.05, 0.2, 0.4)

_SEARCH_SCHEMA = (
    "model_rank int, reg_param double, train_pairs bigint, validation_pairs bigint, "
    "train_rmse double, validation_rmse double, is_best boolean"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model, rating, split and top-k settings for a training run."""

    model: AlsSettings = AlsSettings()
    rating: RatingConfig = RatingConfig()
    split: SplitConfig = SplitConfig()
    list_length: int = DEFAULT_TOP_K


def materialize_ratings(
    events: DataFrame, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Materialize the ratings so that the much larger events table is scanned only once."""
    return materialize(compute_ratings(events, recipe.rating), "ratings")


def split_events(events: DataFrame, recipe: TrainingConfig = TrainingConfig()) -> Split:
    return split_pairs(materialize_ratings(events, recipe), recipe.split)


def materialize_pair_stats(
    events: DataFrame, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Like ``materialize_ratings``, for jobs that also report on events with no rating weight."""
    return materialize(aggregate_pair_stats(events, recipe.rating), "tallies")


def _build_validated_split(
    events: DataFrame, recipe: TrainingConfig
) -> tuple[Split, DataFrame]:
    """Return the split and one row of statistics, or raise if it is unusable for evaluation."""
    pair_stats = materialize_pair_stats(events, recipe)
    if pair_stats.isEmpty():
        raise MissingInputError("there is no complete interaction to train on")
    split = split_pairs(filter_rated_pairs(pair_stats), recipe.split).stored()
    split_stats = validate_split_integrity(build_integrity_report(split))
    sizes = {f"{name}_pairs": split_stats[name].pair_count for name in SPLIT_NAMES}
    sizes["test_users"] = split_stats["test"].unique_users
    columns = {name: F.lit(size).cast("bigint") for name, size in sizes.items()}
    return split, compute_event_totals(pair_stats).withColumns(columns)


@work_scope()
def write_split(
    events: DataFrame, path: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Stage the pairs partitioned by split, validate them, then move them to ``path``."""
    spark = events.sparkSession
    labelled = split_events(events, recipe).labelled()
    staging = files.ManagedFolder(spark, f"{path}-writing-{uuid.uuid4().hex}")
    try:
        staged_pairs = write_table(labelled, f"{staging.path}/pairs", "split")
        validate_split_integrity(build_integrity_report(Split.of(staged_pairs)))
        files.rename(spark, f"{staging.path}/pairs", path)
    finally:
        staging.remove()
    return spark.read.schema(labelled.schema).parquet(path)


def fit_validation_and_final_models(
    split: Split, output: str, settings: AlsSettings
) -> list[FactorModel]:
    """Fit and save the validation model (train only) and the final model (train and validation).

    Neither uses the test set. The two are independent, so they are fitted concurrently.
    """
    fit = partial(als.fit, settings=settings, sharers=2)
    return run_concurrently(
        split.train.sparkSession,
        lambda: save_model(fit(split.train), f"{output}/validation_model"),
        lambda: save_model(fit(split.fitting), f"{output}/model"),
    )


def compute_holdout_rmse(
    split: Split, validation_model: FactorModel, test_model: FactorModel
) -> DataFrame:
    """Return one row with ``validation_rmse`` and ``test_rmse``."""
    return combine_reports(
        validation_model.predict(split.validation).agg(
            metrics.rmse().alias("validation_rmse")
        ),
        test_model.predict(split.test).agg(metrics.rmse().alias("test_rmse")),
    )


def recommend_for_test_users(
    model: FactorModel, split: Split, count: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each test user's top items, excluding their fitting pairs but not their test item."""
    known_pairs = split.fitting.join(
        split.test.select("user_id"), "user_id", "left_semi"
    )
    return model.for_users(split.test).recommend(count, known_pairs)


@work_scope()
def train_and_evaluate(
    events: DataFrame, output: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Compute ratings, split, fit, refit, recommend and evaluate; return the one-row report.

    Writes ``validation_model``, ``model``, ``recommendations`` and ``report`` under ``output``.
    """
    split, dataset_stats = _build_validated_split(events, recipe)
    validation_model, model = fit_validation_and_final_models(
        split, output, recipe.model
    )
    recommendations, rmse_row = run_concurrently(
        events.sparkSession,
        lambda: publish_recommendations(
            recommend_for_test_users(model, split, recipe.list_length),
            f"{output}/recommendations",
        ),
        lambda: compute_holdout_rmse(split, validation_model, model).first(),
    )
    report_values = {
        "model_rank": recipe.model.rank,
        "reg_param": float(recipe.model.reg_param),
        "max_iter": recipe.model.max_iter,
        **rmse_row.asDict(),
    }
    summary = dataset_stats.withColumns(
        {name: F.lit(value) for name, value in report_values.items()}
    )
    ranking_metrics = metrics.compute_mean_metrics(
        explode_lists(recommendations), split.test, recipe.list_length
    )
    return write_table(
        combine_reports(summary, ranking_metrics.drop("evaluated_users")),
        f"{output}/report",
    )


@work_scope()
def train_and_recommend(
    events: DataFrame, output: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit and save the final model, publish test users' recommendations and flag held-out items."""
    split, _ = _build_validated_split(events, recipe)
    model = save_model(als.fit(split.fitting, recipe.model), f"{output}/model")
    recommendations = publish_recommendations(
        recommend_for_test_users(model, split, recipe.list_length),
        f"{output}/recommendations",
    )
    return write_table(
        metrics.flag_relevant_items(explode_lists(recommendations), split.test),
        f"{output}/hits",
    )


@work_scope()
def predict_held_out(
    events: DataFrame, output: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Write out-of-sample predictions and RMSE for both holdout sets; return the predictions."""
    split = split_events(events, recipe).stored()
    validation_model, model = fit_validation_and_final_models(
        split, output, recipe.model
    )
    write_table(
        compute_holdout_rmse(split, validation_model, model), f"{output}/report"
    )
    predictions = union_by_name(
        validation_model.predict(split.validation).withColumn(
            "split", F.lit("validation")
        ),
        model.predict(split.test).withColumn("split", F.lit("test")),
    )
    predictions = predictions.select(*PAIR_KEYS, "split", "rating", "prediction")
    return write_table(predictions, f"{output}/predictions")


@work_scope()
def search_settings(
    events: DataFrame,
    output: str,
    ranks: Sequence[int] = RANK_GRID,
    reg_params: Sequence[float] = REG_PARAM_GRID,
    recipe: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Grid search rank and regularisation on one split, then refit and save the best model.

    Selects the lowest validation RMSE, breaking ties by lower rank, then lower regularisation.
    """
    spark = events.sparkSession
    split = split_events(events, recipe).stored()
    grid = [
        replace(recipe.model, rank=rank, reg_param=float(reg_param))
        for rank in sorted(set(ranks))
        for reg_param in sorted(set(reg_params))
    ]

    def evaluate(model: FactorModel) -> Row:
        split_metrics = (
            model.predict(pairs, keep_unscored=True).agg(
                F.count("*").alias(f"{name}_pairs"),
                metrics.rmse().alias(f"{name}_rmse"),
            )
            for name, pairs in (
                ("train", split.train),
                ("validation", split.validation),
            )
        )
        columns = ("train_pairs", "validation_pairs", "train_rmse", "validation_rmse")
        return combine_reports(*split_metrics).select(*columns).first()

    trials = (partial(evaluate, model) for model in als.fit_grid(split.train, grid))
    results = dict(zip(grid, run_concurrently(spark, *trials)))
    best_params = min(grid, key=lambda settings: results[settings].validation_rmse)
    save_model(als.fit(split.fitting, best_params), f"{output}/model")
    rows = [
        (params.rank, params.reg_param, *results[params], params == best_params)
        for params in grid
    ]
    report = write_table(
        spark.createDataFrame(rows, _SEARCH_SCHEMA), f"{output}/report"
    )
    return report.orderBy("model_rank", "reg_param")
