"""Baseline metrics for evaluating a newly trained model on the same holdout set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import combine_reports, union_by_name
from clickloom.operators import als, metrics
from clickloom.operators.catalogue import Catalogue
from clickloom.operators.lists import explode_lists
from clickloom.operators.model import FactorModel
from clickloom.operators.split import Split, require_test_pairs
from clickloom.plans.training import (
    TrainingConfig,
    compute_holdout_rmse,
    recommend_for_test_users,
    split_events,
)
from clickloom.session import run_concurrently
from clickloom.settings import DEFAULT_TOP_K
from clickloom.sources.models import save_model
from clickloom.sources.tables import write_table
from clickloom.sources.workspace import materialize, work_scope

# Enough popular items to fill the top-k for nearly every user; the rest need a wider search.
_POPULAR_SHARD_ITEMS = 10_000


def evaluate_model(
    model: FactorModel, split: Split, count: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return one row with an existing model's RMSE and ranking metrics."""
    require_test_pairs(split)
    ranked_items = explode_lists(recommend_for_test_users(model, split, count))
    return combine_reports(
        compute_holdout_rmse(split, model, model),
        metrics.compute_mean_metrics(ranked_items, split.test, count),
    )


def evaluate_popularity(split: Split, count: int = DEFAULT_TOP_K) -> DataFrame:
    """Return one row of metrics for the popularity baseline.

    The baseline predicts the mean rating and recommends the most frequently rated items.
    """
    require_test_pairs(split)
    # Express popularity as a rank-1 factor model to reuse the exact search for unseen items.
    items = materialize(
        split.fitting.groupBy("item_id").agg(
            F.array(F.count("*").cast("double")).alias("features"),
            F.sum("rating").alias("total"),
        ),
        "popularity",
    )
    users = split.test.select("user_id", F.lit([1.0]).alias("features"))
    known_pairs = split.fitting.join(users, "user_id", "left_semi")
    recommendations = Catalogue(items, 1, _POPULAR_SHARD_ITEMS).best_for(
        users, count, known_pairs
    )

    mean_rating = items.selectExpr("sum(total) / sum(features[0])").first()[0]
    rmse_report = split.test.withColumn("prediction", F.lit(mean_rating)).agg(
        F.lit(mean_rating).alias("mean_rating"), metrics.rmse().alias("test_rmse")
    )
    return combine_reports(
        rmse_report,
        metrics.compute_mean_metrics(explode_lists(recommendations), split.test, count),
    )


@work_scope()
def compare_models(
    events: DataFrame,
    deployed: FactorModel,
    output: str,
    recipe: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fit and save a new model; compare it with the deployed model and baseline on one test set.

    If the deployed model was trained on these same events, test set leakage makes its metrics
    overly optimistic.
    """
    split = split_events(events, recipe).stored()
    count = recipe.list_length
    require_test_pairs(split)

    def fit_and_save_model() -> FactorModel:
        return save_model(als.fit(split.fitting, recipe.model), f"{output}/model")

    def build_report_row(model_name: str, report: DataFrame) -> DataFrame:
        test_metrics = report.drop("validation_rmse", "mean_rating")
        return materialize(
            test_metrics.select(F.lit(model_name).alias("model"), "*"), "report-line"
        )

    report_rows = run_concurrently(
        events.sparkSession,
        lambda: build_report_row(
            "retrained", evaluate_model(fit_and_save_model(), split, count)
        ),
        lambda: build_report_row("deployed", evaluate_model(deployed, split, count)),
        lambda: build_report_row("popularity", evaluate_popularity(split, count)),
    )
    return write_table(union_by_name(*report_rows), f"{output}/report")
