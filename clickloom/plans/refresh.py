"""Jobs that refresh the served model, from full retraining to folding in new users."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import timedelta
from time import monotonic, sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.errors import InvalidSplitError, MissingInputError
from clickloom.operators import als
from clickloom.operators.ratings import compute_ratings
from clickloom.plans.training import (
    TrainingConfig,
    materialize_ratings,
    train_and_evaluate,
)
from clickloom.settings import AlsSettings
from clickloom.sources.keyed import upsert_rows
from clickloom.sources.models import (
    load_model,
    load_vectors,
    next_run,
    publish_recommendations,
    save_model,
    save_vectors,
)
from clickloom.sources.tables import (
    ITEM_FACTORS,
    USER_FACTORS,
    read_interactions,
    write_table,
)
from clickloom.sources.workspace import work_scope
from clickloom.streaming.ingest import ingest_interactions
from clickloom.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER

_log = logging.getLogger(__name__)


@work_scope()
def retrain_and_publish(
    events: DataFrame, output: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on all ratings, save the model in a new run folder and replace all recommendations."""
    ratings = materialize_ratings(events, recipe)
    _, run_dir = next_run(events.sparkSession, output)
    model = save_model(als.fit(ratings, recipe.model), f"{run_dir}/model")
    return publish_recommendations(
        model.recommend(recipe.list_length, ratings), f"{output}/recommendations"
    )


@work_scope()
def warm_start(
    ratings: DataFrame,
    model_folder: str,
    output: str,
    settings: AlsSettings = AlsSettings(),
    tolerance: float | None = None,
) -> als.RefinementResult:
    """Warm-start ALS on current ratings from a saved model's item factors and save the new model.

    The returned factors are stored alongside the model in full precision.
    """
    initial_factors = load_vectors(
        ratings.sparkSession, ITEM_FACTORS, model_folder, settings.rank
    )
    refined = als.refine(ratings, initial_factors, settings, tolerance)
    save_model(refined.model, output)
    factors = {"users": refined.model.users, "items": refined.model.items}
    exact_factors = {
        name: write_table(df, f"{output}/exact_{name}") for name, df in factors.items()
    }
    return replace(refined, model=replace(refined.model, **exact_factors))


@work_scope()
def add_new_users(
    events: DataFrame,
    model_folder: str,
    output: str,
    recipe: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fold new users into a saved model, write all user factors and return only the new ones."""
    spark = events.sparkSession
    model = load_model(spark, model_folder, recipe.model.rank)
    new_factors = als.fold_in(
        compute_ratings(events, recipe.rating), model, recipe.model.reg_param
    )
    all_factors = upsert_rows(
        USER_FACTORS.read(spark, model_folder), new_factors, ["user_id"]
    )
    save_vectors(all_factors, USER_FACTORS, output)
    return write_table(new_factors, f"{output}/added_users")


def land_and_train(
    messages: DataFrame,
    interactions: str,
    checkpoint: str,
    output: str,
    recipe: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Ingest a topic's available messages, then train and evaluate on the full ingested history."""
    spark = messages.sparkSession
    ingest_interactions(messages, interactions, checkpoint, AVAILABLE_NOW).wait()
    _, run_dir = next_run(spark, output)
    return train_and_evaluate(read_interactions(spark, interactions), run_dir, recipe)


def periodic_schedule(period: timedelta) -> Iterator[None]:
    """Yield once per period, indefinitely. If a run overruns, the next one starts immediately."""
    next_tick = monotonic()
    while True:
        next_tick = max(next_tick + period.total_seconds(), monotonic())
        sleep(max(0.0, next_tick - monotonic()))
        yield


def retrain_on_schedule(
    messages: DataFrame,
    interactions: str,
    checkpoint: str,
    output: str,
    schedule: Iterable[object],
    trigger: str = DEFAULT_TRIGGER,
    recipe: TrainingConfig = TrainingConfig(),
    catch_up: bool = False,
) -> Iterator[DataFrame]:
    """Continuously ingest a topic and yield a training report, with its ``run_no``, at every tick.

    Each run reads the files committed before it started, while the stream keeps appending.
    Ticks with insufficient data are skipped. With ``catch_up``, each run first waits for the
    stream to drain its backlog, which requires a topic that occasionally goes idle.
    """
    spark = messages.sparkSession
    with ingest_interactions(messages, interactions, checkpoint, trigger) as ingest_job:
        for _ in schedule:
            if catch_up:
                ingest_job.catch_up()
            ingest_job.raise_failure()
            run_no, run_dir = next_run(spark, output)
            try:
                report = train_and_evaluate(
                    read_interactions(spark, interactions), run_dir, recipe
                )
            except (MissingInputError, InvalidSplitError) as exc:
                _log.warning("training skipped: %s", exc)
            else:
                yield report.select(F.lit(run_no).alias("run_no"), "*")
