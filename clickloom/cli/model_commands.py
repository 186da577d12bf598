"""Commands that train, refresh and serve the recommender."""

import json
from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickloom.cli import options as opt
from clickloom.cli.command import command
from clickloom.operators.ratings import get_known_pairs
from clickloom.operators.shortlists import recommend_approx
from clickloom.plans import evaluation, refresh, training
from clickloom.settings import AlsSettings
from clickloom.sources.models import load_model, next_run, publish_recommendations
from clickloom.sources.tables import read_interactions
from clickloom.streaming import serving


def _print_report(report: DataFrame) -> None:
    """Collect a small report and print it as JSON Lines."""
    for row in report.collect():
        print(json.dumps(row.asDict(), default=str), flush=True)


@command(opt.INTERACTIONS, opt.RUNS_OUTPUT, *opt.TRAINING_OPTIONS)
def train(spark: SparkSession, given: Namespace) -> None:
    """Fit the recommender, evaluate it on held-out pairs and print the report."""
    events = read_interactions(spark, given.interactions)
    _, run_dir = next_run(spark, given.output)
    _print_report(
        training.train_and_evaluate(
            events, run_dir, opt.training_config_from_args(given)
        )
    )


@command(
    *opt.TOPIC,
    opt.INTERACTIONS,
    opt.RUNS_OUTPUT,
    *opt.STREAM,
    opt.option(
        "--every-minutes",
        "keep landing, and retrain this often",
        metavar="N",
        type=float,
    ),
    *opt.TRAINING_OPTIONS,
)
def land_and_train(spark: SparkSession, given: Namespace) -> None:
    """Land the topic and train on all that has been landed, once or on a schedule."""
    messages = opt.topic_from_args(given).stream(spark)
    config = opt.training_config_from_args(given)
    paths = (given.interactions, given.checkpoint, given.output)
    if given.every_minutes is None:
        reports = [refresh.land_and_train(messages, *paths, config)]
    else:
        schedule = refresh.periodic_schedule(timedelta(minutes=given.every_minutes))
        reports = refresh.retrain_on_schedule(
            messages, *paths, schedule, given.trigger, config
        )
    for report in reports:
        _print_report(report)


@command(
    opt.INTERACTIONS,
    opt.RUNS_OUTPUT,
    opt.numbers("--ranks", "ranks to try", training.RANK_GRID),
    opt.numbers("--reg-params", "regularisations to try", training.REG_PARAM_GRID),
    opt.MAX_ITER,
    opt.SEED,
)
def tune(spark: SparkSession, given: Namespace) -> None:
    """Choose rank and regularisation by validation error, and save the best model."""
    events = read_interactions(spark, given.interactions)
    config = training.TrainingConfig(
        AlsSettings(max_iter=given.max_iter, seed=given.seed)
    )
    _, run_dir = next_run(spark, given.output)
    _print_report(
        training.search_settings(events, run_dir, given.ranks, given.reg_params, config)
    )


@command(opt.INTERACTIONS, opt.MODEL, opt.RUNS_OUTPUT, *opt.TRAINING_OPTIONS)
def compare(spark: SparkSession, given: Namespace) -> None:
    """Retrain, and compare with a stored model and the popularity baseline."""
    events = read_interactions(spark, given.interactions)
    deployed = load_model(spark, given.model, given.rank)
    _, run_dir = next_run(spark, given.output)
    _print_report(
        evaluation.compare_models(
            events, deployed, run_dir, opt.training_config_from_args(given)
        )
    )


@command(
    opt.INTERACTIONS,
    opt.MODEL,
    opt.OUTPUT,
    opt.option(
        "--tolerance", "stop once the loss falls by less than this share", type=float
    ),
    *opt.TRAINING_OPTIONS,
)
def warm_start(spark: SparkSession, given: Namespace) -> None:
    """Refresh a stored model on current ratings, starting from its item vectors."""
    ratings = training.materialize_ratings(read_interactions(spark, given.interactions))
    settings = opt.training_config_from_args(given).model
    result = refresh.warm_start(
        ratings, given.model, given.output, settings, given.tolerance
    )
    for progress in result.history:
        print(json.dumps(progress._asdict()))


@command(opt.INTERACTIONS, opt.MODEL, opt.OUTPUT, *opt.TRAINING_OPTIONS)
def fold_in(spark: SparkSession, given: Namespace) -> None:
    """Write a stored model's user vectors, plus vectors for the rated users that it lacks."""
    events = read_interactions(spark, given.interactions)
    refresh.add_new_users(
        events, given.model, given.output, opt.training_config_from_args(given)
    )


@command(
    opt.INTERACTIONS,
    opt.MODEL,
    opt.path("--output", "table of served lists"),
    opt.option(
        "--approximate",
        "score shortlists, not the whole catalogue",
        action="store_true",
    ),
    opt.RANK,
    opt.TOP_K,
)
def recommend(spark: SparkSession, given: Namespace) -> None:
    """Replace every user's served list by a stored model's best unseen items."""
    model = load_model(spark, given.model, given.rank)
    k = given.list_length
    known_pairs = get_known_pairs(read_interactions(spark, given.interactions))
    recs = (
        recommend_approx(model, known_pairs, k)
        if given.approximate
        else model.recommend(k, known_pairs)
    )
    publish_recommendations(recs, given.output)


@command(
    opt.EVENTS,
    opt.INTERACTIONS,
    opt.MODEL,
    opt.OUTPUT,
    *opt.STREAM,
    opt.RANK,
    opt.TOP_K,
)
def refresh_lists(spark: SparkSession, given: Namespace) -> None:
    """Follow application events, and replace the served lists of the users that act."""
    serving.refresh_recommendations(
        opt.read_event_stream(spark, given),
        load_model(spark, given.model, given.rank),
        get_known_pairs(read_interactions(spark, given.interactions)),
        given.output,
        given.checkpoint,
        given.trigger,
        given.list_length,
    ).wait()


@command(*opt.TOPIC, opt.OUTPUT, *opt.STREAM)
def keep_ratings(spark: SparkSession, given: Namespace) -> None:
    """Keep a table of user-item ratings current from the topic."""
    messages = opt.topic_from_args(given).stream(spark)
    serving.maintain_ratings(
        messages, given.output, given.checkpoint, given.trigger
    ).wait()
