"""Check the physical plan properties that queries rely on to scale."""

import pytest

from clickloom.operators import split, windows
from clickloom.plans.training import materialize_ratings
from clickloom.queries import evaluation, ratings, recommendations, topic, user_state
from clickloom.session import session_settings
from clickloom.sources.tables import INTERACTIONS


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a helper that returns the physical plan with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield explain


def count_shuffles(plan: str) -> int:
    return plan.count(") Exchange")


def test_ratings_push_down_filters_and_partially_aggregate_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(ratings.pair_ratings(spark, small_dir))
    [pushed_filters] = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert "In(event_type" in pushed_filters and "IsNotNull(user_id)" in pushed_filters
    assert "partial_sum" in plan and count_shuffles(plan) == 1


def test_decoding_parses_each_message_once_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        topic.decode_events(spark, small_dir).where("user_id > 0 AND item_id > 0")
    )
    assert plan.count("from_json(") == 1 and count_shuffles(plan) == 0


def test_window_aggregation_prunes_columns_and_explodes_after_last_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(windows.aggregate_user_windows(INTERACTIONS.read(spark, small_dir)))
    assert (
        "ReadSchema: struct<user_id:bigint,event_type:string,event_time:timestamp>"
        in plan
    )
    assert plan.index(") Generate") > plan.rindex(") Exchange")


def test_holdout_applies_user_and_item_group_limits_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        split.select_holdout_pairs(
            materialize_ratings(INTERACTIONS.read(spark, small_dir))
        )
    )
    assert "row_number(), 2, Partial" in plan and "row_number(), 1, Partial" in plan


def test_holdout_uses_skew_join_for_hot_item_without_sampling(spark, plan_of):
    pairs = spark.range(30_000, numPartitions=8).selectExpr(
        "id DIV 3 AS user_id",
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 900 ELSE id + 900 END AS item_id",
        "2D AS rating",
        "1 AS is_positive",
        "timestamp_seconds(id) AS last_event_time",
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": 32,
    }
    with session_settings(spark, skew_join_conf):
        job_ids_before = set(get_job_ids())
        holdout = split.select_holdout_pairs(pairs)
        assert set(get_job_ids()) <= job_ids_before
        assert holdout.collect()
        assert "SortMergeJoin(skew=true) LeftAnti" in plan_of(holdout)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.user_ranking_metrics,
        evaluation.recommendation_exposure,
        evaluation.saved_model_rmse,
        ratings.cold_start_ids,
        ratings.fitting_pairs,
        recommendations.unseen_candidates,
        user_state.trailing_features,
    ],
)
def test_plan_has_no_python_udf_forced_broadcast_or_cartesian_product(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not [
        operator
        for operator in ("EvalPython", "Broadcast", "Cartesian")
        if operator in plan
    ]


@pytest.mark.usefixtures("tight_limits")
def test_hot_user_events_are_ordered_only_once(spark, small_dir, plan_of):
    plan = plan_of(user_state.trailing_features(spark, small_dir))
    assert (
        "app_events" not in plan
        and plan.count(") Scan parquet") == plan.count(") Window") == 2
    )
