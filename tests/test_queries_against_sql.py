"""Check every exact query against its DuckDB reference SQL."""

import pytest

from clickloom.errors import InvalidSplitError
from clickloom.queries import (
    evaluation,
    evaluation_sql,
    ratings,
    ratings_sql,
    recommendations,
    recommendations_sql,
    topic,
    topic_sql,
    user_state,
    user_state_sql,
    windows,
    windows_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    topic.publish_delivery_report: topic_sql.EXPECTED_DELIVERY_REPORT,
    topic.decode_events: topic_sql.DECODED_EVENTS,
    topic.quarantine_messages: topic_sql.REJECTED_MESSAGES,
    topic.streaming_interactions_job: topic_sql.RAW_INTERACTIONS,
    topic.live_broker_ingest: topic_sql.RAW_INTERACTIONS,
    topic.stream_validated_interactions: topic_sql.VALID_INTERACTIONS,
    topic.stream_dedup_events: topic_sql.DEDUPLICATED_EVENTS,
    topic.topic_partition_progress: topic_sql.PARTITION_PROGRESS,
    topic.user_partition_affinity_check: topic_sql.MISKEYED_USERS,
    topic.backfill_interactions: topic_sql.BACKFILLED_DAYS,
    windows.sliding_features: windows_sql.USER_WINDOWS,
    windows.segment_window_features: windows_sql.SEGMENT_WINDOWS,
    windows.trending_items: windows_sql.TRENDING_ITEMS,
    windows.session_funnel: windows_sql.SESSION_FUNNELS,
    windows.merge_late_window_counts: windows_sql.REPAIRED_WINDOWS,
    windows.streaming_features_job: windows_sql.CLOSED_TOPIC_WINDOWS,
    windows.streaming_features_restart: windows_sql.WINDOWS_ACROSS_RESTART,
    windows.streaming_daily_tables_job: windows_sql.DAILY_TABLE_SIZES,
    windows.stream_sliding_late_data: windows_sql.WINDOWS_OF_HOURLY_TRIGGERS,
    windows.stream_dedup_sliding_features: windows_sql.DEDUPLICATED_WINDOWS,
    windows.stream_latest_window_upsert: windows_sql.LATEST_CLOSED_WINDOWS,
    user_state.user_watermarks: user_state_sql.WATERMARKS,
    user_state.trailing_features: user_state_sql.TRAILING_COUNTS,
    user_state.user_state_snapshot: user_state_sql.FINAL_STATE,
    user_state.lateness_allowance_report: user_state_sql.LATE_EVENTS_BY_THRESHOLD,
    user_state.load_user_state: user_state_sql.LOADED_STATE,
    user_state.audit_user_state: user_state_sql.STATE_PROBLEMS,
    user_state.user_state_checkpoint_job: user_state_sql.ADVANCED_STATE,
    user_state.user_state_consumer_job: user_state_sql.SNAPSHOTS_FROM_SAVED_STATE,
    user_state.user_state_consumer_restart: user_state_sql.SNAPSHOTS_FROM_EMPTY_STATE,
    user_state.consumer_catch_up_job: user_state_sql.CATCH_UP_PROGRESS,
    user_state.stream_user_feature_upsert: user_state_sql.CURRENT_TOPIC_COUNTS,
    user_state.stream_late_events: user_state_sql.LATE_EVENTS,
    user_state.stream_user_state_expiry: user_state_sql.IDLE_USERS,
    ratings.interaction_quality_report: ratings_sql.QUALITY_BY_TYPE,
    ratings.dataset_stats: ratings_sql.DATASET_SIZES,
    ratings.weighted_events: ratings_sql.WEIGHTED_EVENTS,
    ratings.pair_ratings: ratings_sql.PAIR_RATINGS,
    ratings.user_pair_counts: ratings_sql.USER_SUPPORT,
    ratings.item_pair_counts: ratings_sql.ITEM_SUPPORT,
    ratings.merge_pair_ratings: ratings_sql.MERGED_RATINGS,
    ratings.stream_pair_ratings: ratings_sql.TOPIC_RATINGS,
    ratings.cold_start_ids: ratings_sql.COLD_START_IDS,
    ratings.positive_candidates: ratings_sql.RANKED_ELIGIBLE_PAIRS,
    ratings.holdout_candidates: ratings_sql.HOLDOUT_CANDIDATES,
    ratings.split_pairs: ratings_sql.SPLIT_PAIRS,
    ratings.fitting_pairs: ratings_sql.FITTING_PAIRS,
    ratings.split_integrity_check: ratings_sql.SPLIT_INTEGRITY,
    recommendations.score_pairs: recommendations_sql.SCORED_PAIRS,
    recommendations.recommend_all_users: recommendations_sql.TOP_ITEM_LISTS,
    recommendations.top_five_unseen: recommendations_sql.TOP_UNSEEN,
    recommendations.top_five_for_test_users: recommendations_sql.TOP_UNSEEN_FOR_TEST_USERS,
    recommendations.stream_top_five_refresh: recommendations_sql.TOP_UNSEEN_FOR_ACTIVE_USERS,
    recommendations.related_items_job: recommendations_sql.RELATED_ITEMS,
    recommendations.similar_items: recommendations_sql.SIMILAR_ITEMS,
    recommendations.candidate_scores: recommendations_sql.CANDIDATE_ENTRIES,
    recommendations.unseen_candidates: recommendations_sql.UNSEEN_CANDIDATES,
    recommendations.candidate_top_five_lists: recommendations_sql.TOP_CANDIDATE_LISTS,
    evaluation.relevant_sets: evaluation_sql.RELEVANT_SETS,
    evaluation.recommendation_hits: evaluation_sql.LIST_HITS,
    evaluation.user_ranking_metrics: evaluation_sql.USER_METRICS,
    evaluation.ranking_metrics_report: evaluation_sql.MEAN_METRICS,
    evaluation.ranking_metrics_by_cutoff: evaluation_sql.METRICS_BY_CUTOFF,
    evaluation.ranking_metrics_by_history: evaluation_sql.METRICS_BY_HISTORY,
    evaluation.recommendation_exposure: evaluation_sql.ITEM_EXPOSURE,
    evaluation.saved_model_rmse: evaluation_sql.DEPLOYED_MODEL_ERROR,
    evaluation.saved_model_holdout_evaluation: evaluation_sql.DEPLOYED_MODEL_ON_HOLDOUT,
    evaluation.popularity_baseline_evaluation: evaluation_sql.POPULARITY_ON_HOLDOUT,
}

QUERIES_REQUIRING_TEST_PAIRS = {
    ratings.split_pairs,
    ratings.split_integrity_check,
    evaluation.saved_model_holdout_evaluation,
    evaluation.popularity_baseline_evaluation,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, data_dir, query):
    result = query(spark, data_dir).toArrow()
    assert result.num_rows
    assert_matches_sql(result, REFERENCE_SQL[query], data_dir)


@parametrize_queries
@pytest.mark.usefixtures("tight_limits", "foreign_time_zone")
def test_matches_sql_on_edge_cases_with_hot_key_splitting(spark, awkward_dir, query):
    result = query(spark, awkward_dir).toArrow()
    assert result.num_rows
    assert_matches_sql(result, REFERENCE_SQL[query], awkward_dir)


@parametrize_queries
def test_handles_empty_tables(spark, empty_dir, query):
    if query in QUERIES_REQUIRING_TEST_PAIRS:
        with pytest.raises(InvalidSplitError, match="no positive test pair"):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), REFERENCE_SQL[query], empty_dir)
