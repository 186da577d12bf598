"""Tests for the holdout split and its integrity check."""

import pytest

from clickloom.errors import InvalidSplitError
from clickloom.operators import split
from clickloom.operators.ratings import PAIR_KEYS, RATINGS_SCHEMA
from clickloom.plans.training import TrainingConfig, write_split
from clickloom.settings import SplitConfig
from tests.building import timestamp_at, interactions, table
from tests.comparing import assert_rows_equal


def make_pairs(spark, positives=(), non_positives=()):
    """Build ratings from positive (user, item, seconds) and non-positive (user, item) tuples."""
    rows = [
        (user, item, 2.0, timestamp_at(seconds), 1) for user, item, seconds in positives
    ]
    return table(
        spark,
        rows + [(*pair, 1.0, timestamp_at(0), 0) for pair in non_positives],
        RATINGS_SCHEMA,
    )


def held_out(spark, positives, non_positives=()):
    """Select holdout pairs, adding an extra user's views so items 10 to 12 have enough support."""
    ratings_df = make_pairs(
        spark, positives, [*non_positives, (99, 10), (99, 11), (99, 12)]
    )
    return split.select_holdout_pairs(ratings_df).select(*PAIR_KEYS, "split")


def test_assigns_latest_positive_pair_to_test_and_previous_to_validation(spark):
    holdout_df = held_out(spark, [(1, 10, 1), (1, 11, 2), (1, 12, 3)])
    assert_rows_equal(holdout_df, [(1, 12, "test"), (1, 11, "validation")])


def test_holdout_excludes_users_and_items_with_single_pair(spark):
    assert_rows_equal(
        held_out(spark, [(1, 10, 1), (1, 77, 2), (2, 11, 1)]), [(1, 10, "test")]
    )


def test_user_outranked_for_item_gets_no_fallback_test_pair(spark):
    holdout_df = held_out(
        spark, [(1, 10, 5), (1, 11, 1), (2, 10, 5)], [(1, 12), (2, 12)]
    )
    assert_rows_equal(holdout_df, [(2, 10, "test"), (1, 11, "validation")])


def test_item_is_not_held_out_when_top_ranked_user_has_too_few_pairs(spark):
    holdout_df = held_out(spark, [(1, 10, 9), (1, 11, 8), (2, 11, 1)], [(2, 12)])
    assert_rows_equal(holdout_df, [(1, 10, "test")])


def test_integrity_report_and_error_include_violation_counts(spark):
    invalid_split = split.Split(
        train=make_pairs(spark, [(1, 10, 0)], [(2, 11), (2, 11)]),
        validation=make_pairs(spark),
        test=make_pairs(spark, [(1, 10, 0), (3, 12, 0), (4, 12, 0), (4, 12, 0)]),
    )
    report_df = split.build_integrity_report(invalid_split)
    assert_rows_equal(
        report_df,
        [
            ("train", 3, 1, 2, 2, 0, 0, 1),
            ("validation", *[0] * 7),
            ("test", 4, 4, 3, 2, 2, 1, 1),
        ],
    )
    with pytest.raises(
        InvalidSplitError, match="2 test users and 1 test items.*1 in test"
    ):
        split.validate_split_integrity(report_df)


def test_each_split_partition_can_be_read_independently(spark, tmp_path):
    event_type_by_user = {1: "click", 2: "view"}
    events = [
        (user, item, event_type, item)
        for user, event_type in event_type_by_user.items()
        for item in range(3)
    ]
    write_split(interactions(spark, events), f"{tmp_path}/pairs")
    split_dfs = [
        spark.read.parquet(f"{tmp_path}/pairs/split={name}")
        for name in split.SPLIT_NAMES
    ]
    assert [df.count() for df in split_dfs] == [4, 1, 1]


def test_invalid_split_is_not_written(spark, tmp_path):
    events_df = interactions(spark, [(1, 10, "click", 0)])
    permissive_config = TrainingConfig(split=SplitConfig(1, 1, 1))
    with pytest.raises(InvalidSplitError, match="1 test users and 1 test items"):
        write_split(events_df, f"{tmp_path}/pairs", permissive_config)
    assert not (tmp_path / "pairs").exists()
