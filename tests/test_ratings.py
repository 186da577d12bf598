"""Loading interactions and computing user-item ratings."""

from datetime import timedelta

import pytest

from clickloom.errors import MissingInputError, SettingsError
from clickloom.operators import ratings
from clickloom.queries.ratings import load_interactions
from clickloom.settings import AlsSettings, RatingConfig, WindowConfig
from clickloom.sources.tables import INTERACTIONS, read_interactions
from tests.building import timestamp_at, interactions
from tests.comparing import assert_rows_equal, collect_tuples

EVENTS = [
    (1, 10, "purchase", 0),
    (1, 10, "view", 5),
    (1, 10, "wishlist", 99),
    (1, 11, "view", 1),
    (1, 11, "view", 1),
    (1, 11, "search", 2),
    (2, 12, "Click", 3),
    (3, 13, "click", None),
]
EXPECTED_RATINGS = [(1, 10, 5.0, timestamp_at(5), 1), (1, 11, 4.0, timestamp_at(2), 0)]


def test_ratings_sum_weights_up_to_cap_and_ignore_filtered_rows(spark):
    assert_rows_equal(
        ratings.compute_ratings(interactions(spark, EVENTS)), EXPECTED_RATINGS
    )


def test_pair_stats_match_ratings_and_count_unweighted_events(spark):
    pair_stats = ratings.aggregate_pair_stats(interactions(spark, EVENTS))
    assert_rows_equal(ratings.filter_rated_pairs(pair_stats), EXPECTED_RATINGS)
    assert_rows_equal(ratings.compute_event_totals(pair_stats), [(7, 2, 3)])


def test_weights_positive_types_and_cap_are_configurable(spark):
    config = RatingConfig({"view": 0.5, "wishlist": 20}, ("wishlist",), cap=10)
    actual = ratings.compute_ratings(interactions(spark, EVENTS), config)
    assert_rows_equal(
        actual, [(1, 10, 10.0, timestamp_at(99), 1), (1, 11, 1.0, timestamp_at(1), 0)]
    )


@pytest.mark.parametrize(
    "kind, values",
    [
        (RatingConfig, {"weights": {"refund": -1}}),
        (WindowConfig, {"slide": timedelta(seconds=70)}),
        (WindowConfig, {"lateness": timedelta(seconds=-1)}),
        (AlsSettings, {"reg_param": 0}),
    ],
)
def test_rejects_invalid_config(kind, values):
    with pytest.raises(SettingsError):
        kind(**values)


def test_load_keeps_complete_rows_and_assigns_unique_ids(spark, awkward_dir):
    loaded = load_interactions(spark, awkward_dir).toArrow()
    source_rows = collect_tuples(INTERACTIONS.read(spark, awkward_dir))
    assert_rows_equal(
        loaded.drop_columns("event_id"), [row for row in source_rows if None not in row]
    )
    assert len(set(loaded["event_id"].to_pylist()) - {None}) == loaded.num_rows


def test_read_casts_int_ids_to_bigint(spark, tmp_path):
    events = interactions(spark, EVENTS)
    int_id_events = events.selectExpr(
        "event_time", "int(item_id)", "int(user_id)", "event_type", "1"
    )
    int_id_events.write.parquet(f"{tmp_path}/narrow")
    loaded = read_interactions(spark, f"{tmp_path}/narrow")
    assert loaded.dtypes == events.dtypes
    assert_rows_equal(loaded, collect_tuples(events))


def test_read_raises_on_missing_input_or_column(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError, match="no interactions"):
            read_interactions(spark, str(path))
    interactions(spark, EVENTS).drop("item_id").write.parquet(f"{tmp_path}/partial")
    with pytest.raises(MissingInputError, match="lack item_id"):
        read_interactions(spark, f"{tmp_path}/partial")
