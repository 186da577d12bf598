"""Tests for streaming updates to ratings and recommendation lists."""

from pathlib import Path

from clickloom.operators.lists import LISTS_SCHEMA, from_serving_format
from clickloom.operators.model import FactorModel
from clickloom.sources.models import publish_recommendations, get_serving_table
from clickloom.sources.tables import APP_EVENTS, ITEM_FACTORS, USER_FACTORS
from clickloom.streaming import serving
from clickloom.streaming.runner import AVAILABLE_NOW
from tests.building import (
    FileStreamSource,
    make_app_event,
    timestamp_at,
    make_payload,
    delete_last_commit,
    table,
)
from tests.comparing import assert_rows_equal


def test_ratings_ignore_replayed_batches_and_include_late_events(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    output = f"{tmp_path}/out"
    checkpoint = f"{tmp_path}/checkpoint"
    source.send(make_payload(1, "view", 100), make_payload(2, "view", 100))
    serving.maintain_ratings(source.stream(), output, checkpoint, AVAILABLE_NOW).wait()
    delete_last_commit(checkpoint)
    source.send(make_payload(1, "click", -86400))
    serving.maintain_ratings(source.stream(), output, checkpoint, AVAILABLE_NOW).wait()
    ratings_df = serving.ratings_table(spark, output).read()
    assert_rows_equal(
        ratings_df,
        [(1, 1, 3.0, timestamp_at(100), 1), (2, 1, 1.0, timestamp_at(100), 0)],
    )


def make_three_item_model(spark) -> FactorModel:
    return FactorModel(
        table(spark, [(user, [1.0]) for user in (1, 2, 3)], USER_FACTORS.schema),
        table(
            spark, [(item, [float(item)]) for item in (1, 2, 3)], ITEM_FACTORS.schema
        ),
        rank=1,
    )


def test_batch_publish_and_streaming_refresh_can_interleave_on_same_table(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, APP_EVENTS)
    model = make_three_item_model(spark)
    output = f"{tmp_path}/lists"
    checkpoint = f"{tmp_path}/checkpoint"
    history_df = table(spark, [], "user_id bigint, item_id bigint")
    recommendations_df = table(
        spark, [(user, [3, 2, 1], [3.0, 2.0, 1.0]) for user in (1, 2)], LISTS_SCHEMA
    )

    def refresh_and_read():
        events_df = source.stream()
        serving.refresh_recommendations(
            events_df, model, history_df, output, checkpoint, AVAILABLE_NOW
        ).wait()
        return from_serving_format(get_serving_table(spark, output).read()).drop(
            "scores"
        )

    publish_recommendations(recommendations_df, output)
    source.add(make_app_event(0, 1, "view", 0, item_id=3))
    assert_rows_equal(refresh_and_read(), [(1, [2, 1]), (2, [3, 2, 1])])

    publish_recommendations(recommendations_df, output)
    delete_last_commit(checkpoint)
    source.add(make_app_event(1, 2, "view", 0, item_id=2))
    assert_rows_equal(refresh_and_read(), [(1, [3, 2, 1]), (2, [3, 1])])


def test_recommendations_exclude_seen_items_after_restart(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, APP_EVENTS)
    output = f"{tmp_path}/lists"
    model = make_three_item_model(spark)
    history_df = table(spark, [(1, 3)], "user_id bigint, item_id bigint")

    def send_and_read_recommendations(*pairs: tuple[int, int]):
        source.add(
            *(make_app_event(0, user, "view", 0, item_id=item) for user, item in pairs)
        )
        serving.refresh_recommendations(
            source.stream(),
            model,
            history_df,
            output,
            f"{tmp_path}/checkpoint",
            AVAILABLE_NOW,
        ).wait()
        return from_serving_format(get_serving_table(spark, output).read()).drop(
            "scores"
        )

    assert_rows_equal(
        send_and_read_recommendations((1, 2), (2, 2)), [(1, [1]), (2, [3, 1])]
    )
    assert_rows_equal(
        send_and_read_recommendations((1, 1), (9, 1)), [(1, []), (2, [3, 1])]
    )
    assert not any(Path(spark.conf.get("spark.checkpoint.dir")).glob("new-pairs-*"))
