"""Tests for shard lookup table balance and stability, and for assigning rows to shards."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.llm import queries
from clickloom.llm.sharding import (
    ShardLayout,
    find_moved_rows,
    assign_shards,
    write_shards,
)
from tests.comparing import assert_rows_equal, collect_records, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    collect_by_doc_id,
    make_docs,
    get_physical_plan,
    read_texts,
)


def test_slots_are_assigned_round_robin_by_preference(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        ShardLayout, "preferences", lambda _, shard: iter(preferences[shard])
    )
    assert "".join(ShardLayout(dict.fromkeys("cba", 1), slots=7).owners()) == "babacca"


def test_preferences_are_permutations_and_slot_counts_follow_weights():
    layout = ShardLayout({"small": 1, "medium": 2, "large": 7}, slots=1009)
    assert sorted(layout.preferences("small")) == list(range(1009))
    for shard, count in Counter(layout.owners()).items():
        assert abs(count - 100.9 * layout.weights[shard]) <= layout.weights[shard]
    assert set(Counter(ShardLayout.numbered(64).owners()).values()) == {1024, 1025}


def test_adding_shard_rebalances_with_minimal_data_movement(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    moved_df = find_moved_rows(
        docs_df, ShardLayout.numbered(20), ShardLayout.numbered(21)
    )
    moved_counts = Counter(row["new_shard"] for row in collect_records(moved_df))
    assert moved_counts.pop("shard-00020") == pytest.approx(20_000 / 21, rel=0.1)
    assert moved_counts.total() < 200


def test_assign_shards_uses_broadcast_join_on_key_hash(spark):
    layout = ShardLayout.numbered(5, slots=101)
    sharded_df = assign_shards(spark.range(500).toDF("doc_id"), layout)
    assert "BroadcastHashJoin" in get_physical_plan(
        sharded_df
    ) and "Exchange hash" not in get_physical_plan(sharded_df)
    assert_built_in_only(sharded_df)
    actual = collect_tuples(sharded_df.select(F.xxhash64("doc_id"), "shard"))
    assert len(actual) == 500 and all(
        layout.owners()[key_hash % 101] == shard for key_hash, shard in actual
    )


def test_every_row_is_written_once_with_all_its_columns(spark, tmp_path):
    docs_df = make_docs(
        spark, [*EDGE_CASE_TEXTS.items(), (2, "x"), (None, "a"), (None, "b")]
    )
    stale_shard_df = docs_df.withColumn("shard", F.lit(7))
    written_df = write_shards(
        stale_shard_df, ShardLayout.numbered(3), f"{tmp_path}/shards"
    )
    assert_rows_equal(written_df.drop("shard"), collect_tuples(docs_df))
    assert (
        written_df.select("doc_id", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert len(list(tmp_path.glob("shards/shard=shard-0000?"))) == 3


def test_composite_key_balances_skewed_source(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS source"
    )
    sharded_df = assign_shards(
        skewed_df, ShardLayout.numbered(10), key=["source", "doc_id"]
    )
    assert (
        max(count for _, count in collect_tuples(sharded_df.groupBy("shard").count()))
        < 1_050
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(
        make_docs(spark, {}), ShardLayout.numbered(2), f"{tmp_path}/none"
    ).isEmpty()


@pytest.mark.parametrize(
    "weights, slots",
    [({"a": 1}, 100), ({}, 7), ({"a": 0}, 7), ({"": 1}, 7), ({"a": 8}, 7)],
)
def test_rejects_invalid_layouts(weights, slots):
    with pytest.raises(SettingsError):
        ShardLayout(weights, slots)


def test_query_reports_byte_size_of_every_document(spark, small_dir):
    sizes = collect_by_doc_id(queries.document_shards(spark, small_dir), "n_bytes")
    assert sizes == {
        doc_id: len(text.encode()) for doc_id, text in read_texts(small_dir).items()
    }
