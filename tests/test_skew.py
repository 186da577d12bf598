"""Tests that skew handling spreads hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickloom.operators import skew
from clickloom.session import session_settings
from tests.comparing import assert_rows_equal, collect_tuples

NUM_ROWS = 6_000

pytestmark = pytest.mark.usefixtures("tight_limits")


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame where key -1 has half of the rows and key 2**40 has a sixth."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield spark.range(NUM_ROWS).selectExpr(
            "if(id % 2 = 0, -1, if(id % 3 = 0, shiftleft(1L, 40), id % 211)) AS key",
            "xxhash64(id) AS position",
            "nullif(pmod(hash(id), 1000), 7) AS value",
        )


def max_partition_fraction(df) -> float:
    partition_ids = [
        row[-1] for row in collect_tuples(df.withColumn("task", F.spark_partition_id()))
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_segmented_aggregates_match_window_functions(rows):
    value = F.col("value")
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy("position")
    result_df = skew.Segments.plan(rows, "key", ["position"]).scan(
        rows,
        total=skew.running_sum(value),
        peak=skew.running_max(value),
        top=skew.overall_max(value),
    )
    expected_columns = {
        "total": F.sum(F.zeroifnull(value)).over(running_window),
        "peak": F.max(value).over(running_window),
        "top": F.max(value).over(key_window),
    }
    assert_rows_equal(result_df, collect_tuples(rows.withColumns(expected_columns)))
    assert max_partition_fraction(result_df) < 1 / 5


def test_rank_descending_matches_row_number(rows):
    expected_rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("position"))
    )
    result_df = skew.rank_descending(rows, "key", [F.col("position")], "place")
    assert_rows_equal(
        result_df, collect_tuples(rows.withColumn("place", expected_rank))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, rows, how):
    lookup_df = rows.groupBy("key").count().where("key < 100")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = skew.salted_lookup_join(rows, lookup_df, "key", how)
        assert_rows_equal(result_df, collect_tuples(rows.join(lookup_df, "key", how)))
        assert max_partition_fraction(result_df) < 0.45
