"""Check that results can be recomputed after executor loss."""

import pytest

from clickloom.operators import als
from clickloom.plans.training import materialize_ratings
from clickloom.queries import ratings, user_state
from clickloom.settings import AlsSettings
from clickloom.sources.tables import INTERACTIONS
from tests.comparing import assert_rows_equal, collect_tuples


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def assert_survives_executor_loss(spark, df) -> None:
    expected = collect_tuples(df)
    simulate_executor_loss(spark)
    assert expected
    assert_rows_equal(df, expected)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    "query", [user_state.trailing_features, ratings.positive_candidates]
)
def test_hot_key_splitting_survives_executor_loss(spark, awkward_dir, query):
    assert_survives_executor_loss(spark, query(spark, awkward_dir))


@pytest.mark.parametrize("tables, iterations", [("small_dir", 11), ("awkward_dir", 2)])
def test_als_factors_survive_executor_loss(spark, request, tables, iterations):
    ratings_df = materialize_ratings(
        INTERACTIONS.read(spark, request.getfixturevalue(tables))
    )
    assert_survives_executor_loss(
        spark, als.fit(ratings_df, AlsSettings(rank=2, max_iter=iterations)).users
    )
