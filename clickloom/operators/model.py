"""Matrix factorization model that predicts ratings as the dot product of user and item vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.vectors import dot
from clickloom.operators.catalogue import Catalogue
from clickloom.settings import DEFAULT_TOP_K
from clickloom.sources.tables import create_empty_df


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``user_id, features`` and ``item_id, features``.

    Each ``features`` vector holds ``rank`` finite values.
    """

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def empty(cls, spark: SparkSession, rank: int) -> "FactorModel":
        users = create_empty_df(spark, "user_id bigint, features array<double>")
        items = create_empty_df(spark, "item_id bigint, features array<double>")
        return cls(users, items, rank)

    def predict(self, pairs: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Add an unclipped ``prediction`` column.

        Pairs missing a vector are dropped, or get a null prediction if ``keep_unscored`` is set.
        Both joins read plain shuffles, so adaptive query execution can split skewed partitions.
        """
        how = "left" if keep_unscored else "inner"
        users = self.users.select("user_id", F.col("features").alias("_user"))
        items = self.items.select("item_id", F.col("features").alias("_item"))
        with_vectors = pairs.join(users, "user_id", how).join(items, "item_id", how)
        prediction = dot("_user", "_item", self.rank).alias("prediction")
        return with_vectors.select(*pairs.columns, prediction)

    def for_users(self, df: DataFrame) -> "FactorModel":
        """Return the model filtered to the users that appear in ``df``."""
        users = self.users.join(df.select("user_id").distinct(), "user_id", "left_semi")
        return FactorModel(users, self.items, self.rank)

    def recommend(
        self, count: int = DEFAULT_TOP_K, known: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's exact top items, excluding ``known``; see ``Catalogue.best_for``."""
        return Catalogue(self.items, self.rank).best_for(self.users, count, known)
