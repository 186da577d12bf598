"""Approximate top-k recommendations that score only a subset of the catalogue per user.

Item vectors are clustered with k-means, with k proportional to the square root of the catalogue
size. Each user is scored against the centroids, then only against items in the best clusters.
"""

import math

import pyarrow as pa
from pyspark import Accumulator
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.matrices import to_matrix, approx_top_k_items
from clickloom.operators.catalogue import Catalogue
from clickloom.operators.model import FactorModel
from clickloom.settings import DEFAULT_TOP_K
from clickloom.sources.workspace import materialize

_CLUSTERING_ITERATIONS = 5


def recommend_approx(
    model: FactorModel,
    known_pairs: DataFrame,
    count: int = DEFAULT_TOP_K,
    probe_factor: float = 2.5,
    products: Accumulator | None = None,
) -> DataFrame:
    """Return a high-recall approximation of ``FactorModel.recommend``.

    Scores are exact, known items are excluded, and lists are full whenever enough items exist. A
    higher ``probe_factor`` probes more clusters. ``products`` counts the dot products computed
    while scoring users.
    """
    rank = model.rank

    def search_clusters(users: pa.Table, items: pa.Table, count: int) -> pa.Table:
        item_ids = items["item_id"].to_numpy()
        cluster_ids = items["cell"].to_numpy()
        vectors = to_matrix(items["features"], rank)
        top_k, num_products = approx_top_k_items(
            users, item_ids, vectors, cluster_ids, count, probe_factor
        )
        if products is not None:
            products.add(num_products)
        return top_k

    return Catalogue(_assign_clusters(model.items), rank).best_for(
        model.users, count, known_pairs, search_clusters
    )


def _assign_clusters(items: DataFrame) -> DataFrame:
    num_clusters = 2 * math.isqrt(items.count())
    if not num_clusters:
        return items.withColumn("cell", F.lit(0))
    points = items.withColumn("point", array_to_vector(F.col("features")))
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="cell",
        k=num_clusters,
        initMode="random",
        maxIter=_CLUSTERING_ITERATIONS,
        seed=0,
    )
    return materialize(kmeans.fit(points).transform(points).drop("point"), "item-cells")
