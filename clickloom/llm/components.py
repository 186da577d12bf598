"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.corpus import materialize_ids
from clickloom.sources.tables import create_empty_df


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, return each ``node`` with the smallest id in its component as ``root``.

    Nodes with only self-loops are excluded. In each iteration, every node merges into the
    lowest-ranked node among itself and its neighbours. Ranking by id contracts a star in one step;
    ranking by hash, as alternate iterations do, halves a chain (Bögeholz et al., ICDE 2020).
    Each iteration is materialized.
    """
    mappings = []
    edges = _materialize_edges(input_edges)
    while edges.count():
        neighbours = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        neighbours = neighbours.select(
            "node", F.explode(F.array("a", "b")).alias("other")
        )
        rank_by_hash = len(mappings) >= 2 and len(mappings) % 2 == 0
        rank = (
            F.xxhash64("other", F.lit(len(mappings)))
            if rank_by_hash
            else F.col("other")
        )
        representatives = neighbours.groupBy("node").agg(
            F.min_by("other", rank).alias("root")
        )
        mapping = materialize_ids(representatives, "merges")
        mappings.append(mapping)
        edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    roots = (
        mappings[-1]
        if mappings
        else create_empty_df(input_edges.sparkSession, "node bigint, root bigint")
    )
    for iteration in reversed(range(len(mappings) - 1)):
        roots = _relabel_nodes(mappings[iteration], "root", roots)
    if len(mappings) <= 2:
        return roots
    # After a merge by hash, any node may be a component's root, so relabel it with the smallest id.
    roots = materialize_ids(roots, "components")
    min_ids = roots.groupBy("root").agg(F.min("node")).toDF("node", "root")
    return _relabel_nodes(roots, "root", materialize_ids(min_ids, "component-names"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a != b").select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return materialize_ids(canonical_edges.toDF("a", "b").distinct(), "edges")


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their roots. Adaptive execution handles skewed join keys."""
    joined = df.join(
        mapping.select("node", "root").toDF(column, "renamed"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("renamed", column)).select(*df.columns)
