"""Item-to-item recommendations based on co-occurrence or cosine similarity."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import evaluate_once
from clickloom.functions.events import is_positive
from clickloom.functions.matrices import exact_search
from clickloom.functions.vectors import norm
from clickloom.operators.catalogue import Catalogue
from clickloom.operators.interactions import drop_incomplete_events
from clickloom.operators.lists import collect_top_k, explode_lists
from clickloom.operators.ratings import PAIR_KEYS
from clickloom.settings import DEFAULT_TOP_K, RatingConfig
from clickloom.sizing import shuffle_partitions
from clickloom.sources.workspace import materialize

# Approximate chunk size for pairing a user's items, to spread a heavy user's pairs across tasks.
_ITEMS_PER_CHUNK = 200


def find_related_by_cooccurrence(
    events: DataFrame, count: int = DEFAULT_TOP_K, config: RatingConfig = RatingConfig()
) -> DataFrame:
    """Return arrays of the top related ``item_ids``, ``scores`` and ``shared_users`` per item.

    An item's audience is the set of users with a positive event on it. Two items are related if
    they share at least two users, and are scored by the Jaccard similarity of their audiences.
    """
    positive_pairs = (
        drop_incomplete_events(events)
        .where(is_positive(config))
        .select(*PAIR_KEYS)
        .distinct()
    )
    positive_pairs = materialize(positive_pairs, "audiences")
    user_activity = materialize(
        positive_pairs.groupBy("user_id").count(), "user-activity"
    )
    positive_pairs = materialize(
        positive_pairs.join(user_activity, "user_id"), "audiences"
    )
    most_active_user = F.max(F.struct("count", "user_id")).alias("busiest")
    item_stats = positive_pairs.groupBy("item_id").agg(
        F.count("*").alias("size"), most_active_user
    )
    item_stats = materialize(item_stats, "audience-sizes")

    scored_pairs = materialize(
        _score_item_pairs(positive_pairs, item_stats), "related-pairs"
    )
    symmetric_pairs = scored_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (owner, item_id)", "score", "shared"
    )
    top_related = collect_top_k(symmetric_pairs, count, "owner", shared_users="shared")
    return top_related.withColumnRenamed("owner", "item_id")


def _score_item_pairs(positive_pairs: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Compute the Jaccard ``score`` of item pairs ``a, b`` with at least two ``shared`` users.

    Given two shared users, the less active one cannot be the most active user of either item.
    Each item's most active user can therefore be excluded from pair generation, so an account that
    interacted with every item generates no pairs. This misses at most one shared user per pair,
    which a lookup adds back.
    """
    most_active_users = item_stats.select("item_id", "busiest.user_id")
    item_pairs = _count_cooccurrences(
        positive_pairs.join(most_active_users, PAIR_KEYS, "left_anti")
    )
    for side in ("a", "b"):
        item_pairs = item_pairs.join(
            item_stats.toDF(side, f"{side}_size", f"{side}_busiest"), side
        )
    # Of the two items' most active users, only the less active one can be in both audiences.
    with_lookup_keys = item_pairs.selectExpr(
        "a",
        "b",
        "count AS counted",
        "a_size + b_size AS sizes",
        "least(a_busiest, b_busiest).user_id AS user_id",
        "if(a_busiest < b_busiest, b, a) AS item_id",
    )
    shared_count = F.col("counted") + F.col("count").isNotNull().cast("int")
    jaccard = shared_count / (F.col("sizes") - shared_count)
    related_pairs = with_lookup_keys.join(positive_pairs, PAIR_KEYS, "left").where(
        shared_count >= 2
    )
    return related_pairs.select(
        "a", "b", shared_count.alias("shared"), jaccard.alias("score")
    )


def _count_cooccurrences(positive_pairs: DataFrame) -> DataFrame:
    chunk_id = F.pmod(
        F.xxhash64("item_id"), F.ceil(F.col("count") / _ITEMS_PER_CHUNK)
    ).alias("chunk")
    chunks = positive_pairs.groupBy("user_id", chunk_id).agg(
        F.collect_list("item_id").alias("items")
    )
    chunks = materialize(chunks, "item-chunks")
    return (
        chunks.join(chunks.toDF("user_id", "other_chunk", "other_items"), "user_id")
        .repartition(
            shuffle_partitions(positive_pairs.sparkSession),
            "user_id",
            "chunk",
            "other_chunk",
        )
        .select(F.explode("items").alias("a"), "other_items")
        .select("a", F.explode("other_items").alias("b"))
        .where("a < b")
        .groupBy("a", "b")
        .count()
    )


def find_related_by_cosine(
    items: DataFrame, rank: int, count: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each item's nearest neighbors by cosine similarity, as ranked rows.

    Self-matches and zero vectors are excluded.
    """
    with_norms = items.select("*", evaluate_once(length=norm("features", rank))).where(
        "length > 0"
    )
    unit_vectors = with_norms.select(
        "item_id",
        F.transform("features", lambda x: x / F.col("length")).alias("features"),
    )
    queries = unit_vectors.withColumn("user_id", F.col("item_id"))
    # Round so that floating-point error from normalization cannot break ties between equal cosines.
    search = partial(exact_search, rank=rank, decimals=13)
    neighbors = Catalogue(unit_vectors, rank).best_for(
        queries, count, queries.select(*PAIR_KEYS), search
    )
    return explode_lists(neighbors).toDF(
        "item_id", "rank", "similar_item_id", "similarity"
    )
