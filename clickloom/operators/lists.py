"""Building recommendation lists and converting between array and row formats.

A list table has ``user_id, item_ids, scores``, sorted by descending score. Upstream models instead
produce ``user_id, recommendations``, whose ``item_id`` and ``rating`` entries may be unsorted,
duplicated or invalid.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.ratings import PAIR_KEYS
from clickloom.settings import DEFAULT_TOP_K

LISTS_SCHEMA = "user_id bigint, item_ids array<bigint>, scores array<double>"
SERVING_SCHEMA = "user_id bigint, recommendations array<struct<item_id:bigint,score:double,rank:int>>"


def explode_candidates(candidates: DataFrame) -> DataFrame:
    """Explode upstream lists into one row per entry, unfiltered, with its 1-based position."""
    return candidates.select("user_id", F.posexplode("recommendations")).selectExpr(
        "user_id", "pos + 1 AS list_position", "col.item_id", "col.rating AS score"
    )


def take_first_candidates(
    candidates: DataFrame, count: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each upstream list's first entries in stored order, as ``user_id, rank, item_id``."""
    first_items = F.posexplode(F.slice("recommendations.item_id", 1, count))
    return candidates.select("user_id", first_items).selectExpr(
        "user_id", "pos + 1 AS rank", "col AS item_id"
    )


def get_unseen_candidates(candidates: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Deduplicate each user's candidates by highest finite score and exclude known pairs."""
    return (
        explode_candidates(candidates)
        .where(F.col("item_id").isNotNull() & (F.abs("score") < float("inf")))
        .groupBy(*PAIR_KEYS)
        .agg(F.max("score").alias("score"))
        .join(known_pairs, PAIR_KEYS, "left_anti")
    )


def collect_top_k(
    scored: DataFrame,
    count: int = DEFAULT_TOP_K,
    group_key: str = "user_id",
    **extra_arrays: str
) -> DataFrame:
    """Collect each group's top items into arrays, by descending score and then ascending item id.

    ``extra_arrays`` maps the names of additional array columns to their source columns.
    """
    array_columns = {"item_ids": "item_id", "scores": "score", **extra_arrays}
    rank_window = Window.partitionBy(group_key).orderBy(F.desc("score"), "item_id")
    entries = F.sort_array(F.collect_list(F.struct("rank", *array_columns.values())))
    return (
        scored.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= count)
        .groupBy(group_key)
        .agg(*(entries[column].alias(name) for name, column in array_columns.items()))
    )


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into rows of ``user_id, rank, item_id, score``."""
    return lists.select(
        "user_id", F.posexplode(F.arrays_zip("item_ids", "scores"))
    ).selectExpr(
        "user_id", "pos + 1 AS rank", "col.item_ids AS item_id", "col.scores AS score"
    )


def to_serving_format(lists: DataFrame) -> DataFrame:
    """Convert lists to the serving schema: an array of (item_id, score, rank) structs per user."""
    items = F.col("item_ids").alias("item_id")
    scores = F.col("scores").alias("score")
    ranks = F.transform("item_ids", lambda _, position: position + 1).alias("rank")
    return lists.select(
        "user_id", F.arrays_zip(items, scores, ranks).alias("recommendations")
    )


def from_serving_format(serving_lists: DataFrame) -> DataFrame:
    return serving_lists.selectExpr(
        "user_id",
        "recommendations.item_id AS item_ids",
        "recommendations.score AS scores",
    )
