"""Rating error and ranking metrics, computed with joins and aggregations.

Rankings are rows of ``user_id, rank, item_id`` and the ground truth is distinct user-item pairs, so
a user's relevant items never need to be collected in one place.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.ratings import PAIR_KEYS
from clickloom.settings import DEFAULT_TOP_K

# A hit at rank r has a discounted gain of 1 / log2(DISCOUNT_OFFSET + r). Pass 1 for standard NDCG.
DISCOUNT_OFFSET = 2

# Maps each reported mean to the per-user metric column it averages.
_METRIC_SOURCE_COLUMNS = {
    "precision": "precision",
    "recall": "recall",
    "map": "average_precision",
    "ndcg": "ndcg",
}


def rmse() -> Column:
    """Return the RMSE of ``prediction`` against ``rating``, or infinity without predictions."""
    error = F.col("rating") - F.col("prediction")
    return F.coalesce(F.sqrt(F.avg(error * error)), F.lit(float("inf")))


def compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the counts of scored and unscored pairs and the RMSE."""
    return predictions.agg(
        F.count("prediction").alias("scored_pairs"),
        F.count_if(F.col("prediction").isNull()).alias("dropped_pairs"),
        rmse().alias("rmse"),
    )


def flag_relevant_items(rankings: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add an ``is_hit`` flag for whether each user-item pair is in the ground truth."""
    hit_flags = ground_truth.select(*PAIR_KEYS, F.lit(True).alias("is_hit"))
    return rankings.join(hit_flags, PAIR_KEYS, "left").select(
        *rankings.columns, F.col("is_hit").isNotNull().alias("is_hit")
    )


def compute_cumulative_hits(rankings: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute the cumulative hit count at each rank, for users that have relevant items.

    An item duplicated within a list counts as a hit only at its first rank.
    """
    relevant_counts = ground_truth.groupBy("user_id").agg(
        F.count("*").alias("relevant_count")
    )
    rank_window = Window.partitionBy("user_id").orderBy("rank")
    first_rank = F.min("rank").over(Window.partitionBy(*PAIR_KEYS))
    return (
        flag_relevant_items(rankings, ground_truth)
        .join(relevant_counts, "user_id")
        .withColumn("is_hit", F.col("is_hit") & (F.col("rank") == first_rank))
        .withColumn("hits_so_far", F.count_if("is_hit").over(rank_window))
        .select("user_id", "rank", "item_id", "is_hit", "hits_so_far", "relevant_count")
    )


def _compute_user_scores(
    cumulative_hits: DataFrame, cutoffs: Sequence[int], discount_offset: int
) -> DataFrame:
    def discounted_gain(rank: Column) -> Column:
        return 1 / F.log2(rank + discount_offset)

    rank, hit_count = F.col("rank"), F.col("hits")
    is_hit_at_k = F.col("is_hit") & (rank <= F.col("k"))
    max_hits = F.least("relevant_count", "k")
    ideal_dcg = F.aggregate(
        F.sequence(F.lit(1), max_hits),
        F.lit(0.0),
        lambda acc, r: acc + discounted_gain(r),
    )
    return (
        cumulative_hits.withColumn("k", F.explode(F.lit(list(cutoffs))))
        .groupBy("user_id", "relevant_count", "k")
        .agg(
            F.count_if(is_hit_at_k).alias("hits"),
            F.sum(F.when(is_hit_at_k, F.col("hits_so_far") / rank).otherwise(0)).alias(
                "precisions"
            ),
            F.sum(F.when(is_hit_at_k, discounted_gain(rank)).otherwise(0)).alias(
                "gain"
            ),
        )
        .withColumns(
            {
                "precision": hit_count / F.col("k"),
                "recall": hit_count / F.col("relevant_count"),
                "average_precision": F.col("precisions") / max_hits,
                "ndcg": F.col("gain") / ideal_dcg,
            }
        )
    )


def compute_user_metrics(
    rankings: DataFrame,
    ground_truth: DataFrame,
    k: int = DEFAULT_TOP_K,
    discount_offset: int = DISCOUNT_OFFSET,
) -> DataFrame:
    """Compute precision, recall, average precision and NDCG at k for each user.

    Only users with both a ranking and ground truth are evaluated. Precision divides by k even if
    the ranking has fewer than k items.
    """
    return _compute_user_scores(
        compute_cumulative_hits(rankings, ground_truth), [k], discount_offset
    ).selectExpr(
        "user_id",
        "relevant_count",
        "hits",
        *(f"{name} AS {name}_at_{k}" for name in _METRIC_SOURCE_COLUMNS.values()),
    )


def compute_metrics_by_cutoff(
    rankings: DataFrame,
    ground_truth: DataFrame,
    cutoffs: Sequence[int],
    discount_offset: int = DISCOUNT_OFFSET,
) -> DataFrame:
    """Return one row of mean user metrics per cutoff, with zeros if no user can be evaluated."""
    cutoffs = sorted(set(cutoffs))
    cutoff_rows = rankings.sparkSession.tvf.explode(F.lit(cutoffs)).toDF("k")
    return (
        _compute_user_scores(
            compute_cumulative_hits(rankings, ground_truth), cutoffs, discount_offset
        )
        .unionByName(cutoff_rows, allowMissingColumns=True)
        .groupBy("k")
        .agg(*_mean_metric_columns("k"))
    )


def compute_mean_metrics(
    rankings: DataFrame,
    ground_truth: DataFrame,
    k: int = DEFAULT_TOP_K,
    discount_offset: int = DISCOUNT_OFFSET,
) -> DataFrame:
    """Return one row of mean user metrics at k, with zeros if no user can be evaluated."""
    return _compute_user_scores(
        compute_cumulative_hits(rankings, ground_truth), [k], discount_offset
    ).agg(*_mean_metric_columns(str(k)))


def compute_metrics_by_history(
    rankings: DataFrame,
    ground_truth: DataFrame,
    known_pairs: DataFrame,
    k: int = DEFAULT_TOP_K,
    discount_offset: int = DISCOUNT_OFFSET,
) -> DataFrame:
    """Compute mean metrics for buckets of users with 0, 1, 2-3, 4-7, ... distinct ``known_pairs``.

    An overall mean can hide that recommendations only work for users with a long history. Each
    bucket is labeled by its lower bound, ``min_known_items``.
    """
    history_counts = known_pairs.groupBy("user_id").count()
    bucket = F.expr("zeroifnull(shiftleft(1L, length(bin(count)) - 1))").alias(
        "min_known_items"
    )
    return (
        _compute_user_scores(
            compute_cumulative_hits(rankings, ground_truth), [k], discount_offset
        )
        .join(history_counts, "user_id", "left")
        .groupBy(bucket)
        .agg(*_mean_metric_columns(str(k)))
    )


def _mean_metric_columns(suffix: str) -> list[Column]:
    means = (
        F.zeroifnull(F.avg(column)).alias(f"{name}_at_{suffix}")
        for name, column in _METRIC_SOURCE_COLUMNS.items()
    )
    return [F.count("user_id").alias("evaluated_users"), *means]


def compute_item_exposure(rankings: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """For each shown or relevant item, count the users it is shown to, relevant to, and both."""
    shown_pairs = rankings.where("item_id IS NOT NULL").select(*PAIR_KEYS).distinct()
    return (
        shown_pairs.withColumn("shown", F.lit(True))
        .join(
            ground_truth.select(*PAIR_KEYS, F.lit(True).alias("relevant")),
            PAIR_KEYS,
            "full",
        )
        .groupBy("item_id")
        .agg(
            F.count("shown").alias("shown_users"),
            F.count("relevant").alias("relevant_users"),
            F.count_if(F.col("shown") & F.col("relevant")).alias("hit_users"),
        )
        .withColumn("hit_rate", F.try_divide("hit_users", "shown_users"))
    )
