"""Hold out users' latest positive pairs while keeping every user and item in the train set.

Each user's two latest eligible pairs are candidates, and only the latest candidate per item is
selected. If selected, a user's latest candidate goes to test and the second to validation. Rejected
candidates are not replaced. The rated pairs are read several times, so materialize them first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clickloom.errors import InvalidSplitError
from clickloom.functions.columns import distinct_keys, combine_reports, union_by_name
from clickloom.operators.ratings import (
    PAIR_KEYS,
    compute_item_support,
    compute_user_support,
)
from clickloom.operators.skew import salted_lookup_join, rank_descending
from clickloom.settings import SplitConfig
from clickloom.sources.workspace import materialize

SPLIT_NAMES = ("train", "validation", "test")


@dataclass(frozen=True)
class Split:
    """Train, validation and test sets of rated pairs."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, labelled: DataFrame) -> "Split":
        """Build the three sets from pairs labelled with a ``split`` column."""
        return cls(
            *(
                labelled.where(F.col("split") == name).drop("split")
                for name in SPLIT_NAMES
            )
        )

    @property
    def fitting(self) -> DataFrame:
        """Training data for the final model. The sets are disjoint, so no ratings need summing."""
        return self.train.unionByName(self.validation)

    def labelled(self) -> DataFrame:
        named_sets = zip(SPLIT_NAMES, (self.train, self.validation, self.test))
        return union_by_name(
            *(pairs.withColumn("split", F.lit(name)) for name, pairs in named_sets)
        )

    def stored(self) -> "Split":
        """Return the split with the train set materialized, for jobs that read it repeatedly."""
        return Split(materialize(self.train, "train"), self.validation, self.test)


def _recency_sort_keys(tie_break: str) -> list[Column]:
    return [F.unix_micros("last_event_time"), F.col(tie_break)]


def _get_latest_per_key(
    df: DataFrame, key: str, tie_break: str, count: int, rank_col: str
) -> DataFrame:
    """Return the latest rows per key. Spark also applies the limit pre-shuffle, reducing skew."""
    recency_window = Window.partitionBy(key).orderBy(
        *map(F.desc, _recency_sort_keys(tie_break))
    )
    return df.withColumn(rank_col, F.row_number().over(recency_window)).where(
        F.col(rank_col) <= count
    )


def _get_holdout_candidates(pairs: DataFrame, config: SplitConfig) -> DataFrame:
    rare_items = compute_item_support(pairs).where(
        F.col("item_pair_count") < config.min_item_pairs
    )
    positive = pairs.where("is_positive = 1")
    eligible = positive.join(
        distinct_keys(rare_items, "item_id"), "item_id", "left_anti"
    )
    # The user support filter keeps all of a user's pairs or none, so apply it after the top-2 limit.
    return (
        _get_latest_per_key(eligible, "user_id", "item_id", 2, "positive_rank")
        .join(
            compute_user_support(pairs).select("user_id", "user_pair_count"), "user_id"
        )
        .where(F.col("user_pair_count") >= config.min_user_pairs)
    )


def _assigned_split(config: SplitConfig) -> Column:
    has_validation_support = (
        F.col("user_pair_count") >= config.min_user_pairs_for_validation
    )
    target_split = F.when(F.col("positive_rank") == 1, "test").when(
        has_validation_support, "validation"
    )
    return F.when(F.col("item_candidate_rank") == 1, target_split)


def rank_eligible_pairs(
    pairs: DataFrame, config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Return all holdout-eligible pairs with their support counts, ranked by recency per user."""
    users = compute_user_support(pairs).where(
        F.col("user_pair_count") >= config.min_user_pairs
    )
    items = compute_item_support(pairs).where(
        F.col("item_pair_count") >= config.min_item_pairs
    )
    positive = pairs.where("is_positive = 1").select(*PAIR_KEYS, "last_event_time")
    with_item_support = materialize(
        salted_lookup_join(
            positive, items.select("item_id", "item_pair_count"), "item_id"
        ),
        "candidates",
    )
    candidates = materialize(
        salted_lookup_join(
            with_item_support, users.select("user_id", "user_pair_count"), "user_id"
        ),
        "candidates",
    )
    return rank_descending(
        candidates, "user_id", _recency_sort_keys("item_id"), "positive_rank"
    ).select(
        *PAIR_KEYS,
        "last_event_time",
        "user_pair_count",
        "item_pair_count",
        F.col("positive_rank").cast("int"),
    )


def explain_holdout(pairs: DataFrame, config: SplitConfig = SplitConfig()) -> DataFrame:
    """Return every holdout candidate with its per-item rank and its assigned split, if any."""
    candidates = materialize(_get_holdout_candidates(pairs, config), "offers")
    return rank_descending(
        candidates, "item_id", _recency_sort_keys("user_id"), "item_candidate_rank"
    ).select(
        *PAIR_KEYS,
        "last_event_time",
        "positive_rank",
        F.col("item_candidate_rank").cast("int"),
        _assigned_split(config).alias("split"),
    )


def select_holdout_pairs(
    pairs: DataFrame, config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Return the validation and test pairs with their ``split`` label, at most one per item."""
    return (
        _get_latest_per_key(
            _get_holdout_candidates(pairs, config),
            "item_id",
            "user_id",
            1,
            "item_candidate_rank",
        )
        .select(*pairs.columns, _assigned_split(config).alias("split"))
        .where("split IS NOT NULL")
    )


def split_pairs(pairs: DataFrame, config: SplitConfig = SplitConfig()) -> Split:
    """Split the pairs. Only the small holdout is materialized; train is an anti-join against it."""
    holdout = materialize(select_holdout_pairs(pairs, config), "held-out")
    holdout_split = Split.of(holdout)
    return Split(
        pairs.join(holdout, PAIR_KEYS, "left_anti"),
        holdout_split.validation,
        holdout_split.test,
    )


def compute_split_sizes(
    pairs: DataFrame, config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Return one row with the size of each set, without building the split."""
    in_test = F.col("split") == "test"
    holdout_counts = select_holdout_pairs(pairs, config).agg(
        F.count_if(~in_test).alias("validation_pairs"),
        F.count_if(in_test).alias("test_pairs"),
        F.count_distinct(F.when(in_test, F.col("user_id"))).alias("test_users"),
    )
    return combine_reports(
        pairs.agg(F.count("*").alias("pairs")), holdout_counts
    ).selectExpr(
        "pairs - validation_pairs - test_pairs AS train_pairs", *holdout_counts.columns
    )


def _get_split_memberships(split: Split) -> DataFrame:
    """Return pair counts for each user, item and holdout pair, one row per set containing it."""
    labelled = split.labelled()
    split_col = F.col("split")
    holdout_keys = split.validation.select(*PAIR_KEYS).union(
        split.test.select(*PAIR_KEYS)
    )
    unpivot_expr = "stack(2, 'user', user_id, NULL, 'item', NULL, item_id) AS (kind, user_id, item_id)"
    entities = labelled.selectExpr(unpivot_expr, "split", "is_positive").union(
        labelled.join(holdout_keys, PAIR_KEYS, "left_semi").selectExpr(
            "'pair'", *PAIR_KEYS, "split", "is_positive"
        )
    )
    split_counts = (
        F.struct(
            F.lit(name).alias("split"),
            F.count_if(split_col == name).alias("pairs"),
            F.count_if((split_col == name) & (F.col("is_positive") == 1)).alias(
                "positives"
            ),
        )
        for name in SPLIT_NAMES
    )
    return (
        entities.groupBy("kind", *PAIR_KEYS)
        .agg(
            F.bool_or(split_col == "train").alias("in_train"),
            F.count("*").alias("pairs_in_all_sets"),
            F.array(*split_counts).alias("tallies"),
        )
        .select("kind", "in_train", "pairs_in_all_sets", F.inline("tallies"))
        .where("pairs > 0")
    )


def build_integrity_report(split: Split) -> DataFrame:
    """Report set sizes, IDs missing from train and overlapping pairs, even for an invalid split."""
    metric_exprs = {
        "pair_count": "sum(if(kind = 'user', pairs, 0))",
        "positive_pairs": "sum(if(kind = 'user', positives, 0))",
        "unique_users": "count_if(kind = 'user')",
        "unique_items": "count_if(kind = 'item')",
        "users_missing_from_train": "count_if(kind = 'user' AND NOT in_train)",
        "items_missing_from_train": "count_if(kind = 'item' AND NOT in_train)",
        "shared_pairs": "count_if(kind = 'pair' AND pairs < pairs_in_all_sets)",
    }
    split_names_df = split.train.sparkSession.tvf.explode(
        F.lit(list(SPLIT_NAMES))
    ).toDF("split")
    return (
        union_by_name(_get_split_memberships(split), split_names_df)
        .groupBy("split")
        .agg(*(F.expr(expr).alias(name) for name, expr in metric_exprs.items()))
    )


_NO_TEST_PAIR_MESSAGE = (
    "no positive test pair could be held out: the interactions need more positive events "
    "by users, and on items, that have several rated pairs"
)


def require_test_pairs(split: Split) -> None:
    """Raise if there are no positive test pairs, as every ranking metric would trivially be zero."""
    if split.test.where("is_positive = 1").isEmpty():
        raise InvalidSplitError(_NO_TEST_PAIR_MESSAGE)


def validate_split_integrity(report: DataFrame) -> dict[str, Row]:
    """Raise if the integrity report shows errors; otherwise return its rows keyed by split name."""
    rows_by_split = {row.split: row for row in report.collect()}
    test = rows_by_split["test"]
    errors = []
    if not test.positive_pairs:
        errors.append(_NO_TEST_PAIR_MESSAGE)
    if test.users_missing_from_train or test.items_missing_from_train:
        errors.append(
            f"{test.users_missing_from_train} test users and {test.items_missing_from_train} "
            "test items have no train pair"
        )
    if any(row.shared_pairs for row in rows_by_split.values()):
        counts = ", ".join(
            f"{row.shared_pairs} in {name}" for name, row in rows_by_split.items()
        )
        errors.append(f"pairs occur in more than one set: {counts}")
    if errors:
        raise InvalidSplitError("; ".join(errors))
    return rows_by_split
