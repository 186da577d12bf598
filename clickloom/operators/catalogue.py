"""Exact top-k items per user by dot product, without a user-item cross join.

A fixed number of the highest-norm item vectors are broadcast and multiplied with each batch of
users, which covers most catalogues entirely. Any remaining items are sharded by descending norm.
A score cannot exceed the product of the two norms, so each user is routed only to the shards that
could still improve their current top k. This is the length-based pruning of Teflioudi, Gemulla and
Mykytiuk (SIGMOD 2015).
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.functions.columns import evaluate_once
from clickloom.functions.matrices import ROUNDING_MARGIN, exact_search
from clickloom.functions.vectors import norm
from clickloom.operators.lists import LISTS_SCHEMA, collect_top_k, explode_lists
from clickloom.operators.skew import (
    TASK_COLUMN,
    repartition_round_robin,
    rank_descending,
)
from clickloom.sizing import SHARD_ITEMS, shuffle_partitions
from clickloom.sources.tables import create_empty_df
from clickloom.sources.workspace import materialize

# Bounds on users per shard replica. Within them, blocks are sized to keep all tasks busy.
_MIN_BLOCK_USERS = 2_000
_MAX_BLOCK_USERS = 50_000

# Returns top-k lists for a block of users, given a block of items sorted by id.
SearchFunction = Callable[..., pa.Table]


class Catalogue:
    """Item vectors, indexed once for repeated searches. Search functions get all item columns."""

    def __init__(
        self, items: DataFrame, rank: int, shard_size: int | None = None
    ) -> None:
        spark = items.sparkSession
        shard_size = min(shard_size or math.inf, SHARD_ITEMS.of(spark))
        self._rank = rank
        self._shards = math.ceil(items.count() / shard_size)
        if self._shards > 1:
            sharded = _assign_item_shards(items, rank, shard_size)
        else:
            sharded = items.withColumn("shard", F.lit(0))
        head = sharded.where("shard = 0")
        self._tail = sharded.where("shard > 0")
        self._head_ids = head.select("item_id")
        self._head = spark.sparkContext.broadcast(head.toArrow().sort_by("item_id"))

    def best_for(
        self,
        users: DataFrame,
        count: int,
        known_pairs: DataFrame | None = None,
        search: SearchFunction | None = None,
    ) -> DataFrame:
        """Return ``user_id, item_ids, scores`` per user, by descending score and then ascending id.

        Items in the user's ``known_pairs`` are excluded; duplicate pairs are allowed. The default
        search is exact. A list is shorter than ``count``, or empty, only if too few are eligible.
        """
        if count < 1:
            raise SettingsError("a list must have room for at least one item")
        if known_pairs is None:
            known_pairs = create_empty_df(
                users.sparkSession, "user_id bigint, item_id bigint"
            )
        users = users.select("user_id", "features")
        search = partial(search or partial(exact_search, rank=self._rank), count=count)
        head_results = self._search_head(users, known_pairs, search)
        if self._shards <= 1:
            return head_results

        head_results = materialize(head_results, "head-lists")
        min_norm = F.try_divide(
            F.get("scores", count - 1), norm("features", self._rank)
        )
        last_shard = self._last_shard_reaching(F.coalesce(min_norm, F.lit(-math.inf)))
        pending_users = (
            users.join(head_results, "user_id")
            .select("user_id", "features", evaluate_once(last_shard=last_shard))
            .where("last_shard > 0")
        )
        tail_results = self._search_tail(
            materialize(pending_users, "unsettled-users"), known_pairs, search
        )
        merged = collect_top_k(
            explode_lists(head_results.unionByName(tail_results)), count
        )
        list_columns = (
            F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "scores")
        )
        return (
            head_results.select("user_id")
            .join(merged, "user_id", "left")
            .select("user_id", *list_columns)
        )

    def _search_head(
        self, users: DataFrame, known_pairs: DataFrame, search: SearchFunction
    ) -> DataFrame:
        head = self._head

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search(pa.table(batch), head.value).to_batches()

        known_in_head = known_pairs.join(
            F.broadcast(self._head_ids), "item_id", "left_semi"
        )
        # User rows are small but expensive to score, so do not rely on size-based partitioning.
        repartitioned = users.repartition(
            shuffle_partitions(users.sparkSession), "user_id"
        )
        return _with_known_items(repartitioned, known_in_head, ["user_id"]).mapInArrow(
            search_batches, LISTS_SCHEMA
        )

    def _last_shard_reaching(self, min_norm: Column) -> Column:
        """Return the last shard with an item norm of at least ``min_norm``, or zero if none."""
        shard_max_norms = sorted(
            self._tail.groupBy("shard").agg(F.max("length")).collect(), reverse=True
        )
        upper_bounds = (
            np.maximum.accumulate([max_norm for _, max_norm in shard_max_norms])
            * ROUNDING_MARGIN
        )
        position = F.array_position(
            F.sort_array(F.array_append(F.lit(upper_bounds), min_norm)), min_norm
        )
        return (len(upper_bounds) + 1 - position).cast("int")

    def _search_tail(
        self, pending_users: DataFrame, known_pairs: DataFrame, search: SearchFunction
    ) -> DataFrame:
        """Search the tail shards, replicating each shard for every block of users routed to it."""
        num_blocks = self._blocks_of_shard(pending_users)

        def search_block(users: pa.Table, items: pa.Table) -> pa.Table:
            return search(users, items.sort_by("item_id"))

        candidate_shards = F.explode(F.sequence(F.lit(1), "last_shard")).alias("shard")
        shard_users = _with_known_items(
            pending_users.select("user_id", "features", candidate_shards),
            known_pairs.join(self._tail.select("item_id", "shard"), "item_id"),
            ["user_id", "shard"],
        ).withColumn("block", F.pmod(F.hash("user_id"), num_blocks))
        shard_replicas = self._tail.where(num_blocks > 0).select(
            # shard_users shares lineage with these items; re-alias to avoid ambiguous columns.
            *(F.col(name).alias(name) for name in self._tail.columns),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        )
        left, right = (
            repartition_round_robin(df, "shard", "block").groupBy(
                TASK_COLUMN, "shard", "block"
            )
            for df in (shard_users, shard_replicas)
        )
        return left.cogroup(right).applyInArrow(search_block, LISTS_SCHEMA)

    def _blocks_of_shard(self, pending_users: DataFrame) -> Column:
        """Return the number of user blocks for the row's shard, or zero if it has no users."""
        last_shard_counts = dict(pending_users.groupBy("last_shard").count().collect())
        user_counts = np.cumsum(
            [last_shard_counts.get(n, 0) for n in reversed(range(self._shards))]
        )[::-1]
        min_blocks = np.ceil(user_counts / _MAX_BLOCK_USERS)
        max_blocks = np.ceil(user_counts / _MIN_BLOCK_USERS)
        load_fraction = user_counts / max(1, user_counts[1:].sum())
        num_blocks = np.clip(
            np.ceil(load_fraction * shuffle_partitions(pending_users.sparkSession)),
            min_blocks,
            max_blocks,
        )
        return F.get(F.lit(num_blocks.astype(np.int32)), "shard")


def _with_known_items(
    users: DataFrame, known_pairs: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add a ``known`` array of each user's known items in one shard, bounded by the shard size."""
    known_items = known_pairs.groupBy(*join_keys).agg(
        F.collect_set("item_id").alias("known")
    )
    return users.join(known_items, join_keys, "left")


def _assign_item_shards(items: DataFrame, rank: int, shard_size: int) -> DataFrame:
    """Rank items by descending norm and assign each run of ``shard_size`` items to a ``shard``."""
    with_norms = materialize(
        items.withColumn("length", norm("features", rank)), "items"
    )
    with_norms = with_norms.withColumn("catalogue", F.lit(0))
    # Ranking requires integer keys. Rounding is safe because each shard's bound is computed later.
    sort_keys = [F.floor(F.log1p("length") * 1e12), F.col("item_id")]
    ranked = rank_descending(with_norms, "catalogue", sort_keys, "place")
    shard = F.expr(f"int((place - 1) div {shard_size})").alias("shard")
    return materialize(ranked.select(*items.columns, "length", shard), "shards")
