"""Exact alternating least squares (ALS) half step: solve one side's factors given the other's.

Spark's built-in ALS always initializes randomly, supports only 32-bit ids and processes each id's
ratings in a single task. This implementation lifts those limits to support fold-in, warm starts
and heavily skewed data.

The loss is the sum over rated pairs of ``(rating - u.v)^2 + reg_param * (|u|^2 + |v|^2)``.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import union_by_name
from clickloom.functions.regressions import (
    BLOCKS_SCHEMA,
    FACTOR_MESSAGES_SCHEMA,
    SOLUTIONS_SCHEMA,
    LeastSquaresSolver,
    normal_equation_size,
    write_block,
)
from clickloom.settings import AlsSettings
from clickloom.sizing import BLOCK_RATINGS, BLOCK_VECTORS, SEGMENT_ROWS
from clickloom.sources.workspace import materialize

OPPOSITE_ID_COLUMN = {"user_id": "item_id", "item_id": "user_id"}

# Below this many ratings per block, task startup overhead exceeds the run time.
_MIN_BLOCK_RATINGS = 20_000

# Average number of ratings that a task unpacks at a time.
_SLICE_RATINGS = 200_000

# Relative cost of a popular item's rating in a user block, since no vector is shuffled for it.
_POPULAR_WEIGHT = 0.25

# Maximum number of elements across the normal equations of all popular items (64 MB).
_MAX_POPULAR_ELEMENTS = 1 << 23


@dataclass(frozen=True)
class RatingsPartitioning:
    """Partitioning of a ratings table into ``blocks`` item blocks and ``user_blocks`` user blocks.

    A user with more than ``piece_ratings`` ratings is a hot key, salted into pieces of that size.

    An item with more than ``popular_ratings`` ratings is also a hot key, but does not receive its
    users' vectors. Instead, each user block pre-aggregates them into the item's normal equations,
    whose size is independent of the number of users. ``rare_ratings`` is the total rating count of
    the remaining items.
    """

    ratings: int
    blocks: int
    user_blocks: int
    piece_ratings: int
    popular_ratings: int
    rare_ratings: int
    hot_sides: frozenset[str] = frozenset()

    @classmethod
    def of(
        cls, ratings: DataFrame, rank: int = AlsSettings.rank, fits: float = 1
    ) -> Self:
        """Plan the partitioning for up to ``rank`` factors and ``fits`` concurrent model fits."""
        spark = ratings.sparkSession
        user_histogram, item_histogram = _rating_count_histograms(ratings)
        total_ratings = sum(
            count * num_ids for count, num_ids in user_histogram.items()
        )
        max_ids = max(user_histogram.total(), item_histogram.total())
        cores = math.ceil(spark.sparkContext.defaultParallelism / fits)
        max_ratings = BLOCK_RATINGS.of(spark)
        max_vectors = BLOCK_VECTORS.of(spark)
        max_blocks = (
            total_ratings
            // min(max_ratings, _MIN_BLOCK_RATINGS, (max_vectors + 1) // 2)
            + 1
        )

        def find_min_blocks(is_sufficient: Callable[[int], bool]) -> int:
            # Try multiples of the core count so that no core is idle in the last wave of tasks.
            return next(
                filter(is_sufficient, range(cores, max_blocks, cores)), max_blocks
            )

        blocks_for_ratings = find_min_blocks(lambda n: total_ratings < n * max_ratings)
        piece_size = max(
            SEGMENT_ROWS.of(spark), math.ceil(total_ratings / blocks_for_ratings / 2)
        )
        min_popular_threshold = _max_count_excluding_top(
            item_histogram, _MAX_POPULAR_ELEMENTS // normal_equation_size(rank)
        )
        if total_ratings <= _SLICE_RATINGS:
            # For small inputs, shuffling the vectors is faster than finding the popular items.
            min_popular_threshold = max(min_popular_threshold, SEGMENT_ROWS.of(spark))

        def get_popular_threshold(user_blocks: int) -> int:
            # An item's normal equations take about as much space as rank / 2 vectors.
            return min(
                piece_size, max(min_popular_threshold, (rank // 2 + 1) * user_blocks)
            )

        def count_rare_ratings(user_blocks: int) -> int:
            threshold = get_popular_threshold(user_blocks)
            return sum(
                count * num_ids
                for count, num_ids in item_histogram.items()
                if count <= threshold
            )

        def within_vector_limit(num_blocks: int, rare_ratings: int) -> bool:
            return (
                min(rare_ratings / num_blocks, max_ids) + max_ids / num_blocks
                <= max_vectors
            )

        def within_user_block_limits(num_blocks: int) -> bool:
            rare_ratings = count_rare_ratings(num_blocks)
            load = rare_ratings + _POPULAR_WEIGHT * (total_ratings - rare_ratings)
            return load < num_blocks * max_ratings and within_vector_limit(
                num_blocks, rare_ratings
            )

        user_blocks = find_min_blocks(within_user_block_limits)
        rare_ratings = count_rare_ratings(user_blocks)
        item_blocks = max(
            blocks_for_ratings,
            find_min_blocks(lambda n: within_vector_limit(n, rare_ratings)),
        )
        partitioning = cls(
            total_ratings,
            item_blocks,
            user_blocks,
            piece_size,
            get_popular_threshold(user_blocks),
            rare_ratings,
        )
        max_counts = {
            "user_id": max(user_histogram, default=0),
            "item_id": max(item_histogram, default=0),
        }
        hot_sides = (
            side
            for side, count in max_counts.items()
            if count > partitioning.hot_above(side)
        )
        return replace(partitioning, hot_sides=frozenset(hot_sides))

    def hot_above(self, side: str) -> int:
        """Return the rating count above which an id on this side is treated as a hot key."""
        return self.popular_ratings if side == "item_id" else self.piece_ratings

    def blocks_of(self, side: str) -> int:
        return self.blocks if side == "item_id" else self.user_blocks

    def slices_of(self, side: str) -> int:
        """Return the number of slices per block for this side."""
        num_ratings = self.rare_ratings if side == "item_id" else self.ratings
        return num_ratings // (self.blocks_of(side) * _SLICE_RATINGS) + 1


def _rating_count_histograms(ratings: DataFrame) -> tuple[Counter[int], Counter[int]]:
    """Return user and item histograms that map each rating count to its number of ids.

    With n ratings, each histogram has fewer than sqrt(2n) entries.
    """
    rating_counts = (
        ratings.selectExpr(
            "stack(2, 'user_id', user_id, 'item_id', item_id) AS (side, id)"
        )
        .groupBy("side", "id")
        .agg(F.count("*").alias("size"))
    )
    histograms = {side: Counter() for side in OPPOSITE_ID_COLUMN}
    for side, count, num_ids in rating_counts.groupBy("side", "size").count().collect():
        histograms[side][count] = num_ids
    return histograms["user_id"], histograms["item_id"]


def _max_count_excluding_top(histogram: Counter[int], num_to_skip: int) -> int:
    """Return the highest rating count, excluding the ``num_to_skip`` ids with the most ratings."""
    for count in sorted(histogram, reverse=True):
        num_to_skip -= histogram[count]
        if num_to_skip < 0:
            return count
    return 0


def _assign_blocks(ratings: DataFrame, partitioning: RatingsPartitioning) -> DataFrame:
    """Assign each rating to a user block and an item block, salting hot users across blocks."""
    assigned = ratings.selectExpr(
        "bigint(user_id)", "bigint(item_id)", "double(rating)"
    )
    for side, other_side in OPPOSITE_ID_COLUMN.items():
        count = F.lit(1)
        hot_threshold = partitioning.hot_above(side)
        if side in partitioning.hot_sides:
            # Safe to broadcast: fewer than two ids per block have over half a block of ratings,
            # and _MAX_POPULAR_ELEMENTS bounds the number of other popular items.
            hot_keys = (
                ratings.groupBy(side).count().where(F.col("count") > hot_threshold)
            )
            assigned = assigned.join(F.broadcast(hot_keys), side, "left")
            count = F.coalesce("count", count)
        key_hash = F.hash(side).cast("bigint")
        if side == "user_id":
            key_hash += F.pmod(
                F.xxhash64(other_side), F.ceil(count / partitioning.piece_ratings)
            )
        block = F.pmod(key_hash, F.lit(partitioning.blocks_of(side))).cast("int")
        assigned = assigned.withColumns(
            {f"{side}_block": block, f"{side}_hot": count > hot_threshold}
        )
        assigned = assigned.drop("count")
    return assigned


@dataclass(frozen=True)
class RatingBlocks:
    """Ratings materialized in blocks for solving either the ``user_id`` or ``item_id`` factors."""

    side: str
    shape: RatingsPartitioning
    rows: DataFrame

    @classmethod
    def of(
        cls, ratings: DataFrame, side: str, partitioning: RatingsPartitioning
    ) -> "RatingBlocks":
        other_side = OPPOSITE_ID_COLUMN[side]
        num_slices = partitioning.slices_of(side)
        assigned = _assign_blocks(ratings, partitioning).selectExpr(
            f"{side}_block AS block",
            f"{side} AS id",
            f"{'user_id_hot' if side == 'user_id' else 'false'} AS is_piece",
            f"{other_side} AS other",
            f"{other_side}_block AS other_block",
            "rating",
            "item_id_hot AND NOT user_id_hot AS sums",
        )
        if side == "item_id" and side in partitioning.hot_sides:
            # For ratings pre-aggregated in the user blocks, keep only the routing information.
            routes = assigned.where("sums").drop("other", "rating").distinct()
            assigned = union_by_name(
                assigned.where("NOT sums"), routes.withColumn("sums", F.lit(False))
            )
        assigned = assigned.selectExpr(
            "*",
            f"int(block * {num_slices} + pmod(xxhash64(id), {num_slices})) AS slice",
        )
        by_slice = assigned.repartitionById(
            partitioning.blocks_of(side) * num_slices, "slice"
        ).groupBy("slice")
        rows = by_slice.applyInArrow(write_block, BLOCKS_SCHEMA)
        return cls(side, partitioning, materialize(rows, "rating-blocks"))

    def needed(self) -> DataFrame:
        """Return each opposite-side id, with the blocks that need its vector as ``onward``."""
        other_side = OPPOSITE_ID_COLUMN[self.side]
        requests = self.rows.select(F.explode("needs").alias(other_side), "block")
        return requests.groupBy(other_side).agg(F.collect_set("block").alias("onward"))


class AlsHalfStep:
    """Solver for the factors of one side's blocks, reusable across iterations.

    Blocks receive opposite-side vectors as factor messages, so each vector is shuffled once per
    block that needs it, not once per rating. Popular items receive partial sums instead, so
    messages for the item side must come from the user side's ``solve_and_pack``.
    """

    def __init__(self, blocks: RatingBlocks, solver: LeastSquaresSolver) -> None:
        self._blocks, self._solver = blocks, solver
        self._side = blocks.side
        self._shape = blocks.shape

    def parcels_of(self, vectors: DataFrame) -> DataFrame:
        """Build factor messages from any table of opposite-side vectors; missing ids get zeros."""
        other_side = OPPOSITE_ID_COLUMN[self._side]
        routes = self._blocks.needed()
        features = F.coalesce("features", F.array_repeat(F.lit(0.0), self._solver.rank))
        routed_vectors = routes.join(vectors, other_side, "left").withColumn(
            "features", features
        )
        return self.pack(routed_vectors.withColumnRenamed(other_side, "id"))

    def pack(self, solutions: DataFrame) -> DataFrame:
        """Build factor messages from opposite-side solutions, which list their target blocks."""
        solver = self._solver

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from solver.pack(batch).to_batches()

        vectors = solutions.selectExpr("id", "features", "onward", "false AS is_sum")
        return vectors.mapInArrow(pack_batches, FACTOR_MESSAGES_SCHEMA)

    def solve(self, messages: DataFrame) -> DataFrame:
        """Return each id's loss-minimizing vector, with the squared error and loss of its pairs."""
        return self._solve(messages, packed=False).drop("moments", "is_sum")

    def solve_and_pack(self, messages: DataFrame) -> DataFrame:
        """Solve and emit factor messages for the opposite side, without intermediate rows."""
        return self._solve(messages, packed=True)

    def _solve(self, messages: DataFrame, packed: bool) -> DataFrame:
        solver = self._solver
        to_output, schema = (
            (solver.pack, FACTOR_MESSAGES_SCHEMA)
            if packed
            else (pa.table, SOLUTIONS_SCHEMA)
        )

        def solve_block(block_ratings: pa.Table, block_messages: pa.Table) -> pa.Table:
            return pa.concat_tables(
                map(to_output, solver.solve(block_ratings, block_messages, sums=packed))
            )

        def solve_salted_block(
            block_ratings: pa.Table, block_messages: pa.Table
        ) -> pa.Table:
            return pa.concat_tables(
                solver.solve(block_ratings, block_messages, sums=packed)
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in solver.join_pieces(batches):
                yield from to_output(batch).to_batches()

        # The messages share lineage with these ratings, so re-alias the columns to avoid ambiguity.
        block_rows = self._blocks.rows.drop("needs")
        ratings = self._into_blocks(block_rows.toDF(*block_rows.columns))
        cogrouped = ratings.groupBy("block").cogroup(
            self._into_blocks(messages).groupBy("block")
        )
        if self._side == "item_id" or self._side not in self._shape.hot_sides:
            return cogrouped.applyInArrow(solve_block, schema)
        partials = cogrouped.applyInArrow(solve_salted_block, SOLUTIONS_SCHEMA)
        return partials.repartition(self._shape.blocks, "id").mapInArrow(
            merge_partials, schema
        )

    def _into_blocks(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._shape.blocks_of(self._side), "block")
