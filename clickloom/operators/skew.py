"""Running aggregates and lookup joins that stay parallel under key skew.

Hot keys and their segment boundaries are found by sampling. The sample affects only partitioning:
every row is processed, and the result does not depend on the boundaries chosen.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickloom.sizing import SEGMENT_ROWS, shuffle_partitions

_SAMPLES_PER_SEGMENT = 20
_SEGMENTS_PER_PARTITION = 4

# Limits the size of the collected sample, the boundary list and the broadcast segment totals.
_MAX_SEGMENTS = 50_000

# Added by ``repartition_round_robin``. Include it in the grouping keys to avoid another shuffle.
TASK_COLUMN = "_task"


def repartition_round_robin(df: DataFrame, key: str, segment_col: str) -> DataFrame:
    """Assign each key's numbered segments to partitions round-robin to avoid hash collisions."""
    num_partitions = shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(
        F.hash(key).cast("bigint") + F.col(segment_col), F.lit(num_partitions)
    ).cast("int")
    return df.withColumn(TASK_COLUMN, partition_id).repartitionById(
        num_partitions, TASK_COLUMN
    )


def _sample_fraction(df: DataFrame) -> float:
    """Return the fraction of rows to sample, or zero if all rows fit in one segment."""
    spark = df.sparkSession
    row_count = df.count()
    min_segment_rows = SEGMENT_ROWS.of(spark)
    if row_count <= min_segment_rows:
        return 0.0
    num_segments = min(
        _SEGMENTS_PER_PARTITION * shuffle_partitions(spark), _MAX_SEGMENTS
    )
    return min(
        1.0, _SAMPLES_PER_SEGMENT / max(min_segment_rows, row_count / num_segments)
    )


def _collect_sorted_sample(
    df: DataFrame, columns: Sequence[str], fraction: float
) -> list[tuple[int, ...]]:
    if not fraction:
        return []
    return sorted(map(tuple, df.select(*columns).sample(fraction, seed=0).collect()))


def _is_in(key: str, values: Iterable[int]) -> Column:
    return F.expr(
        f"{key} IN ({', '.join(f'{value}L' for value in sorted(set(values)))})"
    )


def _bisect_right(
    boundaries: Sequence[Sequence[int]], columns: Sequence[str]
) -> Column:
    """Count the sorted boundaries less than or equal to a row's values, using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def make_state(index: Column, row: Column) -> Column:
        return F.struct(index.alias("passed"), row.alias("row"))

    def advance(state: Column, stride: Column) -> Column:
        next_index = state["passed"] + stride
        can_advance = F.try_element_at(boundary_array, next_index) <= state["row"]
        return F.when(can_advance, make_state(next_index, state["row"])).otherwise(
            state
        )

    # Keep the row in the state, as Spark can mistake a captured column for a lambda argument.
    initial_state = make_state(
        F.lit(0), F.array(*(F.col(name).cast("bigint") for name in columns))
    )
    return F.aggregate(strides, initial_state, advance)["passed"]


@dataclass(frozen=True)
class PartialAggregate:
    """A per-key aggregate that can be computed per segment and then merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, value: Column, window: WindowSpec, frame_end: int) -> Column:
        end = Window.unboundedFollowing if self.looks_ahead else frame_end
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )


def running_max(value: Column) -> PartialAggregate:
    return PartialAggregate(value, F.max, F.greatest)


def overall_max(value: Column) -> PartialAggregate:
    return PartialAggregate(value, F.max, F.greatest, looks_ahead=True)


def running_sum(value: Column) -> PartialAggregate:
    """Return a running sum that treats null as zero."""
    return PartialAggregate(
        F.zeroifnull(value),
        F.sum,
        lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


@dataclass(frozen=True)
class Segments:
    """Range boundaries that split each hot key's ordered rows into roughly equal segments.

    The key and order columns must be non-null integers that together uniquely identify a row.
    """

    key: str
    order: Sequence[str]
    cuts: Sequence[tuple[int, ...]]
    fraction: float

    @classmethod
    def plan(cls, df: DataFrame, key: str, order_cols: Sequence[str]) -> "Segments":
        """Compute segment boundaries. Reads ``df`` up to twice, so it should be materialized."""
        return cls._from_sample(df, key, order_cols, _sample_fraction(df))

    def replan(self, df: DataFrame, order_cols: Sequence[str]) -> "Segments":
        """Recompute boundaries for the same hot keys on derived rows with a new sort order."""
        if not self.cuts:
            return Segments(self.key, order_cols, [], self.fraction)
        return self._from_sample(
            df.where(self._is_hot()), self.key, order_cols, self.fraction
        )

    def scan(self, df: DataFrame, **aggregates: PartialAggregate) -> DataFrame:
        """Add a column per aggregate, equivalent to a window over the key in the planned order.

        Each segment is aggregated in its own window, then merged with the totals of the key's
        other segments. The totals have one row per hot-key segment, so they can be broadcast.
        """
        if not self.cuts:
            return self._fold_within(df, [self.key], aggregates)
        segment_keys = [self.key, "_segment"]
        segment_id = F.when(
            self._is_hot(), _bisect_right(self.cuts, [self.key, *self.order])
        )
        segmented = df.withColumn("_segment", segment_id.otherwise(0))
        totals = (
            segmented.where(self._is_hot())
            .groupBy(*segment_keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        key_window = Window.partitionBy(self.key).orderBy("_segment")
        carry_cols = [
            agg.over(F.col(name), key_window, -1).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_totals = totals.select(
            *segment_keys, F.struct(*carry_cols).alias("_carried")
        )
        merged_cols = {
            name: agg.combine(F.col(name), F.col("_carried")[name])
            for name, agg in aggregates.items()
        }
        partials = self._fold_within(
            repartition_round_robin(segmented, *segment_keys),
            [TASK_COLUMN, *segment_keys],
            aggregates,
        )
        joined = partials.join(
            F.broadcast(carry_totals), segment_keys, "left"
        ).withColumns(merged_cols)
        return joined.select(*partials.drop(TASK_COLUMN, "_segment").columns)

    def _fold_within(
        self,
        df: DataFrame,
        partition_cols: list[str],
        aggregates: dict[str, PartialAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumns(
            {
                name: agg.over(agg.value, window, Window.currentRow)
                for name, agg in aggregates.items()
            }
        )

    def _is_hot(self) -> Column:
        return _is_in(self.key, (boundary[0] for boundary in self.cuts))

    @classmethod
    def _from_sample(
        cls, df: DataFrame, key: str, order_cols: Sequence[str], fraction: float
    ) -> "Segments":
        boundaries = []
        for _, key_samples in groupby(
            _collect_sorted_sample(df, [key, *order_cols], fraction), lambda row: row[0]
        ):
            boundaries += list(key_samples)[_SAMPLES_PER_SEGMENT::_SAMPLES_PER_SEGMENT]
        return cls(key, order_cols, boundaries, fraction)


def rank_descending(
    df: DataFrame, key: str, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Rank each key's rows from 1 in descending order of integer expressions that have no ties."""
    # Bitwise NOT reverses integer order and, unlike negation, cannot overflow.
    order_cols = {
        f"_order_{i}": F.bitwise_not(value) for i, value in enumerate(order_by)
    }
    sortable_df = df.withColumns(order_cols)
    segments = Segments.plan(sortable_df, key, list(order_cols))
    return segments.scan(sortable_df, **{rank_col: running_sum(F.lit(1))}).drop(
        *order_cols
    )


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join distinct, materialized rows to a lookup table with unique keys, salting the hot keys.

    Adaptive query execution splits a skewed join only between two plain shuffles. Use this where
    it does not apply, such as when the lookup side is an aggregate on the join key.
    """
    key_counts = Counter(
        row[0] for row in _collect_sorted_sample(df, [key], _sample_fraction(df))
    )
    hot_keys = sorted(
        value for value, count in key_counts.items() if count > _SAMPLES_PER_SEGMENT
    )
    if not hot_keys:
        return df.join(lookup, key, how)
    salt_counts = F.lit(
        [key_counts[value] // _SAMPLES_PER_SEGMENT + 1 for value in hot_keys]
    )
    hot_key_index = _bisect_right([[value] for value in hot_keys], [key])
    num_salts = F.when(
        _is_in(key, hot_keys), F.element_at(salt_counts, hot_key_index)
    ).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
