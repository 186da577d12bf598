"""Match keys to their prefixes using a sort-merge range join.

In sorted order, the keys that start with a prefix form an interval, and these intervals are either
nested or disjoint. A single stack-based sweep over keys and interval endpoints therefore finds all
matches. The key space is partitioned into ranges of roughly equal size that are swept
independently; each interval is replicated to every range it overlaps. Neither side is broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.columns import union_by_name
from clickloom.llm.expressions import range_bucket_index
from clickloom.sizing import shuffle_partitions

# Ranges are hash-partitioned, so each task needs several to keep the load balanced.
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 20

# This byte never occurs in UTF-8, so it sorts after every continuation of a prefix.
_MAX_KEY_SENTINEL = b"\xff"


def join_matching_prefixes(keys_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Replace ``key`` with ``stack``, the entries of all matching prefixes, shortest prefix first.

    ``prefixes_df`` must have distinct string keys and an ``entry`` column of any type. Rows with
    equal keys go to the same task, so append a salt to hot keys. Both inputs are scanned more than
    once.
    """
    keys_df = keys_df.withColumn("key", F.col("key").cast("binary"))
    prefixes_df = prefixes_df.select(F.col("key").cast("binary"), "entry")
    bounds = _sample_range_bounds(
        keys_df.select("key").union(prefixes_df.select("key"))
    )
    events_df = _build_sweep_events(prefixes_df, bounds)

    range_window = Window.partitionBy("range").orderBy("key", F.desc("step"))
    sweep_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("step").over(sweep_window).cast("int")
    max_depth = (
        events_df.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    # Each level of the stack holds the entry that was last pushed at that depth.
    levels = [
        F.last(F.when(F.col("depth") == level, F.col("entry")), ignorenulls=True).over(
            sweep_window
        )
        for level in range(1, max_depth + 1)
    ]
    probes_df = keys_df.withColumns(
        {"range": range_bucket_index(F.col("key"), bounds), "step": F.lit(0)}
    )
    return (
        union_by_name(probes_df, events_df)
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(F.array(*levels), 1, F.col("depth")))
        .where("step = 0")
        .select(*(name for name in keys_df.columns if name != "key"), "stack")
    )


def _sample_range_bounds(keys_df: DataFrame) -> list[bytes]:
    """Sample bounds for ranges of roughly equal size. They affect the plan but not the result."""
    sample_size = (
        shuffle_partitions(keys_df.sparkSession) * _RANGES_PER_TASK * _SAMPLES_PER_RANGE
    )
    fraction = min(1.0, sample_size / max(keys_df.count(), 1))
    sample = sorted(
        bytes(row.key) for row in keys_df.sample(fraction, seed=0).collect()
    )
    return sorted(set(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _build_sweep_events(prefixes_df: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Emit a push and a pop event for each prefix in every range its interval overlaps."""
    low = F.col("key")
    high = F.concat("key", F.lit(_MAX_KEY_SENTINEL))
    ranges = F.sequence(
        range_bucket_index(low, bounds), range_bucket_index(high, bounds)
    )
    is_push = F.col("step") == 1
    return (
        prefixes_df.withColumn("range", F.explode(ranges))
        .withColumn("step", F.explode(F.lit([1, -1])))
        .withColumns(
            {
                "key": F.when(is_push, low).otherwise(high),
                "entry": F.when(is_push, F.col("entry")),
            }
        )
    )
