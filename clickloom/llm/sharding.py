"""Sharding with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard derives a permutation of the slots in a prime-sized lookup table from its name alone, and
shards claim their preferred free slot in round-robin order. Allocation is therefore balanced to
within one turn, and adding or removing a shard reassigns very few other slots. The table depends
only on the parameters, not on the data. It is broadcast, so assigning a row costs one hash and one
lookup.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.llm.corpus import flatten_struct
from clickloom.llm.expressions import constant_array
from clickloom.sources.tables import write_table

# Upper limit on the size of the broadcast lookup table.
MAX_SLOTS = 1_000_003


@dataclass(frozen=True)
class ShardLayout:
    """Shard names with their weights (slots claimed per round), and the lookup table size.

    Keep ``slots`` fixed when adding or removing shards. With 100 slots per unit of weight, each
    shard's allocation is within 1% of its weighted share.
    """

    weights: Mapping[str, int]
    slots: int = 65_537

    def __post_init__(self) -> None:
        if not (2 <= self.slots <= MAX_SLOTS and _is_prime(self.slots)):
            raise SettingsError(
                f"slots must be a prime of at most {MAX_SLOTS}, not {self.slots}"
            )
        if not self.weights or not all(self.weights) or min(self.weights.values()) < 1:
            raise SettingsError(
                "there must be shards, each with a name and a positive weight"
            )
        if sum(self.weights.values()) > self.slots:
            raise SettingsError("the weights add up to more than the table has slots")

    @classmethod
    def numbered(cls, count: int, slots: int = 65_537) -> "ShardLayout":
        return cls({f"shard-{index:05}": 1 for index in range(count)}, slots)

    def preferences(self, shard: str) -> Iterator[int]:
        """Yield slots in the shard's preference order. Any stride covers a prime-sized table."""
        digest = hashlib.sha256(shard.encode()).digest()
        offset = int.from_bytes(digest[:8]) % self.slots
        stride = int.from_bytes(digest[8:16]) % (self.slots - 1) + 1
        return ((offset + step * stride) % self.slots for step in range(self.slots))

    def owners(self) -> list[str]:
        """Return each slot's shard. Shards are sorted by name, so ``weights`` order is ignored."""
        preferences = {shard: self.preferences(shard) for shard in self.weights}
        schedule = [
            shard
            for shard, weight in sorted(self.weights.items())
            for _ in range(weight)
        ]
        owners = [""] * self.slots
        for shard in islice(cycle(schedule), self.slots):
            owners[next(slot for slot in preferences[shard] if not owners[slot])] = (
                shard
            )
        return owners

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
        shard_to_index = {shard: index for index, shard in enumerate(self.weights)}
        owners = constant_array(
            (shard_to_index[shard] for shard in self.owners()), "int"
        )
        slots_df = spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "owner")
        )
        shard_names = constant_array(shard_to_index, "string")
        return slots_df.select("slot", shard_names[F.col("owner")].alias("shard"))


def assign_shards(
    df: DataFrame,
    layout: ShardLayout,
    key: Sequence[str] = ("doc_id",),
    output_col: str = "shard",
) -> DataFrame:
    """Add each row's shard as ``output_col`` without a shuffle, replacing that column if it exists.

    All rows and other columns are preserved, and no text is read. Rows with equal keys go to the
    same shard, including duplicate rows and null keys. To spread a skewed key such as a source,
    add a higher-cardinality column to ``key``.
    """
    lookup_df = layout.table(df.sparkSession)
    slot = F.pmod(F.xxhash64(*key), F.lit(layout.slots)).cast("int")
    packed_df = df.select(F.struct("*").alias("row"), slot.alias("slot"))
    assigned_df = packed_df.join(F.broadcast(lookup_df), "slot")
    return flatten_struct(
        assigned_df, F.col("row").withField(output_col, F.col("shard"))
    )


def write_shards(
    df: DataFrame, layout: ShardLayout, path: str, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write the rows to a new path, partitioned by shard, and return them as stored.

    Adaptive query execution splits a large shard across several tasks and files.
    """
    return write_table(
        assign_shards(df, layout, key).hint("rebalance", "shard"), path, "shard"
    )


def find_moved_rows(
    df: DataFrame,
    old_layout: ShardLayout,
    new_layout: ShardLayout,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the rows whose shard differs between layouts, with ``old_shard`` and ``new_shard``."""
    assigned_df = assign_shards(
        assign_shards(df, old_layout, key, "old_shard"), new_layout, key, "new_shard"
    )
    return assigned_df.where(F.col("old_shard") != F.col("new_shard"))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
