"""Size limits for tasks and broadcasts. They affect query plans, but not exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from clickloom.errors import SettingsError
from clickloom.session import is_single_machine

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class SizeSetting:
    """A positive integer setting that can be overridden in the session config."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.name, str(self.default)))
        if value < 1:
            raise SettingsError(f"{self.name} must be at least 1, not {value}")
        return value


# A key with fewer rows than this is never split, however skewed the table is.
SEGMENT_ROWS = SizeSetting("spark.clickloom.segmentRows", 25_000)

# Maximum number of item vectors broadcast or scored together: 26 MB at 32 factors.
SHARD_ITEMS = SizeSetting("spark.clickloom.shardItems", 100_000)

# Average number of ratings per task in a least-squares step. In user blocks, ratings of
# popular items are weighted by 1/4.
BLOCK_RATINGS = SizeSetting("spark.clickloom.blockRatings", 1_000_000)

# Average number of vectors received and solved per task in a least-squares step.
BLOCK_VECTORS = SizeSetting("spark.clickloom.blockVectors", 500_000)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles AQE cannot coalesce (local default: one per core)."""
    if is_single_machine(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
