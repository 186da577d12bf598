"""Idempotent merges of new or late-arriving data into stored tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.events import type_counts
from clickloom.functions.times import period_index, utc_date
from clickloom.operators.interactions import drop_incomplete_events
from clickloom.operators.messages import (
    POSITION_COLUMNS,
    VALID_SCHEMA,
    parse_valid_interactions,
)
from clickloom.operators.ratings import (
    PAIR_KEYS,
    RATINGS_SCHEMA,
    merge_ratings,
    compute_ratings,
)
from clickloom.operators.windows import (
    BOUNDS_COLUMNS,
    FEATURES_SCHEMA,
    aggregate_sliding_windows,
)
from clickloom.settings import COUNTER_COLUMNS, RatingConfig, WindowConfig
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import read_or_empty, write_parquet
from clickloom.sources.workspace import materialize, work_scope


class DailyHistory:
    """Complete interactions partitioned by UTC date. Rows from a topic retain their offsets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def read(self) -> DataFrame:
        return read_or_empty(self._spark, self._path, VALID_SCHEMA)

    def create(self, interactions: DataFrame) -> None:
        """Create the table from existing interactions. Fails if the table already exists."""
        dated_events = drop_incomplete_events(interactions).withColumn(
            "event_date", utc_date("event_time")
        )
        self._write(dated_events.to(StructType.fromDDL(VALID_SCHEMA)), "errorifexists")

    @work_scope()
    def replay(self, messages: DataFrame) -> None:
        """Append messages that are not yet stored, scanning only the affected date partitions."""
        incoming = materialize(parse_valid_interactions(messages), "replayed")
        # Collect epoch days, since a bad timestamp can fall outside Python's date range.
        epoch_day = F.unix_date("event_date")
        affected_days = incoming.agg(F.collect_set(epoch_day)).first()[0]
        existing = self.read().where(
            epoch_day.isin(affected_days) & F.col("msg_offset").isNotNull()
        )
        dedup_keys = list(POSITION_COLUMNS)
        self._write(
            incoming.dropDuplicates(dedup_keys).join(existing, dedup_keys, "left_anti"),
            "append",
        )

    def daily_counts(self) -> DataFrame:
        return (
            self.read()
            .groupBy("event_date")
            .agg(
                F.count_if(F.col("msg_offset").isNull()).alias("history_rows"),
                F.count("msg_offset").alias("replayed_rows"),
                F.count_distinct("user_id").alias("unique_users"),
                F.count_distinct("item_id").alias("unique_items"),
            )
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalance to avoid small files while still splitting skewed date partitions.
        write_parquet(
            df.hint("rebalance", "event_date"), self._path, ["event_date"], mode
        )


class IncrementalRatings:
    """A ratings table updated from numbered event batches without rereading earlier events."""

    def __init__(
        self, spark: SparkSession, path: str, config: RatingConfig = RatingConfig()
    ) -> None:
        schema = f"{RATINGS_SCHEMA}, merge_action string, merged_in bigint"
        self._table = KeyedTable(spark, path, schema, PAIR_KEYS)
        self._rules = config

    @work_scope()
    def merge(self, events: DataFrame, batch_id: int) -> None:
        batch = compute_ratings(events, self._rules)
        if self._table.last_number() is not None:
            batch = materialize(batch, "new-ratings")
        updates = merge_ratings(self._table.lookup(batch), batch, self._rules)
        self._table.upsert(updates.withColumn("merged_in", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the ratings, marked ``inserted``, ``updated`` or ``kept`` by the last merge."""
        in_last_batch = F.col("merged_in") == F.lit(self._table.last_number())
        action = F.when(in_last_batch, F.col("merge_action")).otherwise("kept")
        return self._table.read().withColumn("merge_action", action).drop("merged_in")


class IncrementalFeatures:
    """Stored per-user window counts that can be updated with late-arriving events.

    The table is bucketed by day, so a merge reads only the affected days.
    """

    def __init__(
        self, spark: SparkSession, path: str, config: WindowConfig = WindowConfig()
    ) -> None:
        schema = f"{FEATURES_SCHEMA}, late_events bigint"
        day_bucket = period_index("window_start", timedelta(days=1))
        self._table = KeyedTable(
            spark, path, schema, ["user_id", "window_start"], bucket=day_bucket
        )
        self._rules = config

    @work_scope()
    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Merge a batch of events into the window counts. Requires an ``is_late`` column."""
        group_keys = ["user_id", *BOUNDS_COLUMNS]
        aggregations = [*type_counts(), F.count_if("is_late").alias("late_events")]
        updates = aggregate_sliding_windows(
            events, ["user_id"], aggregations, self._rules
        )
        if self._table.last_number() is not None:
            updates = materialize(updates, "added-counts")
            sums = (
                F.sum(name).alias(name) for name in (*COUNTER_COLUMNS, "late_events")
            )
            updates = (
                updates.unionByName(self._table.lookup(updates))
                .groupBy(*group_keys)
                .agg(*sums)
            )
        self._table.upsert(updates, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
