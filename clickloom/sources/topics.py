"""Message topics backed by Kafka or a Parquet folder. Both use the ``topic_messages`` schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.sources.tables import TOPIC_MESSAGES, read_or_empty, stream_parquet

DEFAULT_TOPIC = "user-events"

# Keeps reads parallel when a Kafka topic has few or heavily skewed partitions.
_MESSAGES_PER_TASK = 500_000


def arrival_order() -> list[Column]:
    """Return the sort keys that define message arrival order: timestamp, partition, offset."""
    return [F.unix_micros("msg_time"), F.col("msg_partition"), F.col("msg_offset")]


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only folder of Parquet files."""

    path: str
    name: str = DEFAULT_TOPIC
    files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.path, TOPIC_MESSAGES.schema)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark, self.path, TOPIC_MESSAGES.schema, self.files_per_trigger
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return messages_df.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    Queries that share a ``group_id`` would compete for partitions, so leave it unset for
    a job with multiple sinks.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    group_id: str | None = None
    messages_per_trigger: int | None = None

    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "kafka.group.id": self.group_id,
            "maxOffsetsPerTrigger": self.messages_per_trigger,
            "maxRecordsPerPartition": _MESSAGES_PER_TASK,
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            writer = to_kafka_records(batch_df).write.format("kafka")
            writer.option("kafka.bootstrap.servers", self.servers).save()

        return messages_df.writeStream.foreachBatch(write_batch)


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``topic_messages`` schema."""
    return records_df.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "topic",
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_time",
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink.

    The broker assigns offsets on arrival, so each key must be written in order by a single task.
    Messages with a null key need no ordering and are distributed across all tasks.
    """
    shuffle_key = F.coalesce(
        "msg_key", F.col("msg_offset").cast("string").cast("binary")
    )
    return (
        messages_df.repartition(shuffle_key)
        .sortWithinPartitions("msg_offset")
        .selectExpr(
            "msg_key AS key",
            "msg_value AS value",
            "topic",
            "msg_partition AS partition",
        )
    )
