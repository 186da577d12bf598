"""Standard input table definitions and Parquet read/write helpers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.errors import MissingInputError
from clickloom.session import default_settings
from clickloom.sources import files

INTERACTION_COLUMNS = ("user_id", "item_id", "event_type", "event_time")

# Applied while a job computes and writes a table, unless already set on the session.
WRITE_SETTINGS = {
    # The default timestamp type is twice as slow to write and has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Splitting a skewed join key is worthwhile even if it adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@dataclass(frozen=True)
class Table:
    """A table stored in a data folder as ``NAME.parquet``, either a single file or a folder."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_parquet(spark, self.path(data_dir), self.schema)


INTERACTIONS = Table(
    "interactions",
    "user_id bigint, item_id bigint, event_type string, event_time timestamp",
)
TOPIC_MESSAGES = Table(
    "topic_messages",
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_time timestamp",
)
APP_EVENTS = Table(
    "app_events",
    f"arrival_no bigint, event_id string, {INTERACTIONS.schema}, "
    "device string, country string, session_id string",
)
SAVED_USER_STATE = Table("saved_user_state", "user_key string, state_json string")
USER_FACTORS = Table("user_factors", "user_id bigint, features array<float>")
ITEM_FACTORS = Table("item_factors", "item_id bigint, features array<float>")
CANDIDATE_LISTS = Table(
    "candidate_lists",
    "user_id bigint, recommendations array<struct<item_id:bigint,rating:float>>",
)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).where("false")


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read stored interactions. For streaming sink output, only committed files are read."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or not (
            read_or_empty(spark, path, INTERACTIONS.schema).inputFiles()
        ):
            raise MissingInputError(f"no interactions are stored in {path}") from error
        raise
    missing_columns = [name for name in INTERACTION_COLUMNS if name not in df.columns]
    if missing_columns:
        raise MissingInputError(
            f"the interactions in {path} lack {', '.join(missing_columns)}"
        )
    return df.select(*INTERACTION_COLUMNS).to(StructType.fromDDL(INTERACTIONS.schema))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet folder or file, optionally limiting files per trigger (oldest first)."""
    if files.is_file(spark, path):
        # The file source only accepts folders and glob patterns.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    options = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    with default_settings(df.sparkSession, WRITE_SETTINGS):
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return it as stored. An existing path is never overwritten."""
    write_parquet(df, path, partition_by)
    quoted_columns = (f"`{name.replace('`', '``')}`" for name in df.columns)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_columns)
