"""Document loading and shared helpers for corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.session import default_settings
from clickloom.sizing import SizeSetting, shuffle_partitions
from clickloom.sources.workspace import materialize

# Maximum number of 64-bit keys to broadcast (16 MB). Larger key sets use a shuffle join.
MAX_BROADCAST_KEYS = SizeSetting("spark.clickloom.llm.broadcastKeys", 2_000_000)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    The JVM and Python each hold several copies of a batch, which at Spark's 64 MB default takes up
    much of a small executor's memory. Evaluation is lazy, so the setting must remain in place.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select only the columns that tasks need: ``doc_id`` and the ``text`` as binary."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns. Nesting a caller's columns avoids clashes with internal ones."""
    return df.select(struct.alias("row")).select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id`` and drop rows with a null id.

    The row whose text sorts last is kept. Only rows with duplicate ids are grouped, and only once,
    so a few duplicates do not force every downstream step to shuffle all texts.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if not duplicate_ids.count():
        return valid_docs
    duplicate_ids = prepare_join_keys(duplicate_ids, "shared-ids")
    ids_match = valid_docs["doc_id"] == duplicate_ids["doc_id"]
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(F.col("text").cast("string"), F.to_json(row)))
    deduplicated = (
        valid_docs.join(duplicate_ids, ids_match, "left_semi")
        .groupBy("doc_id")
        .agg(max_row.alias("row"))
    )
    # Rename columns by position, because a file cannot contain duplicate column names.
    renamed = deduplicated.select("row.*").toDF(
        *(f"column_{i}" for i in range(len(docs.columns)))
    )
    return valid_docs.join(duplicate_ids, ids_match, "left_anti").union(
        stored(renamed, "shared-id-rows")
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder and clean up its shuffle files.

    Downstream steps read the table, so losing an executor reruns at most part of the current step.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def materialize_ids(df: DataFrame, label: str) -> DataFrame:
    """Like ``stored``, but coalesce first, for rows with only a few numeric columns.

    Shuffle partitions are sized for texts, so one file per partition would produce tiny files.
    """
    spark = df.sparkSession
    num_files = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark) // 16
    )
    return stored(df.coalesce(num_files), label)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized id table if it is within ``MAX_BROADCAST_KEYS``."""
    return (
        F.broadcast(keys)
        if keys.count() <= MAX_BROADCAST_KEYS.of(keys.sparkSession)
        else keys
    )


def prepare_join_keys(keys: DataFrame, label: str) -> DataFrame:
    """Materialize the right side of an id join, so that its size determines the join strategy."""
    return broadcast_if_small(materialize_ids(keys, label))


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join documents against a table of distinct ``doc_id`` values, preserving their columns."""
    excluded_ids = prepare_join_keys(excluded_ids.select("doc_id"), "unwanted")
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
