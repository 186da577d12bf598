"""Model persistence and serving tables for recommendation lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.functions.vectors import is_valid_vector
from clickloom.operators.lists import (
    SERVING_SCHEMA,
    from_serving_format,
    to_serving_format,
)
from clickloom.operators.model import FactorModel
from clickloom.session import run_concurrently
from clickloom.settings import AlsSettings
from clickloom.sources import files
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import ITEM_FACTORS, USER_FACTORS, Table, write_table


def next_run(spark: SparkSession, output_dir: str) -> tuple[int, str]:
    """Return the ID and path of the next training run, leaving earlier runs untouched."""
    run_id = max(files.list_folder_numbers(spark, output_dir, "run"), default=0) + 1
    return run_id, f"{output_dir}/run={run_id}"


def load_vectors(
    spark: SparkSession, table: Table, model_dir: str, rank: int
) -> DataFrame:
    """Load user or item factors, keeping only vectors of exactly ``rank`` finite values."""
    return table.read(spark, model_dir).where(is_valid_vector("features", rank))


def load_model(
    spark: SparkSession, model_dir: str, rank: int = AlsSettings.rank
) -> FactorModel:
    """Load a model from the ``user_factors`` and ``item_factors`` tables in ``model_dir``."""
    factors = (
        load_vectors(spark, table, model_dir, rank)
        for table in (USER_FACTORS, ITEM_FACTORS)
    )
    return FactorModel(*factors, rank)


def save_vectors(vectors_df: DataFrame, table: Table, model_dir: str) -> DataFrame:
    """Write user or item factors in single precision and return them as stored."""
    schema = StructType.fromDDL(table.schema)
    typed_df = vectors_df.select(
        *(vectors_df[field.name].cast(field.dataType) for field in schema)
    )
    return write_table(typed_df, table.path(model_dir))


def save_model(model: FactorModel, model_dir: str) -> FactorModel:
    """Write a model in the format ``load_model`` reads and return it as stored."""
    user_factors, item_factors = run_concurrently(
        model.users.sparkSession,
        lambda: save_vectors(model.users, USER_FACTORS, model_dir),
        lambda: save_vectors(model.items, ITEM_FACTORS, model_dir),
    )
    return FactorModel(user_factors, item_factors, model.rank)


def get_serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each user's current recommendations (item, score and rank)."""
    return KeyedTable(spark, path, SERVING_SCHEMA, ["user_id"])


def publish_related_items(related_df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite all related-item lists and return them as stored."""
    entry_type = (
        "struct<rank:int,related_item_id:bigint,shared_users:bigint,score:double>"
    )
    schema = f"item_id bigint, related array<{entry_type}>"
    table = KeyedTable(related_df.sparkSession, path, schema, ["item_id"])
    entries = "arrays_zip(sequence(1, size(item_ids)), item_ids, shared_users, scores)"
    table.replace(
        related_df.selectExpr(
            "item_id", f"CAST({entries} AS array<{entry_type}>) AS related"
        )
    )
    return table.read()


def publish_recommendations(recommendations_df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite all served recommendations and return them as stored."""
    table = get_serving_table(recommendations_df.sparkSession, path)
    table.replace(to_serving_format(recommendations_df))
    return from_serving_format(table.read())
