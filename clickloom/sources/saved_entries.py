"""Readers for per-user state saved as a Parquet table or a single JSON document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources import files
from clickloom.sources.tables import SAVED_USER_STATE, read_or_empty

# With two-space indentation, this delimiter matches only the start of top-level members.
_MEMBER_DELIMITER = '\n  "'
_MEMBER_PATTERN = r'(?s)\A([^"]*)": (.*?)(?:,|\n\})?\s*\z'


def read_saved_state(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_key, state_json`` rows, or return an empty DataFrame if no state was saved."""
    if path.endswith(".json") and files.exists(spark, path):
        return read_state_json(spark, path)
    return read_or_empty(spark, path, SAVED_USER_STATE.schema)


def read_state_json(spark: SparkSession, path: str) -> DataFrame:
    """The entries of one JSON object that maps user keys to states, indented by two blanks.

    The file is cut between its members, so tasks share a large one, and a file that was cut off
    in mid-write loses its last entry only.
    """
    member = F.col("value")
    format_error = F.raise_error(
        F.lit(f"{path} is not a JSON object indented by two blanks")
    )
    validated_member = F.when(member.rlike(r"\A\s*[{\[]"), format_error).otherwise(
        member
    )
    return (
        spark.read.text(path, lineSep=_MEMBER_DELIMITER)
        .where(~member.rlike(r"\A\{\}?\s*\z"))
        .select(
            F.regexp_extract(validated_member, _MEMBER_PATTERN, 1).alias("user_key"),
            F.regexp_replace(validated_member, _MEMBER_PATTERN, "$2").alias(
                "state_json"
            ),
        )
    )
