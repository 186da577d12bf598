"""Parquet sinks with idempotent writes, keyed by batch ID.

Each batch is written to a staging folder and renamed into place, so readers never see a partial
batch. Like streaming checkpoints, this requires a file system with atomic rename.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.errors import JobError
from clickloom.sources import files
from clickloom.sources.tables import create_empty_df, write_parquet

_METADATA_FILE = "_note.json"


def get_writer_id(spark: SparkSession) -> str:
    """Return the streaming query ID (stable per checkpoint), or the ID shared by all batch jobs."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch jobs"


class BatchTable:
    """An append-only table with one ``batch=N`` folder per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._written: dict[int, files.ManagedFolder] = {}

    def numbers(self) -> list[int]:
        return files.list_folder_numbers(self._spark, self._path, "batch")

    def append(self, df: DataFrame, batch_id: int, **metadata: Any) -> bool:
        """Write a batch in the table's schema, with metadata. Return False if it already exists.

        Raises if another writer has used the batch ID, since skipping the batch would lose data.
        """
        if files.exists(self._spark, self._folder(batch_id)):
            self.own_note(batch_id)
            return False
        folder = files.ManagedFolder(
            self._spark, f"{self._path}/_writing-{uuid.uuid4().hex}"
        )
        write_parquet(df.to(self._schema), folder.path, mode="append")
        metadata["writer"] = get_writer_id(self._spark)
        files.write_text(
            self._spark, f"{folder.path}/{_METADATA_FILE}", json.dumps(metadata)
        )
        folder.move_to(self._folder(batch_id))
        self._written[batch_id] = folder
        return True

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        paths = [
            self._folder(n)
            for n in (self.numbers() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def note(self, batch_id: int) -> dict[str, Any]:
        return json.loads(
            files.read_text(self._spark, f"{self._folder(batch_id)}/{_METADATA_FILE}")
        )

    def own_note(self, batch_id: int) -> dict[str, Any]:
        """Return a batch's metadata, raising if another writer committed the batch."""
        metadata = self.note(batch_id)
        if metadata["writer"] != get_writer_id(self._spark):
            raise JobError(f"{self._path} belongs to a job with another checkpoint")
        return metadata

    def size(self, batch_id: int) -> int:
        return files.size(self._spark, self._folder(batch_id))

    def discard_own(self, keep: Collection[int]) -> None:
        """Delete batches this instance wrote, except ``keep``. Batches from other runs remain."""
        for batch_id in sorted(self._written.keys() - keep):
            self._written.pop(batch_id).remove()

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id}"
