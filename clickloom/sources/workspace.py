"""Temporary work folders on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickloom.errors import SettingsError
from clickloom.session import is_single_machine
from clickloom.sources.files import ManagedFolder
from clickloom.sources.tables import write_table

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also takes Spark's own checkpoints.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_single_machine(spark):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = f"{tempfile.gettempdir()}/clickloom-{uuid.uuid4().hex}"
        ManagedFolder(spark, root).remove_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_managed_work_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create an empty shared folder, deleted when its ``work_scope`` or the application exits."""
    folder = ManagedFolder(
        spark, f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    return create_managed_work_folder(spark, prefix).path


@contextmanager
def work_scope() -> Iterator[None]:
    """Delete this context's work folders on exit, so long-running jobs do not accumulate them.

    Any data needed afterwards must be written elsewhere before the context exits.
    """
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, truncating lineage. It survives executor loss."""
    return write_table(df, f"{create_work_folder(df.sparkSession, prefix)}/rows")
