"""Helpers to start, await and restart streaming queries."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clickloom.session import default_settings, is_single_machine
from clickloom.sizing import SHUFFLE_PARTITIONS, shuffle_partitions
from clickloom.sources import files
from clickloom.sources.tables import WRITE_SETTINGS
from clickloom.sources.workspace import work_scope

# A trigger is a processing-time interval, or AVAILABLE_NOW to process all available data and stop.
AVAILABLE_NOW = "available-now"
CONTINUAL_TRIGGER = "0 seconds"
DEFAULT_TRIGGER = "30 seconds"

# Batch IDs start at zero, so a job's initial state is stored under the preceding ID.
INITIAL_BATCH_ID = -1

# On a cluster, state outgrows the heap: store it in RocksDB and upload only each batch's changelog.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_INITIAL_POLL_SECONDS = 0.02
_MAX_POLL_SECONDS = 1.0

_log = logging.getLogger(__name__)


class Job:
    """A group of streaming queries that run and stop together.

    When used as a context manager, it stops all queries on exit.
    """

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = list(queries)
        self._last_reported: dict[str, int] = {}

    @classmethod
    def together(cls, *job_factories: Callable[[], "Job"]) -> "Job":
        """Start several jobs as one. If any fails to start, stop those already running."""
        combined_job = cls()
        try:
            for start_job in job_factories:
                combined_job.queries += start_job().queries
        except BaseException:
            combined_job.stop()
            raise
        return combined_job

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.stop()

    def wait(
        self, on_trigger: Callable[[StreamingQueryProgress], None] | None = None
    ) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        poll_seconds = _INITIAL_POLL_SECONDS
        with self:
            while True:
                running = any(query.isActive for query in self.queries)
                if on_trigger:
                    for progress in self.new_triggers():
                        on_trigger(progress)
                self.raise_failure()
                if not running:
                    return
                # Sleep in Python rather than block in the JVM so interrupts are handled cleanly.
                time.sleep(poll_seconds)
                poll_seconds = min(poll_seconds * 1.01, _MAX_POLL_SECONDS)

    def catch_up(self) -> None:
        """Block until all available input is processed and committed."""
        for query in self.queries:
            query.processAllAvailable()

    def new_triggers(self) -> Iterator[StreamingQueryProgress]:
        """Yield the progress of each trigger since the last call, skipping idle triggers."""
        for query in self.queries:
            for progress in query.recentProgress:
                is_new = progress.batchId > self._last_reported.get(query.id, -1)
                if is_new and "addBatch" in progress.durationMs:
                    self._last_reported[query.id] = progress.batchId
                    yield progress

    def raise_failure(self) -> None:
        for query in self.queries:
            if error := query.exception():
                raise error

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def _stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, object]:
    if not is_single_machine(spark):
        return WRITE_SETTINGS | _CLUSTER_SETTINGS
    disk_settings = _LOCAL_DISK_SETTINGS if files.is_local(spark, checkpoint) else {}
    return (
        WRITE_SETTINGS | disk_settings | {SHUFFLE_PARTITIONS: shuffle_partitions(spark)}
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str
) -> Job:
    """Start a streaming query with the default settings, unless the session overrides them."""
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    with default_settings(spark, _stream_defaults(spark, checkpoint)):
        return Job(
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )


def append_to_folder(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str,
    partition_by: Sequence[str] = (),
) -> Job:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return start(df.sparkSession, writer, checkpoint, trigger)


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> Job:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    The last batch may be replayed after a failure. Work tables created by the callback are deleted
    when it returns.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with work_scope():
            process_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch_in_scope)
    return start(df.sparkSession, writer, checkpoint, trigger)


def write_aggregation_results(
    results: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    output_mode: str,
    checkpoint: str,
    trigger: str,
) -> Job:
    """Write the results of a streaming aggregation using ``start_foreach_batch``.

    ``write_batch`` must evaluate the batch exactly once, or return False if it is already written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # Force evaluation: Spark commits aggregation state only when the results are computed.
            batch_df.write.format("noop").mode("append").save()

    return start_foreach_batch(results, process_batch, checkpoint, trigger, output_mode)


def run_with_retries(
    start_job: Callable[[], Job],
    max_failures: int = 8,
    first_pause_seconds: float = 1.0,
) -> None:
    """Run a job to completion, restarting it from its checkpoint with exponential backoff.

    The delay doubles with each consecutive failure. A run that completes a trigger with input
    resets the count; once it reaches ``max_failures``, the last error is raised. A missing source
    fails immediately on the first start and is retried like any other failure after that.
    """
    failures = 0
    while True:
        job = Job()
        try:
            job = start_job()
            return job.wait()
        except (StreamingQueryException, AnalysisException) as error:
            if not failures and not job.queries:
                raise
            made_progress = any(
                progress.numInputRows for progress in job.new_triggers()
            )
            failures = 1 if made_progress else failures + 1
            if failures >= max_failures:
                raise
            backoff_seconds = first_pause_seconds * 2 ** (failures - 1)
            _log.warning(
                "stream failed, restarting in %.1f s: %s", backoff_seconds, error
            )
            time.sleep(backoff_seconds)
