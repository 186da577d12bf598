"""Replay a stored log as a stream, one arrival-time period at a time."""

from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import period_index
from clickloom.sources import files
from clickloom.sources.tables import create_empty_df, write_parquet
from clickloom.sources.workspace import create_managed_work_folder
from clickloom.streaming.runner import Job


def in_second_half(log_df: DataFrame, position: Column) -> Column:
    """Return a predicate for rows whose integer ``position`` is above the midpoint of its range."""
    min_position, max_position = log_df.agg(F.min(position), F.max(position)).first()
    return position > (
        0 if min_position is None else (min_position + max_position) // 2
    )


class Replay:
    """Replays a log through a file stream source in numbered periods, leaving rows unchanged.

    A stored log's file layout does not reflect arrival order, so streaming it directly would mix
    old and new rows. Instead, each period is staged in parallel and published all at once. When
    used as a context manager, the replay deletes its copy of the log on exit.
    """

    def __init__(self, log_df: DataFrame, period: Column) -> None:
        self._spark = log_df.sparkSession
        self._schema = log_df.schema
        self._folder = create_managed_work_folder(self._spark, "replay")
        self._waiting = f"{self._folder.path}/waiting"
        self._delivered = f"{self._folder.path}/delivered"
        write_parquet(log_df.withColumn("period", period), self._waiting, ["period"])
        files.make_folder(self._spark, self._delivered)

    @classmethod
    def in_halves(cls, log_df: DataFrame, position: Column) -> "Replay":
        """Create a two-period replay, split at the midpoint of an integer position's range."""
        return cls(log_df, in_second_half(log_df, position).cast("int"))

    @classmethod
    def topic_in_halves(cls, messages: DataFrame) -> "Replay":
        return cls.in_halves(messages, F.unix_micros("msg_time"))

    @classmethod
    def topic_in_parts(cls, messages: DataFrame, num_periods: int) -> "Replay":
        """Create a replay that splits the topic's time range into ``num_periods`` equal periods."""
        time_us = F.unix_micros("msg_time")
        min_us, max_us = (
            bound or 0 for bound in messages.agg(F.min(time_us), F.max(time_us)).first()
        )
        return cls(
            messages, F.floor((time_us - min_us) / (max_us - min_us + 1) * num_periods)
        )

    @classmethod
    def topic_by_clock(cls, messages: DataFrame, period: timedelta) -> "Replay":
        """Create a replay that groups messages into UTC-aligned periods by broker timestamp."""
        return cls(messages, period_index("msg_time", period))

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._delivered, recursiveFileLookup=True)

    def deliveries(self, then_empty: bool = False) -> Iterator[str]:
        """Publish the staged periods in order, yielding the folder name after each one.

        ``then_empty`` adds a final empty file to force one more trigger that applies the watermark.
        """
        period_ids = files.list_folder_numbers(self._spark, self._waiting, "period")
        folder_names = [f"period={period_id}" for period_id in period_ids]
        if then_empty:
            write_parquet(
                create_empty_df(self._spark, self._schema), f"{self._waiting}/end"
            )
            folder_names.append("end")
        for name in folder_names:
            files.rename(
                self._spark, f"{self._waiting}/{name}", f"{self._delivered}/{name}"
            )
            yield name

    def run_with_restarts(self, start_job: Callable[[DataFrame], Job]) -> None:
        """Replay the whole log, restarting a self-terminating job after publishing each period."""
        with self:
            for _ in self.deliveries():
                start_job(self.stream()).wait()
