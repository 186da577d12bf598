"""Builders for small test tables, messages and streams. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.settings import COUNTER_COLUMNS
from clickloom.sources.tables import (
    APP_EVENTS,
    INTERACTIONS,
    TOPIC_MESSAGES,
    Table,
    stream_parquet,
)
from clickloom.streaming import runner

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return None if seconds is None else NOON + timedelta(seconds=seconds)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing values with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def interactions(spark: SparkSession, rows) -> DataFrame:
    """Create an interactions DataFrame from (user, item, event type, seconds after noon) rows."""
    return table(
        spark, [(*row[:3], timestamp_at(row[3])) for row in rows], INTERACTIONS.schema
    )


def make_app_event(
    arrival_index: int,
    user: int | None,
    kind: str | None,
    seconds: float | None,
    **overrides,
):
    fields = {
        "user_id": user,
        "item_id": 1,
        "event_type": kind,
        "event_time": timestamp_at(seconds),
    }
    return {"arrival_no": arrival_index, **fields, **overrides}


def app_events(spark: SparkSession, rows) -> DataFrame:
    """Create an app events DataFrame from (user, event type, seconds) rows in arrival order."""
    return table(
        spark,
        [make_app_event(n, *row) for n, row in enumerate(rows)],
        APP_EVENTS.schema,
    )


def make_payload(user=1, kind="view", seconds=0.0, item=1, **overrides) -> bytes:
    fields = {"user_id": user, "item_id": item, "event_type": kind}
    return json.dumps(
        {**fields, "event_time": timestamp_at(seconds).isoformat(), **overrides}
    ).encode()


def make_message(
    offset: int, value: bytes | None, partition: int = 0, key: bytes | None = None
):
    return key, value, "user-events", partition, offset, timestamp_at(offset)


def make_messages(spark: SparkSession, values) -> DataFrame:
    return table(
        spark,
        [make_message(*pair) for pair in enumerate(values)],
        TOPIC_MESSAGES.schema,
    )


def make_state_entry(
    events=(), clock: float | None = None, counters=(0, 0, 0, 0, 0), **overrides
) -> dict:
    """Build a user's saved state from (event type, seconds) pairs.

    ``clock`` is the maximum event time, in seconds after noon.
    """
    return {
        "events": [
            {"event_type": event_type, "event_time": timestamp_at(s).isoformat()}
            for event_type, s in events
        ],
        "max_event_time": None if clock is None else timestamp_at(clock).isoformat(),
        "watermark": None if clock is None else timestamp_at(clock - 30).isoformat(),
        **dict(zip(COUNTER_COLUMNS, counters)),
        **overrides,
    }


class FileStreamSource:
    """A streaming source directory to which a test adds one file at a time."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, source: Table = TOPIC_MESSAGES
    ) -> None:
        self._spark = spark
        self._schema = source.schema
        self._delivered = 0
        self.folder = base_dir / "feed"
        self.folder.mkdir()

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, str(self.folder), self._schema)

    def add(self, *rows) -> None:
        staging_path = self.folder / "_writing"
        pq.write_table(make_arrow_table(rows, self._schema), staging_path)
        staging_path.rename(self.folder / f"{self._delivered}.parquet")
        self._delivered += len(rows)

    def send(self, *values: bytes | None) -> None:
        """Append messages with consecutive offsets, starting at the next unused one."""
        self.add(*(make_message(*pair) for pair in enumerate(values, self._delivered)))

    def break_until_retry(self, monkeypatch) -> list[str]:
        """Corrupt the latest file until a job logs a failure.

        Return a list that collects the logged errors.
        """
        latest_file = max(self.folder.iterdir(), key=lambda path: int(path.stem))
        content, errors = latest_file.read_bytes(), []
        latest_file.write_bytes(bytes(len(content)))

        def restore_file(_message: str, _retry_delay: float, error: Exception) -> None:
            errors.append(str(error))
            latest_file.write_bytes(content)

        monkeypatch.setattr(runner._log, "warning", restore_file)
        return errors


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the last commit to simulate a crash between a micro-batch's writes and its commit."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
