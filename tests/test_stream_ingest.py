"""Tests for exactly-once ingestion across restarts and failures. Malformed messages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickloom.session import session_settings
from clickloom.sources.tables import APP_EVENTS, read_interactions
from clickloom.sources.topics import FolderTopic
from clickloom.streaming import ingest, runner
from clickloom.streaming.runner import AVAILABLE_NOW, CONTINUAL_TRIGGER, Job
from tests.building import (
    FileStreamSource,
    make_app_event,
    timestamp_at,
    make_payload,
    interactions,
    delete_last_commit,
    make_message,
)
from tests.comparing import assert_rows_equal, collect_tuples


def fail(_batch, _number) -> None:
    raise ConnectionError("the broker went away")


def test_ingestion_is_exactly_once_after_crash(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    output = f"{tmp_path}/out"
    checkpoint = f"{tmp_path}/checkpoint"
    source.send(make_payload(1), make_payload(1), b"{")
    ingest.ingest_interactions(
        source.stream(), output, checkpoint, AVAILABLE_NOW
    ).wait()
    delete_last_commit(checkpoint)
    source.send(make_payload(2))
    for _ in range(2):
        ingest.ingest_interactions(
            source.stream(), output, checkpoint, AVAILABLE_NOW
        ).wait()
    assert_rows_equal(
        read_interactions(spark, output).select("user_id"), [(1,), (1,), (2,), (None,)]
    )


def test_ingestion_retries_after_source_failure(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path)
    output = f"{tmp_path}/out"
    source.send(make_payload(1))
    source.send(make_payload(2), make_payload(3))
    errors = source.break_until_retry(monkeypatch)
    topic = FolderTopic(str(source.folder), files_per_trigger=1)
    ingest.ingest_with_retries(spark, topic, output, f"{tmp_path}/job", AVAILABLE_NOW)
    assert len(errors) == 1 and "FAILED_READ_FILE" in errors[0]
    assert_rows_equal(
        read_interactions(spark, output).select("user_id"), [(1,), (2,), (3,)]
    )
    assert (tmp_path / "job" / "commits" / "1").exists()


def test_read_interactions_ignores_uncommitted_files(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    output = f"{tmp_path}/out"
    source.send(make_payload(1))
    ingest.ingest_interactions(
        source.stream(), output, f"{tmp_path}/checkpoint", AVAILABLE_NOW
    ).wait()
    interactions(spark, [(2, 1, "view", 0)]).write.mode("append").parquet(output)
    assert_rows_equal(read_interactions(spark, output).select("user_id"), [(1,)])


def test_routes_each_message_to_date_partition_or_quarantine(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    paths = [f"{tmp_path}/{name}" for name in ("clean", "quarantine", "checkpoint")]
    source.send(make_payload(1), make_payload(2, seconds=-86400), None)
    ingest.ingest_validated_interactions(source.stream(), *paths, AVAILABLE_NOW).wait()
    for sink_name in ("valid", "rejected"):
        delete_last_commit(f"{paths[2]}/{sink_name}")
    ingest.ingest_validated_interactions(source.stream(), *paths, AVAILABLE_NOW).wait()

    assert spark.read.parquet(paths[0]).count() == 2
    assert_rows_equal(
        spark.read.parquet(f"{paths[0]}/event_date=2025-02-28").select("user_id"),
        [(2,)],
    )
    assert_rows_equal(spark.read.parquet(paths[1]), [(0, 2, "no_value", None)])


def test_deduplication_keeps_first_arrival_within_trigger_and_across_restarts(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, APP_EVENTS)
    output = f"{tmp_path}/out"
    checkpoint = f"{tmp_path}/checkpoint"

    def send_and_deduplicate(ids_by_arrival: dict[int, str | None]) -> None:
        source.add(
            *(
                make_app_event(n, n, "view", n, event_id=event_id)
                for n, event_id in ids_by_arrival.items()
            )
        )
        ingest.write_deduplicated_events(
            source.stream(), output, checkpoint, AVAILABLE_NOW
        ).wait()

    send_and_deduplicate({3: "a", 1: "a", 2: "A", 4: None, 5: None})
    delete_last_commit(checkpoint)
    send_and_deduplicate({6: "a", 7: "b", 8: None})
    send_and_deduplicate({9: "b", 10: "a"})
    deduplicated_df = (
        ingest.unique_events_folder(spark, output)
        .read()
        .select("arrival_no", "user_id")
    )
    assert_rows_equal(deduplicated_df, [(n, n) for n in (1, 2, 4, 5, 7, 8)])


def test_deduplication_avoids_skew_from_null_and_hot_event_ids(spark):
    event_id_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'flood' ELSE string(id) END AS event_id"
    batch_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id AS arrival_no", event_id_expr
    )
    duplicate_ids_df = spark.sql("VALUES ('flood', 1), ('2', -1)").toDF(
        "repeated_id", "first_no"
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, shuffle_join_settings):
        deduplicated_df = ingest.deduplicate_batch(batch_df, duplicate_ids_df)
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
        null_counts_df = deduplicated_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.isnull("event_id"))
        )
        assert max(count for _, count in collect_tuples(null_counts_df)) < 2_000
    remaining_rows = [
        (arrival_no,) for arrival_no in range(3, 30_000) if arrival_no % 3 != 1
    ]
    assert_rows_equal(
        deduplicated_df.select("arrival_no"), [(0,), (1,), *remaining_rows]
    )
    assert plan.count("hashpartitioning(event_id") == 1
    assert plan.index("hashpartitioning(event_id") < plan.index("partial_min_by")


def test_partition_progress_accumulates_across_restarts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    output = f"{tmp_path}/out"
    for rows in (
        [make_message(2, make_payload(seconds=50))],
        [make_message(7, b"{"), make_message(9, None, partition=1)],
    ):
        source.add(*rows)
        ingest.track_progress(
            source.stream(), output, f"{tmp_path}/checkpoint", AVAILABLE_NOW
        ).wait()
    assert_rows_equal(
        ingest.progress_table(spark, output).read().drop("topic"),
        [
            (0, 2, 2, 8, 1, timestamp_at(7), timestamp_at(50)),
            (1, 1, 9, 10, 1, timestamp_at(9), None),
        ],
    )


def test_job_raises_and_stops_all_queries_when_one_fails(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    source.send(make_payload())
    job = Job.together(
        lambda: ingest.ingest_interactions(
            source.stream(), f"{tmp_path}/out", f"{tmp_path}/sound"
        ),
        lambda: runner.start_foreach_batch(
            source.stream(), fail, f"{tmp_path}/failing", CONTINUAL_TRIGGER
        ),
    )
    with pytest.raises(StreamingQueryException, match="went away"):
        job.wait()
    assert not spark.streams.active


def test_partial_startup_failure_leaves_no_active_queries(spark, tmp_path):
    stream_df = FileStreamSource(spark, tmp_path).stream()
    with pytest.raises(ConnectionError):
        Job.together(
            lambda: ingest.ingest_interactions(
                stream_df, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
            ),
            lambda: fail(None, 0),
        )
    assert not spark.streams.active


@pytest.mark.parametrize("max_failures, survives", [(3, True), (2, False)])
def test_failed_job_is_retried_until_max_failures(
    spark, tmp_path, max_failures, survives
):
    source = FileStreamSource(spark, tmp_path)
    checkpoint = f"{tmp_path}/checkpoint"
    counts = []
    source.send(make_payload(), make_payload())
    handlers = iter([fail, fail, lambda batch_df, _: counts.append(batch_df.count())])

    def start_job() -> Job:
        return runner.start_foreach_batch(
            source.stream(), next(handlers), checkpoint, AVAILABLE_NOW
        )

    if survives:
        runner.run_with_retries(start_job, max_failures, first_pause_seconds=0)
    else:
        with pytest.raises(StreamingQueryException):
            runner.run_with_retries(start_job, max_failures, first_pause_seconds=0)
    assert counts == ([2] if survives else [])
