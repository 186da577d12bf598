"""Tests for batch tables, keyed tables, work folders and write settings."""

from contextlib import contextmanager
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from clickloom.errors import JobError, SettingsError
from clickloom.session import run_concurrently, default_settings, session_settings
from clickloom.sources import files, workspace
from clickloom.sources.batches import BatchTable
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import WRITE_SETTINGS, write_table
from tests.building import interactions, table
from tests.comparing import assert_rows_equal, count_scanned_rows

SCHEMA = "key bigint, value string"


def list_batch_ids(table_dir: Path) -> list[int]:
    return sorted(
        int(path.name.removeprefix("batch=")) for path in table_dir.glob("batch=*")
    )


@contextmanager
def as_stream(spark, query_id: str):
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", query_id)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(64).selectExpr(
        "id AS key", "string(assert_true(id < 63)) AS value"
    )
    with pytest.raises(SparkRuntimeException):
        batch_table.append(failing_df, 0)
    assert batch_table.read().isEmpty()
    assert batch_table.append(table(spark, [(1, "first")], SCHEMA), 0)
    assert not batch_table.append(table(spark, [(1, "again")], SCHEMA), 0)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(1, "first", 0)])


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.upsert(table(spark, [(1, "a"), (1, "b"), (2, "c")], SCHEMA), 0)
    keyed_table.upsert(table(spark, [(1, "d"), (3, "e")], SCHEMA), 2)
    keyed_table.upsert(table(spark, [(3, "f"), (3, "g")], SCHEMA), 3)

    assert not keyed_table.upsert(table(spark, [(1, "replayed")], SCHEMA), 2)
    with pytest.raises(JobError, match="too late"):
        keyed_table.upsert(table(spark, [(1, "passed over")], SCHEMA), 1)
    assert_rows_equal(keyed_table.read(), [(1, "d"), (2, "c"), (3, "f"), (3, "g")])
    assert_rows_equal(keyed_table.read(before=3), [(1, "d"), (2, "c"), (3, "e")])
    keys_df = table(spark, [(2,), (3,), (4,)], "key bigint")
    assert_rows_equal(keyed_table.lookup(keys_df), [(2, "c"), (3, "f"), (3, "g")])
    assert_rows_equal(keyed_table.lookup(keys_df, before=2), [(2, "c")])


def test_compaction_preserves_rows_and_deletes_only_current_run_batches(
    spark, tmp_path
):
    previous_run, current_run = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], 2) for _ in range(2)
    )
    previous_run.upsert(table(spark, [(9, "old")], SCHEMA), 0)
    for batch_id in range(1, 7):
        current_run.upsert(
            table(spark, [(batch_id % 3, str(batch_id))], SCHEMA), batch_id
        )

    assert_rows_equal(current_run.read(), [(0, "6"), (1, "4"), (2, "5"), (9, "old")])
    assert_rows_equal(
        current_run.read(before=6), [(0, "3"), (1, "4"), (2, "5"), (9, "old")]
    )
    assert list_batch_ids(tmp_path)[0] == 0 and len(list_batch_ids(tmp_path)) <= 5


def test_batch_from_another_query_is_applied_or_rejected_but_never_skipped(
    spark, tmp_path
):
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, ["key"])
    batch_table = BatchTable(spark, f"{tmp_path}/appended", SCHEMA)
    first_df, second_df = (
        table(spark, [(1, value)], SCHEMA) for value in ("first", "second")
    )
    with as_stream(spark, "one"):
        assert keyed_table.upsert(first_df, 0) and batch_table.append(first_df, 0)
    with as_stream(spark, "other"):
        assert keyed_table.upsert(second_df, 0)
        with pytest.raises(JobError, match="another checkpoint"):
            batch_table.append(second_df, 0)
    with as_stream(spark, "one"):
        assert not keyed_table.upsert(first_df, 0)
    assert_rows_equal(keyed_table.read(), [(1, "second")])


def test_small_batches_avoid_full_table_scans_and_rewrites(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_layers=2)
    keyed_table.upsert(
        spark.range(0, 500_000, 1, 1).selectExpr("id AS key", "'old' AS value"), 0
    )
    for batch_id in range(1, 5):
        deleted_keys_df = table(spark, [(100 + batch_id,)], "key bigint")
        keyed_table.upsert(
            table(spark, [(batch_id, "new")], SCHEMA), batch_id, deleted=deleted_keys_df
        )

    assert list_batch_ids(tmp_path)[0] == 0
    assert spark.read.parquet(str(tmp_path)).where("batch > 0").count() < 20
    assert_rows_equal(
        keyed_table.read().groupBy("value").count(), [("new", 4), ("old", 499_992)]
    )
    for key, expected in ((3, [(3, "new")]), (101, []), (77_777, [(77_777, "old")])):
        result_df = keyed_table.lookup(table(spark, [(key,)], "key int"))
        assert count_scanned_rows(result_df) < 50_000
        assert_rows_equal(result_df, expected)


def test_write_table_and_managed_folder_reject_existing_paths(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


def test_work_folders_use_shared_root_and_are_deleted_on_scope_exit(spark):
    unscoped_dir = Path(workspace.create_work_folder(spark, "lasting"))
    with workspace.work_scope():
        [scoped_dir] = run_concurrently(
            spark, lambda: Path(workspace.create_work_folder(spark, "passing"))
        )
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_shared_root(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda _name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(spark)


def test_write_table_stores_timestamp_statistics_and_restores_session_config(
    spark, tmp_path
):
    write_table(interactions(spark, [(1, 1, "view", 0)]), f"{tmp_path}/events")
    [parquet_file] = tmp_path.glob("events/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(3).statistics.has_min_max
    assert not any(spark.conf.get(name, None) for name in WRITE_SETTINGS)


def test_default_settings_respect_session_config_and_persist_until_last_thread_exits(
    spark,
):
    config_key = "spark.clickloom.example"
    second_entered = Event()
    first_exited = Event()

    def run_first_thread() -> None:
        with default_settings(spark, {config_key: "default"}):
            second_entered.wait(30)
        first_exited.set()

    def run_second_thread() -> str:
        with default_settings(spark, {config_key: "default"}):
            second_entered.set()
            first_exited.wait(30)
            return spark.conf.get(config_key, None)

    assert run_concurrently(spark, run_first_thread, run_second_thread) == [
        None,
        "default",
    ]
    assert spark.conf.get(config_key, None) is None
    with session_settings(spark, {config_key: "own"}), default_settings(
        spark, {config_key: "default"}
    ):
        assert spark.conf.get(config_key) == "own"
