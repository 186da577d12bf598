"""End-to-end tests that chain CLI commands into typical workflows."""

import json
import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

from clickloom.cli import build_parser, main
from clickloom.cli import options as opt
from clickloom.operators.lists import from_serving_format, explode_lists
from clickloom.operators.saved_state import load
from clickloom.plans.training import TrainingConfig
from clickloom.queries import ratings_sql, topic_sql, user_state_sql, windows_sql
from clickloom.queries.index import all_queries
from clickloom.queries.recommendations_sql import (
    TOP_UNSEEN,
    TOP_UNSEEN_FOR_ACTIVE_USERS,
)
from clickloom.queries.topic_sql import IS_COMPLETE, VALID_INTERACTIONS
from clickloom.settings import WindowConfig
from clickloom.sizing import SEGMENT_ROWS, SHARD_ITEMS
from clickloom.sources.models import load_model, get_serving_table
from clickloom.sources.tables import (
    APP_EVENTS,
    INTERACTIONS,
    SAVED_USER_STATE,
    TOPIC_MESSAGES,
)
from clickloom.sources.topics import KafkaTopic
from clickloom.streaming import consumer, ingest, serving
from clickloom.streaming.features import latest_window_table
from tests.comparing import assert_matches_sql, run_sql

AVAILABLE_NOW_ARGS = "--trigger available-now"
FAST_ALS_ARGS = "--rank 3 --max-iter 2"


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command and parses its JSON Lines output."""

    def run_command(command: str) -> list[dict]:
        assert main(command.split()) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_pipeline_from_app_events_to_served_recommendations(
    spark, run, small_dir, tmp_path
):
    topic_args = f"--topic-folder {tmp_path}/topic"
    interactions_args = f"--interactions {tmp_path}/interactions"
    run(
        f"publish --events {APP_EVENTS.path(small_dir)} {topic_args} --checkpoint {tmp_path}/a {AVAILABLE_NOW_ARGS}"
    )
    output_args = f"--features {tmp_path}/features {interactions_args}"
    triggers = run(
        f"features {topic_args} {output_args} --checkpoint {tmp_path}/b {AVAILABLE_NOW_ARGS}"
    )
    [report] = run(
        f"train {interactions_args} --output {tmp_path}/runs {FAST_ALS_ARGS} --list-length 3"
    )
    model_path = f"{tmp_path}/runs/run=1/model"
    run(
        f"recommend {interactions_args} --model {model_path} --rank 3 --output {tmp_path}/lists"
    )

    events = APP_EVENTS.read(spark, small_dir)
    assert sum(trigger["input_rows"] for trigger in triggers) == events.count()
    assert report["total_interactions"] == events.where(IS_COMPLETE).count()
    assert report["model_rank"] == 3 and "ndcg_at_3" in report
    recommendations = get_serving_table(spark, f"{tmp_path}/lists").read()
    assert recommendations.count() == load_model(spark, model_path, 3).users.count() > 0


def test_consumer_and_batch_job_save_same_state(spark, run, small_dir, tmp_path):
    topic_args = f"--topic-folder {TOPIC_MESSAGES.path(small_dir)}"
    state_args = f"--saved-state {SAVED_USER_STATE.path(small_dir)}"
    checkpoint = f"{tmp_path}/job"
    run(
        f"consume {topic_args} {state_args} --output {tmp_path}/out --checkpoint {checkpoint} {AVAILABLE_NOW_ARGS}"
    )
    run(f"export-state --checkpoint {checkpoint} --output {tmp_path}/exported")
    run(f"advance-state {topic_args} {state_args} --output {tmp_path}/batch")
    for path in (f"{tmp_path}/exported", SAVED_USER_STATE.path(f"{tmp_path}/batch")):
        state, _ = load(spark.read.parquet(path))
        assert_matches_sql(state.users, user_state_sql.ADVANCED_STATE, small_dir)


def test_ingestion_commands_agree_on_valid_row_count(spark, run, small_dir, tmp_path):
    topic_args = f"--topic-folder {TOPIC_MESSAGES.path(small_dir)}"
    raw_args = f"--interactions {tmp_path}/raw --checkpoint {tmp_path}/a"
    run(f"land {topic_args} {raw_args} {AVAILABLE_NOW_ARGS}")
    [report] = run(
        f"land-and-train {topic_args} {raw_args} --output {tmp_path}/runs {FAST_ALS_ARGS}"
    )
    output_args = f"--interactions {tmp_path}/clean --quarantine {tmp_path}/quarantine"
    run(
        f"land-validated {topic_args} {output_args} --checkpoint {tmp_path}/b {AVAILABLE_NOW_ARGS}"
    )
    run(f"backfill {topic_args} --history {tmp_path}/history")

    valid_count = run_sql(VALID_INTERACTIONS, small_dir).num_rows
    assert report["total_interactions"] == valid_count
    for name in ("raw", "clean", "history"):
        assert (
            spark.read.parquet(f"{tmp_path}/{name}").where(IS_COMPLETE).count()
            == valid_count
        )


def served_rows(spark, path: str):
    return explode_lists(from_serving_format(get_serving_table(spark, path).read()))


def current_counts(spark, path: str):
    return consumer.StateTables(spark, path).users.read().drop("oldest_event_time")


def make_output_reader(open_output):
    return lambda spark, path: open_output(spark, path).read()


EVENTS_ARGS = "--events {data}/app_events.parquet"
TOPIC_ARGS = "--topic-folder {data}/topic_messages.parquet"
MODEL_ARGS = "--interactions {data}/interactions.parquet --model {data}"
STREAM_CASES = {
    f"deduplicate {EVENTS_ARGS}": (
        make_output_reader(ingest.unique_events_folder),
        topic_sql.DEDUPLICATED_EVENTS,
    ),
    f"track-progress {TOPIC_ARGS}": (
        make_output_reader(ingest.progress_table),
        topic_sql.PARTITION_PROGRESS,
    ),
    f"latest-windows {EVENTS_ARGS}": (
        make_output_reader(latest_window_table),
        windows_sql.LATEST_CLOSED_WINDOWS,
    ),
    f"current-counts {TOPIC_ARGS}": (
        current_counts,
        user_state_sql.CURRENT_TOPIC_COUNTS,
    ),
    f"late-events {EVENTS_ARGS}": (
        make_output_reader(consumer.late_events_folder),
        user_state_sql.LATE_EVENTS,
    ),
    f"retire-idle {EVENTS_ARGS}": (
        make_output_reader(consumer.archive_folder),
        user_state_sql.IDLE_USERS,
    ),
    f"keep-ratings {TOPIC_ARGS}": (
        make_output_reader(serving.ratings_table),
        ratings_sql.TOPIC_RATINGS,
    ),
    f"refresh-lists {EVENTS_ARGS} {MODEL_ARGS}": (
        served_rows,
        TOP_UNSEEN_FOR_ACTIVE_USERS,
    ),
}


@pytest.mark.parametrize("line", STREAM_CASES, ids=lambda command: command.split()[0])
def test_streaming_command_output_matches_sql(spark, run, small_dir, tmp_path, line):
    read_output, expected_sql = STREAM_CASES[line]
    run(
        f"{line.format(data=small_dir)} --output {tmp_path}/out --checkpoint {tmp_path}/job {AVAILABLE_NOW_ARGS}"
    )
    assert_matches_sql(read_output(spark, f"{tmp_path}/out"), expected_sql, small_dir)


def test_model_maintenance_commands(spark, run, small_dir, tmp_path):
    interactions_args = f"--interactions {INTERACTIONS.path(small_dir)}"
    trials = run(
        f"tune {interactions_args} --output {tmp_path} --ranks 3 --reg-params 0.1 0.3 --max-iter 2"
    )
    common_args = f"{interactions_args} --model {tmp_path}/run=1/model {FAST_ALS_ARGS}"
    loss_history = run(
        f"warm-start {common_args} --output {tmp_path}/warm --tolerance 0.001"
    )
    run(f"fold-in {common_args} --output {tmp_path}/folded")
    comparison = run(f"compare {common_args} --output {tmp_path}")

    assert sorted(trial["is_best"] for trial in trials) == [False, True]
    assert loss_history[0]["loss"] >= loss_history[1]["loss"]
    assert {row["model"] for row in comparison} == {
        "retrained",
        "deployed",
        "popularity",
    }
    assert (tmp_path / "folded" / "user_factors.parquet").exists()
    assert not load_model(spark, f"{tmp_path}/run=2/model", 3).items.isEmpty()


def test_new_process_searches_sharded_catalogue_and_cleans_up_checkpoints(
    spark, small_dir, tmp_path
):
    """Expression IDs start at zero in a new process, which can make Spark confuse columns."""
    checkpoint_dir = tmp_path / "shared"
    spark_conf = {
        SHARD_ITEMS.name: 1500,
        SEGMENT_ROWS.name: 500,
        "spark.checkpoint.dir": checkpoint_dir,
    }
    submit_args = " ".join(
        f"--conf {name}={value}" for name, value in spark_conf.items()
    )
    input_args = ["--interactions", INTERACTIONS.path(small_dir), "--model", small_dir]
    subprocess.run(
        [
            sys.executable,
            "-m",
            "clickloom",
            "recommend",
            *input_args,
            "--output",
            tmp_path / "lists",
        ],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell"},
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    assert_matches_sql(served_rows(spark, f"{tmp_path}/lists"), TOP_UNSEEN, small_dir)
    assert not any(checkpoint_dir.rglob("*.parquet"))


def test_query_command_writes_result(spark, run, small_dir, tmp_path):
    run(f"query pair_ratings --data {small_dir} --output {tmp_path}/result")
    result = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(result, ratings_sql.PAIR_RATINGS, small_dir)


@pytest.mark.usefixtures("spark")
def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert (
        main(["train", "--interactions", str(tmp_path), "--output", str(tmp_path)]) == 1
    )
    assert "no interactions are stored" in capsys.readouterr().err


def test_documentation_lists_every_query():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == all_queries().keys()


def test_cli_defaults_match_config_defaults():
    parse = build_parser().parse_args
    command = "features --brokers b:9092 --topic t --features f --interactions i --checkpoint c"
    args = parse(command.split())
    assert (args.trigger, opt.window_rules_from_args(args)) == (
        "30 seconds",
        WindowConfig(),
    )
    assert opt.topic_from_args(args) == KafkaTopic("b:9092", "t")
    assert (
        opt.training_config_from_args(
            parse("train --interactions i --output o".split())
        )
        == TrainingConfig()
    )
