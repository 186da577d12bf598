"""Tests for serialized per-user state. The malformed entries are synthetic test data."""

import json

import pytest

from clickloom.operators import saved_state
from clickloom.plans.checkpoints import advance_state, import_state
from clickloom.session import session_settings
from clickloom.sources.saved_entries import read_saved_state
from clickloom.sources.tables import SAVED_USER_STATE
from tests.building import (
    timestamp_at,
    make_payload,
    make_state_entry,
    make_messages,
    table,
)
from tests.comparing import assert_rows_equal, collect_tuples

VALID_STATE = make_state_entry(
    [("view", -300), ("click", 0)], clock=0, counters=(1, 1, 0, 0, 0)
)


def make_saved_state(spark, entries: dict):
    serialized = {
        key: e if isinstance(e, str) else json.dumps(e) for key, e in entries.items()
    }
    return table(spark, serialized.items(), SAVED_USER_STATE.schema)


def test_import_preserves_saved_values_and_quarantines_malformed_entries(
    spark, tmp_path
):
    malformed_entries = {
        "guest": VALID_STATE,
        "01": VALID_STATE,
        "3": '{"events": [',
        "4": VALID_STATE | {"events": None},
        "5": VALID_STATE | {"events": [{"event_type": "view"}]},
        "6": VALID_STATE | {"clicks_5m": 1.5},
        "7": VALID_STATE | {"max_event_time": "soon"},
        "8": VALID_STATE | {"events": [None]},
        "9": json.dumps(VALID_STATE) + ",null]}",
    }
    valid_entries = {"1": VALID_STATE | {"views_5m": 9}, "-2": make_state_entry()}
    state = import_state(
        make_saved_state(spark, valid_entries | malformed_entries), str(tmp_path)
    )
    assert_rows_equal(
        state.users,
        [
            (
                1,
                timestamp_at(0),
                timestamp_at(-30),
                2,
                timestamp_at(-300),
                9,
                1,
                0,
                0,
                0,
            ),
            (-2, None, None, 0, None, 0, 0, 0, 0, 0),
        ],
    )
    assert_rows_equal(
        state.events.drop("arrival"),
        [(1, "view", timestamp_at(-300)), (1, "click", timestamp_at(0))],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/unreadable_state")
    assert_rows_equal(
        quarantined_df, collect_tuples(make_saved_state(spark, malformed_entries))
    )


def test_missing_checkpoint_returns_empty_state(spark, tmp_path):
    for name in ("absent", "absent.json"):
        assert read_saved_state(spark, f"{tmp_path}/{name}").isEmpty()
    assert import_state(
        read_saved_state(spark, f"{tmp_path}/absent"), str(tmp_path)
    ).users.isEmpty()


def test_audit_reports_reason_for_each_invalid_entry(spark):
    entries = {
        "1": VALID_STATE | {"max_event_time": "2025-03-01T14:00:00+02:00"},
        "2": make_state_entry(),
        "3": VALID_STATE | {"watermark": None},
        "4": VALID_STATE | {"views_5m": 2},
        "5": make_state_entry([("other", -300.000001), ("other", 0)], clock=0),
        "6": make_state_entry(clock=0),
        "None": VALID_STATE,
    }
    assert_rows_equal(
        saved_state.audit_entries(
            saved_state.parse_entries(make_saved_state(spark, entries))
        ),
        [
            ("3", "wrong_watermark"),
            ("4", "wrong_counter"),
            ("5", "stale_event"),
            ("6", "wrong_max"),
            ("None", "unreadable"),
        ],
    )


def test_advance_state_updates_active_users_and_preserves_idle_users(spark, tmp_path):
    idle_entry = json.dumps(VALID_STATE | {"views_5m": 9})
    initial_state_df = make_saved_state(
        spark, {"1": VALID_STATE, "2": idle_entry, "3": "{"}
    )
    messages_df = make_messages(
        spark,
        [
            make_payload(1, "purchase", 10),
            make_payload(1, "search", -5),
            b"{",
            make_payload(3),
        ],
    )

    new_state = dict(
        collect_tuples(advance_state(messages_df, initial_state_df, str(tmp_path)))
    )

    assert new_state.keys() == {"1", "2", "3"}
    assert new_state["2"] == idle_entry
    updated_entry = json.loads(new_state["1"])
    assert [event["event_type"] for event in updated_entry["events"]] == [
        "search",
        "click",
        "purchase",
    ]
    assert updated_entry["watermark"] == "2025-03-01T11:59:40.000000+00:00"
    assert (updated_entry["views_5m"], updated_entry["purchases_5m"]) == (0, 1)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/skipped"), [(0, 2, "not_json_object", b"{")]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/unreadable_state"), [("3", "{")])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_json_document_is_read_in_multiple_partitions(spark, tmp_path, line_end):
    states = {
        str(n): make_state_entry([('tricky\n  "type', n)] * (n % 3), clock=n)
        for n in range(90)
    }
    state_path = tmp_path / "state.json"
    state_path.write_text(json.dumps(states, indent=2), newline=line_end)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        rows = collect_tuples(
            read_saved_state(spark, str(state_path)).selectExpr(
                "*", "spark_partition_id()"
            )
        )
    assert {key: json.loads(text) for key, text, _ in rows} == states
    assert len({partition_id for *_, partition_id in rows}) > 1


def test_truncated_document_loses_only_last_entry(spark, tmp_path):
    state_path = tmp_path / "state.json"
    state_path.write_text(
        json.dumps({"1": VALID_STATE, "2": VALID_STATE}, indent=2)[:-40]
    )
    state, malformed_df = saved_state.load(read_saved_state(spark, str(state_path)))
    assert_rows_equal(state.users.select("user_id"), [(1,)])
    assert_rows_equal(malformed_df.select("user_key"), [("2",)])


def test_reader_accepts_empty_document_and_rejects_compact_json(spark, tmp_path):
    (tmp_path / "empty.json").write_text("{}")
    (tmp_path / "compact.json").write_text(json.dumps({"1": VALID_STATE}))
    assert read_saved_state(spark, f"{tmp_path}/empty.json").isEmpty()
    with pytest.raises(Exception, match="indented by two blanks"):
        read_saved_state(spark, f"{tmp_path}/compact.json").collect()
