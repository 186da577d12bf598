"""Small versions of the standard tables, filled with edge cases that tend to break jobs.

All data is synthetic, including the corrupt messages and state entries. The keys are skewed (one
user and one item account for a third of the rows), IDs span the full 64-bit range, and timestamps
tie or miss a boundary by one microsecond.
"""

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from clickloom.sources import tables
from tests.building import make_arrow_table, timestamp_at, make_state_entry

USERS = [2**40, 0, -1, 2**63 - 1, -(2**63), *range(1, 26)]
ITEMS = [-(2**33), 0, 2**63 - 1, -(2**63), *range(1, 42)]
EVENT_TYPES = ["view", "view", "click", "search", "add_to_cart", "purchase"] * 4
UNKNOWN_EVENT_TYPES = ["VIEW", " click", "", "wishlist", "vіew"]
DEVICES = ["mobile", "Mobile", "", 'say "hi"\n', "\U0001f4f1"]

MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"17",
    b'[{"user_id": 1}]',
    b'{"user_id": 1, "item_id": 2, "event_type": "vi',
    b'{"user_id": 1, "device": "\xff"}',
    b'{"user_id": 1} and more',
    b"{}",
]
INVALID_FIELDS = [
    {"user_id": "7"},
    {"user_id": 2**63},
    {"item_id": 3.0},
    {"item_id": {"id": 3}},
    {"event_type": 5},
    {"event_time": "2025-02-30T12:00:00Z"},
    {"event_time": "2025-03-01"},
    {"event_time": 1740830400},
]


def _sample_skewed_id(rng: Random, ids: list[int]) -> int:
    return ids[0] if rng.random() < 1 / 3 else rng.choice(ids)


def _generate_events(rng: Random, count: int) -> list[dict]:
    """Generate events in arrival order, in hourly bursts of about 15 minutes each."""
    events = []
    for index in range(count):
        if events and rng.random() < 0.05:
            events.append(rng.choice(events[-20:]))
            continue
        hour, position = divmod(index, count // 4)
        lag = rng.choice([0, 0, 0, 15, 30, 30, 45, 300, 4000, 8000])
        seconds = (
            3600 * hour + 15 * (position // 2) - lag + rng.choice([0, 0, 1e-6, -1e-6])
        )
        values = {
            "event_id": f"event-{index}",
            "user_id": _sample_skewed_id(rng, USERS[: len(USERS) - 4 * hour]),
            "item_id": (
                _sample_skewed_id(rng, ITEMS) if rng.random() < 0.97 else 1000 + index
            ),
            "event_type": rng.choice(EVENT_TYPES + UNKNOWN_EVENT_TYPES),
            "event_time": (
                timestamp_at(seconds)
                if index % 97
                else datetime(2010, 1, 1, tzinfo=UTC)
            ),
            "device": rng.choice(DEVICES),
            "country": rng.choice(["NA", "DE", "de "]),
            "session_id": f"session-{hour}",
        }
        events.append(
            {k: None if rng.random() < 0.03 else v for k, v in values.items()}
        )
    return events


def _generate_message_value(rng: Random, event: dict) -> bytes | None:
    if rng.random() < 0.06:
        return rng.choice(MALFORMED_MESSAGES)
    fields = dict(event, event_time=None)
    event_time = event["event_time"]
    if event_time is not None:
        timestamp_variants = [
            event_time.isoformat(),
            event_time.isoformat().replace("+00:00", "Z"),
            event_time.replace(tzinfo=None).isoformat(),
            event_time.astimezone(timezone(timedelta(hours=-3.5))).isoformat(),
        ]
        fields[rng.choice(["event_time", "timestamp"])] = rng.choice(timestamp_variants)
    if rng.random() < 0.06:
        fields |= rng.choice(INVALID_FIELDS)
    return json.dumps(fields, indent=rng.choice([None, 1]), ensure_ascii=False).encode()


def _generate_messages(rng: Random) -> list[tuple]:
    rows = []
    for index, event in enumerate(_generate_events(rng, 480)):
        user_key = str(event["user_id"]).encode()
        key = rng.choice([user_key] * 30 + [None, b"0" + user_key])
        partition = (event["user_id"] or 0) % 3 if index % 41 else rng.randrange(3)
        arrival_time = timestamp_at(3600 * (index // 120) + 15 * (index % 120 // 2))
        value = _generate_message_value(rng, event)
        rows.append(
            (key, value, "user-events", partition, 2**33 + 3 * index, arrival_time)
        )
    return rows


def _generate_saved_state(rng: Random) -> list[tuple]:
    rows = [
        (key, json.dumps(make_state_entry()))
        for key in ("guest", "+3", "007", " 4", str(2**63))
    ]
    for user in USERS[:-4]:
        max_event_time = rng.choice([-400, -30, 0, 600, 10**6])
        lags = [0, *rng.choices([15, 300, 301], k=40 if user == USERS[0] else 2)]
        events = [
            (rng.choice(EVENT_TYPES + UNKNOWN_EVENT_TYPES), max_event_time - lag)
            for lag in lags
        ]
        valid_state = make_state_entry(
            events, max_event_time, rng.choices(range(3), k=5)
        )
        variants = [
            json.dumps(make_state_entry()),
            json.dumps(make_state_entry(events)),
            json.dumps(valid_state | {"watermark": None}),
            json.dumps(valid_state | {"watermark": "soon"}),
            json.dumps(valid_state | {"views_5m": "1"}),
            json.dumps(valid_state)[:-9],
        ]
        is_edge_case = user != USERS[0] and rng.random() < 0.4
        rows.append(
            (
                str(user),
                (
                    rng.choice(variants)
                    if is_edge_case
                    else json.dumps(valid_state, indent=2)
                ),
            )
        )
    return rows


def _generate_vectors(rng: Random, ids: list[int]) -> list[tuple]:
    """Generate factor vectors, including some invalid ones.

    Values are multiples of 0.25, so dot products are exact and often tie.
    """
    vectors = [[rng.randint(-2, 3) / 4 for _ in range(32)] for _ in ids[:-3]]
    vectors[5:10] = [
        [],
        [0.5] * 31,
        [math.nan] * 32,
        [math.inf] + [0.0] * 31,
        [None] + [0.0] * 31,
    ]
    vectors[10:13] = [vectors[0]] * 3
    return list(zip(ids, vectors))


def _generate_candidates(rng: Random) -> list[tuple]:
    def generate_candidate() -> dict | None:
        score = rng.choice(
            [1.0, 2.5, 2.5, 4.0, -1.0, None, math.nan, math.inf, -math.inf]
        )
        item = rng.choice([*ITEMS[:15], None])
        return {"item_id": item, "rating": score} if rng.random() < 0.95 else None

    candidate_lists = [
        [generate_candidate() for _ in range(rng.choice([0, 2, 8, 30]))]
        for _ in USERS[:-2]
    ]
    return list(zip(USERS, [*candidate_lists, None]))


def _generate_table_data() -> dict[tables.Table, list]:
    rng = Random(7)
    pre_epoch_row = (
        1,
        2,
        "click",
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    )
    app_events = [
        dict(e, arrival_no=2**32 + 2 * n)
        for n, e in enumerate(_generate_events(rng, 400))
    ]
    app_events.append(
        (2**33, "reset clock", *pre_epoch_row[:3], pre_epoch_row[3].replace(hour=22))
    )
    table_data = {
        tables.INTERACTIONS: [*_generate_events(rng, 600), pre_epoch_row, (), ()],
        tables.TOPIC_MESSAGES: _generate_messages(rng),
        tables.APP_EVENTS: app_events,
        tables.SAVED_USER_STATE: _generate_saved_state(rng),
        tables.USER_FACTORS: _generate_vectors(rng, USERS),
        tables.ITEM_FACTORS: _generate_vectors(rng, ITEMS),
        tables.CANDIDATE_LISTS: _generate_candidates(rng),
    }
    for rows in table_data.values():
        rng.shuffle(rows)
    return table_data


def _write(output_dir: Path, table_data: dict[tables.Table, list]) -> str:
    for table, rows in table_data.items():
        pq.write_table(
            make_arrow_table(rows, table.schema), table.path(str(output_dir))
        )
    return str(output_dir)


def write_all_tables(output_dir: Path) -> str:
    return _write(output_dir, _generate_table_data())


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, {table: [] for table in _generate_table_data()})
