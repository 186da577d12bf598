"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries, substring_dedup
from clickloom.llm.kernels.repeats import Pieces
from clickloom.llm.kernels.suffix_sort import build_suffix_arrays
from clickloom.llm.kernels.texts import Texts
from clickloom.llm.substring_dedup import PIECES_PER_BUCKET, deduplicate_substrings
from clickloom.session import session_settings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs,
    generate_text,
    read_texts,
    apply_edits,
)
from tests.test_recovery import assert_survives_executor_loss

STRINGS = st.lists(
    st.text("ab\0", max_size=80).map(str.encode) | st.binary(), min_size=1
)


def assert_equals_brute_force(spark, texts: dict, window: int) -> None:
    results = collect_by_doc_id(
        deduplicate_substrings(make_docs(spark, texts), window), "spans", "kept"
    )
    actual = {
        doc_id: ([tuple(s.values()) for s in spans], kept_bytes)
        for doc_id, (spans, kept_bytes) in results.items()
    }
    assert actual == brute_force.remove_duplicate_substrings(texts, window)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(STRINGS)
def test_builds_sorted_suffix_array_for_each_string(strings):
    texts = Texts.of(pa.array(strings))
    suffix_arrays = build_suffix_arrays(texts)
    for string, (start, end) in zip(strings, pairwise(texts.offsets), strict=True):
        expected = sorted(string[pos:] for pos in range(len(string)))
        assert [string[pos - start :] for pos in suffix_arrays[start:end]] == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(STRINGS, st.integers(1, 20), st.integers(0, 10))
def test_pieces_cover_each_window_once_and_equal_windows_share_anchor(
    strings, anchor_size, extra_size
):
    window = anchor_size + extra_size
    pieces = Pieces.of(Texts.of(pa.array(strings)), window, anchor_size)
    positions = []
    anchors = {}
    for row, start, length, anchor, is_periodic in zip(*pieces, strict=True):
        starts = range(start, start + length - window + 1)
        substrings = {strings[row][pos : pos + window] for pos in starts}
        assert is_periodic or len(substrings) == len(starts)
        assert all(
            anchors.setdefault(substring, anchor) == anchor for substring in substrings
        )
        positions += [(row, pos) for pos in starts]
    assert positions == [
        (n, pos) for n, s in enumerate(strings) for pos in range(len(s) - window + 1)
    ]


def test_handles_duplicate_documents_shared_passages_and_edge_cases(spark):
    page = generate_text(400, seed=1)
    passage = "".join(random.Random(0).choices("qwxyz", k=100))
    texts = EDGE_CASE_TEXTS | {20: page, 10: page, 30: apply_edits(page, 6, seed=2)}
    texts |= {40: f"<{passage}>", 41: f"[{passage}]", 42: f"({passage[:99]})"}
    texts |= {
        50: generate_text(12, 3),
        51: generate_text(12, 4),
        52: generate_text(12, 3) + generate_text(12, 4),
    }
    texts |= {
        60: f"{generate_text(40, 5)} / {generate_text(40, 5)}",
        61: EDGE_CASE_TEXTS[2**63 - 1][-150:],
    }
    assert_equals_brute_force(spark, texts, window=100)


@pytest.mark.parametrize("window", [1, 12])
def test_handles_highly_repetitive_texts(spark, window):
    rng = random.Random(window)
    texts = {n: "".join(rng.choices("aab", k=rng.randrange(60))) for n in range(80)}
    with session_settings(spark, {PIECES_PER_BUCKET.name: 3}):
        assert_equals_brute_force(spark, texts, window)


def test_common_boilerplate_does_not_exceed_bucket_limit(spark, monkeypatch):
    max_bucket_sizes = []
    original_compare = substring_dedup._compare

    def compare_spy(pieces_df, window):
        max_bucket_sizes.append(
            pieces_df.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        )
        return original_compare(pieces_df, window)

    monkeypatch.setattr(substring_dedup, "_compare", compare_spy)
    footer = generate_text(50, seed=1)
    line = generate_text(17, seed=2)
    texts = {
        n: f"{generate_text(30, n)} {footer} {generate_text(30, -n)} {line} {n}"
        for n in range(3, 300)
    }
    assert_equals_brute_force(
        spark, texts | dict.fromkeys(range(300, 500), texts[7]), window=100
    )
    assert 1 < max_bucket_sizes[0] <= PIECES_PER_BUCKET.default


def test_deduplicates_rows_and_replaces_truncated_utf8_characters(spark):
    rows = [(1, "abcé"), (1, "abcé"), (2, "abcè!"), (None, "è!xyz")]
    result_df = deduplicate_substrings(make_docs(spark, rows), window=4)
    assert collect_by_doc_id(result_df, "n_bytes", "text") == {
        1: (5, "abcé"),
        2: (6, "\ufffd!"),
    }
    assert_survives_executor_loss(spark, result_df)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_docs(spark, {})).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    texts = read_texts(data_dir)
    expected = {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_duplicate_substrings(
            texts
        ).items()
    }
    result_df = queries.repeated_substrings(spark, data_dir)
    assert (
        collect_by_doc_id(result_df, "n_removed", "n_spans", "kept_sha256") == expected
    )
