"""Tests for license rules, the keyword prefilter, and resolution of overlapping matches."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries, queries_sql
from clickloom.llm.license_rules import RULES, LicenseRule
from clickloom.llm.licenses import scan_licenses
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    collect_by_doc_id,
    make_docs,
    get_physical_plan,
    write_tables,
)

NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    "Creative Commons Attribution-ShareAlike License": ["cc-by-sa"],
    "Licensed under the Apache License,\n * Version 2.0": ["apache-2.0"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by\n# the Free Software Foundation; either version 2"
    " of the License, or (at your option) any later version": ["gpl-2.0-or-later"],
    "GNU Affero General Public License": ["agpl"],
    "dual GPLv3 / 3-clause BSD": ["bsd-3-clause", "gpl-3.0"],
    "Copyright (c) 2020 Nobody. All Rights Reserved.": ["copyright", "reserved"],
    "Alle Rechte vorbehalten": ["reserved"],
    "This map is in the public domain.": ["public-domain"],
    "This map is NOT in the public domain.": [],
    "It is not licensed under the MIT License, nor GPL-compatible.": [],
    "They commit license fraud; acc by noon; all rights reservedly": [],
}


@settings(deadline=None, database=None, derandomize=True, max_examples=2_000)
@given(st.data())
def test_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(RULES))
    match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert set(rule.keywords) & set(match.split(" "))


def test_notices_get_their_most_specific_label(spark):
    actual = collect_by_doc_id(
        scan_licenses(make_docs(spark, dict(enumerate(NOTICES)))), "labels", "score"
    )
    assert [actual[doc_id][0] for doc_id in range(len(NOTICES))] == list(
        NOTICES.values()
    )
    assert all(bool(labels) == (0 < score <= 1) for labels, score in actual.values())


def test_scan_matches_brute_force(spark):
    text = " İ ".join(NOTICES) * 2
    normalized = f" {' '.join(brute_force.tokenize(text))} "
    expected = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]
    matches_df = scan_licenses(make_docs(spark, {1: text})).selectExpr(
        "inline(matches)"
    )
    assert_rows_equal(matches_df.select("start", "end", "rule"), expected)


@pytest.mark.parametrize(
    "patterns, survivors",
    [
        (["b c", "a b c d"], [1]),
        (["b c", "b c"], [0]),
        (["c d e", "a b c"], [0]),
        (["c d", "a b"], [1, 0]),
        (["a b c", "c d e", "b c d"], [0]),
    ],
    ids=["contained", "equal", "overlapping", "adjacent", "overlapping two"],
)
def test_resolves_overlaps_by_containment_then_priority(spark, patterns, survivors):
    rules = [LicenseRule("label", ("c", "a"), pattern, 0.5) for pattern in patterns]
    findings = collect_by_doc_id(
        scan_licenses(make_docs(spark, {1: "a b c d e"}), rules), "findings"
    )[1]
    assert [finding["rule"] for finding in findings] == survivors


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    scanned_df = scan_licenses(make_docs(spark, [(1, "GPL"), (1, "GPL"), (None, None)]))
    assert_rows_equal(
        scanned_df.select("doc_id", "labels"), [(1, ["gpl"]), (1, ["gpl"]), (None, [])]
    )
    assert scan_licenses(make_docs(spark, {})).isEmpty()


def test_query_finds_all_base_phrases_without_shuffle(spark, data_dir, tmp_path):
    texts = (
        EDGE_CASE_TEXTS | dict(enumerate(NOTICES, 10)) | {9: "cc cc by CC-BY " * 20_000}
    )
    for input_dir in (data_dir, write_tables(tmp_path, texts.items())):
        findings_df = queries.license_findings(spark, input_dir)
        assert_built_in_only(findings_df)
        assert "Exchange" not in get_physical_plan(findings_df)
        assert_matches_sql(
            findings_df.drop("labels", "score"),
            queries_sql.BASE_LICENSE_PHRASES,
            input_dir,
        )
    assert collect_by_doc_id(findings_df, "base_labels", "labels")[15] == (
        "gpl",
        "gpl,lgpl-2.1",
    )
