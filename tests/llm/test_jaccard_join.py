"""Tests for Jaccard similarity clustering against a brute-force all-pairs reference."""

import random

import pytest

from clickloom.llm import queries, queries_sql
from clickloom.llm.corpus import MAX_BROADCAST_KEYS
from clickloom.llm.jaccard_join import JaccardJoin
from clickloom.llm.token_groups import MAX_GROUP_SETS, TokenGroups
from clickloom.session import session_settings
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs,
    generate_text,
    apply_edits,
    write_tables,
)
from tests.test_recovery import assert_survives_executor_loss

COLUMNS = ("n_shingles", "component_id", "n_links")


def test_clusters_duplicates_chains_boilerplate_and_edge_cases(spark):
    words = generate_text(300, seed=1).split()
    footer = generate_text(80, seed=2)
    texts = EDGE_CASE_TEXTS | {
        10: "",
        11: "X",
        12: "la la la la la",
        13: "a b c d",
        14: "A\tb c\nd",
    }
    texts |= {15: apply_edits(EDGE_CASE_TEXTS[2**63 - 1], 50, seed=3)}
    texts |= {20 + n: " ".join(generate_text(14, seed=4).split()[n:]) for n in (0, 2)}
    texts |= {30 + n: " ".join(generate_text(13, seed=5).split()[n:]) for n in (0, 2)}
    texts |= {100 - n: " ".join(words[8 * n :][:100]) for n in range(12)}
    texts |= {200 + n: f"{generate_text(n, seed=n + 6)} {footer}" for n in range(1, 30)}
    texts |= {
        300 + n: apply_edits(generate_text(120, seed=50), n % 5, seed=n)
        for n in range(40)
    }
    actual = collect_by_doc_id(
        JaccardJoin().classes(make_docs(spark, texts), count_links=True), *COLUMNS
    )
    assert actual == brute_force.jaccard_components(texts)
    assert [actual[doc_id][1] for doc_id in (10, 22, 32, 100)] == [10, 20, 32, 89]


@pytest.mark.parametrize("width, percent, count_links", [(1, 70, True), (2, 60, False)])
def test_small_group_limit_preserves_links_between_dense_sets(
    spark, width, percent, count_links
):
    rng = random.Random(percent)
    letters = "abcdefghijklmnop"[: 16 // width**2]
    texts = {n: " ".join(rng.choices(letters, k=rng.randrange(12))) for n in range(150)}
    limits = {MAX_GROUP_SETS.name: 3, MAX_BROADCAST_KEYS.name: 1}
    columns = COLUMNS[: 2 + count_links]
    with session_settings(spark, limits | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        components_df = JaccardJoin(width, percent).classes(
            make_docs(spark, texts), count_links
        )
        actual = collect_by_doc_id(components_df, *columns)
    expected = brute_force.jaccard_components(texts, width, percent)
    assert actual == {
        doc_id: values[: len(columns)] for doc_id, values in expected.items()
    }


def test_connects_large_cluster_without_comparing_all_group_pairs(spark, monkeypatch):
    pair_counts, original_open = [], TokenGroups._open

    def open_spy(groups, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_open(groups, pairs_df)

    monkeypatch.setattr(TokenGroups, "_open", open_spy)
    texts = {
        n: apply_edits(generate_text(300, seed=1), 2, seed=n) for n in range(2_000)
    }
    with session_settings(spark, {MAX_GROUP_SETS.name: 20}):
        actual = collect_by_doc_id(
            JaccardJoin().classes(make_docs(spark, texts)), "component_id"
        )
    assert actual == dict.fromkeys(texts, 0)
    assert (
        sum(pair_counts) < 1_000
    ), "all pairs of the hundred groups would be five thousand"


def test_drop_duplicates_keeps_one_full_row_per_component(spark):
    page = generate_text(100, seed=1)
    rows = [(5, page), (3, page), (3, page), (4, apply_edits(page, 1, seed=1))]
    docs_df = make_docs(
        spark,
        [*rows, (6, None), (7, None), (8, generate_text(100, seed=2)), (None, "lost")],
    )
    deduplicated_df = JaccardJoin().drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_doc_id(deduplicated_df, "size") == dict.fromkeys(
        [3, 6, 7, 8], "own size"
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(make_docs(spark, {})).isEmpty()


def test_query_counts_all_links_in_large_near_duplicate_cluster(spark, tmp_path):
    texts = {
        n: apply_edits(generate_text(120, seed=1), n % 4, seed=n) for n in range(120)
    }
    texts |= {200: None, 201: "", 202: generate_text(120, seed=2)}
    input_dir = write_tables(tmp_path, texts.items())
    with session_settings(spark, {MAX_GROUP_SETS.name: 5}):
        components_df = queries.near_duplicate_classes(spark, input_dir)
        assert collect_by_doc_id(
            components_df, *COLUMNS
        ) == brute_force.jaccard_components(texts)
    assert_matches_sql(components_df, queries_sql.NEAR_DUPLICATE_CLASSES, input_dir)


def test_query_matches_sql_and_survives_executor_loss(spark, data_dir):
    components_df = queries.near_duplicate_classes(spark, data_dir)
    assert_matches_sql(components_df, queries_sql.NEAR_DUPLICATE_CLASSES, data_dir)
    assert_survives_executor_loss(spark, components_df)
