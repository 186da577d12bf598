"""Tests for phrase search and benchmark contamination against brute-force references."""

import random
from itertools import combinations

import pytest

from clickloom.llm import queries, queries_sql
from clickloom.llm.decontamination import measure_contamination, drop_contaminated
from clickloom.llm.phrase_index import MAX_QUERY_WORDS, SEGMENT_BYTES, PhraseIndex
from clickloom.session import session_settings
from tests.building import table
from tests.comparing import assert_matches_sql, collect_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs,
    generate_text,
    with_clashing_columns,
)

ITEM_WORDS = generate_text(25, seed=1).split()


def make_benchmark(spark, items):
    return with_clashing_columns(table(spark, items, "item_id bigint, text string"))


def item_excerpt(start: int, end: int) -> str:
    return " ".join(ITEM_WORDS[start:end])


def test_contamination_matches_reference_across_segments_and_passes(spark, tmp_path):
    items = [
        (9, item_excerpt(0, 25)),
        (10, item_excerpt(5, 18)),
        (10, item_excerpt(5, 18)),
        (11, "Short, item!"),
    ]
    items += [(12, None), (13, "..."), (None, "nul byte"), (14, "la " * 12)]
    items += [(15, " ".join(EDGE_CASE_TEXTS[2**63 - 1].split()[-10:]))]
    texts = EDGE_CASE_TEXTS | {
        10: f"{generate_text(30, 2)} {item_excerpt(0, 25).title().replace(' ', ', ')} {generate_text(5, 3)}",
        11: item_excerpt(0, 9),
        12: item_excerpt(9, 18),
        13: f"{item_excerpt(3, 13)} gap {item_excerpt(3, 14)}",
        14: "a SHORT item; short items",
    }
    with session_settings(spark, {SEGMENT_BYTES.name: 200, MAX_QUERY_WORDS.name: 100}):
        PhraseIndex.build(make_docs(spark, texts), f"{tmp_path}/index")
        index = PhraseIndex.load(spark, f"{tmp_path}/index")
        actual = collect_by_doc_id(
            measure_contamination(index, make_benchmark(spark, items)),
            "n_words",
            "n_hit",
            "items",
        )
    assert actual == brute_force.compute_contamination(texts, items)
    assert actual[10][1:] == (25, ["10", "9"])
    assert [doc_id for doc_id in range(10, 15) if actual[doc_id][1]] == [10, 13, 14]


@pytest.mark.parametrize("slack", [0, 2])
def test_search_finds_all_exact_matches_and_all_documents_with_near_matches(
    spark, tmp_path, slack
):
    rng = random.Random(slack)
    docs = {i: rng.choices("aaabbcd", k=rng.randrange(12)) for i in range(60)}
    phrases = {str(i): rng.choices("abcdz", k=rng.randint(1, 4)) for i in range(40)}
    valid_matches = {
        (doc_id, query_id, positions[0], positions[-1], gaps)
        for doc_id, words in docs.items()
        for query_id, terms in phrases.items()
        for positions in combinations(range(len(words)), len(terms))
        if (gaps := positions[-1] - positions[0] + 1 - len(terms)) <= slack
        and [words[position] for position in positions] == terms
    }
    texts = {doc_id: " ".join(words) for doc_id, words in docs.items()}
    index = PhraseIndex.build(make_docs(spark, texts), f"{tmp_path}/index")
    query_rows = [*phrases.items(), ("none", None), ("blank", ["", None])]
    actual = collect_tuples(
        index.search(
            table(spark, query_rows, "query_id string, terms array<string>"), slack
        )
    )

    assert len(actual) == len(set(actual))
    assert (
        {match for match in valid_matches if match[4] == 0}
        <= set(actual)
        <= valid_matches
    )
    assert {match[:2] for match in actual} == {match[:2] for match in valid_matches}


def test_excerpt_with_inserted_words_is_only_a_near_match(spark, tmp_path):
    texts = {
        1: f"{item_excerpt(0, 5)} er um {item_excerpt(5, 10)}",
        2: f"{item_excerpt(0, 5)} er um ah {item_excerpt(5, 10)}",
    }
    index = PhraseIndex.build(make_docs(spark, texts), f"{tmp_path}/index")
    result_df = measure_contamination(
        index, make_benchmark(spark, [(7, item_excerpt(0, 25))])
    )
    assert collect_by_doc_id(result_df, "n_hit", "near_items") == {
        1: (0, ["7"]),
        2: (0, []),
    }


def test_posting_list_size_is_bounded_by_segment_size(spark, tmp_path):
    docs = make_docs(spark, dict.fromkeys(range(300), "the " * 25))
    with session_settings(spark, {SEGMENT_BYTES.name: 1_000}):
        postings = PhraseIndex.build(docs, f"{tmp_path}/index").postings
    assert postings.selectExpr("max(size(positions))").first()[0] == 250


def test_drop_contaminated_keeps_one_full_row_per_clean_document(spark):
    docs = make_docs(
        spark,
        [(1, item_excerpt(0, 10)), (2, "fine"), (2, "fine"), (3, None), (None, "lost")],
    )
    clean_df = drop_contaminated(
        docs, make_benchmark(spark, [(1, item_excerpt(0, 25))])
    )
    assert clean_df.columns == docs.columns
    assert collect_by_doc_id(clean_df, "text") == {2: "fine", 3: None}


@pytest.mark.parametrize(
    "texts, items", [({}, [(1, "word")]), ({1: "word"}, []), ({}, [])]
)
def test_handles_empty_corpus_or_benchmark(spark, tmp_path, texts, items):
    index = PhraseIndex.build(make_docs(spark, texts), f"{tmp_path}/index")
    result_df = measure_contamination(index, make_benchmark(spark, items))
    assert collect_by_doc_id(result_df, "n_hit") == dict.fromkeys(texts, 0)


def test_contamination_query_matches_reference_sql(spark, data_dir):
    result_df = queries.benchmark_contamination(spark, data_dir).drop("n_near_items")
    assert_matches_sql(result_df, queries_sql.EXACT_CONTAMINATION, data_dir)
