"""Tests for the helpers shared by the corpus operators."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickloom.llm import expressions
from clickloom.llm.components import connected_components
from clickloom.llm.corpus import (
    MAX_BROADCAST_KEYS,
    prepare_join_keys,
    deduplicate_by_id,
)
from clickloom.llm.kernels.texts import Texts, Words
from clickloom.session import session_settings
from tests.building import table
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs,
    get_physical_plan,
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aAbé漢İ9 _\0") | st.sampled_from(["w" * 64, "w" * 65, "w" * 64 + "x"])
    )
)
def test_kernel_tokenization_matches_reference_and_hashes_consistently(texts):
    words = Words.of(Texts.of(pa.array(["skipped", *texts])[1:]))
    expected = [brute_force.tokenize(text) for text in texts]
    decoded = [word.decode() for word in words.to_arrow().to_pylist()]
    assert decoded == sum(expected, [])
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    hashes = words.hashes()
    assert (
        len(set(decoded))
        == len(set(hashes))
        == len(set(zip(decoded, hashes, strict=True)))
    )


def test_split_words_expression_matches_reference(spark):
    docs = make_docs(spark, EDGE_CASE_TEXTS).where("text IS NOT NULL")
    actual = collect_by_doc_id(
        docs.withColumn("words", expressions.split_words(F.col("text"))), "words"
    )
    assert actual == {
        doc_id: brute_force.tokenize(EDGE_CASE_TEXTS[doc_id]) for doc_id in actual
    }


def test_prefix_sums_and_match_offsets(spark):
    arrays = [list(range(length)) for length in (0, 1, 2, 3, 8, 9, 100)]
    df = table(spark, [(values,) for values in arrays], "values array<int>")
    sums_df = df.select(F.size("values"), expressions.prefix_scan(F.col("values")))
    assert_rows_equal(
        sums_df, [(len(values), list(accumulate(values))) for values in arrays]
    )

    text = "12𝔸é 3  456"
    matches_df = spark.tvf.inline(expressions.find_matches(F.lit(text), F.lit(r"\d+")))
    assert_rows_equal(
        matches_df, [(*match.span(), match[0]) for match in re.finditer(r"\d+", text)]
    )


@pytest.mark.parametrize("bounds", [[], [3], [2, 4], [1, 3, 3, 8]])
def test_assigns_keys_to_range_buckets(spark, bounds):
    bucketed_df = spark.range(10).select(
        "id", expressions.range_bucket_index(F.col("id"), bounds)
    )
    assert_rows_equal(
        bucketed_df, [(key, sum(bound <= key for bound in bounds)) for key in range(10)]
    )


def test_deduplicate_keeps_max_text_and_drops_null_ids(spark):
    docs = make_docs(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_doc_id(deduplicated_df, "text", "row") == {
        1: ("b", "own row"),
        2: (None, "own row"),
    }


def test_deduplicate_avoids_shuffle_when_ids_are_unique(spark):
    docs = spark.range(5).selectExpr("id AS doc_id", "'text' AS text")
    assert "Exchange" not in get_physical_plan(deduplicate_by_id(docs))


@pytest.mark.parametrize("keys, is_broadcast", [(3, True), (4, False)])
def test_join_keys_are_broadcast_only_up_to_threshold(spark, keys, is_broadcast):
    limits = {MAX_BROADCAST_KEYS.name: 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, limits):
        unmatched_df = spark.range(10).join(
            prepare_join_keys(spark.range(keys), "keys"), "id", "left_anti"
        )
        assert ("Broadcast" in get_physical_plan(unmatched_df)) == is_broadcast
        assert unmatched_df.count() == 10 - keys


def test_connected_components_assigns_min_id_in_chain_star_and_random_graphs(spark):
    edges = [(node, node + 1) for node in range(-20, 20)]
    edges += [(999, leaf) for leaf in range(100, 300)]
    edges += np.random.default_rng(0).integers(2**40, 2**40 + 80, size=(60, 2)).tolist()
    edges = [(src, dst) for src, dst in edges if src != dst]
    components_df = connected_components(
        table(spark, [*edges, *edges, (77, 77)], "a bigint, b bigint")
    )
    assert dict(collect_tuples(components_df)) == brute_force.components(
        sum(edges, ()), edges
    )


def test_duplicate_id_does_not_shuffle_other_documents(spark):
    docs = spark.range(100).selectExpr(
        "least(id, 97) AS doc_id",
        "string(id) AS text",
        "NULL AS nothing",
        "1 AS twin",
        "2 AS twin",
    )
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    expected = [(n, str(n), None, 1, 2) for n in range(97)] + [(97, "99", None, 1, 2)]
    assert sorted(map(tuple, deduplicated_df.collect())) == expected


def test_large_range_bounds_list_is_constant_folded(spark):
    bounds = [b"\xff" + i.to_bytes(3) for i in range(100_000)]
    keys_df = table(
        spark, [(b"",), (bounds[70_000],), (b"\xff\xff",)], "key binary"
    ).repartition(2)
    bucketed_df = keys_df.select(
        expressions.range_bucket_index(F.col("key"), bounds).alias("range")
    )
    assert "from_json" not in get_physical_plan(bucketed_df)
    assert_rows_equal(bucketed_df, [(0,), (70_001,), (100_000,)])
