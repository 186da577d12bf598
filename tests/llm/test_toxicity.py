"""Tests for the conditional random field (CRF) and toxicity scoring. All insults are made-up words."""

import pickle
import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickloom.llm import queries, toxicity
from clickloom.llm.kernels.crf import Chains, Crf
from tests.building import table
from tests.comparing import collect_records, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs,
    generate_text,
    with_clashing_columns,
    apply_edits,
    write_tables,
)

INSULTS = ["zonkwit", "quxhead", "wrzlbag"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(60, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


TEXTS = {
    n: generate_toxic_text(n) if n % 8 == 0 else generate_text(60, n)
    for n in range(400)
}
TRUE_LABELS = [(n, int(n % 8 == 0)) for n in TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(0, 0), (0, 1), (1, None), (None, 1), (12345, 1)]
    docs_df = make_docs(
        spark, [*TEXTS.items(), (8, TEXTS[8]), (None, "nameless"), (400, None)]
    )
    return toxicity.fit(
        docs_df,
        with_clashing_columns(
            table(spark, [*TRUE_LABELS, *edge_case_labels, (400, 0)], LABELS_SCHEMA)
        ),
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 6, 2]])
@pytest.mark.parametrize("link", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(lengths, link):
    scores = np.random.default_rng(0).normal(scale=2, size=sum(lengths))
    is_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    node_marginals, edge_marginals = Crf(scores, 0.0, link).marginals(
        Chains(np.arange(len(scores))[None], is_start)
    )
    for start, end in pairwise(np.cumsum([0, *lengths])):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        both_toxic = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ scores[start:end] + link * both_toxic.sum(axis=1))
        assert node_marginals[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert edge_marginals[start:end] == pytest.approx(
            [0, *(weights @ both_toxic / weights.sum())]
        )


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = f"漢字 𝔸 {generate_text(20, 1)} Zonkwit, QUXHEAD! {generate_text(20, 2)} wrzlbag"
    [result] = collect_records(model.score(make_docs(spark, {1: text})))
    assert [text[s["start"] : s["end"]] for s in result["spans"]] == [
        "Zonkwit, QUXHEAD",
        "wrzlbag",
    ]
    assert result["score"] > 0.9


def test_scores_are_robust_to_document_length(spark, model):
    long_text = EDGE_CASE_TEXTS[2**63 - 1]
    scores = collect_by_doc_id(
        model.score(
            make_docs(
                spark, EDGE_CASE_TEXTS | {9: f"{long_text} {generate_toxic_text(1)}"}
            )
        ),
        "score",
    )
    assert scores.pop(9) > 0.9
    assert scores.keys() == EDGE_CASE_TEXTS.keys()
    assert all(0 <= score < toxicity.THRESHOLD / 3 for score in scores.values())


def test_row_score_depends_only_on_text(spark, model):
    docs_df = make_docs(
        spark,
        [(1, generate_toxic_text(1))] * 2
        + [(None, generate_toxic_text(1)), (1, "ba"), (None, None)],
    )
    scores = [row["score"] for row in collect_records(model.score(docs_df))]
    assert len(scores) == 5 and scores.count(max(scores)) == 3
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_by_doc_id(non_toxic_df, "text") == {1: "ba", None: None}
    assert model.score(docs_df.limit(0)).isEmpty()


def test_model_serialization_is_compact_and_lossless(model):
    serialized = pickle.dumps(model.crf)
    assert len(serialized) < model.crf.weights.nbytes / 10
    assert np.array_equal(pickle.loads(serialized).weights, model.crf.weights)


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    texts, labels = {}, []
    for n in range(200):
        prefix = generate_text(20, n)
        texts[n] = (
            f"{prefix} {'you' if n % 2 else 'a'} goose {generate_text(9, -n)} you {generate_text(3, n + 999)}"
        )
        labels.append(
            (n, n % 2, [(len(prefix) + 5, len(prefix) + 10)] if n % 2 else None)
        )
    labels_df = table(
        spark, labels, f"{LABELS_SCHEMA}, marks array<struct<start:int,end:int>>"
    )
    model = toxicity.fit(make_docs(spark, texts), labels_df, span_column="marks")
    spans = collect_by_doc_id(
        model.score(make_docs(spark, {1: "so you goose", 2: "so a goose"})), "spans"
    )
    assert [(span["start"], span["end"]) for span in spans[1]] == [(7, 12)] and spans[
        2
    ] == []


def test_toxic_near_duplicates_do_not_cause_false_positives(spark):
    benign_text = "quince medlar sloe rowan damson"
    original = f"{TEXTS[0]} {benign_text} {generate_text(200, 7)}"
    near_duplicates = {1000 + n: apply_edits(original, 1, n) for n in range(100)}
    labels_df = table(
        spark, TRUE_LABELS + [(doc_id, 1) for doc_id in near_duplicates], LABELS_SCHEMA
    )
    model = toxicity.fit(make_docs(spark, TEXTS | near_duplicates), labels_df)
    assert (
        collect_by_doc_id(model.score(make_docs(spark, {1: benign_text})), "score")[1]
        < toxicity.THRESHOLD
    )


@pytest.mark.parametrize(
    "bounds",
    [toxicity.SampleLimits(documents=20), toxicity.SampleLimits(text_bytes=4000)],
)
def test_training_sample_respects_per_class_limits(spark, bounds):
    docs_df = make_docs(spark, TEXTS)
    labels_df = table(spark, TRUE_LABELS, LABELS_SCHEMA)
    sample, class_counts = toxicity._sample_training_data(
        docs_df, labels_df, bounds, None
    )
    assert class_counts.tolist() == [350, 50]
    for toxic in (False, True):
        text_lengths = [
            len(row["text"]) for row in sample.to_pylist() if row["toxic"] == toxic
        ]
        assert (
            5 < len(text_lengths) <= bounds.documents
            and sum(text_lengths) <= bounds.text_bytes
        )


@pytest.mark.parametrize(
    "texts, labels",
    [
        ({}, []),
        (TEXTS, []),
        (TEXTS, [(1, 0)]),
        (TEXTS, [(0, 1)]),
        ({1: "", 2: None}, [(1, 1), (2, 0)]),
    ],
)
def test_flags_nothing_when_training_data_is_degenerate(spark, texts, labels):
    model = toxicity.fit(make_docs(spark, texts), table(spark, labels, LABELS_SCHEMA))
    assert model.drop_toxic(make_docs(spark, texts)).count() == len(texts)


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    flipped_labels = [
        (n, toxic ^ (zlib.crc32(b"%d" % n) % 4 == 2)) for n, toxic in TRUE_LABELS
    ]
    input_dirs = (
        write_tables(tmp_path_factory.mktemp("labelled"), TEXTS.items(), labels=labels)
        for labels in (TRUE_LABELS, flipped_labels)
    )
    baseline_scores, flipped_scores = (
        collect_tuples(queries.toxicity_scores(spark, input_dir))
        for input_dir in input_dirs
    )
    assert baseline_scores == flipped_scores


def test_query_is_accurate_on_holdout_documents(spark, data_dir):
    results = collect_by_doc_id(
        queries.toxicity_scores(spark, data_dir), "held_out", "predicted"
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    y_true, y_pred = np.array(
        [
            (row["toxic"], results[row["doc_id"]][1])
            for row in labels
            if results[row["doc_id"]][0]
        ]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.7 and y_pred[y_true == 0].mean() <= 0.05
