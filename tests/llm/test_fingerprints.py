"""Tests for the I-Match lexicon, fingerprints and fingerprint similarity."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm.corpus import MAX_BROADCAST_KEYS
from clickloom.llm.fingerprints import Lexicon, fingerprint_similarity
from clickloom.session import session_settings
from tests.building import table
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs,
    generate_text,
    apply_edits,
)

TEXTS = {n: f"the {generate_text(150, n)} only{n}" for n in range(300)}

DOC_FREQUENCIES = Counter(
    word for text in TEXTS.values() for word in set(brute_force.tokenize(text))
)
MID_FREQUENCY_WORDS = {
    word for word, count in DOC_FREQUENCIES.items() if 2 <= count <= 30
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.of(make_docs(spark, TEXTS))


def compute_similarities(spark, lexicon, pairs) -> np.ndarray:
    pairs_df = table(spark, pairs, "one string, other string")
    fingerprints_df = lexicon.fingerprint(
        lexicon.fingerprint(pairs_df, "one", "one"), "other", "other"
    )
    return np.ravel(
        collect_tuples(
            fingerprints_df.select(fingerprint_similarity(F.col("one"), F.col("other")))
        )
    )


def replace_suffix(text: str, replacement: str) -> str:
    suffix_length = len(text) // 4
    return text[:-suffix_length] + replacement[:suffix_length]


def test_lexicon_selects_terms_in_document_frequency_band(spark, lexicon):
    assert lexicon.terms.count() == len(MID_FREQUENCY_WORDS)
    narrow_lexicon = Lexicon.of(
        make_docs(spark, TEXTS), band=(math.log(300 / 6), math.log(300 / 4))
    )
    assert narrow_lexicon.terms.count() == sum(
        4 <= count <= 6 for count in DOC_FREQUENCIES.values()
    )


def test_many_exact_duplicates_do_not_change_lexicon_or_similarity(spark, lexicon):
    skewed_lexicon = Lexicon.of(
        make_docs(spark, TEXTS | dict.fromkeys(range(300, 450), TEXTS[0]))
    )
    pairs = [(TEXTS[0], replace_suffix(TEXTS[0], TEXTS[n])) for n in range(1, 151)]
    edited_scores = compute_similarities(spark, skewed_lexicon, pairs)
    assert (edited_scores > 0).all() and np.array_equal(
        edited_scores, compute_similarities(spark, lexicon, pairs)
    )
    assert np.array_equal(skewed_lexicon.listed, lexicon.listed)


def test_edited_texts_stay_similar_in_corpus_with_many_near_duplicates(spark):
    near_duplicates = [apply_edits(TEXTS[0], 3, n) for n in range(150)]
    skewed_lexicon = Lexicon.of(
        make_docs(spark, TEXTS | dict(enumerate(near_duplicates, 300)))
    )
    unrelated_pairs = [(text, TEXTS[n]) for n, text in enumerate(near_duplicates, 1)]
    edited_scores = compute_similarities(
        spark,
        skewed_lexicon,
        [(pair[0], replace_suffix(*pair)) for pair in unrelated_pairs],
    )
    assert edited_scores.mean() > 0.35 and (edited_scores > 0).all()
    assert (
        compute_similarities(
            spark, skewed_lexicon, [(TEXTS[0], text) for text in near_duplicates]
        ).mean()
        > 0.85
    )
    assert (
        compute_similarities(spark, skewed_lexicon, unrelated_pairs).mean()
        < edited_scores.mean() / 3
    )


def test_lexicon_signatures_match_iff_in_band_terms_match(spark, lexicon):
    rng = random.Random(0)
    vocabulary = [*sorted(MID_FREQUENCY_WORDS)[:4], "THE", "only7", "unheard"]
    texts = {
        n: ", ".join(rng.choices(vocabulary, k=rng.randrange(7))) for n in range(300)
    }
    fingerprints = collect_by_doc_id(
        lexicon.fingerprint(make_docs(spark, texts)), "fingerprint"
    )
    words = {n: frozenset(brute_force.tokenize(text)) for n, text in texts.items()}
    terms = {
        n: doc_words & MID_FREQUENCY_WORDS or doc_words
        for n, doc_words in words.items()
    }
    signatures = {
        n: fingerprint.split("/")[0] for n, fingerprint in fingerprints.items()
    }
    signature_pairs = {(terms[n], signatures[n]) for n in texts}
    assert (
        len(signature_pairs)
        == len(set(terms.values()))
        == len(set(signatures.values()))
        > 20
    )
    fingerprint_pairs = {(words[n], fingerprints[n]) for n in texts}
    assert (
        len(fingerprint_pairs)
        == len(set(words.values()))
        == len(set(fingerprints.values()))
    )


def test_similarity_decreases_with_more_edits(spark, lexicon):
    def score_after_edits(num_edits: int) -> np.ndarray:
        pairs = [(text, apply_edits(text, num_edits, n)) for n, text in TEXTS.items()]
        return compute_similarities(spark, lexicon, pairs)

    unrelated_scores = compute_similarities(
        spark, lexicon, [(TEXTS[n], TEXTS[n + 1]) for n in range(299)]
    )
    light_edit_scores = score_after_edits(3)
    heavy_edit_scores = score_after_edits(45)
    assert (score_after_edits(0) == 1).all()
    assert (
        light_edit_scores.mean() > 0.85 > heavy_edit_scores.mean() > 0.35
        and unrelated_scores.mean() < 0.02
    )
    assert (heavy_edit_scores > 0).mean() > 0.98


def test_multi_megabyte_texts_with_large_vocabulary_stay_similar_after_edits(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(200_000))
        for prefix in ("early", "later")
    ]
    near_duplicates = [*texts, *(f"the {text}" for text in texts)]
    large_lexicon = Lexicon.of(
        make_docs(spark, TEXTS | dict(enumerate(near_duplicates, 300)))
    )
    assert len(texts[0]) > 2_000_000 and len(large_lexicon.listed) > 400_000
    edited_pairs = [
        (text, replace_suffix(text, replacement))
        for text, replacement in (texts, texts[::-1])
    ]
    assert compute_similarities(spark, large_lexicon, edited_pairs).mean() > 0.35
    assert compute_similarities(spark, large_lexicon, [tuple(texts)]) == 0


def test_edge_case_texts_match_themselves_and_are_not_truncated(spark, lexicon):
    pairs = [(text, text or "") for text in EDGE_CASE_TEXTS.values()]
    assert (compute_similarities(spark, lexicon, pairs) == 1).all()
    long_prefix = "the " * 100_000
    assert (
        compute_similarities(
            spark,
            lexicon,
            [
                (
                    long_prefix + min(MID_FREQUENCY_WORDS),
                    long_prefix + max(MID_FREQUENCY_WORDS),
                )
            ],
        )
        == 0
    )


def test_lexicon_over_broadcast_threshold_produces_same_rows(spark, lexicon):
    rows = [*TEXTS.items(), *EDGE_CASE_TEXTS.items(), (7, TEXTS[7]), (None, TEXTS[8])]
    docs = make_docs(spark, rows).withColumn("fingerprint", F.lit(0))
    with session_settings(spark, {MAX_BROADCAST_KEYS.name: 10}):
        non_broadcast_lexicon = Lexicon.of(make_docs(spark, TEXTS))
    expected = collect_tuples(lexicon.fingerprint(docs))
    assert non_broadcast_lexicon.listed is None and len(expected) == len(rows)
    assert non_broadcast_lexicon.fingerprint(docs).columns == docs.columns
    assert_rows_equal(non_broadcast_lexicon.fingerprint(docs), expected)


def test_empty_lexicon_falls_back_to_fingerprinting_all_words(spark):
    empty_lexicon = Lexicon.of(make_docs(spark, {}))
    assert empty_lexicon.fingerprint(make_docs(spark, {})).isEmpty()
    assert compute_similarities(
        spark, empty_lexicon, [("a b", "B a"), ("a b", "c d")]
    ).tolist() == [0, 1]
