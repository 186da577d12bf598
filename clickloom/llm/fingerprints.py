"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002; Kołcz et al. 2004).

The lexicon holds the terms whose inverse document frequency (IDF) lies within a band: common words
are uninformative, and the rarest are mostly noise. A signature is a hash of a text's sorted
distinct lexicon terms. The first signature uses the full lexicon; the others use random subsets of
it, which makes them robust to edits of the terms they exclude.

The sampling rate needed to tolerate edits depends on text length. Subsets therefore form series,
each subset a quarter of the previous one, and texts are compared on their smallest non-empty subset.

A large group of near-duplicates makes all their words common, leaving only their edits in the
lexicon. Each text therefore also gets signatures over all its words, which gain weight as its
lexicon coverage drops.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.llm.blocks import make_block_udf
from clickloom.llm.corpus import (
    MAX_BROADCAST_KEYS,
    flatten_struct,
    prepare_join_keys,
    stored,
    text_or_empty,
)
from clickloom.llm.kernels import arrays
from clickloom.llm.kernels.texts import Texts, Words

# Terms that occur in 0.01% to 10% of all distinct texts.
IDF_BAND = (math.log(10), math.log(10_000))

NUM_SERIES = 12

# Fraction of terms in a series' first subset. It is divided by four until a text has no terms left.
FIRST_SUBSET_FRACTION = 2 / 3

# Hex digits in a subset signature. The full-lexicon signature has twice as many.
_SIGNATURE_DIGITS = 8

# Coverage is the fraction of a text's distinct words that are in the lexicon, scaled to one byte.
_FULL_COVERAGE = 255

# At or above this coverage, similarity depends only on the lexicon signatures.
_COVERAGE_THRESHOLD = _FULL_COVERAGE / 4


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the terms in the IDF band, as a DataFrame and, if small enough, also as an array."""

    terms: DataFrame
    listed: np.ndarray | None

    @classmethod
    def of(cls, docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> "Lexicon":
        """Build a lexicon from document frequencies over distinct texts.

        Words that occur in only one text are always excluded. Regardless of corpus size, the
        lexicon has at most the mean number of terms per document times ``exp(band[1])``.
        """
        if not 0 <= band[0] <= band[1]:
            raise SettingsError(
                "the band must be an ascending pair of non-negative numbers"
            )
        texts = _distinct_texts(docs)
        num_texts = texts.count()
        max_doc_freq, min_doc_freq = (
            round(num_texts / math.exp(idf), 6) for idf in band
        )
        doc_terms = texts.select(
            F.explode(_term_hashes_column(text_or_empty())).alias("term")
        )
        doc_freqs = doc_terms.groupBy("term").count()
        in_band = doc_freqs.where(
            F.col("count").between(max(min_doc_freq, 2), max_doc_freq)
        )
        terms = stored(in_band.select("term"), "lexicon")
        can_broadcast = terms.count() <= MAX_BROADCAST_KEYS.of(docs.sparkSession)
        return cls(
            terms,
            np.sort(terms.toArrow()["term"].to_numpy()) if can_broadcast else None,
        )

    def fingerprint(
        self, df: DataFrame, input_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of ``input_col`` as ``output_col``, replacing that column if it exists.

        A fingerprint has three slash-separated parts: the signatures of the text's lexicon terms,
        the signatures of all its words, and its coverage. The first two are dash-separated lists:
        the full signature, then, for each series, the signatures of the subsets that contain a term
        of the text. The first part is the I-Match key: texts share it if they have the same lexicon
        terms or, if they have none, the same words.

        Null texts, empty texts and texts without words share one fingerprint. Texts are never
        truncated, all rows are preserved including duplicates, and empty input gives empty output.
        """
        lexicon_hashes = self.listed
        text = text_or_empty(input_col)

        def fingerprint_block(texts: Texts) -> pa.Array:
            terms, counts = _hash_distinct_terms(texts)
            in_lexicon = (
                np.append(lexicon_hashes, 0)[lexicon_hashes.searchsorted(terms)]
                == terms
            )
            return _compute_fingerprints(
                terms[in_lexicon],
                arrays.segment_sums(in_lexicon, counts),
                terms,
                counts,
            )

        if lexicon_hashes is not None:
            return df.withColumn(
                output_col, make_block_udf(fingerprint_block, "string")(text)
            )
        packed = df.select(
            F.struct("*").alias("row"), F.sha2(text, 256).alias("digest")
        )
        joined = packed.join(
            self._sign_by_join(df.select(text.alias("text"))), "digest"
        )
        return flatten_struct(
            joined, F.col("row").withField(output_col, F.col("signed"))
        )

    def _sign_by_join(self, texts: DataFrame) -> DataFrame:
        """Compute the same fingerprints per text digest by joining a lexicon too large to broadcast."""

        def fingerprint_lists(lexicon_terms: pa.Array, words: pa.Array) -> pa.Array:
            return _compute_fingerprints(
                *arrays.from_lists(lexicon_terms), *arrays.from_lists(words)
            )

        terms = texts.distinct().select(
            F.sha2("text", 256).alias("digest"),
            F.explode_outer(_term_hashes_column(text_or_empty())).alias("term"),
        )
        joined = terms.join(
            self.terms.withColumn("known", F.col("term")), "term", "left"
        )
        term_lists = joined.groupBy("digest").agg(
            *(
                F.sort_array(F.collect_list(name)).alias(name)
                for name in ("known", "term")
            )
        )
        fingerprint = F.arrow_udf(fingerprint_lists, "string")("known", "term")
        return stored(
            term_lists.select("digest", fingerprint.alias("signed")), "fingerprints"
        )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1; identical fingerprints score 1.

    If the lexicon covers at least a quarter of each text's distinct words, this is the agreement of
    their lexicon signatures. As the lower coverage drops from there to zero, the score shifts
    linearly to their agreement over all words.
    """

    def get_parts(part_num: int) -> list[Column]:
        return [
            F.split_part(fingerprint, F.lit("/"), F.lit(part_num))
            for fingerprint in (left, right)
        ]

    lexicon_score = _signature_agreement(*get_parts(1))
    word_score = _signature_agreement(*get_parts(2))
    weight = (
        F.least(*(F.conv(coverage, 16, 10).cast("int") for coverage in get_parts(3)))
        / _COVERAGE_THRESHOLD
    )
    return F.when(weight >= 1, lexicon_score).otherwise(
        word_score + weight * (lexicon_score - word_score)
    )


def _signature_agreement(left: Column, right: Column) -> Column:
    """Return the fraction of series that match on the smallest subset with a term from either text.

    The full signature also counts as a series.
    """

    def compare_series(left_series: Column, right_series: Column) -> Column:
        left_last, right_last = (
            F.right(series, F.lit(_SIGNATURE_DIGITS))
            for series in (left_series, right_series)
        )
        is_match = (F.length(left_series) == F.length(right_series)) & (
            left_last == right_last
        )
        return F.when((left_series != "") | (right_series != ""), is_match)

    match_flags = F.array_compact(
        F.zip_with(F.split(left, "-"), F.split(right, "-"), compare_series)
    )
    return F.size(F.array_remove(match_flags, False)) / F.size(match_flags)


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct ``text`` values, shuffling only texts that have a duplicate hash."""
    texts = docs.select(
        text_or_empty().alias("text"), F.xxhash64(text_or_empty()).alias("digest")
    )
    duplicate_digests = (
        texts.groupBy("digest").count().where("count > 1").select("digest")
    )
    duplicate_digests = prepare_join_keys(duplicate_digests, "shared-texts")
    deduplicated = (
        texts.join(duplicate_digests, "digest", "left_semi").select("text").distinct()
    )
    return (
        texts.join(duplicate_digests, "digest", "left_anti")
        .select("text")
        .union(deduplicated)
    )


def _hash_distinct_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return arrays.segment_unique(words.hashes().view(np.int64), words.counts)


def _term_hashes_column(text: Column) -> Column:
    return make_block_udf(
        lambda texts: arrays.to_lists(*_hash_distinct_terms(texts)), "array<bigint>"
    )(text)


def _compute_fingerprints(
    lexicon_terms: np.ndarray,
    lexicon_counts: np.ndarray,
    words: np.ndarray,
    word_counts: np.ndarray,
) -> pa.Array:
    """Compute each text's fingerprint from sorted lists of its lexicon terms and of all its words."""
    lexicon_sigs = _compute_signatures(lexicon_terms, lexicon_counts)
    word_sigs = _compute_signatures(words, word_counts)
    lexicon_sigs[0] = np.where(
        (lexicon_counts > 0)[:, None], lexicon_sigs[0], word_sigs[0]
    )
    coverage = (_FULL_COVERAGE * lexicon_counts // np.maximum(word_counts, 1)).astype(
        np.uint8
    )
    slash = np.full((len(coverage), 1), ord("/"), np.uint8)
    chars = np.hstack([*lexicon_sigs, slash, *word_sigs, slash, _to_hex(coverage)])
    lengths = np.count_nonzero(chars, axis=1)
    return (
        Texts(chars[chars > 0], arrays.lengths_to_offsets(lengths))
        .to_arrow()
        .cast(pa.string())
    )


def _compute_signatures(terms: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return the signatures of sorted term lists as ASCII matrices; empty subsets are zero-filled."""
    terms = terms.view(np.uint64)
    fields = [_to_hex(_hash_lists(terms, counts).astype(">u8"))]
    for seed in arrays.mix64(np.arange(1, NUM_SERIES + 1, dtype=np.uint64)):
        fields.append(np.full((len(counts), 1), ord("-"), np.uint8))
        hashes = arrays.mix64(terms ^ seed)
        subset_counts = counts
        threshold = int(FIRST_SUBSET_FRACTION * 2**64)
        while (in_subset := hashes < threshold).any():
            hashes = hashes[in_subset]
            subset_counts = arrays.segment_sums(in_subset, subset_counts)
            threshold = threshold // 4
            digits = _to_hex(
                _hash_lists(hashes, subset_counts).astype(f">u{_SIGNATURE_DIGITS // 2}")
            )
            fields.append(digits * (subset_counts > 0)[:, None])
    return fields


def _hash_lists(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    positions = arrays.concat_ranges(1, counts).view(np.uint64)
    return arrays.mix64(
        arrays.segment_sums(arrays.mix64(values + positions * arrays.GOLDEN), counts)
    )


def _to_hex(values: np.ndarray) -> np.ndarray:
    digits = np.frombuffer(values.tobytes().hex().encode(), np.uint8)
    return digits.reshape(len(values), 2 * values.itemsize)
