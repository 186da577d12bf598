"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Each model gives the probability of a character given the previous one. A string's log-likelihood
ratio is then a sum over its character bigrams, read from a small lookup table.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.errors import MissingInputError
from clickloom.functions.columns import evaluate_once
from clickloom.llm.corpus import text_or_empty
from clickloom.llm.expressions import constant_array, let

# Character classes in keys and identifiers. State 0 is the start of a string or any other character.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-=")
_ALPHABET = "".join(_CHAR_CLASSES)
_STATE_TO_CLASS = [
    0,
    *(class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) for _ in chars),
]
_NUM_STATES = len(_STATE_TO_CLASS)

# Interpolation weight of the class-level probability. It prevents bigrams from languages that are
# missing from the training data from being scored as random.
_BACKOFF = 0.3

# Common words in source code identifiers, for corpora that contain little code.
_CODE_WORDS = (
    "get set user account settings create update delete request response handler manager service "
    "factory builder abstract default config value index buffer stream reader writer client server "
    "connection timeout exception error message result object string number array list table query "
    "window button display layout background color image format file path directory module package "
    "public private static function return length count maximum minimum application context event "
    "listener property attribute element document network security access token key session check "
    "validate initialize execute process thread queue cache memory storage database schema column "
    "project version release source target output input example download upload library framework"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each state transition."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio in nats: negative for ordinary strings, 0 if empty."""
        ratios = constant_array(self.log_ratios, "double")
        return F.aggregate(
            _transition_indices(token), F.lit(0.0), lambda acc, i: acc + ratios[i]
        )


def train_model(samples_df: DataFrame) -> RandomnessModel:
    """Fit both Markov models on the ``sample`` and ``is_random`` columns.

    Rows with a null value or an empty sample are ignored, and duplicate rows are counted each time.
    Both classes must be present. Only a few thousand bigram counts are collected to the driver.
    """
    bigrams_df = samples_df.where(F.col("is_random").isNotNull()).select(
        F.col("is_random").cast("boolean"),
        F.explode(_transition_indices(text_or_empty("sample"))).alias("pair"),
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][divmod(bigram, _NUM_STATES)] = count
    if not all(counts.values()):
        raise MissingInputError("training needs both random and ordinary samples")
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_ordinary), 4) for p_random, p_ordinary in probs
        )
    )


def generate_training_samples(docs: DataFrame, max_phrases: int = 5_000) -> DataFrame:
    """Generate synthetic training samples for a corpus with no hand-labelled data.

    Up to ``max_phrases`` three-word phrases, at most one per document, are formatted as identifiers
    and labelled ordinary. Their digests are encoded in common key formats and labelled random.
    Phrases built from common code words are always included.
    """
    sample_modulus = max(1, docs.count() // max_phrases)
    sampled_df = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0)
    phrases = F.regexp_extract_all(
        text_or_empty(), F.lit(r"(?<!\S)(?:[a-z]{2,30} ){3}"), 0
    )
    min_hash_entry = F.array_min(
        F.transform(phrases, lambda p: F.struct(F.xxhash64(p), p.alias("phrase")))
    )
    corpus_phrases_df = (
        sampled_df.select(evaluate_once(phrase=F.trim(min_hash_entry["phrase"])))
        .where(F.col("phrase").isNotNull())
        .orderBy(F.hash("phrase"), "phrase")
        .limit(max_phrases)
        .distinct()
    )
    words = _CODE_WORDS.split()
    code_phrases = ",".join(" ".join(words[i : i + 3]) for i in range(len(words)))
    code_phrases_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(code_phrases), ",")).alias("phrase")
    )
    phrase = F.col("phrase")
    sample_structs = [
        F.struct(variant.alias("sample"), F.lit(is_random).alias("is_random"))
        for is_random, variants in (
            (False, _identifier_variants(phrase)),
            (True, _keys(phrase)),
        )
        for variant in variants
    ]
    return corpus_phrases_df.union(code_phrases_df).select(
        F.inline(F.array(*sample_structs))
    )


def _identifier_variants(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str = "") -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    digits = F.crc32(phrase).cast("string")
    return [
        join_words(phrase),
        join_words(F.initcap(phrase)),
        join_words(F.upper(phrase), "_"),
        F.concat(join_words(phrase, "_"), F.right(digits, F.lit(2))),
        F.concat_ws(
            "-",
            join_words(phrase, "-"),
            F.right(digits, F.lit(4)),
            F.left(digits, F.lit(2)),
        ),
        F.concat_ws("/", F.right(digits, F.lit(4)), join_words(phrase, "/"), digits),
    ]


def _keys(phrase: Column) -> list[Column]:
    digest = F.sha2(phrase, 256)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/=", "")
    return [
        F.left(digest, F.lit(32)),
        F.upper(F.right(digest, F.lit(32))),
        base64,
        F.translate(F.reverse(base64), "+/=", "-_"),
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    ]


def _transition_indices(token: Column) -> Column:
    """Map each character and its predecessor to an index into the flattened transition matrix."""
    characters = F.array_remove(F.split(token, ""), "")
    return let(
        F.transform(
            characters, lambda character: F.position(character, F.lit(_ALPHABET))
        ),
        lambda states: F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        ),
    )


def _transition_probabilities(counts: Counter[tuple[int, int]]) -> list[float]:
    """Estimate smoothed transition probabilities from bigram counts."""
    class_sizes = Counter(_STATE_TO_CLASS)
    class_counts = Counter()
    for (prev_state, next_state), count in counts.items():
        class_counts[_STATE_TO_CLASS[prev_state], _STATE_TO_CLASS[next_state]] += count
    probs = []
    for prev_state, prev_class in enumerate(_STATE_TO_CLASS):
        total = sum(counts[prev_state, next_state] for next_state in range(_NUM_STATES))
        class_total = sum(
            class_counts[prev_class, next_class] + 1 for next_class in class_sizes
        )
        for next_state, next_class in enumerate(_STATE_TO_CLASS):
            p_class = (
                (class_counts[prev_class, next_class] + 1)
                / class_total
                / class_sizes[next_class]
            )
            p_bigram = (counts[prev_state, next_state] + p_class) / (total + 1)
            probs.append((1 - _BACKOFF) * p_bigram + _BACKOFF * p_class)
    return probs
