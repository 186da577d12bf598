"""Document toxicity scoring and toxic span detection.

A conditional random field (CRF) assigns each word a marginal probability of being toxic. Runs of
high-probability words form spans. A document's score is a logistic function of its top few
marginals, so length neither inflates the score of a clean text nor dilutes that of a toxic one.

The model is fitted on a bounded sample of labelled documents. Scoring is one pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.functions.columns import evaluate_once, union_by_name
from clickloom.llm.blocks import make_block_udf
from clickloom.llm.corpus import (
    deduplicate_by_id,
    stored,
    text_or_empty,
    select_text_bytes,
)
from clickloom.llm.kernels import cues
from clickloom.llm.kernels.arrays import (
    run_start_mask,
    lengths_to_offsets,
    owners,
    find_runs,
    to_lists,
    to_structs,
)
from clickloom.llm.kernels.crf import Chains, Crf
from clickloom.llm.kernels.texts import Texts, Words, iter_text_blocks

THRESHOLD = 0.3

# Number of top marginals used to compute a document's score.
_NUM_TOP_MARGINALS = 3

# Bytes of text per gradient step.
_MINIBATCH_BYTES = 64 << 10


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and text bytes to sample from each class for training."""

    documents: int = 10_000
    text_bytes: int = 10 << 20

    def __post_init__(self) -> None:
        if self.documents < 1 or self.text_bytes < 1:
            raise SettingsError("the bounds of the training sample must be positive")


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and its calibration: one weight per top marginal, followed by an intercept."""

    crf: Crf
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1, and its toxic ``spans``.

        A span is a run of words with a toxicity probability above 0.5. It has ``start`` and
        exclusive ``end`` in code points, and its highest marginal as ``confidence``.

        The score depends only on the full text, so equal texts get equal scores. Null or empty text
        has no spans and scores as clean. Every row is scored regardless of its id, including
        duplicates. Other columns are ignored, and empty input returns an empty result.
        """
        scored = docs.select(
            "doc_id", evaluate_once(judged=self.judge(text_or_empty()))
        )
        return scored.select("doc_id", "judged.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return docs.where(self.judge(text_or_empty())["score"] < threshold)

    def judge(self, text: Column) -> Column:
        spans_type = "array<struct<start:bigint,end:bigint,confidence:double>>"
        return make_block_udf(
            self._judge_block, f"struct<score:double,spans:{spans_type}>"
        )(text)

    def _judge_block(self, texts: Texts) -> pa.StructArray:
        words = Words.of(texts)
        marginals, _ = self.crf.marginals(Chains.of(words))
        toxic_indices = np.flatnonzero(marginals > 0.5)
        rows = lengths_to_offsets(words.counts).searchsorted(toxic_indices, "right") - 1
        starts, lengths = find_runs(
            run_start_mask(rows, toxic_indices - np.arange(len(toxic_indices)))
        )
        rows = rows[starts]
        first = toxic_indices[starts]
        last = toxic_indices[starts + lengths - 1]
        bounds = np.array(
            [words.starts[first], words.starts[last] + words.lengths[last]]
        )
        start, end = texts.code_points(rows, bounds)
        confidence = np.maximum.reduceat(marginals[toxic_indices], starts)
        return to_structs(
            score=_sigmoid(
                _top_marginal_features(marginals, words.counts) @ self.calibration
            ),
            spans=to_lists(
                to_structs(start=start, end=end, confidence=confidence.round(6)),
                np.bincount(rows, minlength=len(words.counts)),
            ),
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    span_column: str | None = None,
) -> ToxicityModel:
    """Fit a model on ``labels`` with ``doc_id`` and ``toxic`` (0 or 1), sampled within ``limits``.

    ``span_column`` optionally names an array of toxic spans (``start``, ``end``) in ``labels``, used
    to tag words. Otherwise, the words that distinguish toxic documents are tagged in those documents.

    Labels with a null field or an unknown document are ignored; an id with conflicting labels is
    treated as toxic. If no word can be tagged (e.g. there are no labels), the model flags nothing.
    """
    sample, class_sizes = _sample_training_data(docs, labels, limits, span_column)
    sample = sample.filter(
        cues.non_duplicate_mask(words for words, _ in _iter_labelled_words(sample))
    )
    is_toxic = sample["toxic"].to_numpy()
    if span_column:
        minibatches = [
            _tag_spans(*block)
            for block in iter_text_blocks(sample.to_batches(), _MINIBATCH_BYTES)
        ]
    else:
        toxic_cues = cues.find_cues(
            (words for words, _ in _iter_labelled_words(sample)), is_toxic
        )
        minibatches = [
            (Chains.of(words), cues.tag_cues(words, toxic, toxic_cues), words.counts)
            for words, toxic in _iter_labelled_words(sample)
        ]
    crf = Crf.train([(chains, tags) for chains, tags, _ in minibatches])
    if not any(tags.any() for _, tags, _ in minibatches):
        return ToxicityModel(crf, np.append(np.zeros(_NUM_TOP_MARGINALS), -30.0))
    features = [
        _top_marginal_features(crf.marginals(chains)[0], counts)
        for chains, _, counts in minibatches
    ]
    return ToxicityModel(
        crf, _calibrate(np.concatenate(features), is_toxic, class_sizes)
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, span_column: str | None
) -> tuple[pa.Table, np.ndarray]:
    """Return a sample of untruncated labelled texts, sorted by id hash, and the full class sizes."""
    span_aggs = [F.max(span_column).alias("spans")] if span_column else []
    labels = labels.groupBy("doc_id").agg(
        F.expr("max(boolean(toxic)) AS toxic"), *span_aggs
    )
    labels = stored(labels.dropna(subset=["doc_id", "toxic"]), "labels")
    class_sizes = labels.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).first()

    id_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    class_filters = [F.col("toxic") == toxic for toxic in (False, True)]
    sampled = union_by_name(
        *(
            labels.where(in_class).orderBy(id_hash).limit(limits.documents)
            for in_class in class_filters
        )
    )
    texts = select_text_bytes(docs).join(F.broadcast(sampled), "doc_id")
    texts = stored(texts.where(F.length("text") <= limits.text_bytes), "labelled-texts")
    texts = deduplicate_by_id(texts)

    remaining_bytes = [limits.text_bytes] * 2
    hash_cutoffs = [None, None]
    for hash_value, toxic, size in sorted(
        texts.select(id_hash, "toxic", F.length("text")).collect()
    ):
        remaining_bytes[toxic] -= size
        if remaining_bytes[toxic] >= 0:
            hash_cutoffs[toxic] = hash_value
    within_budget = id_hash <= F.when(class_filters[0], hash_cutoffs[0]).otherwise(
        hash_cutoffs[1]
    )
    return texts.where(within_budget).withColumn("draw", id_hash).toArrow().sort_by(
        "draw"
    ), np.array(class_sizes)


def _iter_labelled_words(sample: pa.Table) -> Iterator[tuple[Words, np.ndarray]]:
    for rows, texts in iter_text_blocks(sample.to_batches(), _MINIBATCH_BYTES):
        yield Words.of(texts), rows["toxic"].to_numpy(zero_copy_only=False)


def _tag_spans(
    rows: pa.RecordBatch, texts: Texts
) -> tuple[Chains, np.ndarray, np.ndarray]:
    """Tag the words that start inside a labelled span."""
    words = Words.of(texts)
    text_indices = owners(words.counts)
    starts = texts.code_points(text_indices, words.starts)
    tags = np.zeros(len(starts), bool)
    for row, spans in enumerate(rows["spans"].to_pylist()):
        for span in filter(None, spans or []):
            start, end = span["start"] or 0, span["end"] or 0
            tags |= (text_indices == row) & (start <= starts) & (starts < end)
    return Chains.of(words), tags, words.counts


def _top_marginal_features(marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's top marginals in ascending order, followed by a 1 for the intercept.

    Values are rounded because their low-order bits depend on the text's position in its block.
    """
    features = np.zeros((len(counts), _NUM_TOP_MARGINALS + 1))
    features[:, -1] = 1
    for row, text_marginals in zip(
        features, np.split(marginals, counts.cumsum()), strict=False
    ):
        row[max(_NUM_TOP_MARGINALS - len(text_marginals), 0) : _NUM_TOP_MARGINALS] = (
            np.sort(text_marginals)[-_NUM_TOP_MARGINALS:]
        )
    return features.round(6)


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, weighted to the true class proportions."""
    classes = is_toxic.astype(int)
    sample_weights = (
        (class_sizes / class_sizes.sum())[classes]
        / np.bincount(classes)[classes]
        * len(is_toxic)
    )
    penalty = np.diag([0.3] * _NUM_TOP_MARGINALS + [0.01])
    weights = np.zeros(_NUM_TOP_MARGINALS + 1)
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (is_toxic - probs)) - penalty @ weights
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs)) @ features + penalty
        )
        weights += np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 / (1 + np.exp(-logits))).round(12)
