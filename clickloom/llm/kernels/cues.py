"""Derive word-level tags from document-level toxicity labels."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickloom.llm.kernels.arrays import (
    LOW_32,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    owners,
)
from clickloom.llm.kernels.crf import hash_words_and_stems
from clickloom.llm.kernels.texts import Words

# Minimum lift (toxic vs. clean) and minimum number of toxic texts for a term to count as a cue.
_MIN_LIFT = 20.0
_MIN_DOC_FREQ = 3

_NUM_PASSES = 3
_NUM_MINHASHES = 4


def non_duplicate_mask(blocks: Iterable[Words]) -> np.ndarray:
    """Return a mask of the texts that share no MinHash value with an earlier text.

    Without deduplication, copies of one toxic text would turn all its rare words into cues.
    """
    sketches = np.concatenate(
        [np.zeros((0, _NUM_MINHASHES), np.uint64), *map(_minhash_sketches, blocks)]
    )
    first_idx = np.concatenate(
        [np.unique(column, return_index=True)[1] for column in sketches.T]
    )
    return np.bincount(first_idx, minlength=len(sketches)) == _NUM_MINHASHES


def find_cues(blocks: Iterable[Words], is_toxic: np.ndarray) -> np.ndarray:
    """Return hashes of the words and stems significantly overrepresented in toxic texts.

    Later passes exclude toxic texts that already contain a cue, so that a dominant language does
    not mask the cues of a low-resource one.
    """
    if is_toxic.all() or not is_toxic.any():
        return np.zeros(0, np.uint64)
    features, counts = zip(*map(_distinct_word_features, blocks), strict=True)
    text_ids = owners(np.concatenate(counts))
    term_tables = [
        _Terms.of(np.concatenate(hashes), text_ids)
        for hashes in zip(*features, strict=True)
    ]
    cues = [np.zeros(0, np.uint64)]
    unmatched = is_toxic.copy()
    for _ in range(_NUM_PASSES):
        cue_masks = [terms.telling(unmatched, ~is_toxic) for terms in term_tables]
        for terms, is_cue in zip(term_tables, cue_masks, strict=True):
            cues.append(terms.hashes[is_cue])
            unmatched[text_ids[is_cue[terms.uses]]] = False
    return np.unique(np.concatenate(cues))


def tag_cues(words: Words, is_toxic: np.ndarray, cues: np.ndarray) -> np.ndarray:
    """Tag the words in toxic texts that match a cue exactly or by stem."""
    tags = np.zeros(len(words.starts), bool)
    if len(cues):
        for hashes in hash_words_and_stems(words):
            tags |= cues[cues.searchsorted(hashes) % len(cues)] == hashes
    return tags & is_toxic.repeat(words.counts)


class _Terms(NamedTuple):
    """Dictionary-encoded words or stems, with term and text indices per distinct (text, word)."""

    hashes: np.ndarray
    uses: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, text_ids: np.ndarray) -> "_Terms":
        encoded = pa.array(hashes).dictionary_encode()
        return cls(encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), text_ids)

    def telling(self, toxic_mask: np.ndarray, clean_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the terms that pass a likelihood-ratio test of toxic vs. clean texts."""
        in_toxic = toxic_mask[self.texts]
        n_terms = len(self.hashes)
        n_toxic = np.bincount(self.uses[in_toxic], minlength=n_terms)
        n_clean = np.bincount(self.uses[clean_mask[self.texts]], minlength=n_terms)
        pairs = np.sort(self.texts[in_toxic] << 32 | self.uses[in_toxic])
        doc_freq = np.bincount(pairs[run_start_mask(pairs)] & LOW_32, minlength=n_terms)

        prior = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
        rate = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
        log_ratio = n_toxic * np.log(rate / prior) + n_clean * np.log(
            (1 - rate) / (1 - prior)
        )
        lift = rate / (1 - rate) / (prior / (1 - prior))
        # Correct for multiple testing: about one term exceeds this threshold by chance.
        significant = log_ratio > np.log1p(np.count_nonzero(n_toxic))
        return significant & (lift >= _MIN_LIFT) & (doc_freq >= _MIN_DOC_FREQ)


def _distinct_word_features(words: Words) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word and stem hashes of each text's distinct words, and the count per text."""
    features = hash_words_and_stems(words)
    text_ids = owners(words.counts)
    first_idx = np.sort(
        np.unique(features[0] + text_ids.view(np.uint64), return_index=True)[1]
    )
    counts = np.bincount(text_ids[first_idx], minlength=len(words.counts))
    return [hashes[first_idx] for hashes in features], counts


def _minhash_sketches(words: Words) -> np.ndarray:
    shingles, counts = words.shingles(5)
    sketches = np.zeros((len(counts), _NUM_MINHASHES), np.uint64)
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    for seed in range(_NUM_MINHASHES):
        sketches[counts > 0, seed] = np.minimum.reduceat(
            mix64(shingles + np.uint64(seed)), starts
        )
    return sketches
