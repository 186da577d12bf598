"""Build and intersect the posting lists of one index segment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clickloom.llm.kernels.arrays import (
    run_start_mask,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    stable_argsort,
)
from clickloom.llm.kernels.texts import Words

# Batch size for candidate matches, i.e. occurrences of each phrase's rarest term.
_MAX_CANDIDATES = 1 << 20

# Larger than any position in a segment.
_SENTINEL_POSITION = 1 << 30


def build_inverted_index(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, their sorted positions grouped by term, and their frequencies."""
    encoded = words.to_arrow().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    return encoded.dictionary, stable_argsort(term_ids), np.bincount(term_ids)


class Postings:
    """Positional posting lists for one segment, keyed by term id."""

    def __init__(self, terms: np.ndarray, positions: np.ndarray, n_terms: int) -> None:
        terms = terms.astype(np.int64)
        self._counts = np.bincount(terms, minlength=n_terms)
        self._starts = lengths_to_offsets(self._counts) + 1
        self._keys = np.concatenate(
            [[-1 << 62], np.sort(terms << 32 | positions), [1 << 62]]
        )

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row, first position and last position of each phrase match.

        Each row of ``phrases`` holds term ids, padded with -1. A match may contain up to ``slop``
        other words between the terms.
        """
        frequencies = np.where(phrases < 0, _SENTINEL_POSITION, self._counts[phrases])
        freq_order = frequencies.argsort(axis=1, kind="stable")
        n_candidates = frequencies.min(axis=1)
        for chunk in chunk_by_size(n_candidates, _MAX_CANDIDATES):
            rows = np.arange(chunk.start, chunk.stop)
            rarest = phrases[rows, freq_order[rows, 0]]
            anchors = self._keys[
                concat_ranges(self._starts[rarest], n_candidates[rows])
            ] % (1 << 32)
            rows = rows.repeat(n_candidates[rows])
            for step in range(1, phrases.shape[1]):
                term_idx = freq_order[rows, step]
                terms = phrases[rows, term_idx]
                shift = term_idx - freq_order[rows, 0]
                earliest = anchors + shift - slop * (shift < 0)
                in_range = (terms < 0) | (
                    self._next(terms, earliest) <= earliest + slop
                )
                rows, anchors = rows[in_range], anchors[in_range]
            first, last = self._tightest(phrases[rows], freq_order[rows, 0], anchors)
            is_match = last - first < (phrases[rows] >= 0).sum(axis=1) + slop
            is_match &= run_start_mask(rows, first, last)
            yield rows[is_match], first[is_match], last[is_match]

    def _tightest(
        self, phrases: np.ndarray, anchor_idx: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the shortest span around each anchor, extending to each term's nearest position."""
        first = last = anchors
        for term_idx, terms in enumerate(phrases.T):
            last = np.where(
                (term_idx > anchor_idx) & (terms >= 0),
                self._next(terms, last + 1),
                last,
            )
        for term_idx in reversed(range(phrases.shape[1])):
            first = np.where(
                term_idx < anchor_idx,
                self._previous(phrases[:, term_idx], first),
                first,
            )
        return first, last

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position."""
        base = terms << 32
        return np.minimum(
            self._keys[self._keys.searchsorted(base + positions)] - base,
            2 * _SENTINEL_POSITION,
        )

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before the given position."""
        base = terms << 32
        return np.maximum(
            self._keys[self._keys.searchsorted(base + positions) - 1] - base,
            -_SENTINEL_POSITION,
        )
