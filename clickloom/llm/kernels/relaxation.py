"""Select the piece ending at each lattice node, using unigram scores or BPE merge rules."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from clickloom.llm.kernels.arrays import GOLDEN
from clickloom.llm.kernels.lattice import Lattice

_MEMO_BITS = 21
_NEG_INF = -np.inf


@dataclass(frozen=True)
class UnigramRule:
    """Viterbi decoding for unigram models: maximize the path score, preferring longer on ties."""

    scores: np.ndarray

    def relax(self, lattice: Lattice) -> np.ndarray:
        best_scores = np.zeros(lattice.size)
        last_pieces = np.zeros(lattice.size, np.int64)
        for sources, targets, pieces in lattice.steps():
            totals = best_scores[sources] + self.scores[pieces]
            order = np.lexsort((sources, -totals, targets))
            best = order[np.unique(targets, return_index=True)[1]]
            best_scores[targets[best]], last_pieces[targets[best]] = (
                totals[best],
                pieces[best],
            )
        return last_pieces


class BpeRule:
    """Byte-pair encoding, which merges the highest-scoring adjacent pair, leftmost first.

    A path is the BPE tokenization if and only if every adjacent pair on it is unchanged when
    encoded alone, so exactly one edge into a node is compatible with its preceding piece. The check
    replays the merges that build both pieces and looks for a merge across their boundary.
    """

    def __init__(
        self, pieces: dict[bytes, int], scores: np.ndarray, neutral_id: int
    ) -> None:
        """``neutral_id`` is the id of a piece that is never merged."""
        self._size = len(scores)
        self._neutral_id = neutral_id
        ids = {piece.decode(): piece_id for piece, piece_id in pieces.items()}
        priorities = {piece: float(scores[piece_id]) for piece, piece_id in ids.items()}
        pair_scores = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: priority
            for piece, priority in priorities.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        pair_scores[self._size**2] = _NEG_INF
        self._pairs = np.array(sorted(pair_scores))
        self._pair_scores = np.array(
            [pair_scores[pair] for pair in sorted(pair_scores)], np.float32
        )

        # Each stage in building a piece records (first symbol, last symbol, next merge score).
        stages = [(neutral_id, neutral_id, _NEG_INF)]
        self._first_stages = np.zeros(self._size, np.int64)
        self._buildable = np.ones(self._size, bool)
        for piece, piece_id in ids.items():
            self._first_stages[piece_id] = len(stages)
            symbols = list(piece)
            while True:
                candidate_scores = [
                    priorities.get(left + right, _NEG_INF)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(candidate_scores, default=_NEG_INF)
                stages.append((ids[symbols[0]], ids[symbols[-1]], best_score))
                if best_score == _NEG_INF:
                    break
                idx = candidate_scores.index(best_score)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            self._buildable[piece_id] = len(symbols) == 1
        heads, tails, merge_scores = zip(*stages, strict=True)
        self._heads = np.array(heads)
        self._tails = np.array(tails)
        self._merges = np.array(merge_scores, np.float32)

    def relax(self, lattice: Lattice) -> np.ndarray:
        last_pieces = np.full(lattice.size, self._neutral_id)
        for sources, targets, pieces in lattice.steps():
            compatible = self._fit(
                last_pieces[sources] * self._size + pieces
            ).nonzero()[0]
            last_pieces[targets[compatible]] = pieces[compatible]
        return last_pieces

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped pair cache with the result in the low bit. Collisions evict old entries."""
        return np.full(1 << _MEMO_BITS, -1)

    def _fit(self, pairs: np.ndarray) -> np.ndarray:
        slots = (pairs.view(np.uint64) * GOLDEN >> 64 - _MEMO_BITS).view(np.int64)
        entries = self._memo[slots]
        misses = (entries >> 1 != pairs).nonzero()[0]
        if len(misses):
            uncached, inverse = np.unique(pairs[misses], return_inverse=True)
            entries[misses] = (
                uncached << 1 | self._replay(*np.divmod(uncached, self._size))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return entries & 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        compatible = np.zeros(len(left), bool)
        rows = np.flatnonzero(self._buildable[right])
        left = self._first_stages[left[rows]]
        right = self._first_stages[right[rows]]
        while len(rows):
            boundary_pair = self._tails[left] * self._size + self._heads[right]
            idx = self._pairs.searchsorted(boundary_pair)
            boundary_score = np.where(
                self._pairs[idx] == boundary_pair, self._pair_scores[idx], _NEG_INF
            )
            left_score = self._merges[left]
            right_score = self._merges[right]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            finished = np.maximum(left_score, right_score) == _NEG_INF
            compatible[rows[finished & ~merged]] = True
            active = ~(merged | finished)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            rows = rows[active]
            left = left[active]
            right = right[active]
        return compatible
