"""Build the lattice of all vocabulary piece matches in a block of words, using a suffix array."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from clickloom.llm.kernels.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
    segment_sums,
)
from clickloom.llm.kernels.texts import Texts, sliding_values

# Word terminator. This byte never occurs in UTF-8, so no piece can match across it.
_SEPARATOR = 0xFF

PIECE_BITS = 22


@dataclass(frozen=True)
class PieceTable:
    """Searchable vocabulary pieces sorted by their bytes, plus lookup tables for all piece ids."""

    spellings: np.ndarray
    successors: np.ndarray
    ids: np.ndarray
    is_character: np.ndarray
    lengths_by_id: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def of(
        cls, pieces: dict[bytes, int], byte_ids: list[int], vocab_size: int
    ) -> "PieceTable":
        sorted_pieces = sorted(pieces)
        lengths = np.ones(vocab_size, np.int64)
        lengths[list(pieces.values())] = [len(piece) for piece in pieces]
        return cls(
            np.array(sorted_pieces),
            np.array([piece[:-1] + bytes([piece[-1] + 1]) for piece in sorted_pieces]),
            np.array([pieces[piece] for piece in sorted_pieces]),
            np.array([len(piece.decode()) == 1 for piece in sorted_pieces]),
            lengths,
            np.array(byte_ids),
        )


class Lattice:
    """A tokenization lattice with one edge per piece occurrence, from its start to its end node.

    Nodes are ordered by byte offset within the word, then by word. Edges sorted by target node can
    therefore be relaxed for all words at once, one offset per step.
    """

    def __init__(self, words: Texts, table: PieceTable) -> None:
        self._words, self._table = words, table
        lengths = words.lengths
        self._ranks = np.empty_like(lengths)
        self._ranks[stable_argsort(lengths.max(initial=0) - lengths)] = np.arange(
            len(lengths)
        )
        self._layers = lengths_to_offsets(
            np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1]
        )
        self.size = int(self._layers[-1])

        data = np.insert(words.data, words.offsets[1:], _SEPARATOR)
        offsets = concat_ranges(0, lengths + 1)
        nodes = self._layers[offsets] + self._ranks.repeat(lengths + 1)
        ends, pieces = _find_piece_occurrences(
            data, lengths.repeat(lengths + 1) - offsets, table
        )
        self._edges = nodes[ends] << PIECE_BITS | pieces
        self._edges.sort()

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the source nodes, target nodes and piece ids of the edges ending at each offset."""
        bounds = self._edges.searchsorted(self._layers << PIECE_BITS)
        for offset, (start, end) in enumerate(pairwise(bounds)):
            edges = self._edges[start:end]
            targets = edges >> PIECE_BITS
            pieces = edges & (1 << PIECE_BITS) - 1
            source_layers = self._layers[offset - self._table.lengths_by_id[pieces]]
            yield targets - self._layers[offset] + source_layers, targets, pieces

    def paths(self, last_pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack through ``last_pieces`` and return the piece ids and their count per word."""
        pieces_by_end = np.full(len(self._words.data), -1, np.int32)
        offsets = self._words.lengths
        starts = self._words.offsets[:-1]
        ranks = self._ranks
        while len(offsets):
            pieces = last_pieces[self._layers[offsets] + ranks]
            pieces_by_end[starts + offsets - 1] = pieces
            offsets = offsets - self._table.lengths_by_id[pieces]
            active = offsets > 0
            offsets = offsets[active]
            starts = starts[active]
            ranks = ranks[active]
        return pieces_by_end[pieces_by_end >= 0], segment_sums(
            pieces_by_end >= 0, self._words.lengths
        )


def build_suffix_array(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes of all words by at least ``depth`` bytes, or to the end of their word.

    ``suffix_lengths`` is the number of bytes left in the word at each position. Each pass sorts the
    tied suffixes by as many more bytes as fit in a 64-bit key alongside their group and index.
    """
    order = np.flatnonzero(suffix_lengths)
    windows = sliding_values(data, ">u8")
    tied = np.arange(len(order))
    groups = np.zeros(len(order), np.uint64)
    sorted_bytes = 0
    while len(tied) and sorted_bytes < depth:
        index_bits = len(tied).bit_length()
        width = (64 - index_bits - int(groups[-1]).bit_length()) // 8
        positions = order[tied]
        keys = groups << 8 * width | windows[positions + sorted_bytes] >> 64 - 8 * width
        keys = np.sort(keys << index_bits | np.arange(len(tied), dtype=np.uint64))
        order[tied] = positions = positions[
            (keys & (1 << index_bits) - 1).view(np.int64)
        ]
        sorted_bytes += width
        start_mask = run_start_mask(keys >> index_bits)
        sizes = find_runs(start_mask)[1]
        is_tied = (sizes.repeat(sizes) > 1) & (
            suffix_lengths[positions] >= sorted_bytes
        )
        tied = tied[is_tied]
        groups = run_start_mask(start_mask.cumsum()[is_tied]).cumsum(dtype=np.uint64)
    return order


def _find_piece_occurrences(
    data: np.ndarray, suffix_lengths: np.ndarray, table: PieceTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece occurrence's end and id, with byte fallback for unknown characters."""
    order = build_suffix_array(data, suffix_lengths, table.spellings.itemsize)
    suffixes = sliding_values(data, table.spellings.dtype)
    low = _lower_bound(suffixes, order, table.spellings)
    matched = np.flatnonzero(low < len(order))
    matched = matched[suffixes[order[low[matched]]] < table.successors[matched]]
    counts = _lower_bound(suffixes, order, table.successors[matched]) - low[matched]
    pieces = table.ids[matched].repeat(counts)
    starts = order[concat_ranges(low[matched], counts)]

    is_character = table.is_character[matched].repeat(counts)
    unknown = suffix_lengths > 0
    unknown[
        concat_ranges(starts[is_character], table.lengths_by_id[pieces[is_character]])
    ] = False
    unknown = np.flatnonzero(unknown)
    ends = np.append(starts + table.lengths_by_id[pieces], unknown + 1)
    return ends, np.append(pieces, table.byte_ids[data[unknown]])


def _lower_bound(
    suffixes: np.ndarray, order: np.ndarray, patterns: np.ndarray
) -> np.ndarray:
    """Find each pattern's lower bound in the suffix array with a vectorized binary search."""
    low = np.zeros(len(patterns), np.int64)
    for bit in reversed(range(len(order).bit_length())):
        probe = np.minimum(low + (1 << bit), len(order))
        low = np.where(suffixes[order[probe - 1]] < patterns, probe, low)
    return low
