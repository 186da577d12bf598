"""Split texts by minimizer to co-locate identical byte windows, and find the repeated ones."""

from typing import NamedTuple

import numpy as np

from clickloom.llm.kernels.arrays import (
    GOLDEN,
    LOW_32,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from clickloom.llm.kernels.suffix_sort import build_suffix_arrays
from clickloom.llm.kernels.texts import BYTE_MASKS, Texts, sliding_values

# Windows per chunk during anchor selection, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class Pieces(NamedTuple):
    """Text spans whose windows all share the same anchor (minimizer).

    A piece is ``periodic`` if it contains its anchor more than once. Only periodic pieces can
    contain two identical windows.
    """

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray

    @classmethod
    def of(cls, texts: Texts, window: int, anchor_bytes: int) -> "Pieces":
        """Split texts by anchor, each window's minimum-hash substring of ``anchor_bytes`` bytes."""
        hashes = _substring_hashes(texts.data, anchor_bytes)
        anchor_positions = _sliding_argmin(hashes, window - anchor_bytes + 1)
        window_counts = np.maximum(texts.lengths - window + 1, 0)
        start_mask = run_start_mask(anchor_positions)
        start_mask[texts.offsets[:-1][window_counts > 0]] = True
        run_starts, sizes = find_runs(start_mask)
        rows = texts.offsets.searchsorted(run_starts, "right") - 1
        starts = run_starts - texts.offsets[rows]
        sizes = np.minimum(sizes, window_counts[rows] - starts)
        rows, starts, sizes, run_starts = (
            array[sizes > 0] for array in (rows, starts, sizes, run_starts)
        )
        anchors = hashes[anchor_positions[run_starts]]

        # Periodic text repeats the same anchor, so merge those runs up to a bounded length.
        first_idx, n_runs = find_runs(
            run_start_mask(rows, anchors, starts // (2 * window))
        )
        lengths = (
            (starts + sizes)[first_idx + n_runs - 1] - starts[first_idx] + window - 1
        )
        return cls(
            rows[first_idx],
            starts[first_idx],
            lengths,
            anchors[first_idx].view(np.int64),
            n_runs > 1,
        )

    def where(self, mask: np.ndarray) -> "Pieces":
        return Pieces(*(field[mask] for field in self))

    def contents(self, texts: Texts) -> Texts:
        positions = concat_ranges(texts.offsets[self.rows] + self.starts, self.lengths)
        return Texts(texts.data[positions], lengths_to_offsets(self.lengths))


def find_repeated_windows(
    pieces: Texts, bucket_sizes: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the piece, start and end of each run of windows seen earlier in the same bucket.

    Identical windows are adjacent in the suffix array of their bucket's concatenated pieces.
    """
    order = build_suffix_arrays(
        Texts(pieces.data, pieces.offsets[lengths_to_offsets(bucket_sizes)])
    )
    window_mask = np.zeros(len(pieces.data), bool)
    window_mask[concat_ranges(pieces.offsets[:-1], pieces.lengths - window + 1)] = True
    order = order[window_mask[order]]
    run_starts, _ = find_runs(
        run_start_mask(sliding_values(pieces.data, f"S{window}")[order])
    )
    window_mask[np.minimum.reduceat(order, run_starts)] = False

    duplicates = np.flatnonzero(window_mask)
    rows = pieces.offsets.searchsorted(duplicates, "right") - 1
    run_starts, counts = find_runs(
        run_start_mask(rows, duplicates - np.arange(len(duplicates)))
    )
    starts = duplicates[run_starts] - pieces.offsets[rows[run_starts]]
    return rows[run_starts], starts, starts + counts + window - 1


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row."""
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    start_mask = np.ones(len(starts), bool)
    start_mask[1:] = starts[1:] > ends[:-1]
    first_idx, counts = find_runs(start_mask)
    return (
        starts[first_idx] >> 32,
        starts[first_idx] & LOW_32,
        ends[first_idx + counts - 1] & LOW_32,
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, doubling the covered length at each step."""
    windows = sliding_values(np.append(data, np.zeros(length, np.uint8)), "<u8")
    hashes = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _CHUNK_SIZE):
        chunk = (
            windows[start : start + _CHUNK_SIZE + length] & BYTE_MASKS[min(length, 8)]
        )
        covered = 8
        while covered < length:
            step = min(covered, length - covered)
            mixed = chunk[:-step] * GOLDEN
            chunk = (mixed ^ mixed >> 29) + chunk[step:]
            covered = covered + step
        hashes[start : start + _CHUNK_SIZE] = mix64(
            chunk[: min(_CHUNK_SIZE, len(data) - start)]
        )
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes."""
    min_positions = np.empty(len(hashes), np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        chunk = hashes[start : start + _CHUNK_SIZE + width].view(np.int64)
        chunk = chunk & ~LOW_32 | np.arange(start, start + len(chunk))
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            chunk[:-step] = np.minimum(chunk[:-step], chunk[step:])
            covered += step
        min_positions[start : start + _CHUNK_SIZE] = chunk[:_CHUNK_SIZE] & LOW_32
    return min_positions
