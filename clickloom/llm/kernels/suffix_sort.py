"""Linear-time, non-recursive suffix array construction by grouping (Baier, CPM 2016).

Phase 1 sorts suffixes into groups that share their longest Lyndon prefix, which extends to the next
smaller suffix. Phase 2 sorts each group by those next smaller suffixes. Both phases are sequential
within a string, so the work is vectorized across strings, advancing each by one step at a time.
"""

import numpy as np

from clickloom.llm.kernels.arrays import (
    run_start_mask,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from clickloom.llm.kernels.texts import Texts


def build_suffix_arrays(strings: Texts) -> np.ndarray:
    """Return the concatenated suffix arrays of all strings, as positions in ``strings.data``."""
    # Insert a sentinel, smaller than any byte, before each string and after the last one.
    symbols = np.insert(strings.data.astype(np.int64) + 1, strings.offsets, 0)
    sentinels = strings.offsets + np.arange(len(strings.offsets))
    string_ids = owners(np.append(strings.lengths + 1, 1))
    group_ids, next_smaller = _lyndon_groups(string_ids * 257 + symbols, sentinels)
    non_sentinels = np.flatnonzero(symbols)
    order = _induce(group_ids, non_sentinels, next_smaller[non_sentinels], sentinels)
    return (order - string_ids - 1)[non_sentinels]


def _lyndon_groups(
    first_symbols: np.ndarray, sentinels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each suffix's final group id and its next smaller suffix.

    Groups are processed in descending order. Unprocessed positions form a linked list, so the left
    neighbour of the current suffix is its previous smaller suffix. That neighbour's Lyndon prefix
    is extended by the current prefix, which ranks it above the rest of its own group.
    """
    groups = _SuffixGroups(first_symbols)
    left = np.arange(len(first_symbols)) - 1
    right = np.arange(len(first_symbols)) + 1
    cursors = sentinels[1:]
    lower_bounds = sentinels[:-1] + 1
    while (active := cursors > lower_bounds).any():
        cursors = groups.ending_at[cursors[active]]
        lower_bounds = lower_bounds[active]
        members = groups.members(cursors)
        predecessors = left[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        run_starts, run_lengths = find_runs(is_run_start)
        previous = predecessors[run_starts]
        following = right[members[run_starts + run_lengths - 1]]
        right[previous], left[following] = following, previous
        groups.lift(previous, run_lengths)
    return groups.of, right


class _SuffixGroups:
    """Ordered groups of suffixes. A group's id is its start index in the suffix array."""

    def __init__(self, keys: np.ndarray) -> None:
        self.of, self._sizes, self._listed_at, self._listed = np.zeros(
            (4, len(keys)), np.int64
        )
        self.ending_at = np.zeros(len(keys) + 1, np.int64)
        # Each group's initial members. Every suffix promotes at most one other, so 2n slots suffice.
        self._lists = np.empty(2 * len(keys), np.int64)
        self._used = 0
        order = stable_argsort(keys)
        starts, sizes = find_runs(run_start_mask(keys[order]))
        self._form(order, starts, starts, sizes)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        counts = self._listed[group_ids]
        candidates = self._lists[concat_ranges(self._listed_at[group_ids], counts)]
        return candidates[self.of[candidates] == group_ids.repeat(counts)]

    def lift(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Promote suffixes to new groups at the end of their current ones, sorted by run length."""
        old_ids = self.of[suffixes]
        keys = old_ids << 32 | run_lengths
        order = keys.argsort(kind="stable")
        old_ids = old_ids[order]
        run_starts, n_moved = find_runs(run_start_mask(old_ids))
        old_ids = old_ids[run_starts]
        self._sizes[old_ids] = n_remaining = self._sizes[old_ids] - n_moved
        ends = old_ids + n_remaining
        self.ending_at[ends[n_remaining > 0]] = old_ids[n_remaining > 0]
        starts, sizes = find_runs(run_start_mask(keys[order]))
        self._form(suffixes[order], concat_ranges(ends, n_moved)[starts], starts, sizes)

    def _form(
        self,
        suffixes: np.ndarray,
        group_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[suffixes] = group_ids.repeat(sizes)
        self.ending_at[group_ids + sizes] = group_ids
        self._sizes[group_ids] = self._listed[group_ids] = sizes
        self._listed_at[group_ids] = self._used + starts
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)


def _induce(
    group_ids: np.ndarray,
    suffixes: np.ndarray,
    next_smaller: np.ndarray,
    sentinels: np.ndarray,
) -> np.ndarray:
    """Scan left to right, appending each suffix to its group on reaching its next smaller one."""
    dependents = suffixes[stable_argsort(next_smaller)]
    counts = np.bincount(next_smaller, minlength=len(group_ids))
    starts = lengths_to_offsets(counts)
    order = np.zeros(len(group_ids), np.int64)
    next_free = np.arange(len(group_ids))
    cursors, ends = sentinels[:-1], sentinels[1:]
    order[cursors] = ends
    while len(cursors):
        current = order[cursors]
        induced = dependents[concat_ranges(starts[current], counts[current])]
        induced_groups = group_ids[induced]
        targets = next_free[induced_groups]
        order[targets], next_free[induced_groups] = induced, targets + 1
        active = cursors + 1 < ends
        cursors, ends = cursors[active] + 1, ends[active]
    return order
