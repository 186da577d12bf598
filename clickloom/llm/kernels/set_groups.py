"""Groups of similar sets, stored as a token union and each member's indices into that union."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickloom.llm.kernels.arrays import from_lists, owners, concat_ranges, segment_sums

# Maximum number of tokens per matrix multiplication.
_MATMUL_CHUNK_TOKENS = 4096


class SetGroup(NamedTuple):
    """Member ``i`` has ``sizes[i]`` tokens; only the ``listed[i]`` shared tokens are stored.

    ``cells`` holds them as indices into ``union``, grouped by member and ordered rarest first.
    """

    doc_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    listed: np.ndarray
    union: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, members: list[dict]) -> "SetGroup":
        token_sets = [member["tokens"] for member in members]
        union, inverse = np.unique(np.concatenate(token_sets), return_inverse=True)
        columns = (
            np.array([row[name] for row in members])
            for name in ("doc_id", "copies", "size")
        )
        return cls(
            *columns,
            np.array([len(tokens) for tokens in token_sets]),
            union,
            inverse.astype(np.int32),
        )

    def rarest(self, min_overlaps: np.ndarray) -> np.ndarray:
        """Return prefix-filter tokens; any set meeting a member's minimum overlap contains one."""
        in_prefix = concat_ranges(0, self.listed) <= (
            self.listed - min_overlaps
        ).repeat(self.listed)
        return self.union[
            np.bincount(self.cells[in_prefix], minlength=len(self.union)) > 0
        ]

    def qualifying(self, shared_mask: np.ndarray, percent: int) -> np.ndarray:
        """Return a mask of the members that overlap another group's union enough to link to it."""
        return (
            100 * segment_sums(shared_mask[self.cells], self.listed)
            >= percent * self.sizes
        )

    def matrices(
        self, shared_mask: np.ndarray, member_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the incidence matrix of selected members by shared tokens, in bounded chunks."""
        selected = shared_mask[self.cells] & member_mask.repeat(self.listed)
        rows = (member_mask.cumsum() - 1)[owners(self.listed)[selected]]
        chunk_ids, columns = np.divmod(
            (shared_mask.cumsum() - 1)[self.cells[selected]], _MATMUL_CHUNK_TOKENS
        )
        for chunk_id, start in enumerate(
            range(0, shared_mask.sum(), _MATMUL_CHUNK_TOKENS)
        ):
            width = min(shared_mask.sum() - start, _MATMUL_CHUNK_TOKENS)
            matrix = np.zeros((member_mask.sum(), width), np.float32)
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            yield matrix


def link_group_members(left: SetGroup, right: SetGroup, percent: int) -> np.ndarray:
    """Link similar members across two groups, or within one group if it is passed twice.

    Return one row per linked member: its id, the minimum id reachable in this comparison, and its
    number of linked documents. Output size is linear in the number of members, not pairs.
    """
    empty_result = np.zeros((0, 3), np.int64)
    in_right = np.isin(left.union, right.union, assume_unique=True)
    if not (left_mask := left.qualifying(in_right, percent)).any():
        return empty_result
    in_left = np.isin(right.union, left.union, assume_unique=True)
    if not (right_mask := right.qualifying(in_left, percent)).any():
        return empty_result

    chunks = zip(
        left.matrices(in_right, left_mask),
        right.matrices(in_left, right_mask),
        strict=True,
    )
    overlaps = sum((a @ b.T).astype(np.int64) for a, b in chunks)
    union_sizes = left.sizes[left_mask, None] + right.sizes[right_mask] - overlaps
    left_ids = left.doc_ids[left_mask]
    right_ids = right.doc_ids[right_mask]
    same_doc = left_ids[:, None] == right_ids
    linked = (100 * overlaps >= percent * union_sizes) & ~same_doc
    left_roots, right_roots = _propagate_min_labels(
        linked | same_doc, left_ids, right_ids
    )
    rows = np.column_stack([left_ids, left_roots, linked @ right.copies[right_mask]])
    if left is not right:
        right_rows = np.column_stack(
            [right_ids, right_roots, left.copies[left_mask] @ linked]
        )
        rows = np.vstack([rows, right_rows])
    return rows[rows[:, 2] > 0]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield record batch rows as dictionaries, with list values as NumPy arrays."""
    for batch in batches:
        columns = [_column_to_list(column) for column in batch.columns]
        for values in zip(*columns, strict=True):
            yield dict(zip(batch.column_names, values, strict=True))


def _column_to_list(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values, lengths = from_lists(column)
    return np.split(values, lengths.cumsum())[:-1]


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple:
    sentinel = np.iinfo(np.int64).max
    while True:
        left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        new_right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        if (new_right == right).all():
            return left, right
        right = new_right
