"""Scoring one bounded block of users against one bounded block of items, inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Numbers in one working array: 1 MB, which stays in the processor's cache.
MAX_TILE_ELEMENTS = 1 << 17

# Widens a bound on scores, so that rounding never rules out a tie.
ROUNDING_MARGIN = 1 + 1e-9

_TILE_ITEMS = 4096

# Up to this list length, taking the maximum again and again is faster than sorting.
_SMALL_K_THRESHOLD = 16

# Pairs of a user and a cell that are rated at once.
_MAX_CELL_SCORES = 1 << 22


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(-1, width)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype("i4"), values.ravel()
    )


def exact_search(
    users: pa.Table, items: pa.Table, rank: int, count: int, decimals: int | None = None
) -> pa.Table:
    ids = items["item_id"].to_numpy()
    vectors = to_matrix(items["features"], rank)
    return top_k_items(users, ids, vectors, count, decimals)


def top_k_items(
    users: pa.Table,
    item_ids: np.ndarray,
    items: np.ndarray,
    count: int,
    decimals: int | None = None,
) -> pa.Table:
    """Each user's best items outside their ``known`` list. The ids ascend; lower ones win ties.

    The items are scored in tiles, longest vectors first. No score exceeds the product of the two
    lengths, so a user drops out once the remaining items are too short to enter their list.
    With ``decimals``, scores are rounded before they are compared.
    """
    vectors = to_matrix(users["features"], items.shape[1])
    known = users["known"].combine_chunks()
    reach = np.linalg.norm(vectors, axis=1) * ROUNDING_MARGIN
    lengths = np.linalg.norm(items, axis=1)
    tiles = np.searchsorted(np.sort(-lengths), -lengths) // _TILE_ITEMS
    ids, scores = _empty_top_k(len(vectors), count)
    for tile in np.unique(tiles):
        own = tiles == tile
        rows = np.flatnonzero(reach * lengths[own].max() >= scores[:, -1])
        asking = vectors[rows], known.take(rows)
        found = _top_k_in_tile(*asking, item_ids[own], items[own], count, decimals)
        ids[rows], scores[rows] = (
            _merged((ids[rows], scores[rows]), found) if tile else found
        )
    return _top_k_to_table(users, (ids, scores))


def approx_top_k_items(
    users: pa.Table,
    item_ids: np.ndarray,
    items: np.ndarray,
    cells: np.ndarray,
    count: int,
    optimism: float,
) -> tuple[pa.Table, int]:
    """Like ``best_items``, from the promising cells only; also gives the number of dot products.

    A cell promises the score of its centre plus ``optimism`` standard deviations of what its
    farthest item may add. Users open their best cell, then the next few, then all others, but
    always only those that promise to beat the last of their list.
    """
    vectors = to_matrix(users["features"], items.shape[1])
    known = users["known"].combine_chunks()
    ids, scores = _empty_top_k(len(vectors), count)
    if not len(items):
        return _top_k_to_table(users, (ids, scores)), 0
    order = np.argsort(cells, kind="stable")
    members = np.split(order, np.unique(cells[order], return_index=True)[1][1:])
    centres = np.array([items[own].mean(axis=0) for own in members])
    offsets = [items[own] - centre for own, centre in zip(members, centres)]
    radii = np.array([np.linalg.norm(own, axis=1).max() for own in offsets])
    scatter = sum(own.T @ own for own in offsets)
    deviations = np.sqrt(
        np.abs((vectors @ scatter * vectors).sum(axis=1)) / (scatter.trace() or 1)
    )

    products = len(vectors) * len(centres)
    step = max(1, _MAX_CELL_SCORES // len(centres))
    for first in range(0, len(vectors), step):
        some = slice(first, first + step)
        promised = vectors[some] @ centres.T + optimism * np.outer(
            deviations[some], radii
        )
        for cut in np.sort(promised)[:, [-1, -min(6, len(centres)), 0]].T:
            opened = (promised >= cut[:, None]) & (promised > scores[some, -1:])
            promised[opened] = -np.inf
            for cell in np.flatnonzero(opened.any(axis=0)):
                rows, own = first + np.flatnonzero(opened[:, cell]), members[cell]
                asking = vectors[rows], known.take(rows)
                found = _top_k_in_tile(*asking, item_ids[own], items[own], count)
                ids[rows], scores[rows] = _merged((ids[rows], scores[rows]), found)
                products += len(rows) * len(own)
    return _top_k_to_table(users, (ids, scores)), products


# The item ids and the scores of some users' lists. An unused place scores minus infinity.
_TopK = tuple[np.ndarray, np.ndarray]


def _empty_top_k(users: int, count: int) -> _TopK:
    return np.zeros((users, count), np.int64), np.full((users, count), -np.inf)


def _top_k_to_table(users: pa.Table, lists: _TopK) -> pa.Table:
    filled = lists[1] > -np.inf
    columns = [to_list_array(values[filled], filled.sum(axis=1)) for values in lists]
    table = pa.table([users["user_id"], *columns], ["user_id", "item_ids", "scores"])
    return table.combine_chunks()


def _merged(first: _TopK, second: _TopK) -> _TopK:
    ids, scores = map(np.hstack, zip(first, second))
    best = np.lexsort((ids, -scores))[:, : ids.shape[1] // 2]
    return np.take_along_axis(ids, best, axis=1), np.take_along_axis(
        scores, best, axis=1
    )


def _top_k_in_tile(
    users: np.ndarray,
    known: pa.ListArray,
    item_ids: np.ndarray,
    items: np.ndarray,
    count: int,
    decimals: int | None = None,
) -> _TopK:
    ids, best = _empty_top_k(len(users), count)
    copies, originals = _find_duplicate_vectors(items)
    width = min(count, len(items))
    step = max(8, MAX_TILE_ELEMENTS // len(items))
    for rows in (slice(first, first + step) for first in range(0, len(users), step)):
        scores = users[rows] @ items.T
        if decimals is not None:
            scores.round(decimals, out=scores)
        # A matrix product may round its columns differently, but equal vectors have to tie.
        scores[:, copies] = scores[:, originals]
        scores[_find_item_indices(known[rows], item_ids)] = -np.inf
        columns, best[rows, :width] = _top_k_per_row(scores, width)
        ids[rows, :width] = item_ids[columns]
    return ids, best


def _find_item_indices(
    lists: pa.ListArray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each listed item that is among the ascending ids: its list, and its place in the ids."""
    listed = np.asarray(pc.list_flatten(lists))
    owners = np.asarray(pc.list_parent_indices(lists))
    places = np.searchsorted(item_ids, listed).clip(max=len(item_ids) - 1)
    found = item_ids[places] == listed
    return owners[found], places[found]


def _find_duplicate_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the vectors that equal an earlier one, and the places of those earlier ones."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    _, firsts, groups = np.unique(as_bytes, return_index=True, return_inverse=True)
    copies = np.flatnonzero(firsts[groups] != np.arange(len(vectors)))
    return copies, firsts[groups[copies]]


def _top_k_per_row(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns and values of each row's highest scores, leftmost first among equals."""
    rows = np.arange(len(scores))
    if count <= _SMALL_K_THRESHOLD:
        columns, best = _empty_top_k(len(rows), count)
        for place in range(count):
            columns[:, place] = winners = scores.argmax(axis=1)
            best[:, place] = scores[rows, winners]
            scores[rows, winners] = -np.inf
        return columns, best
    cut = np.partition(scores, -count, axis=1)[:, [-count]]
    above, tied = scores > cut, scores == cut
    room = count - above.sum(axis=1, keepdims=True)
    chosen = above | (tied & (tied.cumsum(axis=1, dtype="i4") <= room))
    columns = np.nonzero(chosen)[1].reshape(-1, count)
    best = scores[chosen].reshape(-1, count)
    order = np.argsort(-best, axis=1, kind="stable")
    return columns[rows[:, None], order], best[rows[:, None], order]
