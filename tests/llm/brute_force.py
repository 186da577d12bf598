"""Pure-Python reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(items: list, window_size: int) -> list[tuple]:
    """Return all windows of ``window_size`` items; a shorter, non-empty input forms one window."""
    return [
        tuple(items[i : i + window_size])
        for i in range(max(len(items) - window_size + 1, bool(items)))
    ]


def find_runs(flags: list[bool]) -> list[tuple[int, int]]:
    groups = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [(run[0], run[-1] + 1) for run in groups]


def compute_contamination(
    texts: dict, benchmark_items: list[tuple], ngram_size: int = 10
) -> dict:
    """Map each document ID to its word count, matched word count and sorted matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(tokenize(text), ngram_size):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    result = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        result[doc_id] = (len(words), len(matched_positions), sorted(matched_item_ids))
    return result


def remove_duplicate_substrings(texts: dict, window_size: int = 100) -> dict:
    """Map each document ID to its removed duplicate spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = [True] * window_size
            seen.add(data[start : start + window_size])
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result[doc_id] = (find_runs(duplicate_mask), remaining)
    return result


def components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def jaccard_components(
    texts: dict, shingle_size: int = 5, threshold_percent: int = 80
) -> dict:
    """Map each document ID to its distinct shingle count, component ID and degree.

    The component ID is the minimum document ID in the connected component.
    """
    shingles = {
        doc_id: set(
            sliding_windows(
                re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), shingle_size
            )
        )
        for doc_id, text in texts.items()
    }
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if (overlap := len(shingles[src] & shingles[dst]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[src]) + len(shingles[dst]) - overlap)
    ]
    component_ids = components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingles
    }
