"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import defaultdict
from itertools import combinations, groupby

import numpy as np


def connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def packed_bin_loads(sizes: list[int], capacity: int) -> list[int]:
    """Return the sorted bin loads after pairing large items and packing the rest with best-fit decreasing."""
    large_sizes = sorted((size for size in sizes if 3 * size > capacity), reverse=True)
    loads = []
    while large_sizes:
        loads.append(large_sizes.pop(0))
        paired_size = next(
            (size for size in large_sizes if loads[-1] + size <= capacity), None
        )
        if paired_size:
            large_sizes.remove(paired_size)
            loads[-1] += paired_size
    for size in sorted((size for size in sizes if 3 * size <= capacity), reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=None
        )
        if best_fit_load is None:
            loads.append(size)
        else:
            loads[loads.index(best_fit_load)] += size
    return sorted(loads)


def remove_repeated_passages(
    docs: list[tuple], window: int = 50
) -> dict[tuple, tuple[list, bytes]]:
    """Map each (doc_id, text) to its removed byte ranges and remaining bytes."""
    encoded = {(doc_id, text): (text or "").encode() for doc_id, text in docs}
    min_doc_ids = {}
    for (doc_id, _), data in encoded.items():
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            min_doc_ids[data[start : start + window]] = min(
                doc_id, min_doc_ids.get(data[start : start + window], doc_id)
            )
    results = {}
    for (doc_id, text), data in encoded.items():
        removed_mask = [False] * len(data)
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[data[start : start + window]] < doc_id:
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = [(run[0], run[-1] + 1) for run in runs], remaining_bytes
    return results


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_clusters(
    docs: list[tuple], threshold_percent: int = 75, width: int = 5
) -> dict[tuple, int]:
    """Map each (doc_id, text) to the smallest document ID in its connected component."""
    doc_shingles = [
        ((doc_id, text), shingle_set(text, width))
        for doc_id, text in docs
        if doc_id is not None
    ]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    edges = [
        (left[0], right[0])
        for left, right in combinations(doc_shingles, 2)
        if is_similar(left[1], right[1])
    ]
    return {
        row: root[0]
        for row, root in connected_components(
            [row for row, _ in doc_shingles], edges
        ).items()
    }


def pattern_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def subsequence_kernel(left: str, right: str, decay: float, max_gap: int) -> float:
    def extract_features(word: str) -> dict:
        weights = defaultdict(float)
        for (i, a), (j, b), (k, c) in combinations(enumerate(f" {word} "), 3):
            if max(j - i, k - j) <= max_gap + 1:
                weights[a + b + c] += decay ** (k - i - 2)
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        return {subsequence: weight / norm for subsequence, weight in weights.items()}

    right_features = extract_features(right)
    return sum(
        weight * right_features.get(subsequence, 0)
        for subsequence, weight in extract_features(left).items()
    )


def cosine_clusters(
    vectors: np.ndarray, threshold: float = 0.95
) -> dict[int, tuple[int, int]]:
    """Map each row index to its degree and component ID in the cosine similarity graph."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    roots = connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return {row: (adjacency[row].sum() - 1, root) for row, root in roots.items()}


def nearest_neighbour_indices(
    vectors: np.ndarray, query_index: int, k: int = 10
) -> list[int]:
    order = np.argsort(
        np.linalg.norm(vectors - vectors[query_index], axis=1), kind="stable"
    )
    return order[order != query_index][:k].tolist()
