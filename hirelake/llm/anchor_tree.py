"""Prune dot-product scoring with bounds propagated along a spanning tree of the anchors.

For anchors a and b and a candidate c, the scores a.c and b.c differ by at most |a - b| |c|. A
depth-first traversal of the anchors' minimum spanning tree tracks an interval for each candidate's
score, widens it by that bound along each edge, and computes the exact score only if the interval
overlaps one of the anchor's score windows. The closer the anchors, the fewer scores are computed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Relative tolerance added to score intervals to absorb floating-point rounding error.
_TOLERANCE = 1e-9


def minimum_spanning_tree(anchors: np.ndarray) -> np.ndarray:
    """Return each row's parent in a minimum spanning tree, using Prim's algorithm.

    Row 0 is the root and has parent -1.
    """
    points = anchors.astype(np.float64)
    squared_norms = np.einsum("ij,ij->i", points, points)
    parents = np.full(len(points), -1)
    min_distances = np.full(len(points), np.inf)
    is_unvisited = np.ones(len(points), bool)
    current = 0
    for _ in range(len(points) - 1):
        is_unvisited[current], min_distances[current] = False, np.inf
        distances = (
            squared_norms
            + squared_norms[current]
            - 2 * np.einsum("ij,j->i", points, points[current])
        )
        is_closer = is_unvisited & (distances < min_distances)
        parents[is_closer], min_distances[is_closer] = current, distances[is_closer]
        current = min_distances.argmin()
    return parents


def score_with_pruning(
    anchors: np.ndarray,
    parents: np.ndarray,
    windows: Sequence[np.ndarray],
    candidates: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's index, the indices of its unpruned candidates, and their exact scores.

    ``windows`` holds ``(min, max)`` score rows for each anchor. A candidate whose score falls in
    any of them is never pruned. An anchor's intervals stay in memory until its last child is
    visited. The largest subtree is visited last, so only log2(anchors) sets are held at a time.
    """
    norms = np.linalg.norm(candidates, axis=1)
    children = _children_by_subtree_size(parents)
    cast_anchors, candidates = cast_for_exact_matmul(anchors, candidates)

    # Treat the origin, where every score is 0, as the parent of each root.
    origin = np.zeros(anchors.shape[1])
    zeros = np.zeros(len(candidates))
    stack = [(root, origin, zeros, zeros) for root in np.flatnonzero(parents < 0)]
    while stack:
        anchor_idx, parent_point, center, radius = stack.pop()
        point = anchors[anchor_idx].astype(np.float64)
        edge_length = np.linalg.norm(point - parent_point)
        radius = (
            radius
            + (edge_length + _TOLERANCE * (edge_length + np.linalg.norm(point))) * norms
        )
        lower, upper = _merge_intervals(windows[anchor_idx]).T[:, :, None]
        overlaps = (center + radius >= lower) & (center - radius <= upper)
        rescore_idx = np.flatnonzero(overlaps.any(axis=0))
        selected = (
            candidates
            if len(rescore_idx) == len(norms)
            else candidates.take(rescore_idx, axis=0)
        )
        scores = (selected @ cast_anchors[anchor_idx]).astype(np.int64)
        yield anchor_idx, rescore_idx, scores

        center = center.copy()
        center[rescore_idx], radius[rescore_idx] = scores, 0
        stack += [(child, point, center, radius) for child in children[anchor_idx]]


def cast_for_exact_matmul(
    anchors: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that keeps every dot-product partial sum exact."""
    sum_bound = (
        np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(candidates, axis=1).max()
    )
    exact_dtypes = (
        dtype
        for dtype in (np.float32, np.float64)
        if sum_bound < 2 ** np.finfo(dtype).nmant
    )
    target_dtype = next(exact_dtypes, np.int64)
    return anchors.astype(target_dtype), candidates.astype(target_dtype)


def _merge_intervals(windows: np.ndarray) -> np.ndarray:
    """Merge overlapping windows and drop empty ones. An anchor's windows usually merge into one."""
    merged = []
    for lower, upper in sorted(windows.tolist()):
        if merged and lower <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], upper)
        elif lower <= upper:
            merged.append([lower, upper])
    return np.array(merged, np.float64).reshape(-1, 2)


def _children_by_subtree_size(parents: np.ndarray) -> list[list[int]]:
    """Return each node's children, sorted by subtree size in descending order."""
    children = [[] for _ in parents]
    subtree_sizes = [1] * len(parents)
    for child in np.flatnonzero(parents >= 0):
        children[parents[child]].append(child)
    bfs_order = list(np.flatnonzero(parents < 0))
    for node in bfs_order:
        bfs_order += children[node]
    for node in reversed(bfs_order):
        children[node].sort(key=subtree_sizes.__getitem__, reverse=True)
        subtree_sizes[node] += sum(subtree_sizes[child] for child in children[node])
    return children
