"""Executor-side random forest traversal for batches of feature vectors.

A forest is a namespace of arrays with one entry per node: ``feature``, ``threshold``,
``late_share``, and ``children`` with a left and a right column. ``tests`` lists the distinct split
conditions in the top levels, and ``test`` maps each node in those levels to its condition.
``roots`` holds the root indices and ``levels`` the maximum depth. Leaf nodes point to themselves,
so every traversal takes the same number of steps.
"""

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np

# Sized so that a path through the top levels fits in a byte and a tree batch fits in the CPU cache.
TOP_LEVELS = 8
TREE_BATCH_SIZE = 8

# A batch is halved until its split test results take at most 64 MB.
MAX_BITS = 2**29


def scores(forest: SimpleNamespace, vectors: np.ndarray) -> np.ndarray:
    """Score each vector as the mean ``late_share`` of the leaves it reaches."""
    if len(vectors) * len(forest.tests) > MAX_BITS:
        return np.concatenate(
            [scores(forest, half) for half in np.array_split(vectors, 2)]
        )
    total = np.zeros(len(vectors))
    for nodes in _walk_top_levels(forest, vectors):
        for _ in range(forest.levels - TOP_LEVELS):
            nodes = _advance_nodes(forest, vectors, nodes)
        total += forest.late_share.take(nodes)
    return total / len(forest.roots)


def contributions(forest: SimpleNamespace, vectors: np.ndarray) -> np.ndarray:
    """Return per-vector feature contributions: the score change from splits on each feature."""
    totals = np.zeros(vectors.shape)
    row_idx = np.arange(len(vectors))
    for nodes in forest.roots:
        for _ in range(forest.levels):
            next_nodes = _advance_nodes(forest, vectors, nodes)
            delta = forest.late_share.take(next_nodes) - forest.late_share.take(nodes)
            totals[row_idx, forest.feature.take(nodes)] += delta
            nodes = next_nodes
    return totals / len(forest.roots)


def _advance_nodes(
    forest: SimpleNamespace, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Route each vector from its current node to the matching child."""
    values = vectors.take(
        np.arange(0, vectors.size, vectors.shape[1]) + forest.feature.take(nodes)
    )
    return forest.children.take(2 * nodes + (values > forest.threshold.take(nodes)))


def _walk_top_levels(
    forest: SimpleNamespace, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each tree, the node that each vector reaches after the top levels.

    All splits of a level are evaluated for all vectors as bitmaps. Each earlier branch, most recent
    first, then selects half of the bits until only the result for each vector's own node remains.
    This is three times as fast as advancing one node at a time.
    """
    columns = np.ascontiguousarray(vectors.T)
    goes_right = np.array(
        [np.packbits(columns[i] > threshold) for i, threshold in forest.tests]
    )
    for start in range(0, len(forest.roots), TREE_BATCH_SIZE):
        nodes = forest.roots[None, start : start + TREE_BATCH_SIZE]
        branches = []
        paths = 0
        for depth in range(TOP_LEVELS):
            bits = goes_right[forest.test[nodes]]
            for branch in reversed(branches):
                left_bits = bits[: len(bits) // 2]
                bits = bits[len(bits) // 2 :]
                left_bits &= ~branch
                bits &= branch
                bits |= left_bits
            branches.append(bits[0])
            paths += np.unpackbits(bits[0], axis=1, count=len(vectors)) * 2**depth
            nodes = np.concatenate(
                [forest.children[nodes, 0], forest.children[nodes, 1]]
            )
        yield from map(np.take, nodes.T, paths)
