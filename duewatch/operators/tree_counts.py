"""Executor-side histograms by node, feature, bin and label for random forest training.

Each sample takes twelve bytes, regardless of the number of trees. Eight hold its histogram cells,
one per feature, encoded as ``2 * bin + label``. Four hold a hash from which each tree derives the
sample's bootstrap weight. Weights and node assignments are recomputed on each pass, not stored.

A level is a namespace. ``left``, ``feature``, ``bin`` and ``test`` have one entry per node built so
far; the right child's index is ``left + 1``, and an unsplit node points to itself. The active nodes
are at ``depth`` and are numbered from ``first``. ``spans`` holds each tree's range of active nodes,
``candidates`` each node's candidate features, and ``multipliers`` an odd hash multiplier per tree
for bootstrap sampling.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from math import e, factorial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

BINS = 32
CELLS = 2 * BINS
CELL_BITS = BINS.bit_length()

BLOCK_SCHEMA = "cells binary, hashes binary"
COUNT_SCHEMA = "tree bigint, counts binary"
SPLIT_SCHEMA = (
    "node bigint, feature bigint, bin bigint, gain double, "
    "on_time double, late double, left_on_time double, left_late double"
)

# Arrow batches per block, chosen so that a block fits in the CPU cache.
BATCHES_PER_BLOCK = 5

# Number of levels traversed with per-node sample bitmaps. Deeper levels have so many nodes that a
# per-sample node lookup is cheaper.
TOP_LEVELS = 5

# Sampling with replacement: map 16 random bits to a Poisson(1) bootstrap weight.
_POISSON_THRESHOLDS = np.round(
    2**16 * np.cumsum([1 / (e * factorial(k)) for k in range(9)])
)
_BOOTSTRAP_WEIGHTS = np.searchsorted(
    _POISSON_THRESHOLDS, np.arange(2**16), "right"
).astype(np.uint8)
_IN_BAG_THRESHOLD = int(_POISSON_THRESHOLDS[0]) << 16

_HIGH_BIT_MASK = np.frombuffer(b"\x80" * 8, "<i8")[0]


def blocks(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and pack rows of eight features, a label and a 64-bit hash into binary blocks."""
    for group in batched(batches, BATCHES_PER_BLOCK):
        *features, label, hashes = (
            column.to_numpy() for column in pa.Table.from_batches(group)
        )
        cells = [
            2 * np.searchsorted(*pair) + label
            for pair in zip(edges, features, strict=True)
        ]
        packed = (np.column_stack(cells).astype(np.uint8), hashes.astype(np.uint32))
        yield pa.record_batch(
            [[array.tobytes()] for array in packed], ["cells", "hashes"]
        )


def encode_split_tests(features: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return offsets that, added to packed cells, set a byte's high bit if above the split bin."""
    return (126 - 2 * bins) << 8 * features


def count_cells(
    level: SimpleNamespace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per tree with the task's weighted counts by candidate, node and cell."""
    histograms = {}
    top_by_tree = {tree: _prepare_top_levels(level, tree) for tree in level.spans}
    for batch in batches:
        for cells, hashes in zip(batch["cells"], batch["hashes"]):
            cells = np.frombuffer(cells.as_py(), "<i8")
            hashes = np.frombuffer(hashes.as_py(), np.uint32)
            bin_bitmaps = _build_bin_bitmaps(cells)
            for tree, top in top_by_tree.items():
                if tree not in histograms:
                    histograms[tree] = np.zeros((*top.shifts.shape, CELLS), np.int64)
                tree_hashes = hashes * level.multipliers[tree]
                paths = _compute_top_paths(top.splits, bin_bitmaps, len(cells))
                _update_histograms(
                    histograms[tree], level, top, cells, tree_hashes, paths
                )
    for tree, counts in histograms.items():
        compressed = pa.compress(counts[:, 1:-1].tobytes(), "zstd", asbytes=True)
        yield pa.record_batch({"tree": [tree], "counts": [compressed]})


def find_best_splits(level: SimpleNamespace, partials: pa.Table) -> pa.Table:
    """Merge a tree's partial histograms and return each node's split with the highest Gini gain."""
    nodes = np.arange(*level.spans[partials["tree"][0].as_py()])
    candidates = level.candidates[nodes - level.first]
    row_idx = np.arange(len(nodes))
    counts = np.zeros(candidates.size * CELLS, np.int64)
    for blob in partials["counts"]:
        counts += np.frombuffer(
            pa.decompress(blob.as_buffer(), counts.nbytes, "zstd"), np.int64
        )

    left = (
        counts.reshape(-1, len(nodes), BINS, 2)
        .swapaxes(0, 1)
        .cumsum(axis=2, dtype=float)
    )
    left = left.reshape(len(nodes), -1, 2)
    totals = left[:, -1]
    right = totals[:, None] - left
    n_left = left[..., 0] + left[..., 1]
    n_right = right[..., 0] + right[..., 1]
    rate_diff = left[..., 1] / np.maximum(n_left, 1) - right[..., 1] / np.maximum(
        n_right, 1
    )
    gains = 2 * n_left * n_right * (rate_diff / np.maximum(n_left + n_right, 1)) ** 2
    best = gains.argmax(axis=1)
    return pa.table(
        {
            "node": nodes,
            "feature": candidates[row_idx, best // BINS],
            "bin": best % BINS,
            "gain": gains[row_idx, best],
            "on_time": totals[:, 0],
            "late": totals[:, 1],
            "left_on_time": left[row_idx, best, 0],
            "left_late": left[row_idx, best, 1],
        }
    )


def _prepare_top_levels(level: SimpleNamespace, tree: int) -> SimpleNamespace:
    """Precompute a tree's lookup tables for histogram building, once per task.

    ``splits`` maps each path to its next split test at every top level, and ``ends`` maps each full
    path to the node it reaches. ``shifts`` holds the feature's bit offset within a packed sample,
    by candidate and node slot.
    """
    nodes, splits = np.array([tree]), []
    for _ in range(min(level.depth, TOP_LEVELS)):
        left = level.left[nodes]
        has_split = left != nodes
        splits.append(
            level.feature[nodes] * BINS
            + np.where(has_split, level.bin[nodes], BINS - 1)
        )
        nodes = np.concatenate([left, left + has_split])
    first, end = level.spans[tree]
    shifts = np.zeros((level.candidates.shape[1], end - first + 2), np.int64)
    shifts[:, 1:-1] = 8 * level.candidates[first - level.first : end - level.first].T
    return SimpleNamespace(splits=splits, ends=nodes, span=(first, end), shifts=shifts)


def _build_bin_bitmaps(cells: np.ndarray) -> np.ndarray:
    """Build one bitmap per feature and bin, marking the samples above that bin."""
    columns = np.ascontiguousarray(cells.view(np.uint8).reshape(-1, 8).T) >> 1
    bins = np.arange(BINS, dtype=np.uint8)[:, None]
    return np.concatenate([np.packbits(column > bins, axis=1) for column in columns])


def _compute_top_paths(
    splits: Sequence[np.ndarray], bin_bitmaps: np.ndarray, n_samples: int
) -> np.ndarray:
    """Encode each sample's path through the top levels, with the first branch in the lowest bit.

    Each node's samples are stored as a bitmap, so one bitwise operation routes many at once.
    """
    node_masks = np.empty((2 ** len(splits), bin_bitmaps.shape[1]), np.uint8)
    node_masks[0], paths = 255, np.zeros(n_samples, np.uint8)
    for tests in splits:
        left = node_masks[: len(tests)]
        right = node_masks[len(tests) : 2 * len(tests)]
        bin_bitmaps.take(tests, axis=0, out=right, mode="clip")
        right &= left
        left ^= right
        paths += np.unpackbits(np.bitwise_or.reduce(right), count=n_samples) * len(
            tests
        )
    return paths


def _advance_nodes(
    level: SimpleNamespace, cells: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Route each sample from its current node to the matching child."""
    test_bits = level.test.take(nodes, mode="clip")
    test_bits += cells
    test_bits &= _HIGH_BIT_MASK
    return level.left.take(nodes, mode="clip") + (test_bits != 0)


def _node_slots(nodes: np.ndarray, first: int, end: int) -> np.ndarray:
    """Map nodes to histogram slots, with an overflow slot at each end for out-of-range nodes."""
    return np.clip(nodes - (first - 1), 0, end - first + 1)


def _update_histograms(
    histograms: np.ndarray,
    level: SimpleNamespace,
    top: SimpleNamespace,
    cells: np.ndarray,
    hashes: np.ndarray,
    paths: np.ndarray,
) -> None:
    in_bag = np.flatnonzero(hashes >= _IN_BAG_THRESHOLD)
    cells, hashes, paths = (
        array.take(in_bag, mode="clip") for array in (cells, hashes, paths)
    )
    weights = _BOOTSTRAP_WEIGHTS.take(hashes >> 16, mode="clip").astype(np.int64)
    if level.depth <= TOP_LEVELS:
        slots = _node_slots(top.ends, *top.span).take(paths, mode="clip")
    else:
        nodes = top.ends.take(paths, mode="clip")
        for _ in range(level.depth - TOP_LEVELS):
            nodes = _advance_nodes(level, cells, nodes)
        slots = _node_slots(nodes, *top.span)

    offsets = slots << CELL_BITS
    indices = np.empty_like(cells)
    for counts, shift in zip(histograms, top.shifts):
        np.right_shift(cells, shift.take(slots, out=indices, mode="clip"), out=indices)
        indices &= CELLS - 1
        indices += offsets
        np.add.at(counts.reshape(-1), indices, weights)
