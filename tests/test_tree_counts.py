"""Tests for bootstrap-weighted node histograms, built without per-row lookups in the top levels."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from duewatch.operators import tree_counts
from duewatch.operators.tree_counts import BINS, CELLS

ROWS = 1_003


def make_random_level(depth):
    """Build the deepest level of a tree with random splits, where every fifth node is a leaf."""
    rng = np.random.default_rng(depth)
    left = [0]
    nodes = range(1)
    for _ in range(depth):
        for node in nodes:
            if node % 5 != 4:
                left[node] = len(left)
                left += [len(left), len(left) + 1]
        nodes = range(nodes.stop, len(left))
    left = np.array(left)
    features = rng.integers(8, size=len(left))
    bins = rng.integers(BINS - 1, size=len(left))
    return SimpleNamespace(
        left=left,
        feature=features.astype(np.uint8),
        bin=bins.astype(np.uint8),
        test=np.where(
            left == np.arange(len(left)),
            0,
            tree_counts.encode_split_tests(features, bins),
        ),
        depth=depth,
        first=nodes.start,
        spans={0: (nodes.start, nodes.stop)},
        candidates=rng.integers(8, size=(len(nodes), 3)),
        multipliers=np.array([12_345], np.uint32),
    )


@pytest.fixture(scope="module")
def block():
    rng = np.random.default_rng(1)
    cells = 2 * rng.integers(BINS, size=(ROWS, 8)) + rng.integers(2, size=(ROWS, 1))
    return cells.astype(np.uint8), rng.integers(2**32, size=ROWS, dtype=np.uint32)


def compute_level_counts(level, *blocks):
    columns = ["cells", "hashes"]
    batches = (
        pa.record_batch([[array.tobytes()] for array in block], columns)
        for block in blocks
    )
    (result_batch,) = tree_counts.count_cells(level, batches)
    decompressed_size = 8 * level.candidates.size * CELLS
    counts = pa.decompress(
        result_batch["counts"][0].as_buffer(), decompressed_size, "zstd"
    )
    return np.frombuffer(counts, np.int64).reshape(3, -1, CELLS)


@pytest.mark.parametrize("depth", range(10))
def test_counts_match_per_row_tree_traversal(block, depth):
    level = make_random_level(depth)
    expected = np.zeros((3, len(level.candidates), CELLS), np.int64)
    for cells, row_hash in zip(block[0], block[1] * level.multipliers[0]):
        node = 0
        while level.left[node] != node:
            node = level.left[node] + (
                cells[level.feature[node]] // 2 > level.bin[node]
            )
        if (node_offset := node - level.first) >= 0:
            weight = tree_counts._BOOTSTRAP_WEIGHTS[row_hash >> 16]
            expected[
                range(3), node_offset, cells[level.candidates[node_offset]]
            ] += weight
    assert expected.any()
    assert np.array_equal(compute_level_counts(level, block, block), 2 * expected)


def test_top_levels_avoid_per_row_lookups(block):
    lookup_sizes = []

    class LookupTrackingArray(np.ndarray):
        def take(self, indices, **kwargs):
            lookup_sizes.append(len(indices))
            return np.asarray(self).take(indices, **kwargs)

    for depth, max_lookups in ((5, 0), (7, 2 * ROWS)):
        level = make_random_level(depth)
        level.left = level.left.view(LookupTrackingArray)
        assert compute_level_counts(level, block).any()
        assert sum(lookup_sizes) <= max_lookups
    assert lookup_sizes
