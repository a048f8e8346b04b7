"""Train a random forest level by level from histograms aggregated over all training examples.

Each level is one Spark job: tasks build partial histograms, the histograms are grouped by tree, and
only the best splits are collected. The algorithm follows Spark ML's classifier: bootstrap sampling,
32 bins, a random feature subset per node, Gini impurity, and pruning of sibling leaves that predict
the same class. Spark ML stores each example's sample weight and node ID for every tree, about 1 KB
for 100 trees, which quickly exhausts memory and then disk.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil, log2, sqrt
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from duewatch.functions.values import any_of, is_missing
from duewatch.operators import tree_counts
from duewatch.settings import FEATURES, LABEL, ForestSettings

# As in Spark ML, bin edges come from a sample of this size. The histograms still use all examples.
BINNING_SAMPLE_SIZE = 10_000

# Maximum histogram cells per task (128 MB). Larger levels are processed in multiple passes.
MAX_COUNTS = 2**24

# Every task shuffles a full set of histograms, several megabytes per fit, regardless of row count.
# Coalesce small partitions so that the shuffle files do not outgrow the training data.
MIN_ROWS_PER_TASK = 2**21

# Pickle tree_counts by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_counts)


def grow_forest(
    train_df: DataFrame, n_rows: int, settings: ForestSettings
) -> pd.DataFrame:
    """Fit a forest to about ``n_rows`` examples and return its nodes, independent of partitioning.

    Each node has a ``tree``, a ``number`` within that tree, and the bootstrap class counts
    ``on_time`` and ``late``. Internal nodes have a ``feature``, ``threshold`` and ``gain``, and
    higher-numbered children ``left`` and ``right``; these columns are -1 for leaves. Rows with a
    null or NaN feature are dropped.
    """
    features = [col(name).cast("double") for name in FEATURES]
    row_hash = xxhash64(lit(settings.seed), "shipment_id", *features).alias("hash")
    complete_df = train_df.where(~any_of(is_missing(name) for name in FEATURES))
    label = when(col(LABEL).isin(0, 1), col(LABEL).cast("int"))
    label = label.otherwise(raise_error(lit(f"{LABEL} must be 0 or 1"))).alias(LABEL)
    df = complete_df.select(*features, label, row_hash)

    binning_sample = df.orderBy("hash").limit(BINNING_SAMPLE_SIZE).toArrow()
    bin_edges = [
        _compute_bin_edges(binning_sample[name].to_numpy()) for name in FEATURES
    ]
    n_tasks = max(
        2 * df.sparkSession.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    blocks = df.coalesce(n_tasks).mapInArrow(
        partial(tree_counts.blocks, bin_edges), tree_counts.BLOCK_SCHEMA
    )
    try:
        nodes = _grow_trees(blocks.persist(), settings)
    finally:
        blocks.unpersist()
    return _renumber_nodes(_prune_nodes(nodes), bin_edges)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent distinct values, or one per quantile if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= tree_counts.BINS:
        return midpoints
    quantiles = np.arange(1, tree_counts.BINS)[:, None] * len(values) / tree_counts.BINS
    return midpoints[np.unique(abs(counts.cumsum()[:-1] - quantiles).argmin(axis=1))]


def _feature_subset_size(settings: ForestSettings) -> int:
    """Resolve ``features_per_split``: a Spark ML strategy name, a feature count, or a fraction."""
    n = len(FEATURES)
    strategy = settings.features_per_split.lower()
    sizes = {"all": n, "sqrt": sqrt(n), "log2": log2(n), "onethird": n / 3}
    sizes["auto"] = sizes["sqrt" if settings.trees > 1 else "all"]
    size = sizes.get(strategy) or (
        int(strategy) if strategy.isdigit() else float(strategy) * n
    )
    if size <= 0:
        raise ValueError(f"a split needs at least one feature, not {strategy}")
    return min(ceil(size), n)


def _create_leaves(first: int, trees: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    node_ids = first + np.arange(len(trees))
    columns = {
        "tree": trees,
        "left": node_ids,
        "on_time": counts[:, 0],
        "late": counts[:, 1],
    }
    return pd.DataFrame(
        columns | {"feature": 0, "bin": 0, "test": 0, "gain": 0.0}, node_ids
    )


def _grow_trees(blocks: DataFrame, settings: ForestSettings) -> pd.DataFrame:
    """Grow all trees breadth-first and return their nodes, ordered by level and then by tree."""
    rng = np.random.default_rng(settings.seed % 2**64)
    subset_size = _feature_subset_size(settings)
    multipliers = rng.integers(2**32, size=settings.trees, dtype=np.uint32) | 1
    nodes = _create_leaves(0, np.arange(settings.trees), np.zeros((settings.trees, 2)))
    start = 0
    nodes_per_pass = MAX_COUNTS // (subset_size * tree_counts.CELLS)
    for depth in range(max(settings.max_depth, 1)):
        level_end = len(nodes)
        while start < level_end:
            end = min(start + nodes_per_pass, level_end)
            ids_by_tree = nodes.iloc[start:end].groupby("tree").groups
            level = SimpleNamespace(
                left=nodes["left"].to_numpy(copy=True),
                feature=nodes["feature"].to_numpy(np.uint8),
                bin=nodes["bin"].to_numpy(np.uint8),
                test=nodes["test"].to_numpy(copy=True),
                depth=depth,
                first=start,
                spans={
                    int(tree): (ids[0], ids[-1] + 1)
                    for tree, ids in ids_by_tree.items()
                },
                candidates=rng.random((end - start, len(FEATURES)))
                .argsort()[:, :subset_size]
                .copy(),
                multipliers=multipliers,
            )
            splits = _best_splits(blocks, level)
            nodes.loc[splits.index, ["on_time", "late"]] = splits[["on_time", "late"]]
            if depth < settings.max_depth:
                nodes = _apply_splits(nodes, splits[splits["gain"] > 0])
            start = end
    return nodes


def _best_splits(blocks: DataFrame, level: SimpleNamespace) -> pd.DataFrame:
    def find_tree_splits(partial_counts: pa.Table) -> pa.Table:
        return tree_counts.find_best_splits(level, partial_counts)

    counts = blocks.mapInArrow(
        partial(tree_counts.count_cells, level), tree_counts.COUNT_SCHEMA
    )
    splits = counts.groupBy("tree").applyInArrow(
        find_tree_splits, tree_counts.SPLIT_SCHEMA
    )
    return splits.toArrow().to_pandas().set_index("node").sort_index()


def _apply_splits(nodes: pd.DataFrame, splits: pd.DataFrame) -> pd.DataFrame:
    updates = splits[["feature", "bin", "gain"]].assign(
        test=tree_counts.encode_split_tests(
            splits["feature"].to_numpy(), splits["bin"].to_numpy()
        ),
        left=len(nodes) + 2 * np.arange(len(splits)),
    )
    left = splits[["left_on_time", "left_late"]].to_numpy()
    counts = np.hstack([left, splits[["on_time", "late"]].to_numpy() - left]).reshape(
        -1, 2
    )
    trees = nodes["tree"].to_numpy()[splits.index].repeat(2)
    updated_nodes = pd.concat([nodes, _create_leaves(len(nodes), trees, counts)])
    for name, values in updates.items():
        updated_nodes.loc[updates.index, name] = values
    return updated_nodes


def _prune_nodes(nodes: pd.DataFrame) -> pd.DataFrame:
    """Prune, bottom-up, every split whose two leaves have the same majority class."""
    node_ids = nodes.index.to_numpy()
    left = nodes["left"].to_numpy(copy=True)
    predicts_late = (nodes["late"] > nodes["on_time"]).to_numpy()
    keep_mask = np.ones(len(nodes), bool)
    while True:
        is_leaf = left == node_ids
        right = np.where(is_leaf, node_ids, left + 1)
        same_prediction = predicts_late[left] == predicts_late[right]
        prunable = ~is_leaf & is_leaf[left] & is_leaf[right] & same_prediction
        if not prunable.any():
            return nodes.assign(left=left, right=right)[keep_mask]
        keep_mask[left[prunable]] = keep_mask[right[prunable]] = False
        left[prunable] = node_ids[prunable]


def _renumber_nodes(
    nodes: pd.DataFrame, bin_edges: Sequence[np.ndarray]
) -> pd.DataFrame:
    local_ids = nodes.groupby("tree").cumcount()
    splits = nodes[nodes["left"] != nodes.index]
    split_info = splits[["feature", "gain"]].assign(
        threshold=np.array(
            [bin_edges[f][b] for f, b in zip(splits["feature"], splits["bin"])]
        ),
        left=local_ids.loc[splits["left"]].to_numpy(),
        right=local_ids.loc[splits["right"]].to_numpy(),
    )
    node_counts = nodes[["tree", "on_time", "late"]].assign(number=local_ids)
    return node_counts.join(split_info.reindex(nodes.index, fill_value=-1)).reset_index(
        drop=True
    )
