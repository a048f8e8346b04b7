"""Scoring with a random forest stored as a table with one row per node.

Traversal starts at each root (depth 0) and goes left if the split feature is at most the threshold,
otherwise right. It stops at a leaf, or at a split that is incomplete or references a missing node,
so a corrupt tree still yields the prediction of the last node reached. The score is the mean
late_share of these terminal nodes.
"""

from dataclasses import dataclass
from types import SimpleNamespace
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    arrow_udf,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lit,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from duewatch.operators import tree_walk
from duewatch.operators.skew import Lookup
from duewatch.settings import FEATURES, SCORE
from duewatch.sources.scratch import materialize

FOREST_BYTES_CONF = "spark.duewatch.forestBytes"
BYTES_PER_NODE = 56

# Pickle tree_walk by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_walk)


class Scorer(Protocol):
    """Any model that can score rows whose eight features are neither null nor NaN."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add delay_risk_score, the predicted probability of being late."""


class Forest(Scorer, Protocol):
    """A scorer that can also explain its scores as per-feature contributions.

    The fingerprint is a hash of the nodes that identifies the model in the run log and its outputs.
    """

    base_score: float | None
    fingerprint: str

    def explain(self, df: DataFrame) -> DataFrame:
        """Add contributions, each feature's effect on the score relative to the base score."""


def load_forest(nodes: DataFrame) -> Forest:
    """Load a node table as a broadcast forest if small enough, otherwise as a join-based one."""
    feature_idx = array_position(lit(list(FEATURES)), col("split_feature")) - 1
    is_complete = isnotnull("threshold") & isnotnull("left_id") & isnotnull("right_id")
    nodes = nodes.select(
        "node_id",
        "depth",
        when(is_complete & (feature_idx >= 0), feature_idx)
        .cast("int")
        .alias("feature"),
        "threshold",
        "left_id",
        "right_id",
        "late_share",
    )
    spark = nodes.sparkSession
    root_share = when(col("depth") == 0, col("late_share"))
    fingerprint_expr = F.hex(zeroifnull(bit_xor(xxhash64(*nodes.columns))))
    n_nodes, max_depth, base_score, fingerprint = nodes.agg(
        count("*"), F.max("depth"), avg(root_share), fingerprint_expr
    ).first()
    if base_score is None or n_nodes * BYTES_PER_NODE > int(
        spark.conf.get(FOREST_BYTES_CONF, str(2**28))
    ):
        return JoinedForest(nodes, max_depth or 0, base_score, fingerprint)
    return BroadcastForest(
        spark.sparkContext.broadcast(_as_arrays(nodes.toArrow())),
        base_score,
        fingerprint,
    )


def feature_array() -> Column:
    """Return the eight features as one array of doubles."""
    return array(*(col(name).cast("double") for name in FEATURES))


@dataclass(frozen=True)
class BroadcastForest:
    """Scores Arrow batches against a broadcast model, without a shuffle.

    Tens of thousands of nodes are far too many for generated CASE expressions. The UDFs are marked
    nondeterministic only so that a filter on their result does not evaluate them twice.
    """

    arrays: Broadcast
    base_score: float
    fingerprint: str

    def score(self, df: DataFrame) -> DataFrame:
        arrays, n_features = self.arrays, len(FEATURES)

        @arrow_udf("double")
        def forest_score(vectors: pa.Array) -> pa.Array:
            matrix = vectors.flatten().to_numpy().reshape(-1, n_features)
            return pa.array(tree_walk.scores(arrays.value, matrix))

        return df.withColumn(SCORE, forest_score.asNondeterministic()(feature_array()))

    def explain(self, df: DataFrame) -> DataFrame:
        arrays, n_features = self.arrays, len(FEATURES)

        @arrow_udf("array<double>")
        def forest_contributions(vectors: pa.Array) -> pa.Array:
            matrix = vectors.flatten().to_numpy().reshape(-1, n_features)
            contribs = tree_walk.contributions(arrays.value, matrix).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, contribs.size + 1, n_features), contribs
            )

        contribs = forest_contributions.asNondeterministic()(feature_array())
        return df.withColumn("contributions", contribs)


@dataclass(frozen=True)
class JoinedForest:
    """Scores distinct feature vectors with one join per tree level, for forests of any size."""

    nodes: DataFrame
    levels: int
    base_score: float | None
    fingerprint: str

    def score(self, df: DataFrame) -> DataFrame:
        return self._with_means(df, {SCORE: col("share")})

    def explain(self, df: DataFrame) -> DataFrame:
        contribs = {f"_credit_{i}": col("credits")[i] for i in range(len(FEATURES))}
        explained_df = self._with_means(df, contribs)
        return explained_df.withColumn("contributions", array(*contribs)).drop(
            *contribs
        )

    def _with_means(self, df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
        traversals = self._finished_walks(df.select(*FEATURES).distinct())
        means = traversals.groupBy(*FEATURES).agg(
            *(avg(e).alias(name) for name, e in exprs.items())
        )
        return Lookup.derived(means, FEATURES).attach_to(df).select(*df.columns, *exprs)

    def _finished_walks(self, vectors: DataFrame) -> DataFrame:
        node_lookup = Lookup.derived(self.nodes, ["node_id"])
        roots = (
            self.nodes.filter(col("depth") == 0).agg(collect_list("node_id")).scalar()
        )
        traversals = vectors.select(
            *FEATURES,
            explode(roots).alias("node_id"),
            lit(None).cast("int").alias("tested"),
            lit(0.0).alias("share"),
            array_repeat(lit(0.0), len(FEATURES)).alias("credits"),
        )
        node_score = coalesce("late_share", "share")
        goes_left = get(feature_array(), "feature") <= col("threshold")
        next_node = when(goes_left, col("left_id")).when(~goes_left, col("right_id"))

        def update_contribution(contrib: Column, feature_idx: Column) -> Column:
            delta = when(feature_idx == col("tested"), node_score - col("share"))
            return contrib + delta.otherwise(0.0)

        for _ in range(self.levels + 1):
            traversals = materialize(
                node_lookup.attach_to(traversals).select(
                    *FEATURES,
                    transform("credits", update_contribution).alias("credits"),
                    next_node.alias("node_id"),
                    col("feature").alias("tested"),
                    node_score.alias("share"),
                )
            )
        return traversals


def _as_arrays(nodes: pa.Table) -> SimpleNamespace:
    """Convert the node table to ``tree_walk`` arrays, sorted by ID for deterministic sums."""
    nodes = nodes.sort_by("node_id")
    ids = nodes["node_id"].combine_chunks()
    is_split = nodes["feature"].is_valid().to_numpy()

    def get_child_indices(child_col: str) -> np.ndarray:
        position = pc.index_in(nodes[child_col], ids).fill_null(-1).to_numpy()
        return np.where(is_split & (position >= 0), position, np.arange(len(nodes)))

    feature = nodes["feature"].fill_null(0).to_numpy().astype(np.intp)
    threshold = nodes["threshold"].fill_null(0.0).to_numpy()
    depth = nodes["depth"].to_numpy()
    tests = {}
    test_idx = np.zeros(len(nodes), np.intp)
    in_top_levels = depth < tree_walk.TOP_LEVELS
    conditions = zip(feature[in_top_levels].tolist(), threshold[in_top_levels].tolist())
    test_idx[in_top_levels] = [
        tests.setdefault(condition, len(tests)) for condition in conditions
    ]
    return SimpleNamespace(
        roots=np.flatnonzero(depth == 0),
        levels=len(np.unique(depth)) - 1,
        feature=feature,
        threshold=threshold,
        tests=list(tests),
        test=test_idx,
        late_share=nodes["late_share"].to_numpy(),
        children=np.column_stack(
            [get_child_indices("left_id"), get_child_indices("right_id")]
        ),
    )
