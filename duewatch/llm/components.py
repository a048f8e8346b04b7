"""Connected components by iterative graph contraction, using joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from duewatch.llm.frames import stage

# Most edges point to a small ID, so contracting towards small IDs converges within a few steps.
# Only long chains remain after that, and hash ordering shrinks them by a constant factor per step.
STEPS_IN_ID_ORDER = 4


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in the graph with its ``component_id``, the smallest reachable ID.

    The edge list has two ID columns. No step materializes a node's full adjacency list.
    """
    edges = edge_list.toDF("a", "b")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(stage(_find_representatives(edges, len(mappings))))
        edges = stage(_contract_edges(edges, mappings[-1]))

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = mapping.join(labels.toDF("leader", "final"), "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    if len(mappings) > STEPS_IN_ID_ORDER:
        labels = stage(labels)
        min_ids = stage(labels.groupBy("leader").agg(F.min("node").alias("smallest")))
        labels = labels.join(min_ids, "leader").select("node", "smallest")
    return labels.toDF("doc_id", "component_id")


def _find_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the lowest-ranked among itself and its neighbours."""

    def rank(node_col: str) -> Column:
        return (
            col(node_col) if step < STEPS_IN_ID_ORDER else xxhash64(lit(step), node_col)
        )

    leader = when(rank("first") < rank("node"), col("first")).otherwise(col("node"))
    return (
        edges.union(edges.select("b", "a"))
        .groupBy(col("a").alias("node"))
        .agg(min_by("b", rank("b")).alias("first"))
        .select("node", leader.alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "of_a"), "a")
        .join(representatives.toDF("b", "of_b"), "b")
        .filter(col("of_a") != col("of_b"))
        .select(greatest("of_a", "of_b").alias("a"), least("of_a", "of_b").alias("b"))
        .distinct()
    )
