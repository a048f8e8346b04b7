"""Shortest paths in a weighted directed graph, computed for all sources at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duewatch.operators.skew import Lookup
from duewatch.sources.scratch import materialize


def find_shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum total cost from each source to every other reachable node.

    ``edges`` has source, target and a non-negative cost; ``sources`` has source. Uses Bellman-Ford:
    each iteration extends by one edge only the paths improved in the previous iteration. It runs
    until no path improves, so there is no limit on path length.
    """
    edge_lookup = Lookup.derived(
        edges.select(col("source").alias("via"), "target", col("cost").alias("step")),
        ["via"],
    )
    candidates = edges.join(sources, "source", "left_semi").select(
        "source", "target", "cost"
    )
    distances = candidates.limit(0)
    n_tasks = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        distances = materialize(_relax_distances(distances, candidates))
        if distances.filter("improved").isEmpty():
            return distances.drop("improved")
        # Partition by source so that its many candidate paths are aggregated before the shuffle.
        improved_df = distances.filter("improved").repartition(n_tasks, "source")
        frontier = improved_df.withColumnRenamed("target", "via")
        candidates = edge_lookup.attach_to(frontier, "inner").select(
            "source", "target", (col("cost") + col("step")).alias("cost")
        )


def _relax_distances(distances: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the minimum cost per source and target, and whether a candidate improved it."""
    current_df = distances.select(
        "source", "target", "cost", col("cost").alias("known")
    )
    candidates = candidates.filter(col("source") != col("target"))
    return (
        current_df.unionByName(candidates, allowMissingColumns=True)
        .groupBy("source", "target")
        .agg(
            F.min("cost").alias("cost"),
            (~F.min("cost").eqNullSafe(F.min("known"))).alias("improved"),
        )
    )
