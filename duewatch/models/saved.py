"""Model artifact paths, and conversion between node tables and saved Spark ML forests."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from time import time
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from duewatch.operators.forest import Forest, load_forest
from duewatch.settings import FEATURES
from duewatch.sources.inputs import SCHEMAS
from duewatch.sources.literals import create_literal_df
from duewatch.sources.scratch import materialize
from duewatch.sources.warehouse import Warehouse

# Spark's per-tree node IDs are 32-bit, leaving the upper half of a 64-bit ID for the tree ID.
NODES_PER_TREE = 2**32


@dataclass(frozen=True)
class ModelFolder:
    """Directory layout for per-run models and the serving forest."""

    root: str

    @classmethod
    def of(cls, warehouse: Warehouse, model_dir: str | None = None) -> "ModelFolder":
        """Use ``model_dir`` if given, otherwise ``models`` under the warehouse root."""
        return cls(model_dir or f"{warehouse.root}/models")

    @property
    def serving_forest(self) -> str:
        """The path from which decision jobs load the forest."""
        return f"{self.root}/serving_forest"

    @property
    def open_shipments_forest(self) -> str:
        """The path of the forest trained on all labeled data, with no holdout evaluation."""
        return f"{self.root}/open_shipments_forest"

    def of_run(self, run_id: str, run_name: str) -> str:
        """Return the model path for a run."""
        return f"{self.root}/runs/{run_id}/{run_name}"


def save_trained_forest(
    spark: SparkSession, nodes: pd.DataFrame, params: Mapping[str, object], path: str
) -> None:
    """Write the nodes from ``grow_forest`` to a new directory in Spark ML's model format."""

    def build_metadata(
        model_type: str, model_params: Mapping[str, object], **extra: object
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": int(1000 * time()),
            "sparkVersion": spark.version,
            "uid": f"{model_type}Classifier_{uuid4().hex[:12]}",
            "paramMap": {"impurity": "gini", **model_params},
            "defaultParamMap": {},
            "numFeatures": len(FEATURES),
            "numClasses": 2,
        }
        return json.dumps(metadata | extra)

    on_time, late = col("on_time"), col("late")
    impurity = zeroifnull(try_divide(2 * on_time * late, (on_time + late) ** 2))
    threshold = array_compact(array(when(col("left") >= 0, col("threshold"))))
    node = struct(
        col("number").cast("int").alias("id"),
        (late > on_time).cast("double").alias("prediction"),
        impurity.alias("impurity"),
        array(on_time, late).alias("impurityStats"),
        (on_time + late).cast("bigint").alias("rawCount"),
        "gain",
        col("left").cast("int").alias("leftChild"),
        col("right").cast("int").alias("rightChild"),
        struct(
            col("feature").cast("int").alias("featureIndex"),
            threshold.alias("leftCategoriesOrThreshold"),
            lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    nodes_df = spark.createDataFrame(pa.Table.from_pandas(nodes))
    nodes_df = nodes_df.select(
        col("tree").cast("int").alias("treeID"), node.alias("nodeData")
    )
    nodes_df.write.parquet(f"{path}/data")

    n_trees = params["numTrees"]
    tree_params = {"maxDepth": params["maxDepth"]}
    trees = [
        (tree, build_metadata("DecisionTree", tree_params), 1.0)
        for tree in range(n_trees)
    ]
    trees = create_literal_df(
        spark, "treeID int, metadata string, weights double", trees
    )
    trees.write.parquet(f"{path}/treesMetadata")
    forest_metadata = build_metadata("RandomForest", params, numTrees=n_trees)
    create_literal_df(spark, "value string", [(forest_metadata,)]).write.text(
        f"{path}/metadata"
    )


def read_forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved model's Parquet files into a table with one row per node."""
    node, tree_id = col("nodeData"), col("treeID")
    is_split = node["leftChild"] >= 0
    on_time = node["impurityStats"][0]
    late = node["impurityStats"][1]

    def to_global_id(local_id: Column) -> Column:
        return tree_id * NODES_PER_TREE + local_id

    def add_depth(tree_table: pa.Table) -> pa.Table:
        """Add node depths in a single pass, relying on parents having lower IDs than children."""
        tree_table = tree_table.sort_by("node_id")
        depths = {}
        nodes = tree_table.to_pydict()
        for node_id, left, right in zip(
            nodes["node_id"], nodes["left_id"], nodes["right_id"]
        ):
            depths[left] = depths[right] = depths.setdefault(node_id, 0) + 1
        depth = pa.array([depths[node_id] for node_id in nodes["node_id"]], pa.int32())
        return tree_table.append_column("depth", depth)

    split_cols = {
        "split_feature": get(lit(list(FEATURES)), node["split"]["featureIndex"]),
        "threshold": get(node["split"]["leftCategoriesOrThreshold"], 0),
        "left_id": to_global_id(node["leftChild"]),
        "right_id": to_global_id(node["rightChild"]),
    }
    nodes = spark.read.parquet(f"{model_path}/data").select(
        to_global_id(node["id"]).alias("node_id"),
        tree_id.alias("tree_no"),
        *(when(is_split, value).alias(name) for name, value in split_cols.items()),
        coalesce(try_divide(late, on_time + late), lit(0.0)).alias("late_share"),
    )
    result_df = nodes.groupBy("tree_no").applyInArrow(
        add_depth, f"{nodes.schema.toDDL()}, depth int"
    )
    return result_df.select(*SCHEMAS["forest_nodes"])


def load_saved_forest(spark: SparkSession, model_path: str) -> Forest:
    """Load a saved forest for batch scoring; matches Spark ML's transform, several times faster."""
    return load_forest(materialize(read_forest_nodes(spark, model_path)))
