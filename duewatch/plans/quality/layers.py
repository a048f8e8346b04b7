"""Cross-layer reconciliation checks for dropped, duplicated or relabelled rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from duewatch.functions.shipment import is_late
from duewatch.functions.values import is_missing, is_fraction
from duewatch.operators.totals import aggregate_rows
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.bronze import get_bronze_shipments, read_bronze
from duewatch.plans.layers.decisions import build_decisions, load_serving_forest
from duewatch.plans.layers.gold import (
    has_missing_lookup_value,
    training_rows,
    get_or_build_training_table,
)
from duewatch.plans.layers.silver import get_or_build_feature_table, silver_from_inputs
from duewatch.session import run_concurrently
from duewatch.settings import FEATURES, LABEL, SCORE
from duewatch.sources import tables
from duewatch.sources.inputs import Inputs
from duewatch.sources.warehouse import Warehouse

# Maps each check, named after its observed metric, to the metric it should equal.
EXPECTED_METRICS = {
    "silver_rows": "bronze_rows",
    "gold_rows": "silver_rows",
    "gold_late_rows": "bronze_late_rows",
    "gold_lookup_nulls": "zero",
    "decision_rows": "gold_rows",
    "decision_ids": "decision_rows",
    "decision_scores": "decision_rows",
}


def _read_layer(warehouse: Warehouse, table: tables.Table) -> DataFrame:
    return (
        read_bronze(warehouse) if table == tables.SHIPMENTS else warehouse.read(table)
    )


def compute_flag_distributions(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each stored layer by the value of a representative flag."""

    def select_flag(table: tables.Table, flag: str, value: Column) -> DataFrame:
        return _read_layer(warehouse, table).select(
            lit(table.layer).alias("layer"),
            lit(flag).alias("flag"),
            value.cast("int").alias("flag_value"),
        )

    return (
        select_flag(tables.SHIPMENTS, "is_late", is_late())
        .union(select_flag(tables.SHIPMENT_FEATURES, "is_weekend", col("is_weekend")))
        .union(select_flag(tables.TRAINING_SET, LABEL, col(LABEL)))
        .groupBy("layer", "flag", "flag_value")
        .agg(count("*").alias("row_count"))
    )


def count_missing_values(silver: DataFrame) -> DataFrame:
    """Count missing values per training column before and after filling defaults, in one pass."""
    columns = (*FEATURES, LABEL)
    gold = training_rows(
        silver, [is_missing(name).alias(f"{name}_lacked") for name in columns]
    )
    metrics = {
        name: {
            "silver_missing": count_if(f"{name}_lacked"),
            "gold_missing": count_if(is_missing(name)),
            "total_rows": count("*"),
        }
        for name in columns
    }
    return aggregate_rows(gold, "column_name", metrics)


def reconcile(warehouse: Warehouse, bronze: DataFrame | None = None) -> DataFrame:
    """Reconcile the stored tables, scanning each once. Failed checks are reported, not raised.

    Pass ``bronze`` to reuse an already loaded Bronze table. It must include the delivery dates.
    """

    def read_table(table: tables.Table) -> DataFrame:
        is_provided = table == tables.SHIPMENTS and bronze is not None
        return bronze if is_provided else _read_layer(warehouse, table)

    row_count = count("*")
    metrics_by_table = {
        tables.SHIPMENTS: {
            "bronze_rows": row_count,
            "bronze_late_rows": count_if(is_late()),
        },
        tables.SHIPMENT_FEATURES: {"silver_rows": row_count},
        tables.TRAINING_SET: {
            "gold_rows": row_count,
            "gold_late_rows": count_if(col(LABEL) == 1),
            "gold_lookup_nulls": count_if(has_missing_lookup_value()),
            "zero": lit(0).cast("bigint"),
        },
        tables.DECISIONS: {
            "decision_rows": row_count,
            "decision_ids": count_distinct("shipment_id"),
            "decision_scores": count_if(is_fraction(SCORE)),
        },
    }
    aggregates = (
        read_table(table).agg(*(expr.alias(name) for name, expr in metrics.items()))
        for table, metrics in metrics_by_table.items()
    )
    all_metrics = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), aggregates
    )
    checks = {
        check: {"observed": F.max(check), "expected": F.max(expected)}
        for check, expected in EXPECTED_METRICS.items()
    }
    results = aggregate_rows(all_metrics, "check_name", checks)
    return results.withColumn("passed", col("observed") == col("expected"))


def _build_missing_layers(warehouse: Warehouse, inputs: Inputs) -> None:
    """Write any of the Bronze, Silver and Gold layers that do not exist yet."""
    shipments = get_bronze_shipments(warehouse, inputs)

    def build_silver_and_gold() -> DataFrame:
        get_or_build_feature_table(warehouse, shipments, inputs)
        return get_or_build_training_table(warehouse, inputs)

    write_tasks = [build_silver_and_gold]
    if read_bronze(warehouse) is None:
        write_tasks.append(lambda: warehouse.overwrite(tables.SHIPMENTS, shipments))
    run_concurrently(warehouse.spark, write_tasks)


def layer_distributions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the distribution of one flag per stored layer as a sanity check."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _build_missing_layers(warehouse, Inputs(spark, data_dir))
    return compute_flag_distributions(warehouse)


def gold_null_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count each training column's missing values before and after the defaults are filled in."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return count_missing_values(silver_from_inputs(inputs))


def layer_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the result of each reconciliation check across the stored layers and decisions."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    _build_missing_layers(warehouse, inputs)
    if not warehouse.exists(tables.DECISIONS):
        build_decisions(warehouse, load_serving_forest(warehouse, inputs))
    return reconcile(warehouse)
