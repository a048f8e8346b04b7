"""Merge the export, landed files and change feed into Bronze and rebuild downstream layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from duewatch.plans.layers.bronze import (
    select_valid_shipments,
    load_shipments,
    parse_lines,
    read_bronze,
)
from duewatch.plans.layers.decisions import (
    build_decisions,
    load_serving_forest,
    is_scorable,
)
from duewatch.plans.layers.gold import TableValidationError, build_gold
from duewatch.plans.layers.silver import build_silver
from duewatch.plans.maintenance.change_feed import bronze_upsert, get_latest_updates
from duewatch.plans.quality.layers import reconcile
from duewatch.sources import tables
from duewatch.sources.inputs import Inputs
from duewatch.sources.scratch import materialize_to_parquet
from duewatch.sources.warehouse import Warehouse
from duewatch.streaming.lines import stream_bronze_ingestion

SOURCES = ("feed", "files", "export")


def get_expected_sources(inputs: Inputs) -> DataFrame:
    """Return each shipment expected in Bronze with its highest-priority source."""
    latest_updates = get_latest_updates(inputs.read("shipment_updates"))
    file_shipments = select_valid_shipments(parse_lines(inputs.read("shipment_lines")))
    # Rank is the 1-based position in SOURCES, or 0 for a delete. Integers avoid a sort aggregate.
    ranked_sources = (
        (latest_updates, when(~col(tables.DELETED), 1).otherwise(0)),
        (file_shipments, lit(2)),
        (inputs.read("shipments_raw"), lit(3)),
    )
    feed, files, export = (
        df.select("shipment_id", rank.alias("rank")) for df, rank in ranked_sources
    )
    min_ranks = (
        feed.union(files)
        .union(export)
        .groupBy("shipment_id")
        .agg(F.min("rank").alias("rank"))
    )
    source = get(lit(list(SOURCES)), col("rank") - 1).alias("source")
    return min_ranks.select("shipment_id", source).dropna()


def assert_reconciled(warehouse: Warehouse, inputs: Inputs, bronze: DataFrame) -> None:
    """Raise if Bronze's per-source counts are wrong or a later layer lost or duplicated rows."""
    actual_counts, expected_counts = (
        dict(map(tuple, df.groupBy("source").count().collect()))
        for df in (bronze, get_expected_sources(inputs))
    )
    reconciliation = reconcile(warehouse, bronze).collect()
    checks = {name: (actual, expected) for name, actual, expected, _ in reconciliation}
    scorable_count = warehouse.read(tables.TRAINING_SET).filter(is_scorable()).count()
    checks |= {
        "sources": (actual_counts, expected_counts),
        "decision_rows": (checks["decision_rows"][0], scorable_count),
    }
    if mismatches := {
        name: pair for name, pair in checks.items() if pair[0] != pair[1]
    }:
        raise TableValidationError(
            f"observed and expected figures differ: {mismatches}"
        )


def all_sources_to_decisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score the export, merge landed files and the change feed into Bronze, then rescore."""
    inputs, warehouse = Inputs(spark, data_dir), warehouse or Warehouse.scratch(spark)
    forest = load_serving_forest(warehouse, inputs)

    def build_downstream_layers(bronze: DataFrame) -> DataFrame:
        build_silver(warehouse, bronze, inputs)
        build_gold(warehouse)
        return build_decisions(warehouse, forest)

    build_downstream_layers(
        load_shipments(warehouse, inputs.read_verified("shipments_raw"))
    )
    stream_bronze_ingestion(spark, data_dir, warehouse)
    bronze_upsert(spark, data_dir, warehouse)
    bronze = read_bronze(warehouse)
    decisions = build_downstream_layers(bronze)
    # Every Bronze read merges three sources, so materialize it once for the checks and the result.
    bronze_snapshot = materialize_to_parquet(
        bronze.select(
            "shipment_id", "source", "expected_delivery_date", "actual_delivery_date"
        )
    )
    assert_reconciled(warehouse, inputs, bronze_snapshot)
    sourced_decisions = bronze_snapshot.select("shipment_id", "source").join(
        decisions, "shipment_id"
    )
    return warehouse.overwrite(
        tables.SOURCED_DECISIONS, sourced_decisions, forest.fingerprint
    )
