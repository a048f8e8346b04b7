"""Rescore open shipments when the weather at their origin changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from duewatch.functions.shipment import is_open
from duewatch.operators.forest import Scorer
from duewatch.operators.latest import latest_per_key
from duewatch.operators.skew import Lookup
from duewatch.plans.features.lookups import filter_valid_reports
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.decisions import (
    DECISION_COLUMNS,
    compute_decisions,
    score_shipments,
    load_lookups_and_forest,
)
from duewatch.plans.layers.gold import training_rows
from duewatch.plans.layers.silver import Lookups, enrich
from duewatch.settings import SCORE
from duewatch.sources import tables
from duewatch.sources.scratch import materialize
from duewatch.sources.warehouse import Warehouse


def build_latest_weather_lookup(reports: DataFrame) -> Lookup:
    """Build a weather lookup from the latest valid observation for each city."""
    order_cols = ["observed_at", "report_id"]
    valid_reports = filter_valid_reports(reports).filter(isnotnull("observed_at"))
    weather_type = col("weather_type").alias("dominant_weather_type")
    observations = valid_reports.select(
        "city", *order_cols, "weather_severity_score", weather_type
    )
    return Lookup.derived(
        latest_per_key(observations, ["city"], order_cols).drop(*order_cols), ["city"]
    )


def rescore_open_shipments(
    warehouse: Warehouse,
    shipments: DataFrame,
    reports: DataFrame,
    lookups: Lookups,
    model: Scorer,
) -> DataFrame:
    """Update open shipments' decisions using the latest weather and return the category changes.

    Only this small subset is scored and merged. Files for other decisions are not rewritten.
    """
    enriched = enrich(
        shipments.filter(is_open()),
        lookups._replace(weather=build_latest_weather_lookup(reports)),
    )
    features = training_rows(enriched.filter(isnotnull("city"))).distinct()
    previous = warehouse.read(tables.DECISIONS).select(
        "shipment_id",
        col(SCORE).alias("old_score"),
        col("risk_category").alias("old_category"),
    )
    previous_deduped = previous.dropDuplicates(["shipment_id"])
    rescored = materialize(
        compute_decisions(features, model).join(previous_deduped, "shipment_id")
    )
    warehouse.merge(tables.DECISIONS, rescored.select(*DECISION_COLUMNS))
    return rescored.filter(col("risk_category") != col("old_category")).select(
        *previous.columns,
        col(SCORE).alias("new_score"),
        col("risk_category").alias("new_category"),
        "recommended_action",
    )


def weather_refresh_rescoring(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rescore open shipments with the latest weather and return those that change category.

    If the active model did not produce the stored decisions, they are recomputed first so that
    any change is attributable to the weather alone.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = InputResolver(spark, data_dir, warehouse)
    lookups, forest = load_lookups_and_forest(inputs)
    shipments = inputs.read("shipments_raw")
    reports = inputs.read("weather_reports")
    if warehouse.written_by(tables.DECISIONS) != forest.fingerprint:
        decisions = score_shipments(shipments, lookups, forest)
        warehouse.overwrite(tables.DECISIONS, decisions, forest.fingerprint)
    return rescore_open_shipments(warehouse, shipments, reports, lookups, forest)
