"""Validate shipments against the assumptions of downstream layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from duewatch.functions.shipment import (
    delivered_before_order,
    is_peak_season,
    is_weekend,
)
from duewatch.functions.values import all_not_null, any_of, is_missing
from duewatch.operators.totals import aggregate_rows
from duewatch.plans.in_service import InputResolver
from duewatch.settings import FEATURES, LOOKUP_DEFAULTS
from duewatch.sources.inputs import SHIPMENT_COLUMNS
from duewatch.sources.warehouse import Warehouse

# Valid shipment values. Ranges are inclusive.
LEAD_DAYS = (2, 6)
DISTANCE_KM = (100, 2200)
WEIGHT_KG = (1, 50)
SHIPPING_MODES = ("Road", "Air")


def build_violation_conditions() -> dict[str, Column]:
    """Return each row-level rule's violation condition. Nulls violate only ``missing_value``."""
    required_columns = (
        name for name in SHIPMENT_COLUMNS if name != "actual_delivery_date"
    )
    return {
        "missing_value": ~all_not_null(*required_columns),
        "same_city": col("origin_city") == col("destination_city"),
        "lead_time": ~datediff("expected_delivery_date", "order_date").between(
            *LEAD_DAYS
        ),
        "delivered_before_order": delivered_before_order(),
        "distance": ~col("distance_km").between(*DISTANCE_KM),
        "weight": ~col("shipment_weight_kg").between(*WEIGHT_KG),
        "mode": ~col("shipping_mode").isin(*SHIPPING_MODES),
    }


def count_rule_violations(shipments: DataFrame) -> DataFrame:
    """Return each rule's violation count and lowest violating shipment ID, in a single scan."""
    conditions = build_violation_conditions()
    counts_by_id = shipments.groupBy("shipment_id").agg(
        (count("*") - 1).alias("repeated_id"),
        *(count_if(condition).alias(rule) for rule, condition in conditions.items()),
    )
    metrics = {
        rule: {
            "violations": coalesce(F.sum(rule), lit(0)),
            "example_id": F.min(when(col(rule) > 0, col("shipment_id"))),
        }
        for rule in ("repeated_id", *conditions)
    }
    invalid_shipments = counts_by_id.filter(any_of(col(rule) > 0 for rule in metrics))
    return aggregate_rows(invalid_shipments, "rule", metrics)


def find_unscorable_shipments(shipments: DataFrame) -> DataFrame:
    """List each shipment's missing features that have no default. Requires no lookup join."""
    required_features = [name for name in FEATURES if name not in LOOKUP_DEFAULTS]
    missing_names = concat_ws(
        ",", *(when(is_missing(name), name) for name in required_features)
    )
    return (
        shipments.withColumns(
            {"is_weekend": is_weekend(), "is_peak_season": is_peak_season()}
        )
        .filter(any_of(is_missing(name) for name in required_features))
        .groupBy("shipment_id", missing_names.alias("missing_features"))
        .agg(count("*").alias("row_count"))
    )


def shipment_rule_violations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the violations of each data quality rule, with an example shipment ID."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return count_rule_violations(inputs.read("shipments_raw"))


def skipped_shipments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the shipments that cannot be scored and the features they are missing."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return find_unscorable_shipments(inputs.read("shipments_raw"))
