"""Point-in-time features, computed as of a given date to prevent data leakage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, unix_date

from duewatch.functions.shipment import delay_days, delivered_before_order, is_labelled
from duewatch.functions.values import all_not_null
from duewatch.operators.as_of import join_prior_aggregates
from duewatch.plans.deliveries import (
    avg_delay_days,
    delay_rate,
    delay_aggregates,
    deliveries,
    lateness_columns,
)
from duewatch.plans.features.lookups import filter_valid_reports
from duewatch.plans.in_service import InputResolver
from duewatch.settings import LOOKUP_DEFAULTS
from duewatch.sources.inputs import ROUTE
from duewatch.sources.scratch import materialize
from duewatch.sources.warehouse import Warehouse


def get_carrier_history_as_of_order(shipments: DataFrame) -> DataFrame:
    """Return each shipment's carrier delay statistics from deliveries before its order date.

    Deliveries dated before their own order are excluded to prevent target leakage.
    """
    date_cols = ("order_date", "expected_delivery_date", "actual_delivery_date")
    deduplicated = materialize(
        shipments.select("shipment_id", "carrier", *date_cols).distinct()
    )
    events = deduplicated.filter(is_labelled() & ~delivered_before_order()).select(
        "carrier",
        col("actual_delivery_date").alias("day"),
        lit(1).alias("shipments"),
        *(expr.alias(name) for name, expr in lateness_columns(delay_days()).items()),
    )
    orders = deduplicated.select(
        "shipment_id", "carrier", col("order_date").alias("day")
    )
    metrics = {
        "historical_delay_rate": delay_rate(),
        "avg_delay_days": avg_delay_days(),
    }
    return join_prior_aggregates(orders, events, "carrier", "day", F.sum).select(
        "shipment_id",
        coalesce("shipments", lit(0)).alias("history_shipments"),
        *(
            coalesce(v, lit(LOOKUP_DEFAULTS[name])).alias(name)
            for name, v in metrics.items()
        ),
    )


def get_weather_as_of_order(shipments: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each shipment's latest origin weather observation received before its order date."""
    severity_col = "weather_severity_score"
    events = (
        filter_valid_reports(reports)
        .filter(isnotnull("observed_at"))
        .select(
            "city",
            col("received_at").cast("date").alias("day"),
            struct("observed_at", "report_id", severity_col).alias("report"),
        )
    )
    orders = shipments.select(
        "shipment_id", col("origin_city").alias("city"), col("order_date").alias("day")
    ).distinct()
    return join_prior_aggregates(orders, events, "city", "day", F.max).select(
        "shipment_id",
        "report_id",
        "observed_at",
        coalesce(severity_col, lit(LOOKUP_DEFAULTS[severity_col])).alias(severity_col),
    )


def compute_rolling_route_delays(
    shipments: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute the rolling delivery count and delay rate per route and delivery date."""
    delivery_date = col("actual_delivery_date").alias("delivery_date")
    daily = (
        deliveries(shipments.filter(all_not_null(*ROUTE)), *ROUTE, delivery_date)
        .groupBy(*ROUTE, "delivery_date")
        .agg(*delay_aggregates())
    )
    route_window = Window.partitionBy(*ROUTE).orderBy(unix_date("delivery_date"))
    rolling_window = route_window.rangeBetween(1 - window_days, Window.currentRow)
    delivered = F.sum("shipments").over(rolling_window)
    late = F.sum("late").over(rolling_window)
    return daily.select(
        *ROUTE,
        "delivery_date",
        col("shipments").alias("deliveries"),
        delivered.alias(f"deliveries_{window_days}d"),
        (late / delivered).alias(f"delay_rate_{window_days}d"),
    )


def carrier_reliability_point_in_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each shipment's carrier delay history as of its order date."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return get_carrier_history_as_of_order(inputs.read("shipments_raw"))


def weather_at_order_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each shipment's latest origin weather report received before its order date."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return get_weather_as_of_order(
        inputs.read("shipments_raw"), inputs.read("weather_reports")
    )


def route_trailing_delay_rate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track each route's delay rate over the last 28 days, as a measure of congestion."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return compute_rolling_route_delays(inputs.read("shipments_raw"))
