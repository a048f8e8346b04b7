"""Completed shipments and delay metrics, used as the basis for most reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, try_divide

from duewatch.functions.shipment import delay_days, is_labelled


def deliveries(shipments: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per labelled shipment with ``columns``, delay, late (0 or 1) and days_late.

    Rows are deduplicated after the projection, so only the selected columns are shuffled.
    """
    return (
        shipments.filter(is_labelled())
        .select("shipment_id", *columns, delay_days().alias("delay"))
        .distinct()
        .withColumns(lateness_columns(col("delay")))
    )


def lateness_columns(delay: Column) -> dict[str, Column]:
    """Derive the late (0 or 1) and days_late columns from a delay in days."""
    return {"late": (delay > 0).cast("int"), "days_late": greatest(delay, lit(0))}


def delay_aggregates() -> list[Column]:
    """Return the additive aggregates shipments, late and days_late over deliveries."""
    return [
        count("*").alias("shipments"),
        F.sum("late").alias("late"),
        F.sum("days_late").alias("days_late"),
    ]


def delay_rate() -> Column:
    """Compute the share of late shipments from delay aggregates; null if there are no shipments."""
    return try_divide("late", "shipments")


def avg_delay_days() -> Column:
    """Compute the mean delay of late shipments from delay aggregates; null if none are late."""
    return try_divide("days_late", "late")


def count_shipments_by_route(shipments: DataFrame) -> DataFrame:
    """Count distinct shipments per route, completed or not, excluding same-city routes."""
    return (
        shipments.filter(col("origin_city") != col("destination_city"))
        .groupBy("origin_city", "destination_city")
        .agg(count_distinct("shipment_id").alias("shipments"))
    )
