"""Build each shipment's delivery status history as validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from duewatch.functions.shipment import is_delete
from duewatch.operators.ordered import Scan, scan, sliced_scan
from duewatch.operators.skew import split_by_hot_keys
from duewatch.sources import tables
from duewatch.sources.inputs import UPDATE_ORDER, Inputs
from duewatch.sources.warehouse import Warehouse


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Collapse each shipment's consecutive updates with the same status into one period.

    A delete closes a period without opening a new one. Regular shipments need a single shuffle.
    Hot keys (e.g. from a stuck scanner) are split into slices that are scanned in parallel.
    """
    events = updates.select(
        "shipment_id", *UPDATE_ORDER, "delivery_status", is_delete().alias("deleted")
    )
    regular_events, hot_events = split_by_hot_keys(events, ["shipment_id"])
    periods = _build_periods(regular_events.repartition("shipment_id"), scan)
    return (
        periods
        if hot_events is None
        else periods.union(_build_periods(hot_events, sliced_scan))
    )


def _build_periods(events: DataFrame, scan_fn: Scan) -> DataFrame:
    """Detect state transitions and build a period from each transition to the next."""
    states = events.distinct().withColumns(
        {"state": struct("deleted", "delivery_status"), "n": lit(1)}
    )
    transitions = (
        scan_fn(states, ["shipment_id"], UPDATE_ORDER, sums=["n"], neighbours=["state"])
        .filter(~col("state").eqNullSafe(col("state_previous")))
        .select(
            *events.columns,
            "n_total",
            (~col("deleted")).cast("int").alias("opens"),
            struct("updated_at", col("n_so_far").alias("place")).alias("start"),
        )
    )
    next_position = coalesce("start_next.place", col("n_total") + 1)
    return (
        scan_fn(
            transitions,
            ["shipment_id"],
            UPDATE_ORDER,
            sums=["opens"],
            neighbours=["start"],
        )
        .filter(~col("deleted"))
        .select(
            "shipment_id",
            col("opens_so_far").cast("int").alias("period_no"),
            "delivery_status",
            col("updated_at").alias("valid_from"),
            col("start_next.updated_at").alias("valid_to"),
            (next_position - col("start.place")).alias("updates"),
        )
    )


def shipment_status_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the delivery status history of every shipment from the change feed."""
    periods = build_status_periods(Inputs(spark, data_dir).read("shipment_updates"))
    return (warehouse or Warehouse.scratch(spark)).overwrite(
        tables.STATUS_HISTORY, periods
    )
