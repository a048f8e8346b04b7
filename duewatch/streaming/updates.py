"""Streaming queries over the shipment update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, make_dt_interval
from pyspark.sql.streaming import DataStreamWriter

from duewatch.functions.shipment import (
    is_delete,
    is_late,
    late_label,
    is_delivery_event,
)
from duewatch.operators.forest import Scorer
from duewatch.operators.latest import latest_per_key
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.decisions import load_lookups_and_forest, with_decisions
from duewatch.plans.layers.gold import training_rows
from duewatch.plans.layers.silver import Lookups, enrich
from duewatch.session import run_concurrently
from duewatch.settings import SCORE
from duewatch.sources.inputs import UPDATE_ORDER, Inputs
from duewatch.sources.tables import (
    BATCH,
    DAILY_DELIVERIES,
    DELETED,
    SEEN_REPORTS,
    SHIPMENT_STATE,
    STALE_REPORTS,
    STREAMED_DECISIONS,
)
from duewatch.sources.warehouse import Warehouse
from duewatch.streaming.batches import (
    merge_running_totals,
    run_available_now,
    deduplicate_across_batches,
    for_each_batch,
    append_new_rows,
)

STALE_AFTER_HOURS = 72


def shipment_state_stream(warehouse: Warehouse, updates: DataFrame) -> DataStreamWriter:
    """Upsert each shipment's status and late label from its latest update.

    The table orders changes by event time and retains tombstones for deletes, so a batch is merged
    without reading existing state.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_key(batch, ["shipment_id"], UPDATE_ORDER)
        warehouse.merge(SHIPMENT_STATE, latest_df, batch_id)

    states = updates.select(
        "shipment_id",
        "update_id",
        "updated_at",
        "carrier",
        "delivery_status",
        late_label(),
        is_delete().alias(DELETED),
    )
    return for_each_batch(states, warehouse, "shipment_state", process_batch)


def decision_stream(
    warehouse: Warehouse, updates: DataFrame, lookups: Lookups, model: Scorer
) -> DataStreamWriter:
    """Append one decision per update of an undelivered shipment, ignoring duplicate updates."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_updates = deduplicate_across_batches(
            warehouse, STREAMED_DECISIONS, batch, batch_id, "update_id"
        )
        decisions = with_decisions(
            training_rows(enrich(new_updates, lookups), keep=["update_id"]), model
        )
        columns = (
            "update_id",
            "shipment_id",
            SCORE,
            "risk_category",
            "recommended_action",
        )
        warehouse.write_batch(STREAMED_DECISIONS, decisions.select(*columns), batch_id)

    undelivered_df = updates.filter(~is_delete() & isnull("actual_delivery_date"))
    return for_each_batch(undelivered_df, warehouse, "decisions", process_batch)


def daily_deliveries_stream(
    warehouse: Warehouse, updates: DataFrame, stale_after_hours: int = STALE_AFTER_HOURS
) -> DataStreamWriter:
    """Count delivery reports per carrier and day, and route stale reports to a separate table.

    Staleness compares each report's own event and arrival times. A watermark would depend on
    previously processed rows, making the counts sensitive to batch boundaries.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_reports = append_new_rows(
            warehouse, SEEN_REPORTS, batch, batch_id, "update_id"
        )
        is_stale = col("is_stale")
        report_date = col("updated_at").cast("date").alias("report_date")
        counts = new_reports.groupBy("carrier", report_date).agg(
            count_if(~is_stale).alias("reports"),
            count_if(~is_stale & col("is_late")).alias("late_reports"),
            count_if(is_stale).alias("stale_reports"),
        )
        stale_reports = new_reports.filter(is_stale).drop("is_stale").hint("rebalance")
        writes = [
            lambda: warehouse.write_batch(STALE_REPORTS, stale_reports, batch_id),
            lambda: merge_running_totals(warehouse, DAILY_DELIVERIES, counts, batch_id),
        ]
        run_concurrently(warehouse.spark, writes)

    deadline = col("updated_at") + make_dt_interval(hours=lit(stale_after_hours))
    reports = updates.filter(is_delivery_event()).select(
        "update_id",
        "shipment_id",
        "carrier",
        "updated_at",
        "received_at",
        is_late().alias("is_late"),
        (col("received_at") > deadline).alias("is_stale"),
    )
    return for_each_batch(reports, warehouse, "daily_deliveries", process_batch)


def stream_shipment_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update every tracked shipment's current status and late label from the feed."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        shipment_state_stream(
            warehouse, Inputs(spark, data_dir).stream("shipment_updates")
        )
    )
    return warehouse.read(SHIPMENT_STATE)


def stream_risk_decisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score new updates of undelivered shipments with the saved forest model."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = InputResolver(spark, data_dir, warehouse)
    lookups, forest = load_lookups_and_forest(inputs)
    run_available_now(
        decision_stream(warehouse, inputs.stream("shipment_updates"), lookups, forest)
    )
    return warehouse.read(STREAMED_DECISIONS).drop(BATCH)


def stream_daily_deliveries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the counts of reported, late and stale deliveries per carrier and day."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        daily_deliveries_stream(
            warehouse, Inputs(spark, data_dir).stream("shipment_updates")
        )
    )
    return warehouse.read(DAILY_DELIVERIES)
