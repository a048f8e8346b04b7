"""Apply the shipment change data capture (CDC) feed to the Bronze, Silver and Gold layers."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnull,
    last_day,
    lit,
    struct,
    when,
)

from duewatch.functions.shipment import is_delete
from duewatch.functions.values import is_missing
from duewatch.operators.latest import latest_per_key
from duewatch.operators.repeats import deduplicate_rows
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.bronze import read_latest_streamed_shipments, read_bronze
from duewatch.plans.layers.gold import GOLD_COLUMNS, training_rows
from duewatch.plans.layers.silver import Lookups, enrich, build_feature_rows
from duewatch.sources import tables
from duewatch.sources.inputs import SHIPMENT_COLUMNS, UPDATE_ORDER, Inputs
from duewatch.sources.scratch import materialize
from duewatch.sources.tables import DELETED
from duewatch.sources.warehouse import Warehouse

BACKFILL_MONTH = date(2024, 11, 1)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per shipment by event time, flagging deletes with is_deleted."""
    changes = updates.select(
        *SHIPMENT_COLUMNS, *UPDATE_ORDER, is_delete().alias(DELETED)
    )
    return latest_per_key(changes, ["shipment_id"], UPDATE_ORDER)


def apply_updates(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the shipments with all updates applied, without accessing the warehouse."""
    unchanged = shipments.join(
        updates.select("shipment_id").distinct(), "shipment_id", "left_anti"
    )
    upserts = get_latest_updates(updates).filter(~col(DELETED))
    return unchanged.select(*SHIPMENT_COLUMNS).union(upserts.select(*SHIPMENT_COLUMNS))


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the whole feed into batches covering equal intervals of arrival time."""
    received_date = col("received_at").cast("date")
    ((first, end),) = updates.agg(
        F.min(received_date), date_add(F.max(received_date), 1)
    ).collect()
    if first is None:
        return [updates]
    bounds = (first + (end - first) * i / num_batches for i in range(num_batches + 1))
    received_at = col("received_at")
    return [
        updates.filter((received_at >= start) & (received_at < stop))
        for start, stop in pairwise(bounds)
    ]


def merge_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge one batch of the change feed into Bronze without reading the table.

    Deletes are retained as tombstones and changes are ordered by event time, so batches can be
    replayed or arrive out of order, and a late-arriving update cannot restore a deleted shipment.
    """
    renames = {"update_id": "last_update_id", "updated_at": "last_updated_at"}
    warehouse.merge(
        tables.SHIPMENTS, get_latest_updates(updates).withColumnsRenamed(renames)
    )


def compute_gold_changes(
    gold: DataFrame, updates: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return the Gold rows to insert, update or delete. Deletes contain the old values."""
    updated_rows = training_rows(
        enrich(get_latest_updates(updates), lookups), keep=[DELETED]
    )
    row = struct(*GOLD_COLUMNS)
    incoming = updated_rows.select("shipment_id", when(~col(DELETED), row).alias("new"))
    existing = gold.dropDuplicates(["shipment_id"])
    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        incoming.join(
            existing.select("shipment_id", row.alias("old")), "shipment_id", "left"
        )
        .filter(~col("new").eqNullSafe(col("old")))
        .select(change_kind.alias("change_kind"), coalesce("new", "old").alias("row"))
        .select("change_kind", "row.*")
    )


def refresh_gold(
    warehouse: Warehouse, updates: DataFrame, lookups: Lookups
) -> DataFrame:
    """Merge only the changed rows into the training table and return them.

    ``updates`` must include the latest update for every shipment it contains.
    """
    changes = materialize(
        compute_gold_changes(warehouse.read(tables.TRAINING_SET), updates, lookups)
    )
    is_deleted = (col("change_kind") == "delete").alias(DELETED)
    warehouse.merge(tables.TRAINING_SET, changes.select(*GOLD_COLUMNS, is_deleted))
    return changes


def backfill_month(
    warehouse: Warehouse, shipments: DataFrame, lookups: Lookups, month: date
) -> DataFrame:
    """Rebuild the monthly Silver partition containing ``month`` and return the full table."""
    first_day = month.replace(day=1)
    month_shipments = shipments.filter(
        col("order_date").between(first_day, last_day(lit(first_day)))
    )
    enriched = enrich(month_shipments, lookups)
    return warehouse.replace_partition(tables.SHIPMENT_FEATURES, first_day, enriched)


def summarize_months(silver: DataFrame) -> DataFrame:
    """Count total, late, unlabelled and missing-traffic rows per order month."""
    return silver.groupBy("order_month").agg(
        count("*").alias("row_count"),
        count_if("is_late").alias("late_rows"),
        count_if(isnull("is_late")).alias("unlabelled_rows"),
        count_if(is_missing("avg_traffic_index")).alias("no_traffic_rows"),
    )


def _init_deduplicated_bronze(warehouse: Warehouse, inputs: Inputs) -> None:
    """Load or deduplicate Bronze before the first merge, keeping the latest line_id if present."""
    if not warehouse.exists(tables.SHIPMENTS):
        warehouse.overwrite(tables.SHIPMENTS, inputs.read("shipments_raw").distinct())
    elif warehouse.merged_keys(tables.SHIPMENTS) is None:
        bronze = warehouse.read(tables.SHIPMENTS)
        if "line_id" in bronze.columns:
            bronze = latest_per_key(bronze, ["shipment_id"], ["line_id"])
        else:
            bronze = deduplicate_rows(bronze, ["shipment_id"])
        warehouse.overwrite(tables.SHIPMENTS, bronze)


def bronze_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Merge the change feed into Bronze in batches, upserting and deleting shipments."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = InputResolver(spark, data_dir, warehouse)
    _init_deduplicated_bronze(warehouse, Inputs(spark, data_dir))
    for batch in split_by_arrival_time(inputs.read("shipment_updates"), num_batches):
        merge_updates(warehouse, batch)
    return read_bronze(warehouse).drop("source")


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh the Gold training table from the change feed and return the changes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = InputResolver(spark, data_dir, warehouse)
    lookups = Lookups.of(inputs)
    if not warehouse.exists(tables.TRAINING_SET):
        gold = training_rows(enrich(inputs.read("shipments_raw"), lookups))
        warehouse.overwrite(tables.TRAINING_SET, gold.distinct())
    elif warehouse.merged_keys(tables.TRAINING_SET) is None:
        warehouse.overwrite(
            tables.TRAINING_SET, warehouse.read(tables.TRAINING_SET).distinct()
        )

    updates = inputs.read("shipment_updates")
    if (streamed := read_latest_streamed_shipments(warehouse)) is not None:
        # Streamed records have no event time, so any update to the same shipment takes precedence.
        upserts = streamed.withColumn("change_type", lit("upsert"))
        updates = updates.unionByName(upserts, allowMissingColumns=True)
    return refresh_gold(warehouse, updates, lookups)


def silver_month_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    month: date = BACKFILL_MONTH,
) -> DataFrame:
    """Backfill one order month of Silver from corrected shipments and summarize all months."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = InputResolver(spark, data_dir, warehouse)
    lookups = Lookups.of(inputs)
    bronze = inputs.read("shipments_raw")
    warehouse.read_or_load(
        tables.SHIPMENT_FEATURES, lambda: build_feature_rows(bronze, lookups)
    )
    corrected = apply_updates(bronze.distinct(), inputs.read("shipment_updates"))
    return summarize_months(backfill_month(warehouse, corrected, lookups, month))
