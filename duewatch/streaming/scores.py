"""Streaming queries over the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from duewatch.functions.risk import recommended_action, risk_category
from duewatch.functions.values import nan_as_null
from duewatch.operators.latest import earliest_per_key, latest_per_key
from duewatch.settings import SCORE
from duewatch.sources.inputs import SCORE_ORDER, Inputs
from duewatch.sources.scratch import materialize
from duewatch.sources.tables import (
    ALERTS,
    CURRENT_RISK,
    DELETED,
    RISK_DISTRIBUTION,
    RISK_COUNTS,
)
from duewatch.sources.warehouse import Warehouse
from duewatch.streaming.batches import (
    merge_running_totals,
    run_available_now,
    for_each_batch,
    read_previous_state,
)


def risk_distribution_stream(
    warehouse: Warehouse, scores: DataFrame
) -> DataStreamWriter:
    """Incrementally maintain the shipment count per risk category.

    Each shipment in a batch decrements its previous category and increments its current one.
    Counts are stored per scoring time, so a category's last_scored_at can also decrease.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_df = read_previous_state(warehouse, CURRENT_RISK, batch_id, batch)
        current_df = materialize(
            latest_per_key(batch.union(previous_df), ["shipment_id"], SCORE_ORDER)
        )
        deltas = current_df.withColumn("move", lit(1)).unionByName(
            previous_df.withColumn("move", lit(-1))
        )
        net_deltas = deltas.groupBy(*RISK_COUNTS.merge_rule.key).agg(
            F.sum("move").alias("shipments")
        )
        warehouse.merge(CURRENT_RISK, current_df, batch_id)
        merge_running_totals(warehouse, RISK_COUNTS, net_deltas, batch_id)
        warehouse.merge(
            RISK_DISTRIBUTION, _count_by_category(warehouse.read(RISK_COUNTS)), batch_id
        )

    categories = scores.select(
        "shipment_id", *SCORE_ORDER, risk_category().alias("risk_category")
    )
    return for_each_batch(categories, warehouse, "risk_distribution", process_batch)


def _count_by_category(risk_counts: DataFrame) -> DataFrame:
    """Sum shipment counts per risk category, marking empty categories as deleted."""
    shipment_count = col("shipments")
    return (
        risk_counts.groupBy("risk_category")
        .agg(
            F.sum(shipment_count).alias("shipments"),
            F.max(when(shipment_count > 0, col("scored_at"))).alias("last_scored_at"),
        )
        .withColumn(DELETED, shipment_count == 0)
    )


def alert_stream(warehouse: Warehouse, scores: DataFrame) -> DataStreamWriter:
    """Keep one alert per shipment: its earliest High score, regardless of arrival order."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.merge(
            ALERTS, earliest_per_key(batch, ["shipment_id"], SCORE_ORDER), batch_id
        )

    high_risk_scores = scores.filter(risk_category() == "High").select(
        "shipment_id",
        "score_id",
        "scored_at",
        "model_version",
        nan_as_null(SCORE),
        recommended_action(lit("High")).alias("recommended_action"),
    )
    return for_each_batch(high_risk_scores, warehouse, "alerts", process_batch)


def stream_risk_distribution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the dashboard's shipment count per risk category from new scores."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        risk_distribution_stream(warehouse, Inputs(spark, data_dir).stream("score_log"))
    )
    return warehouse.read(RISK_DISTRIBUTION)


def stream_high_risk_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Raise one alert for each shipment that has ever been scored as High risk."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        alert_stream(warehouse, Inputs(spark, data_dir).stream("score_log"))
    )
    return warehouse.read(ALERTS)
