"""Worklists and rerouting recommendations for at-risk open shipments."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from duewatch.functions.shipment import is_open
from duewatch.functions.values import all_not_null, is_finite, is_fraction
from duewatch.operators.skew import Lookup
from duewatch.plans.dashboards.current import get_current_decisions
from duewatch.plans.deliveries import delay_rate, delay_aggregates, deliveries
from duewatch.plans.in_service import InputResolver
from duewatch.settings import SCORE
from duewatch.sources.inputs import LANE
from duewatch.sources.warehouse import Warehouse

# Minimum completed shipments on a lane before a carrier can be suggested for that lane.
MIN_LANE_SHIPMENTS = 5


@dataclass(frozen=True)
class Tariff:
    """Cost parameters for late deliveries and rerouting. All costs must use the same currency."""

    late_fixed: float = 40.0
    late_per_kg: float = 1.0
    reroute_fixed: float = 5.0
    reroute_per_tonne_km: float = 0.25
    usual_weight_kg: float = 25.0
    usual_distance_km: float = 1150.0


TARIFF = Tariff()


def get_open_decisions(
    shipments: DataFrame, scores: DataFrame, *columns: str
) -> DataFrame:
    """Return the current decision and the given columns for each scored open shipment."""
    open_shipments = shipments.filter(is_open()).select("shipment_id", *columns)
    return open_shipments.dropDuplicates(["shipment_id"]).join(
        get_current_decisions(scores), "shipment_id"
    )


def build_depot_worklists(
    shipments: DataFrame, score_log: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest-risk open shipments per origin city, ranked by priority.

    Spark also applies the row number limit before the shuffle, so each task shuffles only its
    local top rows per city, even for the busiest hub.
    """
    decisions = get_open_decisions(
        shipments.filter(all_not_null("origin_city")), score_log, "origin_city"
    )
    window = Window.partitionBy("origin_city").orderBy(
        desc_nulls_last(SCORE), "shipment_id"
    )
    return (
        decisions.filter(col("risk_category") != "Low")
        .withColumn("priority", row_number().over(window))
        .filter(col("priority") <= top_n)
        .select(
            "origin_city",
            "priority",
            "shipment_id",
            SCORE,
            "risk_category",
            "recommended_action",
        )
    )


def compute_lane_stats(shipments: DataFrame) -> DataFrame:
    """Count completed and late shipments per lane and carrier."""
    keys = (*LANE, "carrier")
    return (
        deliveries(shipments.filter(all_not_null(*keys)), *keys)
        .groupBy(*keys)
        .agg(*delay_aggregates())
    )


def compute_overall_delay_rate(lane_stats: DataFrame) -> float:
    """Return the delay rate across all lanes and carriers, or 0 if the input is empty."""
    return lane_stats.agg(F.sum("late") / F.sum("shipments")).first()[0] or 0.0


def smoothed_delay_rate(late: Column, total: Column, overall_rate: float) -> Column:
    """Smooth the delay rate with a prior of ten shipments at the overall rate to stabilize small samples."""
    return (zeroifnull(late) + 10 * overall_rate) / (zeroifnull(total) + 10)


def with_best_alternative_carrier(df: DataFrame, lane_stats: DataFrame) -> DataFrame:
    """Add the alternative carrier with the lowest delay rate on each row's lane, with its stats.

    The best alternative always ranks first or second on the lane, so only the top two carriers
    are joined rather than all of them.
    """
    suggestion_cols = {
        "suggested_carrier": col("carrier"),
        "suggested_delay_rate": delay_rate(),
        "suggested_shipments": col("shipments"),
    }
    window = Window.partitionBy(*LANE).orderBy(
        delay_rate(), desc("shipments"), "carrier"
    )
    top_two = (
        lane_stats.filter(col("shipments") >= MIN_LANE_SHIPMENTS)
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= 2)
        .groupBy(*LANE)
        .pivot("place", [1, 2])
        .agg(*(F.max(value).alias(name) for name, value in suggestion_cols.items()))
    )
    is_best = col("carrier") == col("1_suggested_carrier")
    alternative_cols = (
        when(is_best, col(f"2_{name}")).otherwise(col(f"1_{name}")).alias(name)
        for name in suggestion_cols
    )
    return (
        Lookup.derived(top_two, LANE)
        .attach_to(df)
        .select(*df.columns, *alternative_cols)
    )


def suggest_carriers(shipments: DataFrame, score_log: DataFrame) -> DataFrame:
    """Suggest an alternative carrier for each open High-risk shipment, or null if none qualifies."""
    decisions = get_open_decisions(shipments, score_log, "carrier", *LANE)
    high_risk = decisions.filter(col("risk_category") == "High").select(
        "shipment_id", "carrier", *LANE
    )
    return with_best_alternative_carrier(high_risk, compute_lane_stats(shipments)).drop(
        *LANE
    )


def build_min_cost_plan(
    shipments: DataFrame, score_log: DataFrame, tariff: Tariff = TARIFF
) -> DataFrame:
    """Decide whether to reroute each open Medium- or High-risk shipment to minimize expected cost.

    Rerouting assigns the best alternative carrier on the lane, which scales the shipment's odds
    of delay by the carriers' odds ratio on that lane. A shipment without a valid score falls back
    to its carrier's delay rate on the lane. Decisions are independent, so minimizing the cost of
    each shipment minimizes the total.
    """
    lane_stats = Lookup.derived(compute_lane_stats(shipments), (*LANE, "carrier"))
    at_risk = get_open_decisions(
        shipments, score_log, "carrier", *LANE, "distance_km", "shipment_weight_kg"
    ).filter(col("risk_category") != "Low")
    candidates = lane_stats.attach_to(
        with_best_alternative_carrier(at_risk, lane_stats.rows)
    )
    overall_rate = compute_overall_delay_rate(lane_stats.rows)

    def positive_or_default(name: str, default: float) -> Column:
        return when(is_finite(name) & (col(name) > 0), col(name)).otherwise(default)

    alt_total = col("suggested_shipments")
    current_rate = smoothed_delay_rate(col("late"), col("shipments"), overall_rate)
    alt_late = col("suggested_delay_rate") * alt_total
    alt_rate = when(
        alt_total > 0, smoothed_delay_rate(alt_late, alt_total, overall_rate)
    )
    weight = positive_or_default("shipment_weight_kg", tariff.usual_weight_kg)
    tonne_km = (
        weight / 1000 * positive_or_default("distance_km", tariff.usual_distance_km)
    )
    with_costs = candidates.withColumns(
        {
            "risk": when(is_fraction(SCORE), col(SCORE)).otherwise(current_rate),
            "odds_ratio": try_divide(
                alt_rate * (1 - current_rate), current_rate * (1 - alt_rate)
            ),
            "late_cost": tariff.late_fixed + tariff.late_per_kg * weight,
            "fee": tariff.reroute_fixed + tariff.reroute_per_tonne_km * tonne_km,
        }
    )
    risk = col("risk")
    scaled_risk = col("risk") * col("odds_ratio")
    risk_if_rerouted = try_divide(scaled_risk, 1 - risk + scaled_risk)
    cost_if_kept = risk * col("late_cost")
    cost_if_rerouted = risk_if_rerouted * col("late_cost") + col("fee")
    saving = greatest(cost_if_kept - cost_if_rerouted, lit(0.0))
    return with_costs.select(
        "shipment_id",
        "risk_category",
        "carrier",
        "suggested_carrier",
        risk.alias("risk_if_kept"),
        risk_if_rerouted.alias("risk_if_rerouted"),
        cost_if_kept.alias("cost_if_kept"),
        cost_if_rerouted.alias("cost_if_rerouted"),
        (saving > 0).alias("reroute"),
        saving.alias("expected_saving"),
    )


def open_shipment_worklist(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the ten highest-risk open shipments per origin depot with their recommended actions."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return build_depot_worklists(inputs.read("shipments_raw"), inputs.read("score_log"))


def reroute_carrier_suggestion(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Suggest the alternative carrier with the lowest delay rate for each open High-risk shipment."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return suggest_carriers(inputs.read("shipments_raw"), inputs.read("score_log"))


def reroute_cost_plan(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = TARIFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Select at-risk shipments to reroute, minimizing expected delay and rerouting costs."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return build_min_cost_plan(
        inputs.read("shipments_raw"), inputs.read("score_log"), tariff
    )
