"""Delay and traffic reports by lane and route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from duewatch.functions.shipment import is_late
from duewatch.functions.values import all_not_null
from duewatch.operators.paths import find_shortest_paths
from duewatch.operators.totals import with_total
from duewatch.plans.deliveries import (
    avg_delay_days,
    delay_rate,
    delay_aggregates,
    deliveries,
    count_shipments_by_route,
)
from duewatch.plans.in_service import InputResolver
from duewatch.settings import TRAFFIC_RANGE
from duewatch.sources.inputs import LANE, ROUTE
from duewatch.sources.scratch import materialize
from duewatch.sources.warehouse import Warehouse


def compute_lane_rollup(shipments: DataFrame) -> DataFrame:
    """Roll up delays by lane, origin and total; ``level`` separates null states from subtotals."""
    lane_stats = deliveries(shipments, *LANE).groupBy(*LANE).agg(*delay_aggregates())
    level = (
        when(grouping("origin_state") == 1, "total")
        .when(grouping("destination_state") == 1, "origin")
        .otherwise("lane")
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in lane_stats.columns if name not in LANE
    )
    return (
        lane_stats.rollup(*LANE)
        .agg(level.alias("level"), *sum_exprs)
        .filter(col("shipments") > 0)
        .select(
            "level",
            *LANE,
            "shipments",
            col("late").alias("late_shipments"),
            delay_rate().alias("delay_rate"),
            avg_delay_days().alias("avg_delay_days"),
        )
    )


def find_frequent_late_routes(
    shipments: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return the routes that account for more than ``1 / support_denominator`` of late rows.

    Map-side partial aggregation makes an exact count as cheap as a sketch, so
    ``approx_late_rows`` is exact despite its name.
    """
    late_shipments = shipments.filter(all_not_null(*ROUTE) & is_late())
    counts = late_shipments.groupBy(*ROUTE).agg(count("*").alias("approx_late_rows"))
    counts = with_total(counts, F.sum("approx_late_rows"), "total_late_rows")
    return counts.filter(
        col("approx_late_rows") * support_denominator > col("total_late_rows")
    )


def least_traffic(shipments: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return each used route's direct traffic and its shortest-path traffic over valid legs."""
    origin = col("origin_city")
    destination = col("destination_city")
    valid_legs = traffic.filter(
        (origin != destination) & col("avg_traffic_index").between(*TRAFFIC_RANGE)
    ).select(*ROUTE, col("avg_traffic_index").alias("direct_traffic"))
    routes = materialize(count_shipments_by_route(shipments))
    shortest_paths = find_shortest_paths(
        valid_legs.toDF("source", "target", "cost"),
        routes.select(origin.alias("source")).distinct(),
    )
    direct_traffic = routes.join(valid_legs, list(ROUTE), "left")
    return direct_traffic.join(
        shortest_paths.toDF(*ROUTE, "least_traffic"), list(ROUTE), "left"
    )


def lane_delay_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report volume and delays per state-to-state lane, per origin state and in total."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return compute_lane_rollup(inputs.read("shipments_raw"))


def frequent_late_routes_approx(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find the routes that account for a notable share of all late deliveries."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return find_frequent_late_routes(inputs.read("shipments_raw"))


def reroute_least_traffic_paths(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find the minimum total traffic for each route, allowing rerouting through other cities."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return least_traffic(inputs.read("shipments_raw"), inputs.read("traffic_risk"))
