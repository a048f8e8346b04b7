"""Carrier, traffic and weather lookups derived from data, for teams without supplied lookups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    trim,
    when,
)

from duewatch.functions.values import is_fraction
from duewatch.operators.totals import with_total
from duewatch.plans.deliveries import (
    avg_delay_days,
    delay_rate,
    delay_aggregates,
    deliveries,
    count_shipments_by_route,
)
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.bronze import load_shipments, read_bronze
from duewatch.plans.layers.gold import TableValidationError
from duewatch.plans.layers.silver import Lookups, write_silver
from duewatch.session import run_concurrently
from duewatch.settings import TRAFFIC_RANGE, WEATHER_TYPES
from duewatch.sources import tables
from duewatch.sources.inputs import ROUTE, SCHEMAS
from duewatch.sources.warehouse import Warehouse

HISTORY_CUTOFF = date(2024, 7, 1)
MAX_CITIES = 3000


class TooManyCitiesError(ValueError):
    """Raised when there are too many cities to build an all-pairs route lookup."""


def build_carrier_lookup(shipments: DataFrame, cutoff: date) -> DataFrame:
    """Compute carrier delay statistics from deliveries before the cutoff to avoid data leakage."""
    history = shipments.filter(
        isnotnull("carrier") & (col("actual_delivery_date") < cutoff)
    )
    return (
        deliveries(history, "carrier")
        .groupBy("carrier")
        .agg(*delay_aggregates())
        .select(
            "carrier",
            "shipments",
            delay_rate().alias("historical_delay_rate"),
            avg_delay_days().alias("avg_delay_days"),
        )
    )


def generate_all_routes(cities: DataFrame, max_cities: int = MAX_CITIES) -> DataFrame:
    """Generate all routes between distinct cities, since the lookup must cover unused routes too.

    The output grows quadratically, so more than ``max_cities`` cities raises TooManyCitiesError.
    """
    if (n_cities := cities.count()) > max_cities:
        raise TooManyCitiesError(
            f"all pairs of {n_cities} cities; the limit is {max_cities}"
        )
    n_partitions = cities.sparkSession.sparkContext.defaultParallelism
    return (
        cities.select(col("city").alias("origin_city"))
        .repartition(n_partitions, "origin_city")
        .withColumn("cities", cities.agg(collect_list("city")).scalar())
        .select("origin_city", explode("cities").alias("destination_city"))
        .filter(col("origin_city") != col("destination_city"))
    )


def build_traffic_lookup(shipments: DataFrame, cities: DataFrame) -> DataFrame:
    """Scale each possible route's volume to ``TRAFFIC_RANGE``, relative to the busiest route."""
    low, high = TRAFFIC_RANGE
    routes = generate_all_routes(cities).join(
        count_shipments_by_route(shipments), list(ROUTE), "left"
    )
    relative_volume = col("shipments") / greatest("busiest", lit(1))
    return with_total(
        routes.fillna({"shipments": 0}), F.max("shipments"), "busiest"
    ).select(
        *ROUTE,
        "shipments",
        (low + (high - low) * relative_volume).alias("avg_traffic_index"),
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep weather reports with a non-null city and a severity score between 0 and 1."""
    return reports.filter(isnotnull("city") & is_fraction("weather_severity_score"))


def build_weather_lookup(reports: DataFrame) -> DataFrame:
    """Compute each city's mean severity and most frequent known weather type.

    Ties go to the type listed first in ``WEATHER_TYPES``.
    """
    normalized_type = lower(trim("weather_type")).alias("kind")
    counts = array(*(count_if(col("kind") == name.lower()) for name in WEATHER_TYPES))
    mode = get(lit(list(WEATHER_TYPES)), array_position(counts, array_max(counts)) - 1)
    return (
        filter_valid_reports(reports)
        .select("report_id", "city", "weather_severity_score", normalized_type)
        .distinct()
        .groupBy("city")
        .agg(
            count("*").alias("reports"),
            avg("weather_severity_score").alias("weather_severity_score"),
            when(array_max(counts) > 0, mode).alias("dominant_weather_type"),
        )
    )


def carrier_reliability_from_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Write a carrier lookup computed from the deliveries before a cutoff."""
    inputs = InputResolver(spark, data_dir, warehouse)
    lookup = build_carrier_lookup(inputs.read("shipments_raw"), cutoff)
    return (warehouse or Warehouse.scratch(spark)).overwrite(
        tables.COMPUTED_CARRIERS, lookup
    )


def route_traffic_from_volume(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a traffic lookup for all routes between known cities, based on shipment volume."""
    inputs = InputResolver(spark, data_dir, warehouse)
    lookup = build_traffic_lookup(
        inputs.read("shipments_raw"), inputs.read("weather_risk")
    )
    return (warehouse or Warehouse.scratch(spark)).overwrite(
        tables.COMPUTED_TRAFFIC, lookup
    )


def weather_risk_from_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a weather lookup computed from raw station reports."""
    inputs = InputResolver(spark, data_dir, warehouse)
    lookup = build_weather_lookup(inputs.read("weather_reports"))
    return (warehouse or Warehouse.scratch(spark)).overwrite(
        tables.COMPUTED_WEATHER, lookup
    )


def silver_from_computed_lookups(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Write all three lookups from reports and history, then use them to enrich every shipment."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = InputResolver(spark, data_dir, warehouse)
    if read_bronze(warehouse) is None:
        load_shipments(warehouse, inputs.read_verified("shipments_raw"))
    job_args = (spark, data_dir, warehouse)
    builders = {
        tables.WEATHER.name: lambda: weather_risk_from_reports(*job_args),
        tables.TRAFFIC.name: lambda: route_traffic_from_volume(*job_args),
        tables.CARRIERS.name: lambda: carrier_reliability_from_history(
            *job_args, cutoff
        ),
    }
    lookup_dfs = dict(zip(builders, run_concurrently(spark, builders.values())))
    lookups = Lookups.checked(
        spark, lambda name: lookup_dfs[name].select(*SCHEMAS[name])
    )
    bronze = inputs.read("shipments_raw")
    silver = write_silver(warehouse, bronze, lookups)
    if (silver_count := silver.count()) != (bronze_count := bronze.count()):
        raise TableValidationError(
            f"Silver has {silver_count} rows, but Bronze has {bronze_count}"
        )
    return silver
