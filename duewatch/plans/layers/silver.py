"""Silver layer: enrich shipments with weather, traffic and carrier metrics and calendar flags."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duewatch.functions.shipment import is_late, is_peak_season, is_weekend
from duewatch.functions.values import month_start
from duewatch.operators.skew import Lookup, ensure_parallelism
from duewatch.plans.layers.bronze import get_bronze_shipments
from duewatch.plans.layers.report import log_distribution
from duewatch.session import run_concurrently
from duewatch.sources import tables
from duewatch.sources.inputs import ROUTE, SHIPMENT_COLUMNS, Inputs
from duewatch.sources.warehouse import Warehouse

LOOKUP_KEYS = {
    tables.WEATHER: ("city",),
    tables.TRAFFIC: ROUTE,
    tables.CARRIERS: ("carrier",),
}

LOOKUP_COLUMNS = (
    "city",
    "weather_severity_score",
    "dominant_weather_type",
    "avg_traffic_index",
    "historical_delay_rate",
    "avg_delay_days",
)


class Lookups(NamedTuple):
    """The three lookup tables, with known sizes and join keys validated as unique."""

    weather: Lookup
    traffic: Lookup
    carriers: Lookup

    @classmethod
    def checked(
        cls, spark: SparkSession, read_table: Callable[[str], DataFrame]
    ) -> "Lookups":
        """Read each lookup by table name, failing with the offending key if one is duplicated."""

        def load_validated(table: tables.Table) -> Lookup:
            return Lookup.checked(
                read_table(table.name), LOOKUP_KEYS[table], table.name
            )

        return cls(
            *run_concurrently(
                spark, (partial(load_validated, table) for table in LOOKUP_KEYS)
            )
        )

    @classmethod
    def of(cls, inputs: Inputs) -> "Lookups":
        """Load and validate the lookups from the input tables."""
        return cls.checked(inputs.spark, inputs.read)

    def stored_in(self, warehouse: Warehouse) -> "Lookups":
        """Overwrite the Silver lookup tables and return lookups backed by them."""

        def write_lookup(table: tables.Table, lookup: Lookup) -> Lookup:
            return replace(lookup, rows=warehouse.overwrite(table, lookup.rows))

        writers = (
            partial(write_lookup, table, lookup)
            for table, lookup in zip(LOOKUP_KEYS, self)
        )
        return Lookups(*run_concurrently(warehouse.spark, writers))


def enrich(shipments: DataFrame, lookups: Lookups) -> DataFrame:
    """Add lookup columns (null without an exact match) and late, weekend and peak-season flags.

    All input rows and columns are preserved, including duplicates and extra columns.
    """
    origin_weather = lookups.weather.rows.withColumn("origin_city", col("city"))
    joined = replace(
        lookups.weather, rows=origin_weather, key=("origin_city",)
    ).attach_to(shipments)
    joined = lookups.carriers.attach_to(lookups.traffic.attach_to(joined))
    return joined.select(
        *shipments.columns,
        *LOOKUP_COLUMNS,
        is_late().alias("is_late"),
        is_weekend().alias("is_weekend"),
        is_peak_season().alias("is_peak_season"),
    )


def silver_from_inputs(inputs: Inputs) -> DataFrame:
    """Compute Silver rows directly from the input tables, for read-only jobs."""
    return enrich(inputs.read("shipments_raw"), Lookups.of(inputs))


def build_feature_rows(shipments: DataFrame, lookups: Lookups) -> DataFrame:
    """Build rows for the feature table, partitioned by order_month so a month can be rebuilt.

    Shipments are roughly sorted by date, so each task writes mostly one partition. That is far
    cheaper than shuffling the widest table to colocate the few out-of-order rows.
    """
    month = month_start("order_date")
    features = enrich(
        ensure_parallelism(shipments.select(*SHIPMENT_COLUMNS), month), lookups
    )
    return features.withColumn("order_month", month)


def get_or_build_feature_table(
    warehouse: Warehouse, shipments: DataFrame, inputs: Inputs
) -> DataFrame:
    """Read the feature table, building it from the shipments if it does not exist."""
    return warehouse.read_or_load(
        tables.SHIPMENT_FEATURES,
        lambda: build_feature_rows(shipments, Lookups.of(inputs)),
    )


def build_silver(
    warehouse: Warehouse, shipments: DataFrame, inputs: Inputs
) -> DataFrame:
    """Overwrite the lookup and feature tables and log the is_weekend distribution.

    The lookups are validated first, so an invalid one leaves all existing tables unchanged.
    """
    return write_silver(
        warehouse, shipments, Lookups.checked(inputs.spark, inputs.read_verified)
    )


def write_silver(
    warehouse: Warehouse, shipments: DataFrame, lookups: Lookups
) -> DataFrame:
    """Publish the lookups to the warehouse and use them to rebuild the feature table."""
    features = build_feature_rows(shipments, lookups.stored_in(warehouse))
    silver = warehouse.overwrite(tables.SHIPMENT_FEATURES, features)
    log_distribution("Silver features", silver, "is_weekend")
    return silver.drop("order_month")


def silver_enrichment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the Silver feature table, enriching every shipment with lookup values and flags."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return build_silver(warehouse, get_bronze_shipments(warehouse, inputs), inputs)
