"""Lookup validation and coverage checks. A bad entry affects every shipment with that key."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from duewatch.functions.values import all_not_null, is_missing
from duewatch.operators.totals import with_total
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.silver import LOOKUP_KEYS
from duewatch.settings import TRAFFIC_RANGE, WEATHER_TYPES
from duewatch.sources import tables
from duewatch.sources.inputs import ROUTE, Inputs
from duewatch.sources.warehouse import Warehouse

# Valid range (inclusive) of each numeric lookup column.
VALUE_RANGES = {
    "weather_severity_score": (0.0, 1.0),
    "avg_traffic_index": TRAFFIC_RANGE,
    "historical_delay_rate": (0.0, 1.0),
    "avg_delay_days": (0.0, float("inf")),
}

# Shipment-side join keys for each lookup table.
SHIPMENT_JOIN_KEYS = {
    tables.WEATHER: ("origin_city",),
    tables.TRAFFIC: ROUTE,
    tables.CARRIERS: ("carrier",),
}

LookupRows = Mapping[tables.Table, DataFrame]


def find_lookup_violations(lookups: LookupRows) -> DataFrame:
    """Return one row per missing value, invalid value or near-duplicate key in the lookups."""
    return reduce(
        DataFrame.union,
        (_find_table_violations(table, df) for table, df in lookups.items()),
    )


def find_missing_lookup_keys(shipments: DataFrame, lookups: LookupRows) -> DataFrame:
    """Return the join keys missing from each lookup, with the number of shipments affected."""
    key_structs = array(
        *(_entry(table, keys) for table, keys in SHIPMENT_JOIN_KEYS.items())
    )
    key_counts = (
        shipments.select("shipment_id", *ROUTE, "carrier")
        .distinct()
        .select(inline(key_structs))
        .groupBy("table_name", "first_key", "second_key")
        .agg(count("*").alias("shipments"))
    )
    carrier_shipments = when(
        col("table_name") == tables.CARRIERS.name, col("shipments")
    )

    def select_keys(table: tables.Table) -> DataFrame:
        keys = LOOKUP_KEYS[table]
        return (
            lookups[table]
            .filter(all_not_null(*keys))
            .select(_entry(table, keys).alias("entry"))
        )

    existing_keys = reduce(DataFrame.union, map(select_keys, lookups))
    join_condition = struct("table_name", "first_key", "second_key") == col("entry")
    return (
        with_total(key_counts, F.sum(carrier_shipments), "total")
        .join(existing_keys, join_condition, "left_anti")
        .withColumn("share", col("shipments") / col("total"))
        .drop("total")
    )


def _entry(table: tables.Table, keys: Sequence[str]) -> Column:
    """Pack the table name and one or two key columns into the struct shared by lookup reports."""
    second_key = col(keys[1]) if len(keys) > 1 else lit(None).cast("string")
    return struct(
        lit(table.name).alias("table_name"),
        col(keys[0]).alias("first_key"),
        second_key.alias("second_key"),
    )


def _find_table_violations(table: tables.Table, df: DataFrame) -> DataFrame:
    keys = LOOKUP_KEYS[table]
    normalized_key_window = Window.partitionBy(*(lower(trim(name)) for name in keys))
    checks = {keys[0]: when(count("*").over(normalized_key_window) > 1, "similar_key")}
    checks |= {name: _value_violation(name) for name in df.columns if name not in keys}
    return (
        df.select(
            _entry(table, keys).alias("entry"),
            *(expr.alias(c) for c, expr in checks.items())
        )
        .unpivot("entry", list(checks), "column_name", "problem")
        .filter(isnotnull("problem"))
        .select("entry.*", "column_name", "problem")
    )


def _value_violation(name: str) -> Column:
    value = col(name)
    if name in VALUE_RANGES:
        is_out_of_range = ~value.between(*VALUE_RANGES[name])
        return when(is_missing(name), "missing").when(is_out_of_range, "out_of_range")
    return when(value.isNull(), "missing").when(
        ~value.isin(*WEATHER_TYPES), "unknown_type"
    )


def _read_lookups(inputs: Inputs) -> LookupRows:
    return {table: inputs.read(table.name) for table in LOOKUP_KEYS}


def lookup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values, invalid values and near-duplicate keys in the three lookup tables."""
    return find_lookup_violations(_read_lookups(Inputs(spark, data_dir)))


def lookup_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Show which cities, routes and carriers fall back to a default, and for how many shipments."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return find_missing_lookup_keys(inputs.read("shipments_raw"), _read_lookups(inputs))
