"""Gold layer: the training table, with eight features, imputed lookup values and a 0/1 label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from duewatch.functions.values import any_of, is_missing
from duewatch.operators.skew import ensure_parallelism
from duewatch.plans.layers.bronze import get_bronze_shipments
from duewatch.plans.layers.report import log_distribution
from duewatch.plans.layers.silver import (
    Lookups,
    enrich,
    get_or_build_feature_table,
    silver_from_inputs,
)
from duewatch.settings import FEATURES, LABEL, LOOKUP_DEFAULTS
from duewatch.sources import tables
from duewatch.sources.inputs import Inputs
from duewatch.sources.warehouse import Warehouse

GOLD_COLUMNS = ("shipment_id", *FEATURES, LABEL)


class TableValidationError(ValueError):
    """Raised when a written table violates a constraint that downstream layers rely on."""


def training_rows(silver: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Select the Gold columns from Silver, followed by any extra columns in ``keep``.

    Only lookup values are filled with defaults. Distance, weight and dates are never imputed.
    """
    label = col(LABEL).cast("int")
    return silver.select("shipment_id", *FEATURES, label, *keep).fillna(LOOKUP_DEFAULTS)


def gold_from_inputs(inputs: Inputs, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Compute Gold rows directly from the input tables, in one pass without a shuffle."""
    return training_rows(silver_from_inputs(inputs), keep)


def has_missing_lookup_value() -> Column:
    """True if any lookup feature is null or NaN, which is not allowed in Gold."""
    return any_of(is_missing(name) for name in LOOKUP_DEFAULTS)


def build_gold(warehouse: Warehouse) -> DataFrame:
    """Overwrite Gold from Silver, log its class balance and fail on missing lookup values."""
    silver = warehouse.read(tables.SHIPMENT_FEATURES)
    gold = warehouse.overwrite(tables.TRAINING_SET, training_rows(silver))
    missing_count = count_if(has_missing_lookup_value()).alias("unfilled")
    if any(
        group.unfilled
        for group in log_distribution("Gold training set", gold, LABEL, missing_count)
    ):
        raise TableValidationError(
            "the Gold training table has rows without a looked-up value"
        )
    return gold


def get_or_build_training_table(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Read the training table, building it from the nearest available upstream layer if absent."""

    def build_rows() -> DataFrame:
        if warehouse.exists(tables.SHIPMENT_FEATURES):
            return training_rows(warehouse.read(tables.SHIPMENT_FEATURES))
        shipments = ensure_parallelism(get_bronze_shipments(warehouse, inputs))
        return training_rows(enrich(shipments, Lookups.of(inputs)))

    return warehouse.read_or_load(tables.TRAINING_SET, build_rows)


def gold_ml_dataset(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the Gold training table from the Silver features."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    get_or_build_feature_table(
        warehouse, get_bronze_shipments(warehouse, inputs), inputs
    )
    return build_gold(warehouse)
