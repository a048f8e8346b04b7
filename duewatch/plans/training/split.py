"""Split the usable shipments into training and test sets."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.functions.splits import (
    in_random_training_set,
    in_training_set,
    split_column,
)
from duewatch.models.examples import materialize_examples, usable_rows
from duewatch.operators.forest import feature_array
from duewatch.operators.repeats import RowTransform, unchanged
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.gold import gold_from_inputs, training_rows
from duewatch.plans.layers.silver import Lookups, enrich
from duewatch.settings import LABEL, SEED
from duewatch.sources.inputs import Inputs
from duewatch.sources.warehouse import Warehouse


def split_examples(
    df: DataFrame, seed: int | None = None, as_gold: RowTransform = unchanged
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test examples, materialized for reuse.

    Uses the default deterministic split, or a random split if ``seed`` is given.
    """
    is_train = in_training_set() if seed is None else in_random_training_set(seed)
    examples = materialize_examples(
        df, lambda subset: as_gold(subset).withColumn("_trains", is_train)
    )
    return examples.filter("_trains").drop("_trains"), examples.filter(
        "NOT _trains"
    ).drop("_trains")


def split_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Build the deterministic split from the input tables, enriching each shipment only once."""
    lookups = Lookups.of(inputs)
    return split_examples(
        inputs.read("shipments_raw"),
        as_gold=lambda df: training_rows(enrich(df, lookups)),
    )


def train_test_split(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each usable shipment's feature vector and deterministic train/test assignment."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return usable_rows(gold_from_inputs(inputs)).select(
        "shipment_id",
        feature_array().alias("features"),
        LABEL,
        split_column(in_training_set()),
    )


def random_train_test_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Assign the usable shipments to a random 80/20 train/test split controlled by ``seed``."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return usable_rows(gold_from_inputs(inputs)).select(
        "shipment_id", LABEL, split_column(in_random_training_set(seed))
    )
