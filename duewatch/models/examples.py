"""Prepare training examples and assemble their feature vectors."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64

from duewatch.functions.values import all_of, is_finite
from duewatch.operators.repeats import RowTransform, unchanged, deduplicate_rows
from duewatch.settings import FEATURES, LABEL
from duewatch.sources.scratch import materialize, materialize_to_parquet


def _is_usable() -> Column:
    return isnotnull(LABEL) & all_of(is_finite(name) for name in FEATURES)


def usable_rows(gold_df: DataFrame) -> DataFrame:
    """Return labelled rows with eight finite features, deduplicated to avoid double weighting."""
    return gold_df.filter(_is_usable()).distinct()


def materialize_examples(df: DataFrame, to_gold: RowTransform = unchanged) -> DataFrame:
    """Materialize usable Gold rows in a deterministic order, with enough partitions for all cores.

    Training makes many passes over the data, and the regression's sums depend on row order.
    Recomputing the rows from a shuffle after losing an executor could change that order.
    """

    def select_usable_rows(subset_df: DataFrame) -> DataFrame:
        return to_gold(subset_df).filter(_is_usable())

    examples = materialize_to_parquet(
        deduplicate_rows(df, ["shipment_id"], select_usable_rows)
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(examples.inputFiles()) > n_cores:
        return examples
    return materialize(
        examples.repartition(n_cores, "shipment_id").sortWithinPartitions("shipment_id")
    )


def sample_examples(
    examples: DataFrame, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample about ``sample_size`` examples by hashing ``shipment_id``.

    Returns all examples if ``total_rows`` does not exceed ``sample_size``.
    """
    return examples.filter(pmod(xxhash64("shipment_id"), lit(total_rows)) < sample_size)


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column, dropping rows with a null or NaN feature."""
    assembler = VectorAssembler(
        inputCols=FEATURES, outputCol="features", handleInvalid="skip"
    )
    return assembler.transform(df)
