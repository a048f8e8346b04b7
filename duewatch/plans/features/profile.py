"""Profiling of training feature distributions and their relationship to late deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev,
    try_divide,
    when,
)

from duewatch.functions.values import nan_as_null
from duewatch.models.examples import usable_rows
from duewatch.operators.totals import aggregate_rows
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.gold import gold_from_inputs
from duewatch.plans.layers.silver import silver_from_inputs
from duewatch.settings import CONTINUOUS_FEATURES, FEATURES, LABEL
from duewatch.sources.warehouse import Warehouse

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
HEAVY_TRAFFIC_THRESHOLD = 0.6


def describe_features(examples: DataFrame) -> DataFrame:
    """Compute each feature's range, mean, standard deviation and label correlation in one pass."""

    def is_non_constant(name: str) -> Column:
        return F.min(name) < F.max(name)

    def build_stats(name: str) -> dict[str, Column]:
        # corr() raises an error on a constant column when ANSI mode is on.
        correlation = try_divide(covar_samp(name, LABEL), stddev(name) * stddev(LABEL))
        return {
            "shipments": count("*"),
            "min_value": F.min(name),
            "max_value": F.max(name),
            "mean_value": avg(name),
            "stddev_value": stddev(name),
            "label_correlation": when(
                is_non_constant(name) & is_non_constant(LABEL), correlation
            ),
        }

    numeric_df = examples.select(
        *(col(name).cast("double") for name in (*FEATURES, LABEL))
    )
    return aggregate_rows(
        numeric_df, "feature", {name: build_stats(name) for name in FEATURES}
    )


def compute_class_percentiles(
    examples: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Approximate the continuous features' percentiles per class using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantile_exprs = (
        percentile_approx(
            col(name).cast("double"), probabilities, int(1 / relative_error)
        ).alias(name)
        for name in CONTINUOUS_FEATURES
    )
    percentile_pairs = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return (
        examples.groupBy(LABEL)
        .agg(count("*").alias("shipments"), *quantile_exprs)
        .unpivot([LABEL, "shipments"], list(CONTINUOUS_FEATURES), "feature", "values")
        .select("*", percentile_pairs.alias("percentile", "quantile_value"))
        .select("feature", LABEL, "percentile", "shipments", "quantile_value")
    )


def build_delay_rate_cube(silver: DataFrame) -> DataFrame:
    """Build a delay rate cube over four dimensions, where a null dimension means all values.

    Shipments are pre-aggregated by all four dimensions, so the cube expands only those counts.
    """

    def categorize(condition: Column, if_true: str, if_false: str) -> Column:
        return when(condition, if_true).when(~condition, if_false)

    dimensions = {
        "weather": col("dominant_weather_type"),
        "traffic": categorize(
            nan_as_null("avg_traffic_index") >= HEAVY_TRAFFIC_THRESHOLD,
            "heavy",
            "light",
        ),
        "due_day": categorize(col("is_weekend") == 1, "weekend", "weekday"),
        "season": categorize(col("is_peak_season") == 1, "peak", "off_peak"),
    }
    dim_cols = (
        coalesce(expr, lit("unknown")).alias(name) for name, expr in dimensions.items()
    )
    return (
        silver.filter(isnotnull("is_late"))
        .select("shipment_id", "is_late", *dim_cols)
        .distinct()
        .groupBy(*dimensions)
        .agg(count("*").alias("rows"), count_if("is_late").alias("late"))
        .cube(*dimensions)
        .agg(F.sum("rows").alias("shipments"), F.sum("late").alias("late_shipments"))
        .filter(col("shipments") > 0)
        .withColumn("delay_rate", col("late_shipments") / col("shipments"))
    )


def feature_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarize each training feature and its correlation with late delivery."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return describe_features(usable_rows(gold_from_inputs(inputs)))


def feature_quantiles_approx(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the features' percentiles for late and on-time shipments, to spot outliers."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return compute_class_percentiles(usable_rows(gold_from_inputs(inputs)))


def late_rate_by_conditions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute delay rates by weather, traffic, weekend and season, individually and combined."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return build_delay_rate_cube(silver_from_inputs(inputs))
