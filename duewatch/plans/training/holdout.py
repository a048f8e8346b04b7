"""Model coefficients, feature importances and holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.models.classifiers import (
    feature_importances,
    fit_baseline,
    fit_forest,
    fit_forest_to_score,
)
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.decisions import compute_decisions
from duewatch.plans.training.split import split_inputs
from duewatch.settings import FEATURES, LABEL, SCORE
from duewatch.sources.literals import create_literal_df
from duewatch.sources.warehouse import Warehouse


def fit_baseline_coefficients(train: DataFrame) -> DataFrame:
    """Fit the baseline and return its intercept and coefficients, in log odds per feature unit."""
    baseline = fit_baseline(train)
    train_count = train.count()
    coefficients = (baseline.model.intercept, *baseline.model.coefficients.toArray())
    terms = zip(("intercept", *FEATURES), coefficients)
    return create_literal_df(
        train.sparkSession,
        "term string, coefficient double, log_loss double, train_rows bigint",
        [
            (term, coefficient, baseline.log_loss, train_count)
            for term, coefficient in terms
        ],
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Show how each feature changes the odds of a late delivery in the baseline regression."""
    inputs = InputResolver(spark, data_dir, warehouse)
    train, _ = split_inputs(inputs)
    return fit_baseline_coefficients(train)


def logistic_baseline_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score the held-out shipments with the baseline regression, as a benchmark for the forest."""
    inputs = InputResolver(spark, data_dir, warehouse)
    train, test = split_inputs(inputs)
    return fit_baseline(train).score(test).select("shipment_id", SCORE, LABEL)


def forest_holdout_decisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the forest's decisions on held-out shipments only, to avoid inflated metrics."""
    inputs = InputResolver(spark, data_dir, warehouse)
    train, test = split_inputs(inputs)
    return compute_decisions(test, fit_forest_to_score(train))


def forest_feature_importance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank the features by their importance in the trained forest."""
    inputs = InputResolver(spark, data_dir, warehouse)
    train, _ = split_inputs(inputs)
    return feature_importances(spark, fit_forest(train))
