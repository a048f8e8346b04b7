"""Forecast each shipment's delivery delay in days."""

from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, floor, greatest, least, lit, struct

from duewatch.functions.shipment import delay_days, delivered_before_order
from duewatch.models.examples import with_feature_vector
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.gold import training_rows
from duewatch.plans.layers.silver import silver_from_inputs
from duewatch.plans.training.split import split_examples
from duewatch.settings import CONTINUOUS_FEATURES
from duewatch.sources.warehouse import Warehouse

USUAL_RANGE = (0.01, 0.99)


def forecast_delays(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit a model of ``delay_days`` on ``train`` and add ``predicted_delay_days`` to ``test``.

    The model is a ridge regression on degree-2 polynomial features. It captures interactions such
    as storms in heavy traffic, and fits in one pass whereas trees need one per level. Continuous
    features are first clipped to quantile bounds so that outliers do not distort the fit.
    """
    bounds = train.approxQuantile(list(CONTINUOUS_FEATURES), list(USUAL_RANGE), 0.001)
    if not all(bounds):
        raise ValueError("there are no delivered shipments to learn delays from")
    clipped_features = {
        name: greatest(lit(low), least(lit(high), name))
        for name, (low, high) in zip(CONTINUOUS_FEATURES, bounds)
    }
    poly_expansion = PolynomialExpansion(
        degree=2, inputCol="features", outputCol="terms"
    )

    def expand_features(df: DataFrame) -> DataFrame:
        return poly_expansion.transform(
            with_feature_vector(df.withColumns(clipped_features))
        )

    model = LinearRegression(
        featuresCol="terms",
        labelCol="delay_days",
        predictionCol="predicted_delay_days",
        regParam=1e-3,
        solver="normal",
    ).fit(expand_features(train))
    expanded_test = expand_features(test.withColumn("_row", struct(*test.columns)))
    return model.transform(expanded_test).select("_row.*", "predicted_delay_days")


def delivery_date_forecast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each held-out shipment's predicted delay and delivery date, with its actual delay."""
    inputs = InputResolver(spark, data_dir, warehouse)
    valid_silver = silver_from_inputs(inputs).filter(~delivered_before_order())
    gold = training_rows(
        valid_silver, ["expected_delivery_date", delay_days().alias("delay_days")]
    )
    rounded_delay = floor(col("predicted_delay_days") + 0.5).cast("int")
    return forecast_delays(*split_examples(gold)).select(
        "shipment_id",
        "delay_days",
        "predicted_delay_days",
        date_add("expected_delivery_date", rounded_delay).alias(
            "predicted_delivery_date"
        ),
    )
