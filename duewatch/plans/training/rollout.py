"""Deploy a retrained forest and compare decisions before and after the rollout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from duewatch.functions.risk import recommended_action, risk_category
from duewatch.plans.layers.decisions import delivery_risk_decisions
from duewatch.plans.training.train import model_training
from duewatch.settings import LABEL, SCORE
from duewatch.sources.scratch import materialize_to_parquet
from duewatch.sources.warehouse import Warehouse


def compare_decisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each shipment's old and new decision, keeping the highest score among duplicates.

    Both tables cover the same shipments. Category and action are derived from the score, so only
    the ID and numeric columns are shuffled, once, and Spark aggregates them without sorting.
    """
    old_df = before.select("shipment_id", col(SCORE).alias("old"), LABEL)
    new_df = after.select("shipment_id", col(SCORE).alias("new"))
    combined = old_df.unionByName(new_df, allowMissingColumns=True).filter(
        isnotnull("shipment_id")
    )

    def has_max_old_score(label: int) -> Column:
        return F.max(when(col(LABEL) == label, col("old"))) == F.max("old")

    label_expr = when(has_max_old_score(1), 1).when(has_max_old_score(0), 0)
    scores = combined.groupBy("shipment_id").agg(
        label_expr.when(isnull(F.max("old")), F.max(LABEL)).alias(LABEL),
        F.max("old").alias("old_score"),
        F.max("new").alias("new_score"),
    )
    return scores.select(
        "shipment_id",
        LABEL,
        "old_score",
        risk_category("old_score").alias("old_category"),
        "new_score",
        risk_category("new_score").alias("new_category"),
        recommended_action(risk_category("new_score")).alias("recommended_action"),
    )


def forest_rollout(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and deploy a new forest, and return each decision before and after deployment."""
    job_args = (spark, data_dir, warehouse or Warehouse.scratch(spark))
    before = materialize_to_parquet(
        delivery_risk_decisions(*job_args).select("shipment_id", SCORE, LABEL)
    )
    model_training(*job_args, model_dir)
    return compare_decisions(before, delivery_risk_decisions(*job_args))
