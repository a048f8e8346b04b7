"""Feature attribution for shipments that the saved forest classifies as High risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, lit, struct, zip_with

from duewatch.operators.forest import Forest
from duewatch.operators.skew import ensure_parallelism
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.decisions import load_lookups_and_forest, with_decisions
from duewatch.plans.layers.gold import training_rows
from duewatch.plans.layers.silver import enrich
from duewatch.settings import FEATURES, SCORE
from duewatch.sources.warehouse import Warehouse


def find_top_risk_factors(gold: DataFrame, forest: Forest) -> DataFrame:
    """Return the top contributing feature for each High-risk shipment, breaking ties by name.

    All rows are scored without a shuffle. Only High-risk rows are explained and shuffled.
    """
    high_risk = with_decisions(gold, forest).filter(col("risk_category") == "High")
    candidates = zip_with(
        "contributions",
        lit(list(FEATURES)),
        lambda contrib, name: struct(
            -F.round(contrib, 9),
            name.alias("top_feature"),
            contrib.alias("top_contribution"),
        ),
    )
    return (
        forest.explain(high_risk)
        .withColumns(
            {"top": array_min(candidates), "base_score": lit(forest.base_score)}
        )
        .select(
            "shipment_id",
            SCORE,
            col("base_score").cast("double"),
            "top.top_feature",
            "top.top_contribution",
        )
        .distinct()
    )


def high_risk_reasons(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the top contributing feature for each of the saved forest's High-risk decisions."""
    inputs = InputResolver(spark, data_dir, warehouse)
    lookups, forest = load_lookups_and_forest(inputs)
    gold = training_rows(
        enrich(ensure_parallelism(inputs.read("shipments_raw")), lookups)
    )
    return find_top_risk_factors(gold, forest)
