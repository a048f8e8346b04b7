"""Dashboard panels and predefined stakeholder queries.

The transformations accept any decisions table, whether built from logged scores or by a forest.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    zeroifnull,
)

from duewatch.functions.risk import severity
from duewatch.functions.values import is_fraction
from duewatch.operators.totals import with_total
from duewatch.plans.dashboards.current import LOGGED_SCORES, load_dashboard_decisions
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.decisions import get_or_build_decisions, build_review_list
from duewatch.settings import LABEL, SCORE
from duewatch.sources import tables
from duewatch.sources.scratch import materialize
from duewatch.sources.warehouse import Warehouse

TOP_RISK_LIMIT = 15


def total_shipments(decisions: DataFrame) -> DataFrame:
    """Count the rows in the decisions table."""
    return decisions.agg(count("*").alias("total_shipments"))


def risk_distribution(decisions: DataFrame) -> DataFrame:
    """Count shipments by risk category."""
    return decisions.groupBy("risk_category").agg(count("*").alias("shipments"))


def delay_rate_by_risk(decisions: DataFrame) -> DataFrame:
    """Compute the delay rate by risk category over shipments with a known outcome."""
    return decisions.groupBy("risk_category").agg(avg(LABEL).alias("actual_delay_rate"))


def get_riskiest_shipments(
    decisions: DataFrame, limit: int = TOP_RISK_LIMIT
) -> DataFrame:
    """Return the top High-risk shipments by score, with null scores last."""
    return (
        decisions.filter(col("risk_category") == "High")
        .orderBy(desc_nulls_last(SCORE), "shipment_id")
        .limit(limit)
        .select("shipment_id", SCORE, "recommended_action")
    )


def get_most_delayed_category(decisions: DataFrame) -> DataFrame:
    """Return the category with the highest delay rate, breaking ties by highest severity."""
    rates = delay_rate_by_risk(decisions.filter(isnotnull(LABEL)))
    return rates.orderBy(desc("actual_delay_rate"), severity().desc()).limit(1)


def get_actionable_shipments(decisions: DataFrame) -> DataFrame:
    """All Medium and High shipments with their actions."""
    at_risk = decisions.filter(col("risk_category").isin("Medium", "High"))
    return at_risk.select("shipment_id", "risk_category", "recommended_action")


def summarize_risk(decisions: DataFrame) -> DataFrame:
    """Compute the count, share, mean score, delay rate and unlabelled count by risk category."""
    category_stats = decisions.groupBy("risk_category").agg(
        count("*").alias("shipments"),
        avg(when(is_fraction(SCORE), col(SCORE))).alias("avg_risk_score"),
        avg(LABEL).alias("actual_delay_rate"),
        count_if(isnull(LABEL)).alias("unlabelled_shipments"),
    )
    return with_total(category_stats, F.sum("shipments"), "total").select(
        "risk_category",
        "shipments",
        (col("shipments") / col("total")).alias("share"),
        "avg_risk_score",
        "actual_delay_rate",
        "unlabelled_shipments",
    )


def build_all_panels(decisions: DataFrame) -> DataFrame:
    """Union the four panels and number the rows in each. Columns a panel does not use are null."""
    category_stats = materialize(
        decisions.groupBy("risk_category").agg(
            count("*").alias("shipments"), avg(LABEL).alias("actual_delay_rate")
        )
    )
    riskiest = build_review_list(decisions, TOP_RISK_LIMIT)
    panels = {
        "risk_distribution": category_stats.drop("actual_delay_rate"),
        "delay_rate_by_risk": category_stats.drop("shipments"),
        "total_shipments": category_stats.agg(
            zeroifnull(F.sum("shipments")).alias("shipments")
        ),
        "risky_shipments": riskiest.select("shipment_id", SCORE, "recommended_action"),
    }
    panel_dfs = (df.withColumn("panel", lit(name)) for name, df in panels.items())
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), panel_dfs
    )
    sort_cols = (severity().desc(), F.round(SCORE, 9).desc(), "shipment_id")
    position = row_number().over(Window.partitionBy("panel").orderBy(*sort_cols))
    return combined.select(
        "panel", position.alias("position"), *combined.drop("panel").columns
    )


def dashboard_total_shipments(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    decided_by: str = LOGGED_SCORES,
) -> DataFrame:
    """Count the shipments that have a decision."""
    inputs = InputResolver(spark, data_dir, warehouse)
    decisions = load_dashboard_decisions(inputs, decided_by, needs_outcomes=False)
    return total_shipments(decisions)


def dashboard_risk_distribution(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    decided_by: str = LOGGED_SCORES,
) -> DataFrame:
    """Count the shipments in each risk category."""
    inputs = InputResolver(spark, data_dir, warehouse)
    decisions = load_dashboard_decisions(inputs, decided_by, needs_outcomes=False)
    return risk_distribution(decisions)


def dashboard_delay_rate_by_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    decided_by: str = LOGGED_SCORES,
) -> DataFrame:
    """Compute the actual delay rate for each risk category."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return delay_rate_by_risk(load_dashboard_decisions(inputs, decided_by))


def dashboard_risky_shipments(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    decided_by: str = LOGGED_SCORES,
) -> DataFrame:
    """List the 15 riskiest shipments with their recommended actions."""
    inputs = InputResolver(spark, data_dir, warehouse)
    decisions = load_dashboard_decisions(inputs, decided_by, needs_outcomes=False)
    return get_riskiest_shipments(decisions)


def highest_delay_rate_category(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    decided_by: str = LOGGED_SCORES,
) -> DataFrame:
    """Return the risk category with the highest actual delay rate."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return get_most_delayed_category(load_dashboard_decisions(inputs, decided_by))


def shipments_needing_action(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    decided_by: str = LOGGED_SCORES,
) -> DataFrame:
    """List every Medium- and High-risk shipment with its recommended action."""
    inputs = InputResolver(spark, data_dir, warehouse)
    decisions = load_dashboard_decisions(inputs, decided_by, needs_outcomes=False)
    return get_actionable_shipments(decisions)


def risk_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    decided_by: str = LOGGED_SCORES,
) -> DataFrame:
    """Build an executive summary of current risk by category."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return summarize_risk(load_dashboard_decisions(inputs, decided_by))


def forest_risk_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarize risk using the forest's persisted decisions instead of logged scores."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = InputResolver(spark, data_dir, warehouse)
    return summarize_risk(get_or_build_decisions(warehouse, inputs))


def decision_dashboard_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all four panels from a single snapshot of the forest's decisions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = InputResolver(spark, data_dir, warehouse)
    decisions = get_or_build_decisions(warehouse, inputs)
    return warehouse.overwrite(tables.DASHBOARD, build_all_panels(decisions))
