"""Decisions layer: assign a score, risk category and action to every scorable shipment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from duewatch.functions.risk import decision_columns
from duewatch.functions.values import any_of, is_missing
from duewatch.models.saved import ModelFolder, load_saved_forest
from duewatch.operators.forest import Forest, Scorer, load_forest
from duewatch.operators.skew import ensure_parallelism
from duewatch.operators.totals import with_total
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.gold import training_rows, get_or_build_training_table
from duewatch.plans.layers.report import log_distribution
from duewatch.plans.layers.silver import Lookups, enrich
from duewatch.session import run_concurrently
from duewatch.settings import FEATURES, LABEL, SCORE
from duewatch.sources import tables
from duewatch.sources.inputs import Inputs
from duewatch.sources.warehouse import Warehouse

DECISION_COLUMNS = ("shipment_id", SCORE, "risk_category", "recommended_action", LABEL)
REVIEW_LIST_LENGTH = 20


def is_scorable() -> Column:
    """True if no feature is null or NaN. The label may be unknown."""
    return ~any_of(is_missing(name) for name in FEATURES)


def with_decisions(gold: DataFrame, model: Scorer) -> DataFrame:
    """Filter to scorable rows and add the score, risk category and action columns."""
    return model.score(gold.filter(is_scorable())).withColumns(decision_columns())


def compute_decisions(gold: DataFrame, model: Scorer) -> DataFrame:
    """Score Gold rows and select the decisions table columns."""
    return with_decisions(gold, model).select(*DECISION_COLUMNS)


def summarize_category_outcomes(decisions: DataFrame) -> DataFrame:
    """Return the row count and delay rate (three decimals) per category, plus the overall count."""
    category_stats = decisions.groupBy("risk_category").agg(
        count("*").alias("shipments"), F.round(avg(LABEL), 3).alias("actual_delay_rate")
    )
    return with_total(category_stats, F.sum("shipments"), "total_shipments")


def build_review_list(
    decisions: DataFrame, limit: int = REVIEW_LIST_LENGTH
) -> DataFrame:
    """Return the top high-risk decisions, ranked by rounded score to ignore floating-point noise."""
    high_risk = decisions.filter(col("risk_category") == "High")
    return high_risk.orderBy(F.round(SCORE, 9).desc(), "shipment_id").limit(limit)


def build_decisions(warehouse: Warehouse, forest: Forest) -> DataFrame:
    """Score the training table, overwrite the decisions and log each category's delay rate."""
    gold = ensure_parallelism(warehouse.read(tables.TRAINING_SET))
    decisions = warehouse.overwrite(
        tables.DECISIONS, compute_decisions(gold, forest), forest.fingerprint
    )
    log_distribution(
        "Decisions", decisions, "risk_category", avg(LABEL).alias("actual_delay_rate")
    )
    return decisions


def validate_decisions(warehouse: Warehouse) -> DataFrame:
    """Write the review list from the decisions table and return the outcomes per category."""
    decisions = warehouse.read(tables.DECISIONS)
    outcomes, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: summarize_category_outcomes(decisions),
            lambda: warehouse.overwrite(
                tables.REVIEW_LIST, build_review_list(decisions)
            ),
        ],
    )
    return outcomes


def load_serving_forest(warehouse: Warehouse, inputs: Inputs) -> Forest:
    """Load the warehouse's most recently trained forest, falling back to the supplied one."""
    return load_forest(
        InputResolver(inputs.spark, inputs.folder, warehouse).read("forest_nodes")
    )


def load_lookups_and_forest(inputs: Inputs) -> tuple[Lookups, Forest]:
    """Concurrently load the lookup tables and forest needed for scoring."""
    loaders = [
        lambda: Lookups.of(inputs),
        lambda: load_forest(inputs.read("forest_nodes")),
    ]
    return tuple(run_concurrently(inputs.spark, loaders))


def score_shipments(shipments: DataFrame, lookups: Lookups, model: Scorer) -> DataFrame:
    """Compute decisions for Bronze shipments in one pass, without intermediate tables."""
    return compute_decisions(
        training_rows(enrich(ensure_parallelism(shipments), lookups)), model
    )


def get_or_build_decisions(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Read the decisions table, building it with the serving forest if it does not exist."""
    if warehouse.exists(tables.DECISIONS):
        return warehouse.read(tables.DECISIONS)
    inputs = InputResolver(inputs.spark, inputs.folder, warehouse)
    lookups, forest = load_lookups_and_forest(inputs)
    decisions = score_shipments(inputs.read("shipments_raw"), lookups, forest)
    return warehouse.overwrite(tables.DECISIONS, decisions, forest.fingerprint)


def delivery_risk_decisions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the Gold training table with the saved forest, and write the decisions.

    Uses the current serving forest unless ``model_dir`` points to another training run's output.
    """
    inputs, warehouse = Inputs(spark, data_dir), warehouse or Warehouse.scratch(spark)

    def load_model() -> Forest:
        if model_dir:
            return load_saved_forest(spark, ModelFolder(model_dir).serving_forest)
        return load_serving_forest(warehouse, inputs)

    _, forest = run_concurrently(
        spark, [lambda: get_or_build_training_table(warehouse, inputs), load_model]
    )
    return build_decisions(warehouse, forest)


def decision_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the decision count and actual delay rate for each risk category."""
    warehouse = warehouse or Warehouse.scratch(spark)
    get_or_build_decisions(warehouse, Inputs(spark, data_dir))
    return validate_decisions(warehouse)


def top_high_risk_shipments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the top 20 high-risk shipments for review, as scored by the saved forest."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return build_review_list(
        score_shipments(inputs.read("shipments_raw"), *load_lookups_and_forest(inputs))
    )
