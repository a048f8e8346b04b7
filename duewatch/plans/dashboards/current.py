"""The current decision for each shipment, derived from the score log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from duewatch.functions.risk import decision_columns
from duewatch.functions.shipment import late_label
from duewatch.functions.values import nan_as_null
from duewatch.operators.latest import latest_per_key
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.decisions import get_or_build_decisions
from duewatch.settings import LABEL, SCORE
from duewatch.sources import tables
from duewatch.sources.inputs import SCORE_ORDER, Inputs
from duewatch.sources.warehouse import Warehouse

LOGGED_SCORES, FOREST = "logged_scores", "forest"


def get_latest_scores(score_log: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest score by shipment and any extra keys in ``per``. NaN becomes null."""
    key_cols = ["shipment_id", *per]
    scores = score_log.select(*key_cols, *SCORE_ORDER, nan_as_null(SCORE))
    return latest_per_key(scores, key_cols, SCORE_ORDER)


def get_current_decisions(score_log: DataFrame) -> DataFrame:
    """Return the latest score, risk category and action for each scored shipment."""
    return (
        get_latest_scores(score_log)
        .select("shipment_id", SCORE)
        .withColumns(decision_columns())
    )


def get_known_outcomes(shipments: DataFrame) -> DataFrame:
    """Return one is_late value per labelled shipment, partitioned by the downstream join key."""
    labels = shipments.select("shipment_id", late_label()).filter(isnotnull(LABEL))
    return labels.groupBy("shipment_id").agg(F.max(LABEL).alias(LABEL))


def get_decisions_with_outcomes(inputs: Inputs) -> DataFrame:
    """Return the current decisions with is_late, which is null if the outcome is unknown."""
    outcomes = get_known_outcomes(inputs.read("shipments_raw"))
    return get_current_decisions(inputs.read("score_log")).join(
        outcomes, "shipment_id", "left"
    )


def load_dashboard_decisions(
    inputs: InputResolver, decided_by: str, needs_outcomes: bool = True
) -> DataFrame:
    """Load the decisions for a panel from the given source, ``LOGGED_SCORES`` or ``FOREST``.

    Reading a persisted warehouse table avoids repeating the shuffles for each panel. Without a
    warehouse, decisions from logged scores are computed from the inputs and nothing is written.
    """
    if decided_by not in (LOGGED_SCORES, FOREST):
        raise ValueError(
            f"decisions are made by {LOGGED_SCORES} or {FOREST}, not by {decided_by}"
        )
    warehouse = inputs.warehouse
    if decided_by == FOREST:
        return get_or_build_decisions(
            warehouse or Warehouse.scratch(inputs.spark), inputs
        )
    if warehouse:
        return warehouse.read_or_load(
            tables.LOGGED_DECISIONS, lambda: get_decisions_with_outcomes(inputs)
        )
    if needs_outcomes:
        return get_decisions_with_outcomes(inputs)
    return get_current_decisions(inputs.read("score_log"))


def decisions_from_logged_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the decisions table for dashboards and questions from each shipment's latest score."""
    inputs = InputResolver(spark, data_dir, warehouse)
    decisions = get_decisions_with_outcomes(inputs)
    return (warehouse or Warehouse.scratch(spark)).overwrite(
        tables.LOGGED_DECISIONS, decisions
    )
