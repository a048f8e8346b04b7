"""Tests for model rollout: highest-risk decision comparison and scratch storage during training."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod

from duewatch.functions.risk import decision_columns
from duewatch.plans.training import rollout
from duewatch.settings import ACTIONS, LABEL, SCORE
from duewatch.sources.scratch import get_scratch_dir
from tests.helpers import to_local_path

ROWS = 50_000


@pytest.fixture
def roll_out(spark, warehouse, monkeypatch):
    """Return a function that runs a rollout with stubbed scores for the old and new models."""

    def run(old_df, new_df):
        decisions = (df.withColumns(decision_columns()) for df in (old_df, new_df))
        monkeypatch.setattr(
            rollout, "delivery_risk_decisions", lambda *args: next(decisions)
        )
        monkeypatch.setattr(rollout, "model_training", lambda *args: None)
        return rollout.forest_rollout(spark, "unused", warehouse)

    return run


def test_rollout_deduplicates_decisions_by_highest_score(spark, roll_out):
    rows = [
        ("copied", 0, 0.1, 0.7),
        ("copied", 0, 0.1, 0.7),
        ("differing", 1, 0.2, 0.4),
        ("differing", 0, 0.8, 0.1),
        ("open", None, 0.5, 0.2),
        ("open", 1, 0.4, 0.1),
        ("tied", 0, 0.3, 0.2),
        ("tied", 1, 0.3, 0.2),
        ("unscored", 1, None, 0.2),
        (None, 1, 0.5, 0.5),
    ]
    scores_df = spark.createDataFrame(
        rows, f"shipment_id string, {LABEL} int, old double, new double"
    )
    comparison_df = roll_out(
        *(scores_df.withColumnRenamed(column, SCORE) for column in ("old", "new"))
    )
    assert sorted(map(tuple, comparison_df.collect())) == [
        ("copied", 0, 0.1, "Low", 0.7, "High", ACTIONS["High"]),
        ("differing", 0, 0.8, "High", 0.4, "Medium", ACTIONS["Medium"]),
        ("open", None, 0.5, "Medium", 0.2, "Low", ACTIONS["Low"]),
        ("tied", 1, 0.3, "Medium", 0.2, "Low", ACTIONS["Low"]),
        ("unscored", 1, None, "High", 0.2, "Low", ACTIONS["Low"]),
    ]


def test_old_decisions_use_bounded_scratch_space_per_shipment(spark, roll_out):
    scored_df = spark.range(ROWS).select(
        format_string("S%d", "id").alias("shipment_id"),
        (pmod(F.hash("id"), lit(10**6)) / 10**6).alias(SCORE),
        (col("id") % 2).cast("int").alias(LABEL),
    )
    scratch_dir = to_local_path(get_scratch_dir(spark))
    files_before = set(scratch_dir.rglob("part-*"))
    comparison_df = roll_out(scored_df, scored_df)
    assert comparison_df.count() == ROWS
    assert (
        sum(
            path.stat().st_size
            for path in set(scratch_dir.rglob("part-*")) - files_before
        )
        < 20 * ROWS
    )
