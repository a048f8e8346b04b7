"""Calibrate each model version's scores to observed probabilities with exact isotonic regression.

The pool adjacent violators algorithm (PAVA) merges adjacent scores whose delay rates do not
increase. Merge order does not affect the result, so each score range is pooled in its own task,
and only the few remaining steps per range are shuffled for a final pass.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from duewatch.functions.risk import risk_category
from duewatch.functions.values import is_fraction
from duewatch.operators.skew import Lookup
from duewatch.plans.dashboards.current import get_known_outcomes, get_latest_scores
from duewatch.plans.in_service import InputResolver
from duewatch.settings import LABEL, SCORE
from duewatch.sources.scratch import materialize
from duewatch.sources.warehouse import Warehouse

VERSION = "model_version"

# Number of equal-width bins for the range join. A score joins to the steps overlapping its bin.
JOIN_RANGES = 1024


def fit_isotonic_steps(labelled: DataFrame) -> DataFrame:
    """Fit a step function per version, with one ``calibrated_score`` from each ``start`` to the next."""
    counts = labelled.groupBy(VERSION, col(SCORE).alias("start")).agg(
        F.sum(LABEL).alias("late"), count("*").alias("shipments")
    )
    partial_steps = _pool_adjacent_violators(
        counts.repartitionByRange(VERSION, "start")
    )
    delay_rate = (col("late") / col("shipments")).alias("calibrated_score")
    return _pool_adjacent_violators(partial_steps.repartition(VERSION)).select(
        VERSION, "start", delay_rate
    )


def calibrate(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated_score`` from the step containing each score. The first step extends to 0."""

    def join_bin(col_name: str) -> Column:
        return floor(least(col_name, lit(1.0)) * JOIN_RANGES)

    window = Window.partitionBy(VERSION).orderBy("start")
    intervals = steps.select(
        VERSION,
        "calibrated_score",
        when(row_number().over(window) > 1, col("start")).otherwise(0.0).alias("_from"),
        lead("start", 1, float("inf")).over(window).alias("_until"),
    )
    overlapping_bins = explode(sequence(join_bin("_from"), join_bin("_until")))
    in_interval = (col(SCORE) >= col("_from")) & (col(SCORE) < col("_until"))
    return (
        Lookup.derived(
            intervals.withColumn("_range", overlapping_bins), [VERSION, "_range"]
        )
        .attach_to(scores.withColumn("_range", join_bin(SCORE)))
        .filter(in_interval | isnull("_from"))
        .select(*scores.columns, "calibrated_score")
    )


def _pool_adjacent_violators(steps: DataFrame) -> DataFrame:
    """Run PAVA within each partition, cross-multiplying counts to compare rates exactly."""

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = []
        for batch in batches:
            for step in batch.to_pylist():
                while stack and (prev := stack[-1])[VERSION] == step[VERSION]:
                    if (
                        prev["late"] * step["shipments"]
                        < step["late"] * prev["shipments"]
                    ):
                        break
                    sums = {
                        name: prev[name] + step[name] for name in ("late", "shipments")
                    }
                    step = stack.pop() | sums
                stack.append(step)
        if stack:
            yield pa.RecordBatch.from_pylist(stack)

    return steps.sortWithinPartitions(VERSION, "start").mapInArrow(
        pool_partition, steps.schema
    )


def score_calibration(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Calibrate scores so that risk category thresholds are comparable across model versions."""
    inputs = InputResolver(spark, data_dir, warehouse)
    latest = get_latest_scores(inputs.read("score_log"), [VERSION]).filter(
        is_fraction(SCORE)
    )
    scores = materialize(latest.select(VERSION, "shipment_id", SCORE))
    labelled = scores.join(
        get_known_outcomes(inputs.read("shipments_raw")), "shipment_id"
    )
    return (
        calibrate(scores, fit_isotonic_steps(labelled))
        .withColumn("rounded", F.round("calibrated_score", 9))
        .withColumn("risk_category", risk_category("rounded"))
        .drop("rounded")
    )
